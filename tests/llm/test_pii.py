"""All addresses, numbers and identifiers in these tests are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gateclock.llm import queries
from gateclock.llm.mentions import Span, context_patterns, find_mentions, rule_spans
from gateclock.llm.pii import redact, with_pii_spans
from tests.llm import corpora

CARD_NUMBER = "4111111111111111"
TEXT_FRAGMENTS = [
    *"a_@..-+ (0é",
    "25",
    "256",
    "1.2",
    "b.c",
    "x" * 23,
    CARD_NUMBER,
    "+44 20 7946",
]


def reference_pii_matches(text):
    def extract_digits(value):
        return [int(character) for character in value if character in "0123456789"]

    def is_luhn_valid(digits):
        return (
            sum(
                v if i % 2 == 0 else 2 * v - 9 * (v > 4)
                for i, v in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules[("@" not in text) :]
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_pii_matches(docs_df, **options):
    rows = with_pii_spans(docs_df, **options).collect()
    return {
        row.doc_id: [
            (span.kind, row.text[span.start : span.end]) for span in row.pii_spans
        ]
        for row in rows
    }


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14))
def test_rule_spans_match_reference_regexes(fragments):
    assert rule_spans("".join(fragments)) == reference_pii_matches("".join(fragments))


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "+1 ", "0.0", "a,", "a@b.c "]
)
def test_scans_long_repetitive_text_in_linear_time(unit):
    start = time.process_time()
    find_mentions(unit * 50_000 + "@1")
    assert time.process_time() - start < 10


def test_context_patterns_use_words_around_span():
    patterns = context_patterns("Write TO: x@y.z today", Span("email", 10, 15))
    assert patterns == [": {} today", "to : {}", "to : {} today", "write to : {}"]
    assert context_patterns("x@y.z", Span("email", 0, 5)) == []


@pytest.mark.parametrize(
    ("before", "pattern"),
    [
        ('token = "', 'token = " {}'),
        ('email="', 'email = " {}'),
        ('{"email": "', 'email " : " {}'),
        ("owner" + " " * 300 + "= ['", "owner = [ ' {}"),
    ],
)
def test_context_patterns_extend_past_punctuation_and_whitespace(before, pattern):
    assert pattern in context_patterns(
        before + "x@y.z" + before[-1], Span("email", len(before), len(before) + 5)
    )


@pytest.mark.parametrize(
    "unit", ["@@@@@@@ ", "é1234567", "token=", "= ", "token=0123456789abcdef "]
)
def test_extracts_context_for_many_spans_in_linear_time(unit):
    start = time.process_time()
    find_mentions(unit * 30_000)
    assert time.process_time() - start < 10


def test_detects_quoted_and_json_values_from_seeds_in_same_context(spark):
    templates = {'email="%s"': "handle0001", '{"email": "%s"}': "handle0002"}
    unseen_texts = [template % handle for template, handle in templates.items()]
    seed_texts = [
        template % f"user{i}@example.org" for template in templates for i in range(20)
    ]
    matches = collect_pii_matches(
        corpora.documents(
            spark, enumerate([*unseen_texts, '{"model": "AB-12345"}', *seed_texts])
        )
    )
    assert [matches[0], matches[1], matches[2]] == [
        [("identifier", "handle0001")],
        [("identifier", "handle0002")],
        [],
    ]


def test_uses_named_secrets_as_seeds(spark):
    # These secrets are synthetic.
    secrets = [corpora.sha256(str(i))[:40] for i in range(20)]
    redactions = {
        f'token = "{secret}"': 'token = "[IDENTIFIER]"'
        for secret in [*secrets, "ab-12345", f"ab{CARD_NUMBER}cd"]
    }
    redactions |= {
        '{"API_KEY": "MADE/UP+0123/VALUE=="}': '{"API_KEY": "[IDENTIFIER]"}',
        f"it was {secrets[0].upper()}.": "it was [IDENTIFIER].",
    }
    redactions |= {
        text: text
        for text in (
            f'commit = "{corpora.sha256("x")[:40]}"',
            "secret = digests.sha256_of(x)",
        )
    }
    redacted_rows = (
        redact(corpora.documents(spark, enumerate(redactions)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted_rows] == list(redactions.values())


@pytest.mark.usefixtures("each_lookup")
def test_confidence_propagates_from_seeds_through_patterns_to_unseen_identifiers(spark):
    seed_texts = [f"reach me at user{i}@example.org" for i in range(90)]
    handles = [f"handle{i:04}" for i in range(12)]
    texts = [
        "ping handle9999",
        "see model AB-12345 here",
        *(f"reach me at {handle}" for handle in handles),
        *(f"ping {handle}" for handle in handles),
        *seed_texts,
        # A single distinct seed does not make a context pattern trusted, however often it is duplicated.
        *["see model user1@example.org here"] * 50,
    ]
    docs_df = corpora.documents(spark, enumerate(texts))
    single_pass = collect_pii_matches(docs_df, iterations=1)
    multi_pass = collect_pii_matches(docs_df)
    assert single_pass[2] == single_pass[14] == [("identifier", "handle0000")]
    assert single_pass[0] == []
    assert multi_pass[0] == [("identifier", "handle9999")]
    assert multi_pass[1] == []


def test_known_identifiers_seed_types_not_covered_by_rules(spark):
    docs_df = corpora.documents(
        spark,
        enumerate(
            ["part QX-77001 fits", *(f"member KD-{1000 + n}" for n in range(20))]
        ),
    )
    values = [None, "", "kd-1000", *(f"kd-{1000 + n}" for n in range(18))]
    known_df = spark.createDataFrame([(value,) for value in values], "value string")
    assert not any(collect_pii_matches(docs_df).values())
    redacted_rows = redact(docs_df, known=known_df).select("text").collect()
    assert corpora.to_multiset(redacted_rows) == {
        ("part QX-77001 fits",): 1,
        ("member [IDENTIFIER]",): 20,
    }


@pytest.mark.usefixtures("each_lookup")
def test_detects_long_values_and_identifiers_within_number_sequences(spark):
    # These keys and customer numbers are synthetic.
    known_key = "k123" * 100
    unseen_key = "u456" * 5000
    ids = [str(7_000_000_000 + n) for n in range(12)]
    redactions = {
        f"saw {known_key}": "saw [IDENTIFIER]",
        f"contact {unseen_key}": "contact [IDENTIFIER]",
        f"contact {' '.join(ids)}": "contact [IDENTIFIER]",
        f"about {ids[5]}": "about [IDENTIFIER]",
        "sums 8000000001 8000000002 8000000003": "sums 8000000001 [IDENTIFIER] 8000000003",
    }
    redactions |= {f"contact user{i}@example.org": "contact [EMAIL]" for i in range(20)}
    known_df = spark.createDataFrame([(known_key,), ("8000000002",)], "value string")
    redacted_rows = (
        redact(corpora.documents(spark, enumerate(redactions)), known=known_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted_rows] == list(redactions.values())


def test_redacts_adjacent_and_overlapping_spans_and_preserves_other_data(spark):
    redactions = {
        "😀 a@example.org, 10.0.0.1": "😀 [EMAIL], [IP]",
        f"{CARD_NUMBER} 10.0.0.1 x": "[IDENTIFIER] [IP] x",
        f"+1 (202) 555-0100 {CARD_NUMBER}": "[IDENTIFIER] [IDENTIFIER]",
        "root@10.0.0.1 x": "[EMAIL] x",
        "version 1.2.3.456": "version 1.2.3.456",
    }
    edge_case_rows = [row[:2] for row in corpora.make_edge_case_rows()]
    rows = [(doc_id, text) for text in redactions for doc_id in (9, 9, None)]
    docs_df = corpora.with_conflicting_columns(
        corpora.documents(spark, edge_case_rows + rows)
    )
    redacted_df = redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    redacted_rows = redacted_df.collect()
    assert corpora.preserves_conflicting_columns(redacted_rows)
    assert corpora.to_multiset(row[:2] for row in redacted_rows) == corpora.to_multiset(
        edge_case_rows + [(doc_id, redactions[text]) for doc_id, text in rows]
    )


def test_report_matches_reference_implementation(spark, sample_dir, tmp_path):
    rows = corpora.read_sample_rows(sample_dir) + corpora.make_edge_case_rows()
    result = queries.personal_data(
        spark, corpora.write_documents(tmp_path, rows)
    ).collect()

    def build_expected_row(doc_id, text):
        matches = reference_pii_matches(text or "")
        counts = (
            sum(match[0] == kind for match in matches)
            for kind in ("email", "ip", "card", "phone")
        )
        return (
            doc_id,
            *counts,
            corpora.sha256(",".join(":".join(map(str, match)) for match in matches)),
        )

    assert corpora.to_multiset(row[:6] for row in result) == corpora.to_multiset(
        build_expected_row(*row[:2]) for row in rows
    )
    assert all(
        corpora.sha256(re.sub(",?identifier.*", "", row.spans)) == row.base_sha256
        for row in result
    )


def test_handles_empty_input(spark):
    assert with_pii_spans(corpora.documents(spark, [])).collect() == []
