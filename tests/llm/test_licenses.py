import re

import pytest

from gateclock.llm import queries
from gateclock.llm.license_templates import NOTICES, LicenseTemplate
from gateclock.llm.licenses import with_license_spans
from tests.llm import corpora

LICENSE_PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}
LICENSE_WORDS = [f"w{i}" for i in range(20)]


def spans(spark, texts, **options):
    rows = (
        with_license_spans(corpora.documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.label, span.start, span.end, span.score) for span in row.license_spans]
        for row in rows
    ]


def test_merges_alignment_diagonals_across_edits_and_verifies_spans(spark):
    variants = [
        ["x", "y", *LICENSE_WORDS, "z"],
        [*LICENSE_WORDS[:10], "two", "more", *LICENSE_WORDS[10:]],
        [*LICENSE_WORDS[:8], *LICENSE_WORDS[11:]],
        [*LICENSE_WORDS[:5], "other", *LICENSE_WORDS[6:]],
        [*LICENSE_WORDS, *LICENSE_WORDS],
        LICENSE_WORDS[:10],
        [*LICENSE_WORDS[:10], *["filler"] * 30, *LICENSE_WORDS[10:]],
        [*LICENSE_WORDS[10:], *LICENSE_WORDS[:10]],
    ]
    assert spans(
        spark,
        map(" ".join, variants),
        templates=[LicenseTemplate("t", " ".join(LICENSE_WORDS))],
    ) == [
        [("t", 2, 22, 1.0)],
        [("t", 0, 22, 20 / 22)],
        [("t", 0, 17, 17 / 20)],
        [("t", 0, 20, 19 / 20)],
        [("t", 0, 20, 1.0), ("t", 20, 40, 1.0)],
        [],
        [],
        [],
    ]


def test_detects_notices_without_license_names(spark):
    wrapped = (notice.text.replace(",", "\n *") for notice in NOTICES)
    reworded = [
        re.sub("Apache|General|Mozilla|copy", "the said Acme", text) for text in wrapped
    ]
    assert [{span[0] for span in matches} for matches in spans(spark, reworded)] == [
        {notice.label} for notice in NOTICES
    ]


def test_report_counts_all_license_name_occurrences(spark, sample_dir, tmp_path):
    edge_cases = [
        "MIT_license mit-LICENSE mit mit license",
        "MİT license, mit licenseé, mit\u00a0license, public license",
    ]
    license_rows = [
        (doc_id, text)
        for text in [*edge_cases, "Apache License: General Public License"]
        for doc_id in (9, 9, None)
    ]
    rows = (
        corpora.read_sample_rows(sample_dir)
        + corpora.make_edge_case_rows()
        + license_rows
    )
    report_df = queries.license_scan(spark, corpora.write_documents(tmp_path, rows))

    def build_expected_row(doc_id, text):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = [
            (start, label)
            for label, phrase in LICENSE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            doc_id,
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    result = report_df.collect()
    assert corpora.to_multiset(row[:6] for row in result) == corpora.to_multiset(
        build_expected_row(*row[:2]) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in result
    )
    assert all(row.score == bool(row.labels) for row in result)
    assert {"cc-by-nc", "all-rights-reserved"} <= {row.labels for row in result}
    assert not corpora.has_python_operator(report_df)


def test_preserves_other_columns(spark):
    docs_df = corpora.with_conflicting_columns(
        corpora.documents(spark, [(1, "MIT License")])
    )
    result = with_license_spans(
        docs_df.withColumn("license_spans", docs_df.doc_id)
    ).collect()
    assert corpora.preserves_conflicting_columns(result)
    assert [span.label for span in result[0].license_spans] == ["mit"]


def test_handles_empty_input_and_rejects_empty_template(spark):
    assert spans(spark, []) == []
    with pytest.raises(ValueError, match="must have a word"):
        spans(spark, [], templates=[LicenseTemplate("t", "...")])
