import json
import random
from itertools import product

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from gateclock.llm import bpe, queries
from gateclock.llm.bpe import (
    Encoder,
    Encodings,
    MergeTable,
    TokenTrie,
    decode,
    with_token_ids,
)
from gateclock.llm.tokenizer import load_tokenizer
from tests.llm import corpora

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|end",
    "  ",
    "'s",
    "'LL",
    "aaaa",
    "0000",
    " the",
    "ing",
    *" \n\x1c\x85\u0558",
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer):
    return {
        tokenizer.tokens[token_id]: token_id
        for token_id in MergeTable(tokenizer).reachable().tolist()
    }


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer)


def make_tokenizer(merges):
    """Build a synthetic byte-level BPE tokenizer with the given merges."""
    tokens = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet()) + [
        left + right for left, right in merges
    ]
    hf_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)}, merges
        )
    )
    hf_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    return hf_tokenizer


def reference_greedy_tokenize(token_to_id, word):
    token_ids = []
    while word:
        length = max(
            end for end in range(1, len(word) + 1) if word[:end] in token_to_id
        )
        token_ids.append(token_to_id[word[:length]])
        word = word[length:]
    return token_ids


def to_token_id_lists(encodings):
    return [
        np.frombuffer(ids, np.int32).tolist() for ids in encodings.packed().to_pylist()
    ]


def generate_repetitive_words():
    """Generate words from small alphabets to force rank ties, at every length up to twice the vectorised merge limit."""
    rng = random.Random(0)
    alphabets = (b"a", b"ab", b"0", b"-=", b" ethn", bytes(range(256)))
    lengths = range(1, 2 * bpe.SHORT_WORD_BYTES)
    return [
        bytes(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in alphabets
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    parts=st.lists(st.text(max_size=8) | st.sampled_from(TEXT_FRAGMENTS), max_size=10)
)
def test_encode_matches_library(encoder, library_tokenizer, parts):
    text = "".join(parts)
    assert (
        encoder.encode([text])[0].tolist()
        == library_tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_pair_is_compatible_iff_merge_reproduces_it(tokenizer):
    table = MergeTable(tokenizer)
    rng = np.random.default_rng(0)
    repeated_byte_ids = [
        token_id
        for token_id, token in enumerate(tokenizer.tokens)
        if set(token) in ({45}, {48}, {97})
    ]
    pairs = [
        *rng.integers(50_256, size=(5000, 2)).tolist(),
        *rng.integers(1000, size=(5000, 2)).tolist(),
    ]
    pairs += map(list, product(repeated_byte_ids, repeated_byte_ids))
    expected = [
        table.merge(tokenizer.tokens[pair[0]] + tokenizer.tokens[pair[1]]) == pair
        for pair in pairs
    ]
    assert table.compatible(*np.array(pairs).T).tolist() == expected
    assert 100 < expected.count(False) < 5000


def test_batched_greedy_tokenization_matches_per_word_reference(vocabulary):
    words = generate_repetitive_words()
    assert to_token_id_lists(TokenTrie(vocabulary).greedy(words)) == [
        reference_greedy_tokenize(vocabulary, word) for word in words
    ]


def test_vectorised_merge_matches_per_word_merge(tokenizer):
    table = MergeTable(tokenizer)
    words = generate_repetitive_words()
    merged = Encodings.joined(list(table.merge_all(words, np.arange(len(words)))))
    assert to_token_id_lists(merged) == list(map(table.merge, words))


def test_falls_back_to_merging_only_when_greedy_tokenization_is_wrong(
    tokenizer, vocabulary, encoder, monkeypatch
):
    words = [f" {word}".encode() for word in corpora.make_random_text(0, 500).split()]
    table, merged_words = MergeTable(tokenizer), []
    mismatched_words = [
        word
        for word in words
        if reference_greedy_tokenize(vocabulary, word) != table.merge(word)
    ]
    monkeypatch.setattr(
        MergeTable,
        "merge_all",
        lambda self, fallback_words, word_indices: merged_words.extend(fallback_words)
        or [],
    )
    encoder.encode_words(words)
    assert merged_words == mismatched_words
    assert 0 < len(mismatched_words) < len(words)


def test_greedy_tokenization_skips_unreachable_tokens(tmp_path):
    hf_tokenizer = make_tokenizer(
        [
            ("b", "c"),
            ("a", "b"),
            ("ab", "c"),
            ("abc", "a"),
            ("a", "a"),
            ("a", "aa"),
            ("aa", "aa"),
        ]
    )
    hf_tokenizer.save(path := str(tmp_path / "small.json"))
    texts = [
        "".join(letters)
        for length in range(7)
        for letters in product("abc", repeat=length)
    ]
    encoded = Encoder(load_tokenizer(path)).encode(texts)
    assert [ids.tolist() for ids in encoded] == [
        hf_tokenizer.encode(text).ids for text in texts
    ]


def test_rejects_unsupported_tokenizer(tmp_path):
    path = tmp_path / "lowering.json"
    path.write_text(
        json.dumps(
            json.loads(make_tokenizer([]).to_str())
            | {"normalizer": {"type": "Lowercase"}}
        )
    )
    with pytest.raises(ValueError, match="plain byte-level"):
        load_tokenizer(str(path))


def test_cache_eviction_does_not_change_encoding(
    encoder, library_tokenizer, monkeypatch
):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 10)
    for text in (
        f"{corpora.make_random_text(seed)}<|endoftext|>" for seed in (1, 2, 1)
    ):
        assert encoder.encode([text])[0].tolist() == library_tokenizer.encode(text).ids


def test_decode_matches_library(spark, tokenizer, library_tokenizer):
    rng = random.Random(0)
    id_lists = [
        [rng.randrange(bound) for _ in range(12)]
        for bound in (256, 50_257, 60_000)
        for _ in range(100)
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, [], [50_256], None, [None, -1]]],
        "ids array<int>",
    )
    for ids, text in df.select("ids", decode("ids", tokenizer)).collect():
        non_negative_ids = [
            token_id for token_id in ids or [] if token_id not in (None, -1)
        ]
        assert text == library_tokenizer.decode(
            non_negative_ids, skip_special_tokens=False
        )


def test_round_trip_report_matches_library(
    spark, library_tokenizer, sample_dir, tmp_path
):
    rows = corpora.read_sample_rows(sample_dir) + corpora.make_edge_case_rows()

    def make_expected_row(doc_id, text):
        ids = library_tokenizer.encode(text or "", add_special_tokens=False).ids
        return (
            doc_id,
            len(ids),
            corpora.sha256(",".join(map(str, ids))),
            corpora.sha256(text or ""),
        )

    report_df = queries.token_round_trip(spark, corpora.write_documents(tmp_path, rows))
    assert corpora.get_physical_plan(report_df).count("compute(") == 1
    assert corpora.to_multiset(report_df.collect()) == corpora.to_multiset(
        make_expected_row(*row[:2]) for row in rows
    )


def test_encoding_avoids_shuffle_when_splits_exceed_cores(spark, sample_dir):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    assert "Exchange" not in corpora.get_physical_plan(
        queries.token_round_trip(small_split_session, sample_dir)
    )


def test_with_token_ids_preserves_columns_and_handles_empty_input(spark, tokenizer):
    encoded = with_token_ids(
        corpora.with_conflicting_columns(
            corpora.documents(spark, [(1, "Hello world")])
        ),
        tokenizer,
    ).collect()
    assert encoded[0].token_ids == [15496, 995]
    assert corpora.preserves_conflicting_columns(encoded)
    assert with_token_ids(corpora.documents(spark, []), tokenizer).collect() == []
