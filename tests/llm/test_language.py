import zlib

import numpy as np
import pytest

from gateclock.llm import queries
from gateclock.llm.language import (
    SLOT_BITS,
    LanguageFilters,
    filter_identified_languages,
    iter_ngram_hashes,
    train_filters,
    with_language,
)
from tests.llm import corpora


def alphabet(number):
    """Return the six-letter alphabet of a synthetic test language."""
    return "".join(chr(0x4E00 + 6 * number + offset) for offset in range(6))


def test_ngrams_do_not_cross_word_or_text_boundaries():
    assert [
        text_indices.tolist().count(0)
        for text_indices, _ in iter_ngram_hashes(["ab, c", "", "de"])
    ] == [3, 5, 3, 1]
    for (_, joined_hashes), (_, split_hashes) in zip(
        iter_ngram_hashes(["Ab, É"]), iter_ngram_hashes(["ab", "12", "é"])
    ):
        assert joined_hashes.tolist() == split_hashes.tolist()


def test_scores_correct_for_bloom_filter_false_positives():
    slots = np.random.default_rng(0).random((2, 2**SLOT_BITS)) < [[0.9], [0.1]]
    masks = np.packbits(slots, axis=0, bitorder="little")
    filters = LanguageFilters(("full", "sparse"), masks, slots.mean(axis=1) ** 3)
    scores, _ = filters.shares(
        [corpora.make_random_text(0, 20_000, "".join(map(alphabet, range(3000))))]
    )
    assert scores[0] == pytest.approx([0, 0], abs=0.03)


def test_trains_more_than_eight_languages_from_bounded_sample(spark):
    rows = [
        (
            doc_id,
            corpora.make_random_text(doc_id, 200, alphabet(doc_id % 11)),
            f"l{doc_id % 11}",
        )
        for doc_id in range(110)
    ]
    filters = train_filters(corpora.documents(spark, rows), sample_texts=3)
    predictions = filters.predict([text for _, text, _ in rows])
    assert [language for language, _ in predictions] == [
        language for _, _, language in rows
    ]
    # Bloom filters have no false negatives, so exactly the sampled texts get a score of 1.
    assert sum(score == 1 for _, score in predictions) == 11 * 3


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    rows = corpora.read_sample_rows(sample_dir)
    held_out_labels = {
        doc_id: lang
        for doc_id, _, lang, _ in rows
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    masked_rows = [
        (doc_id, text, "xx" if doc_id in held_out_labels else lang)
        for doc_id, text, lang, _ in rows
    ]
    result = queries.document_languages(
        spark, corpora.write_documents(tmp_path, masked_rows)
    ).collect()
    assert {row.doc_id for row in result if row.held_out} == held_out_labels.keys()
    assert {row.lang_pred for row in result} == set(held_out_labels.values())
    assert sum(
        row.lang_pred == held_out_labels.get(row.doc_id) for row in result
    ) >= 0.98 * len(held_out_labels)
    assert all(0.5 < row.score <= 1 for row in result)


def test_handles_edge_case_rows_and_unknown_script(spark):
    rows = [
        *corpora.make_edge_case_rows(),
        (9, "12 + 3 Ⅳ", "cc", "web"),
        (10, "Привет всем", None, "web"),
    ]
    docs_df = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    filters = train_filters(docs_df)
    predictions = with_language(
        docs_df.withColumn("score", docs_df.doc_id), filters
    ).collect()
    non_alphabetic = (None, "", " \t\n", "12 + 3 Ⅳ")
    assert filters.languages == ("aa", "bb")
    assert len(predictions) == len(rows)
    assert all(
        ((row.lang_pred, row.score) == ("und", 0)) == (row.text in non_alphabetic)
        for row in predictions
    )

    filtered_df = filter_identified_languages(docs_df, filters)
    filtered_rows = filtered_df.collect()
    assert filtered_df.columns == docs_df.columns
    assert corpora.get_physical_plan(filtered_df).count("compute(") == 1
    assert corpora.preserves_conflicting_columns(predictions + filtered_rows)
    expected = (
        (doc_id, text, lang or "aa")
        for doc_id, text, lang, _ in rows[:-1]
        if text not in non_alphabetic
    )
    assert corpora.to_multiset(row[:3] for row in filtered_rows) == corpora.to_multiset(
        expected
    )


def test_without_labels_predicts_undetermined_and_drops_only_non_alphabetic_texts(
    spark,
):
    docs_df = corpora.documents(spark, [(1, "words"), (2, "123")])
    filters = train_filters(docs_df)
    assert [row.lang_pred for row in with_language(docs_df, filters).collect()] == [
        "und",
        "und",
    ]
    assert [
        row.doc_id for row in filter_identified_languages(docs_df, filters).collect()
    ] == [1]


def test_handles_empty_input(spark, tmp_path):
    assert (
        queries.document_languages(
            spark, corpora.write_documents(tmp_path, [])
        ).collect()
        == []
    )
