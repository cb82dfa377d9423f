from collections import Counter

import pytest

import corpus_pipeline
from gateclock.llm.mentions import rule_spans
from tests.llm import corpora


def test_each_stage_transforms_previous_stage_output(
    spark, library_tokenizer, sample_dir, tmp_path
):
    sample = corpora.read_sample_rows(sample_dir)
    longest = max(sample, key=lambda row: len(row[1]))
    rows = [
        *sample,
        (2001, None),
        (2002, "Привет всем"),
        (2003, longest[1].replace("\n", " "), *longest[2:]),
    ]
    tokenized = corpus_pipeline.run(
        spark, corpora.write_documents(tmp_path, rows), str(tmp_path / "out")
    ).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == corpora.DOCUMENT_SCHEMA.names for df in stage_dfs)
    identified, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs)

    assert {row.doc_id for row in identified} == {row[0] for row in rows} - {2001, 2002}
    text_by_id = {row.doc_id: row.text for row in deduplicated}
    assert 2003 not in text_by_id
    assert (
        len(set(text_by_id.values()))
        == len(deduplicated)
        > 0.95 * len({row[1] for row in sample})
    )

    assert {row.doc_id for row in redacted} == text_by_id.keys()
    assert any(map(rule_spans, text_by_id.values()))
    assert not any(rule_spans(row.text) for row in redacted)
    assert all(
        row.text == text_by_id[row.doc_id]
        for row in redacted
        if not any(map(str.isdigit, text_by_id[row.doc_id]))
    )
    assert all(row.n_chars == len(row.text) for row in redacted)

    assert set(mixed) <= set(redacted)
    assert max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(row.text.split()) for row in result) for result in (redacted, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)

    decoded = (
        (row.doc_id, library_tokenizer.decode(row.token_ids)) for row in tokenized
    )
    assert corpora.to_multiset(decoded) == corpora.to_multiset(row[:2] for row in mixed)


@pytest.mark.parametrize(
    ("name", "rows_out"),
    [
        ("language_id", 8),
        ("simhash_near_dedup", 7),
        ("pii_redaction", 12),
        ("source_mixing", None),
        ("bpe_encoding", 12),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, rows_out):
    docs_df = corpora.with_conflicting_columns(
        corpora.documents(spark, corpora.make_edge_case_rows())
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "").collect()
    assert corpora.preserves_conflicting_columns(result)
    assert len(result) == rows_out if rows_out else 12 < len(result) <= 24


def test_encode_tokens_encodes_and_decodes_in_single_pass(spark):
    rows = [(1, "Grüße 😀\n  twice"), (2, ""), (3, None)]
    result_df = corpus_pipeline.encode_tokens(spark, corpora.documents(spark, rows), "")
    assert corpora.get_physical_plan(result_df).count("ArrowEvalPython") == 1
    digests = {row.doc_id: row.decoded_sha256 for row in result_df.collect()}
    assert digests == {doc_id: corpora.sha256(text or "") for doc_id, text in rows}


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, corpora.write_documents(tmp_path, [])).collect()
        == []
    )
