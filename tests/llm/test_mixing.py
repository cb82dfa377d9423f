from collections import Counter

import pytest
from pyspark.sql import functions as F

from gateclock.llm import queries, skew
from gateclock.llm.mixing import MixConfig, mix_counts, mix_documents
from tests.llm import corpora


def count_words(text):
    return len((text or "").encode().split())


def compute_redistributed_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)
    }
    targets = {}
    while True:
        scale = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if scale * weight > 2 * source_sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * source_sizes[source]
            del uncapped_weights[source]


def test_sources_approximate_redistributed_targets_regardless_of_partitioning(
    spark, sample_dir, tmp_path
):
    rows = corpora.read_sample_rows(sample_dir) + corpora.make_edge_case_rows()
    result = mix_counts(
        corpora.documents(spark, rows[::-1]).repartition(5),
        queries.default_mix_config(),
    ).collect()
    assert corpora.to_multiset(row[:3] for row in result) == corpora.to_multiset(
        (row[0], row[3], count_words(row[1])) for row in rows
    )

    source_sizes = Counter()
    for row in result:
        source_sizes[row.source] += row.size
    for source, target in compute_redistributed_targets(source_sizes).items():
        source_rows = [row for row in result if row.source == source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 30
        )
        epochs = target // max(source_sizes[source], 1)
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 2)}

    report_df = queries.source_mix(spark, corpora.write_documents(tmp_path, rows))
    expected = ((row.doc_id, row.size, row.size * row.copies) for row in result)
    assert corpora.to_multiset(
        report_df.select("doc_id", "size", "taken").collect()
    ) == corpora.to_multiset(expected)


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'s' AS source"
    )
    config = MixConfig(
        F.lit(1),
        budget=1.05,
        quality=lambda size: F.when(F.col("doc_id") % 2 == 0, 0.8).otherwise(0.2),
    )
    copies = Counter(
        (row.doc_id % 2, row.copies) for row in mix_counts(docs_df, config).collect()
    )
    assert copies[0, 2] + copies[1, 2] == 1000
    assert copies[0, 1] + copies[1, 1] == 19_000
    assert copies[0, 2] == pytest.approx(795, abs=45)


def test_mixed_documents_match_copy_counts_above_broadcast_threshold(
    spark, monkeypatch
):
    rows = [row for row in corpora.make_edge_case_rows() if row[0] != 6]
    rows += [
        (doc_id, corpora.make_random_text(doc_id), "aa", f"s{doc_id % 4}")
        for doc_id in range(10, 90)
    ]
    docs_df = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    counts = mix_counts(docs_df, queries.default_mix_config()).collect()
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    mixed_df = mix_documents(docs_df, queries.default_mix_config())
    mixed_rows = mixed_df.collect()
    assert {row.copies for row in counts} == {0, 1, 2}
    assert mixed_df.columns == docs_df.columns
    assert corpora.preserves_conflicting_columns(mixed_rows)
    assert not corpora.has_python_operator(mixed_df)
    expected = (row[:3] for row in counts for _ in range(row.copies))
    assert corpora.to_multiset(
        (row.doc_id, row.source, count_words(row.text)) for row in mixed_rows
    ) == corpora.to_multiset(expected)


def test_excludes_null_weight_source_and_caps_others_at_max_epochs(spark):
    docs_df = corpora.documents(
        spark, [(1, "a b", None, "in"), (2, "a b c d e f", None, "out")]
    )
    config = MixConfig(
        F.when(F.col("source") == "in", 1),
        max_epochs=3,
        quality=lambda size: F.lit(None),
    )
    assert corpora.to_multiset(
        mix_counts(docs_df, config).select("target", "copies").collect()
    ) == {(6.0, 3): 1, (0.0, 0): 1}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, rows):
    counts_df = mix_counts(corpora.documents(spark, rows), queries.default_mix_config())
    assert [(row.target, row.copies) for row in counts_df.collect()] == [
        (0.0, 0)
    ] * len(rows)
