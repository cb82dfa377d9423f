import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gateclock.llm import queries, sharding
from gateclock.llm.hypergeometric import (
    HAT_MARGIN,
    HAT_SCALE,
    sample_contingency_table,
    hypergeometric,
    multivariate_hypergeometric,
)
from gateclock.llm.sharding import shuffle_into_shards, write_shards
from tests.llm import corpora


def bigint_array(values):
    return F.lit(values).cast("array<bigint>")


def assert_exact_shards(rows, num_shards):
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, draws, trials = [3, 0, 2, 4, 1], 4, 20_000
    sample_col = multivariate_hypergeometric(
        bigint_array(counts), len(counts), F.lit(draws).cast("bigint"), F.col("id")
    )
    observed = Counter(
        tuple(row[0]) for row in spark.range(trials).select(sample_col).collect()
    )
    expected = {
        outcome: trials
        * math.prod(map(math.comb, counts, outcome))
        / math.comb(sum(counts), draws)
        for outcome in observed
    }
    assert sum(expected.values()) == pytest.approx(trials)
    assert sum(
        (observed[outcome] - expected[outcome]) ** 2 / expected[outcome]
        for outcome in observed
    ) < 2.5 * len(observed)


def test_rejection_sampling_envelope_bounds_pmf_for_small_populations():
    for good, bad in product([*range(1, 16), 40, 200], repeat=2):
        total = good + bad
        for draws in range(1, total):
            weights = [
                math.comb(good, outcome) * math.comb(bad, draws - outcome)
                for outcome in range(draws + 1)
            ]
            mean, max_weight = good / total * draws, max(weights)
            width = (
                HAT_SCALE
                * math.sqrt(mean * bad / total * (total - draws) / (total - 1) + 0.5)
                + HAT_MARGIN
            )
            assert all(
                (abs(k - mean) + 0.5) * math.sqrt(w / max_weight) <= width / 2
                for k, w in enumerate(weights)
            )


@pytest.mark.parametrize(
    ("good", "bad", "draws"), [(45, 60, 50), (10**10, 3 * 10**10, 10**6), (10**11,) * 3]
)
def test_samples_have_expected_mean_and_stddev_across_population_sizes(
    spark, good, bad, draws
):
    trials, success_prob = 20_000, good / (good + bad)
    expected_stddev = math.sqrt(
        draws
        * success_prob
        * (1 - success_prob)
        * (good + bad - draws)
        / (good + bad - 1)
    )
    sample_col = hypergeometric(
        *(F.lit(value).cast("bigint") for value in (good, bad, draws)), F.col("id")
    )
    mean, stddev = (
        spark.range(trials)
        .select(sample_col.alias("x"))
        .agg(F.mean("x"), F.std("x"))
        .first()
    )
    assert mean == pytest.approx(
        draws * success_prob, abs=4 * expected_stddev / math.sqrt(trials)
    )
    assert stddev == pytest.approx(expected_stddev, rel=0.02)


def test_contingency_table_matches_row_and_column_sums(spark):
    row_sums = [0, 1000, *range(35)]
    column_sums = [500, 0, 95, 1000]
    margins_df = spark.range(1).select(
        bigint_array(row_sums).alias("row_sums"),
        bigint_array(column_sums).alias("column_sums"),
    )
    table_df = sample_contingency_table(
        margins_df, len(row_sums), len(column_sums), seed=1
    )
    matrix = np.array([row.cells for row in table_df.orderBy("row").collect()])
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist(), matrix.min()) == (
        row_sums,
        column_sums,
        0,
    )
    assert not corpora.has_python_operator(table_df)


def test_shuffles_skewed_partitions_uniformly_with_single_exchange(spark):
    skewed_df = spark.range(0, 15_000, numPartitions=1).union(
        spark.range(15_000, 20_003, numPartitions=6)
    )
    sharded_df = shuffle_into_shards(skewed_df, shards=3)
    assert corpora.get_physical_plan(sharded_df).count(" Exchange ") == 1
    result = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert_exact_shards(result, 3)
    permutation = np.array([row.id for row in result])
    assert sorted(permutation) == list(range(20_003))
    bin_counts = np.histogram2d(permutation, np.arange(len(permutation)), bins=10)[0]
    assert 45 < ((bin_counts - bin_counts.mean()) ** 2 / bin_counts.mean()).sum() < 130
    assert (np.diff(permutation) > 0).mean() == pytest.approx(0.5, abs=0.01)


def test_seed_determines_shuffle_with_or_without_broadcast(spark, monkeypatch):
    def collect_shard_assignments(seed):
        return sorted(
            shuffle_into_shards(
                spark.range(0, 200, numPartitions=3), seed=seed
            ).collect()
        )

    broadcast_result = collect_shard_assignments(1)
    monkeypatch.setattr(sharding, "MAX_BROADCAST_CELLS", 0)
    assert (
        broadcast_result == collect_shard_assignments(1) != collect_shard_assignments(2)
    )


def test_write_preserves_edge_case_rows_with_more_shards_than_rows(spark, tmp_path):
    docs_df = corpora.with_conflicting_columns(
        corpora.documents(spark, corpora.make_edge_case_rows())
    ).withColumn("slot", F.lit("old"))
    write_shards(shuffle_into_shards(docs_df), str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_exact_shards(written_rows, 16)
    assert corpora.preserves_conflicting_columns(written_rows)
    assert corpora.to_multiset(row[:4] for row in written_rows) == corpora.to_multiset(
        corpora.make_edge_case_rows()
    )


def test_report_contains_shard_assignments_and_checksums(spark, tmp_path):
    result = queries.shuffled_shards(
        spark, corpora.write_documents(tmp_path, [(1, "é"), (2, None)])
    ).collect()
    assert_exact_shards(result, 16)
    assert {row[:4] + row[6:] for row in result} == {
        (1, 3, 235179326, "rows", None),
        (2, 1, 0, "rows", None),
    }


def test_report_computes_checksums_after_shuffle(spark, tmp_path, monkeypatch):
    def shuffle_and_trim(docs, shards):
        return shuffle_into_shards(docs, shards).withColumn("text", F.trim("text"))

    monkeypatch.setattr(sharding, "shuffle_into_shards", shuffle_and_trim)
    report_df = queries.shuffled_shards(
        spark, corpora.write_documents(tmp_path, [(1, "  é  ")])
    )
    assert [row[:3] for row in report_df.collect()] == [(1, 3, 235179326)]
    assert "crc32(" in corpora.get_physical_plan(report_df).partition("Exchange")[0]


def test_handles_empty_input(spark):
    assert shuffle_into_shards(corpora.documents(spark, [])).collect() == []
