import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from gateclock.llm import queries
from gateclock.llm.components import connected_components
from gateclock.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    near_duplicate_groups,
)
from tests.llm import corpora


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(2**bit)) > len(hashes)
    )


def reference_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def generate_clustered_fingerprints():
    """Generate fingerprints clustered around a few centres, plus a dense set that varies in only eight bits."""
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(2**bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(900)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks} | {
        centres[2] ^ byte << 56 for byte in range(256)
    }
    return [value - 2**64 * (value >= 2**63) for value in fingerprints]


@pytest.mark.parametrize(
    ("distance", "bucket_rows"),
    [(0, 512), (1, 512), (2, 512), (2, 6), (3, 100), (5, 512)],
)
def test_hamming_pairs_match_brute_force_regardless_of_bucket_size(
    spark, distance, bucket_rows
):
    fingerprints = generate_clustered_fingerprints()
    pairs_df = find_hamming_pairs(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        distance,
        bucket_rows,
    )
    assert corpora.to_multiset(pairs_df.collect()) == corpora.to_multiset(
        reference_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.mark.usefixtures("each_lookup")
def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(500)] + [
        (-1, -node) for node in range(2, 500)
    ]
    edges += [
        (rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(300)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    # A sizeInBytes estimate whose digit count multiplies every iteration would stall query planning on larger graphs.
    assert (
        components_df._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
        .bit_length()
        < 1000
    )
    representatives = dict(components_df.collect())
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert representatives.keys() == expected.keys()
    assert all(
        representative in expected[node]
        for node, representative in representatives.items()
    )
    assert len(set(representatives.values())) == len(set(expected.values()))


def test_report_matches_brute_force_comparison(spark, sample_dir, tmp_path):
    words = corpora.make_random_text(5, 900).split()
    sliding_window_rows = [
        (5000 + offset, " ".join(words[offset : offset + 700])) for offset in range(80)
    ]
    rows = [
        row[:2]
        for row in corpora.read_sample_rows(sample_dir)
        + corpora.make_edge_case_rows()
        + sliding_window_rows
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_connected_components(
        fingerprints, reference_near_duplicate_pairs(set(fingerprints), 2)
    )
    min_doc_ids = {}
    for doc_id, value in sorted(
        (row[0], value) for row, value in zip(rows, fingerprints) if row[0] is not None
    ):
        min_doc_ids.setdefault(components[value], doc_id)
    assert max(map(len, components.values())) > 5

    report_df = queries.simhash_groups(spark, corpora.write_documents(tmp_path, rows))
    expected = (
        (row[0], f"{value:016x}", min_doc_ids.get(components[value]))
        for row, value in zip(rows, fingerprints)
    )
    assert corpora.to_multiset(report_df.collect()) == corpora.to_multiset(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = corpora.make_edge_case_rows()
    docs_df = corpora.with_conflicting_columns(
        corpora.documents(spark, [*rows, (9, rows[9][1] + " more", "aa", "web")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    deduplicated_rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns
    assert corpora.preserves_conflicting_columns(deduplicated_rows)
    assert corpora.to_multiset(
        row[:4] for row in deduplicated_rows
    ) == corpora.to_multiset(rows[index] for index in (0, 2, 4, 6, 9, 10, 11))


def test_handles_empty_input(spark):
    assert near_duplicate_groups(corpora.documents(spark, [])).collect() == []
