from collections import Counter

import numpy as np
import pytest

from gateclock.llm.fingerprints import (
    WeightedMinHashSampler,
    fingerprint,
    estimate_jaccard_similarity,
    with_fingerprints,
)
from tests.llm import corpora


def collision_rate(sampler, terms, left_weights, right_weights):
    signatures = (
        sampler.signature(terms[weights > 0], weights[weights > 0])
        for weights in (left_weights, right_weights)
    )
    left, right = (np.frombuffer(signature, np.uint32) for signature in signatures)
    return (left == right).mean()


@pytest.mark.parametrize("size", [1, 5, 200, 3000])
@pytest.mark.parametrize("relation", ["independent", "doubled", "fractional"])
def test_collision_rate_approximates_weighted_jaccard_similarity(size, relation):
    sampler = WeightedMinHashSampler(256)
    rng = np.random.default_rng(size)
    errors = []
    for _ in range(40):
        terms = rng.integers(2**64, size=size, dtype=np.uint64)
        weights = rng.integers(1, 6, size)
        variants = {
            "independent": rng.integers(0, 9, size),
            "doubled": 2 * weights,
            "fractional": rng.random(size),
        }
        jaccard = (
            np.minimum(weights, variants[relation]).sum()
            / np.maximum(weights, variants[relation]).sum()
        )
        errors.append(
            collision_rate(sampler, terms, weights, variants[relation]) - jaccard
        )
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 1.5 * 0.5 / np.sqrt(256)


def test_similarity_estimate_approximates_weighted_shingle_jaccard(spark):
    def count_shingles(text):
        words = text.lower().split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(len(words) - 4)
        )

    text = corpora.make_random_text(1, 3000)
    other = corpora.make_random_text(2, 3000)
    pairs = [
        (text, second)
        for second in (
            text.upper(),
            other,
            f"{text} {other}",
            f"{text} {text} {text} {text}",
        )
    ]
    pairs_df = spark.createDataFrame(pairs, "first string, second string").withColumns(
        {
            f"{name}_print": fingerprint(name, samples=512)
            for name in ("first", "second")
        }
    )
    estimates_df = pairs_df.select(
        "first", "second", estimate_jaccard_similarity("first_print", "second_print")
    )
    for first, second, estimate in estimates_df.collect():
        left = count_shingles(first)
        right = count_shingles(second)
        assert estimate == pytest.approx(
            (left & right).total() / (left | right).total(), abs=0.07
        )


def test_handles_edge_case_rows(spark):
    result = with_fingerprints(
        corpora.with_conflicting_columns(
            corpora.documents(spark, corpora.make_edge_case_rows())
        )
    ).collect()
    fingerprints = {(row.text, bytes(row.fingerprint)) for row in result}
    assert len(result) == len(corpora.make_edge_case_rows())
    assert len(fingerprints) == len(dict(fingerprints))
    assert {text for text, signature in fingerprints if signature == bytes(256)} == {
        None,
        "",
        " \t\n",
    }
    assert corpora.preserves_conflicting_columns(result)


def test_handles_malformed_utf8_and_empty_input(spark):
    malformed_df = spark.sql(
        "SELECT CAST(X'61FF' AS STRING) AS text UNION ALL SELECT 'a\ufffd'"
    )
    assert with_fingerprints(malformed_df).select("fingerprint").distinct().count() == 1
    assert with_fingerprints(corpora.documents(spark, [])).collect() == []
