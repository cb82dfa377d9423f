"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

Each text is a bag of word shingles weighted by count. Each sample selects a shingle and a quantized weight level, such
that two bags collide with probability equal to their weighted Jaccard similarity: the sum of the minimum weights
divided by the sum of the maximum weights. Fingerprinting is a map-only operation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateclock.functions.columns import ColumnOrName
from gateclock.llm.batches import map_chunks, sanitize_utf8
from gateclock.llm.shingles import HASH_MULTIPLIER, rolling_shingle_hashes

NUM_SAMPLES = 64
SHINGLE_WORDS = 5
SAMPLE_BYTES = 4

_TABLE_ROWS = 1024
_TERMS_PER_BLOCK = 384


class WeightedMinHashSampler:
    """Samples weighted terms. For a given `seed`, each term gets the same random values in every task.

    For each sample and term, log weights are quantized into levels with a Gamma(2, 1) width and a uniform offset. The
    term's key is another Gamma(2, 1) draw divided by the upper bound of its weight's level, and the minimum key is
    selected. The width and offset are drawn as two exponentials, the extent of level 0 below and above a weight of 1,
    so the common case of unit weight needs no logarithm.

    Generating random values per term and sample would dominate the runtime. Instead, four disjoint bit fields of a
    term's hash index into precomputed random tables, giving 2**40 combinations.
    """

    def __init__(self, samples: int = NUM_SAMPLES, seed: int = 0):
        rng = np.random.RandomState(seed)
        shape = (_TABLE_ROWS, samples)
        self._odd_bits = rng.randint(2**31, size=shape, dtype=np.uint32) * 2 + 1
        self._even_bits = rng.randint(2**31, size=shape, dtype=np.uint32) * 2
        self._gammas = rng.standard_gamma(2.0, shape).astype(np.float32)
        self._samples = np.arange(samples)

    def _uniforms(self, rows: np.ndarray) -> np.ndarray:
        """Return positive uniform draws in units of 2**-32. XORing two tables gives the resolution long texts need."""
        return (
            self._odd_bits.take(rows[0], axis=0) ^ self._even_bits.take(rows[1], axis=0)
        ).astype(np.float32)

    def _best_of_block(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sample's minimum key over `terms` and a hash of the corresponding term and level."""
        table_rows = terms.astype("<u8").view("<u2").reshape(-1, 4).T % _TABLE_ROWS
        # The reciprocal of level 0's upper bound is uniformly distributed.
        uniforms = self._uniforms(table_rows[:2])
        keys = self._gammas.take(table_rows[2], axis=0)
        keys *= uniforms

        non_unit_indices = np.flatnonzero(weights != 1)
        levels = np.zeros((len(non_unit_indices) + 1, len(self._samples)), np.int64)
        if len(non_unit_indices):
            offsets = -np.log(self._uniforms(table_rows[2:, non_unit_indices]) / 2**32)
            widths = offsets - np.log(uniforms[non_unit_indices] / 2**32)
            levels[:-1] = (np.log(weights[non_unit_indices, None]) + offsets) // widths
            keys[non_unit_indices] *= np.exp(-widths * levels[:-1])

        argmin = keys.argmin(axis=0)
        selected_levels = levels[
            np.where(weights[argmin] == 1, -1, non_unit_indices.searchsorted(argmin)),
            self._samples,
        ]
        return (
            keys[argmin, self._samples],
            (terms[argmin] + selected_levels.view(np.uint64)) * HASH_MULTIPLIER,
        )

    def signature(self, terms: np.ndarray, weights: np.ndarray) -> bytes:
        """Return the signature of distinct 64-bit `terms` with positive `weights`.

        The signature has four bytes per sample and is all zeros if there are no terms.
        """
        min_keys = np.full(len(self._samples), np.inf, np.float32)
        hashes = np.zeros(len(self._samples), np.uint64)
        for start in range(0, len(terms), _TERMS_PER_BLOCK):
            block = slice(start, start + _TERMS_PER_BLOCK)
            block_keys, block_hashes = self._best_of_block(terms[block], weights[block])
            hashes = np.where(block_keys < min_keys, block_hashes, hashes)
            min_keys = np.minimum(block_keys, min_keys)
        return (hashes >> np.uint64(32)).astype(">u4").tobytes()


def fingerprint(
    text: ColumnOrName,
    samples: int = NUM_SAMPLES,
    shingle_words: int = SHINGLE_WORDS,
    seed: int = 0,
) -> Column:
    """Compute the binary MinHash signature of the full text. Null, empty and blank texts yield all zeros."""

    def make_fingerprint_fn():
        sampler = WeightedMinHashSampler(samples, seed)
        return lambda texts: [
            sampler.signature(
                *np.unique(
                    rolling_shingle_hashes(text, shingle_words), return_counts=True
                )
            )
            for text in texts.to_pylist()
        ]

    return map_chunks(sanitize_utf8(text), make_fingerprint_fn, pa.binary())


def with_fingerprints(
    docs_df: DataFrame, samples: int = NUM_SAMPLES, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from `text`.

    All rows and other columns are preserved, including duplicates and nulls. Long texts are processed in blocks
    without truncation.
    """
    return docs_df.withColumn(
        "fingerprint", fingerprint("text", samples, shingle_words)
    )


def estimate_jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate weighted Jaccard similarity as the fraction of matching samples in two fingerprints."""
    width = F.lit(SAMPLE_BYTES)
    starts = F.sequence(F.lit(1), F.length(left), width)
    matches = F.filter(
        starts,
        lambda start: F.substring(left, start, width)
        == F.substring(right, start, width),
    )
    return F.size(matches) / F.size(starts)
