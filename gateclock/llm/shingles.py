"""Hashing of a text's word shingles."""

from itertools import repeat

import numpy as np
from xxhash import xxh3_64_intdigest, xxh64_intdigest

# Matches the seed of Spark's `xxhash64`, so that a shingle has the same hash in SQL.
SEED = 42
# Fibonacci hashing multiplier (odd, 2**64 divided by the golden ratio), which mixes a value into all higher bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of `width` space-joined words, including duplicates.

    The text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `width` words yields one
    shingle, and a text with no words yields none.
    """
    words = text.encode().lower().split()
    shingles = zip(*(words[start:] for start in range(min(width, len(words)))))
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )


def rolling_shingle_hashes(text: str, width: int) -> np.ndarray:
    """Hash the same shingles as `shingle_hashes` by combining per-word hashes.

    The hash values differ but are cheaper to compute: each word is hashed once, and no shingle is materialised.
    """
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, text.encode().lower().split()), np.uint64
    )
    hashes = word_hashes
    for offset in range(1, min(width, len(word_hashes))):
        mixed = hashes[:-1] * HASH_MULTIPLIER
        hashes = (mixed ^ mixed >> np.uint64(32)) + word_hashes[offset:]
    return hashes
