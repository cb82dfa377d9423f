"""Near-duplicate removal by SimHash (Charikar, 2002), with candidates pruned by the pigeonring principle.

Split a fingerprint into a ring of m segments. If two fingerprints differ in at most t bits, there is a segment from
which every chain of l consecutive segments differs in at most l * t / m bits (Qin and Xiao, 2018). With m = t + 1 the
first segment of that chain matches exactly, so it serves as a join key, and longer chains prune the candidate pairs.

Only fingerprints are shuffled, and they are deduplicated first, so exact duplicates cost one row in the search.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.columns import ColumnOrName, all_of
from gateclock.llm.batches import map_texts
from gateclock.llm.components import connected_components
from gateclock.llm.rows import document_key, unique_column_name
from gateclock.llm.shingles import shingle_hashes
from gateclock.llm.skew import checkpoint_with_row_ids, salted_left_join
from gateclock.runtime import checkpoint_rows, checkpoint_with_count

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Larger buckets are split on segments of their remaining bits, without losing any matching pair.
MAX_BUCKET_ROWS = 512

# The largest count that fits in a uint16 accumulator.
_SHINGLES_PER_BLOCK = 2**16 - 1


def _majority_bits(text: str, shingle_words: int) -> int:
    hashes = shingle_hashes(text, shingle_words)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half of the shingle hashes, or zero for a text with no words."""
    return map_texts(
        text, partial(_majority_bits, shingle_words=shingle_words), pa.int64()
    )


def _extract_bits(bits: Column, start: int, length: int) -> Column:
    return F.shiftrightunsigned(bits, start).bitwiseAND(
        2**length - 1 if length < BITS else -1
    )


@dataclass(frozen=True)
class _Ring:
    """A split of the low `width` bits into `max_distance + 1` equal segments. Leftover bits belong to no segment."""

    width: int
    max_distance: int

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    @property
    def segment_bits(self) -> int:
        return self.width // self.segments

    def inner(self) -> "_Ring":
        """Return the ring over the bits that remain when one segment is fixed."""
        return _Ring(self.width - self.segment_bits, self.max_distance)

    def entries(self, df: DataFrame) -> DataFrame:
        """Explode to one row per segment, hashing it into `bucket`. `rest` holds the other segments in ring order."""
        bits = F.col("rest")
        segment_bits = self.segment_bits
        ring_bits = self.segments * self.segment_bits

        def build_entry(start: int) -> Column:
            bits_after = ring_bits - start - segment_bits
            rotated = _extract_bits(bits, start + segment_bits, bits_after).bitwiseOR(
                F.shiftleft(_extract_bits(bits, 0, start), bits_after)
            )
            leftover = F.shiftleft(
                _extract_bits(bits, ring_bits, self.width - ring_bits),
                ring_bits - segment_bits,
            )
            bucket = F.xxhash64(
                "bucket", F.lit(start), _extract_bits(bits, start, segment_bits)
            )
            return F.struct(
                bucket.alias("bucket"), rotated.bitwiseOR(leftover).alias("rest")
            )

        return df.select(
            "fingerprint",
            F.inline(F.array(*map(build_entry, range(0, ring_bits, segment_bits)))),
        )

    def chains_within_budget(self, diff_bits: Column) -> list[Column]:
        """Build a predicate per chain starting at the matching segment, checking its proportional distance limit."""
        return [
            F.bit_count(_extract_bits(diff_bits, 0, (length - 1) * self.segment_bits))
            <= length * self.max_distance // self.segments
            for length in range(2, self.segments)
        ]

    def links(self, entries: DataFrame) -> DataFrame:
        """Self-join on `bucket` and return the pairs that pass the chain filters and full Hamming distance check."""
        left = entries.select(
            "bucket", F.col("fingerprint").alias("a"), F.col("rest").alias("rest_a")
        )
        right = entries.select(
            "bucket", F.col("fingerprint").alias("b"), F.col("rest").alias("rest_b")
        )
        chain_filters = self.chains_within_budget(
            F.col("rest_a").bitwiseXOR(F.col("rest_b"))
        )
        is_near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= self.max_distance
        return (
            left.join(right, "bucket")
            .filter(all_of([F.col("a") < F.col("b"), *chain_filters, is_near]))
            .select("a", "b")
        )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Find all pairs `a` < `b` of distinct `fingerprint` values within Hamming distance `max_distance`.

    The pigeonring principle also applies to a bucket's remaining bits, so oversized buckets are split repeatedly until
    none remain or there are too few bits to split on.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    ring, pair_dfs = _Ring(BITS, max_distance), []
    entries = ring.entries(
        fingerprints.withColumns({"bucket": F.lit(0), "rest": F.col("fingerprint")})
    )
    while ring.inner().segment_bits:
        sizes = entries.groupBy("bucket").count()
        oversized, num_oversized = checkpoint_with_count(
            sizes.filter(F.col("count") > max_bucket_rows).select("bucket")
        )
        if not num_oversized:
            break
        pair_dfs.append(ring.links(entries.join(oversized, "bucket", "left_anti")))
        ring = ring.inner()
        entries = ring.entries(
            checkpoint_rows(entries.join(oversized, "bucket", "left_semi"))
        )
    return reduce(DataFrame.union, pair_dfs, ring.links(entries)).distinct()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return docs.select(
        document_key().alias("document"),
        simhash("text", shingle_words).alias("fingerprint"),
    )


def _cluster_fingerprints(
    doc_fingerprints: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its component label (`leader`) and `first` document (null ids last)."""
    sort_key = F.struct(F.isnull("document.doc_id").alias("has_no_id"), "document")
    unique_fingerprints = checkpoint_rows(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_hamming_pairs(
        unique_fingerprints.select("fingerprint"), max_distance, max_bucket_rows
    )
    labelled = unique_fingerprints.join(
        connected_components(edges).toDF("fingerprint", "leader"), "fingerprint", "left"
    )
    return labelled.withColumn("leader", F.coalesce("leader", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null and blank texts have fingerprint zero and are matched normally. Duplicate rows are preserved. Rows with a null
    id are also matched, and `component_id` is null only if every id in the component is. Other columns are ignored.
    """
    doc_fingerprints = checkpoint_with_row_ids(
        _compute_fingerprints(docs, shingle_words)
    )
    clusters = checkpoint_rows(
        _cluster_fingerprints(doc_fingerprints, max_distance, max_bucket_rows)
    )
    component_ids = checkpoint_rows(
        clusters.groupBy("leader").agg(
            F.min("first.document.doc_id").alias("component_id")
        )
    )
    components = salted_left_join(
        clusters.drop("first"), component_ids, "leader", F.col("fingerprint")
    ).drop("leader")
    members = salted_left_join(
        doc_fingerprints, components, "fingerprint", F.col("row")
    )
    return members.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Deduplicate `docs`, keeping only the row with the smallest id, unchanged, from each near-duplicate group.

    Groups are defined by `near_duplicate_groups`. Ties are broken by text hash and then by the other columns, so the
    result does not depend on row order.
    """
    clusters = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, max_bucket_rows
    )
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "place")
    canonical_keys = (
        clusters.groupBy("leader")
        .agg(F.min("first")["document"].alias(key_col))
        .select(key_col)
    )
    tiebreaker = F.to_json(F.struct(docs["*"]).dropFields("text"))
    ranked = docs.withColumn(key_col, document_key()).withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )
