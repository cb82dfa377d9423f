"""Exact top-k search by inner product with the threshold algorithm (Fagin, Lotem and Naor, 2003).

Candidates and queries are split into blocks, and each tile pairs one block of each. Within a tile, candidates are
sorted by every dimension, and the sorted lists are scanned in lockstep, in the direction given by the sign of each
query component. Every candidate seen is fully scored. The values at the current depth give an upper bound on the score
of unseen candidates, so a query terminates early once its k-th score exceeds that bound. The per-block top k are then
merged.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.columns import ColumnOrName
from gateclock.llm.rows import shuffle_partitions
from gateclock.runtime import checkpoint_with_count, register_package_by_value

K = 10
SCALE = 1024
BLOCK_ROWS = 16_384

# Queries scan the sorted lists in batches, so that scoring is a single matrix multiplication.
_QUERY_BATCH_SIZE = 128


def quantise(vector: ColumnOrName, scale: int = SCALE) -> Column:
    """Quantise each component to floor(scale * x). Return null for a null vector or any null or non-finite value."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


class Hits(NamedTuple):
    """Scored (query, candidate) pairs, both identified by row index."""

    queries: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray

    def best(self, other: "Hits", k: int) -> "Hits":
        """Merge with `other` and keep the top `k` per query, ordered by query, descending score and candidate."""
        queries, candidates, scores = map(np.concatenate, zip(self, other))
        order = np.lexsort((candidates, -scores, queries))
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        top_indices = order[ranks < k]
        return Hits(queries[top_indices], candidates[top_indices], scores[top_indices])


class SortedLists:
    """An index over a block of candidates ordered by id, with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._lists = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)
        self._dimensions = np.arange(vectors.shape[1])
        # Number of pairs scored so far, which measures how effective pruning is.
        self.scored = 0

    def _met(self, queries: np.ndarray, start: int, depth: int) -> np.ndarray:
        """Sorted access: return a mask of the candidates between `start` and `depth` in any list the queries scan."""
        from_top = self._lists[::-1][start:depth, (queries >= 0).any(axis=0)]
        from_bottom = self._lists[start:depth, (queries < 0).any(axis=0)]
        mask = np.zeros(len(self._ids), bool)
        mask[from_top] = mask[from_bottom] = True
        return mask

    def _bounds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of any candidate still unseen at `depth`."""
        highest, lowest = (
            self._vectors[self._lists[index], self._dimensions]
            for index in (-depth, depth - 1)
        )
        return (queries * np.where(queries >= 0, highest, lowest)).sum(axis=1)

    def _scores(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        active: np.ndarray,
        unscored: np.ndarray,
        k: int,
    ) -> Hits:
        """Random access: score the `unscored` candidates and keep those that could be in an active query's top `k`."""
        scores = queries[active] @ self._vectors[unscored].T
        self.scored += scores.size
        eligible = ids[active, None] != self._ids[unscored]
        if len(unscored) > k:
            eligible &= (
                scores
                >= np.partition(np.where(eligible, scores, scores.min()), -k, axis=1)[
                    :, [-k]
                ]
            )
        rows, columns = np.nonzero(eligible)
        return Hits(active[rows], unscored[columns], scores[rows, columns])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Hits:
        """Return each query's top `k` candidates, excluding its own id. The scan depth doubles on each iteration."""
        top_hits = Hits(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, queries.dtype)
        )
        active = np.arange(len(queries))
        seen = np.zeros(len(self._ids), bool)
        depth = 0
        while len(active) and not seen.all():
            start = depth
            depth = min(2 * depth + 1, len(seen))
            unscored = np.flatnonzero(self._met(queries[active], start, depth) & ~seen)
            seen[unscored] = True
            top_hits = top_hits.best(self._scores(ids, queries, active, unscored, k), k)

            counts = np.bincount(top_hits.queries, minlength=len(queries))
            with_k_hits = active[counts[active] == k]
            # Compare strictly: an unseen candidate that ties the k-th score could still win the tie-break on id.
            done = with_k_hits[
                top_hits.scores[counts.cumsum()[with_k_hits] - 1]
                > self._bounds(queries[with_k_hits], depth)
            ]
            active = np.setdiff1d(active, done, assume_unique=True)
        return top_hits


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to zero-padded matrices of equal width, in the fastest dtype with exact inner products."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    values = [pc.list_flatten(column).to_numpy() for column in columns]
    width = max(int(col_lengths.max(initial=1)) for col_lengths in lengths)
    score_bound = width * math.prod(
        max(int(col_values.max(initial=1)), -int(col_values.min(initial=0)))
        for col_values in values
    )
    dtype = (
        np.float64
        if score_bound < 2**53
        else np.int64 if score_bound < 2**63 else object
    )
    matrices = [np.zeros((len(col_lengths), width), dtype) for col_lengths in lengths]
    for matrix, col_lengths, col_values in zip(matrices, lengths, values):
        matrix[np.arange(width) < col_lengths[:, None]] = col_values.astype(dtype)
    return matrices


def _search_block(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(candidates) and len(queries):
        candidates = candidates.sort_by("id")
        ids = candidates["id"].to_numpy()
        query_ids = queries["id"].to_numpy()
        vectors, query_vectors = _to_matrices(candidates["vector"], queries["vector"])
        index = SortedLists(ids, vectors)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            hits = index.search(query_ids[batch], query_vectors[batch], k)
            results.append(
                np.stack(
                    [
                        start + hits.queries,
                        ids[hits.candidates],
                        hits.scores.astype(np.int64),
                    ]
                )
            )
    query_indices, vec_ids, scores = np.concatenate(results, axis=1)
    hit_queries = queries.select(["row", "id"]).take(query_indices)
    return pa.table(
        {
            "row": hit_queries["row"],
            "query_id": hit_queries["id"],
            "vec_id": vec_ids,
            "score": scores,
        }
    )


def _index_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid vectors, checkpointed with a stable `row` id, and their count."""
    typed = vectors.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("vector").cast("array<bigint>"),
    )
    valid = typed.filter(F.isnotnull("id") & F.forall("vector", F.isnotnull))
    return checkpoint_with_count(
        valid.withColumn("row", F.monotonically_increasing_id())
    )


def _replicate_to_tiles(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each row to a block by row id, regardless of its values, and replicate it per block of the other side."""
    blocked = df.withColumn(
        block_col, F.pmod(F.xxhash64("row"), F.lit(num_blocks)).cast("int")
    )
    return blocked.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    )


def top_k(
    candidates: DataFrame, queries: DataFrame, k: int = K, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to `k` highest inner products per query, as `query_id`, `rank` (one-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties are broken by the smaller id,
    and a query never matches its own id. Rows with a null id, vector or component are dropped. Shorter vectors,
    including empty ones, are zero-padded. Neither candidates nor queries are deduplicated. The result is empty if
    either input is empty. Returned scores must fit in a bigint.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates, candidate_count = _index_valid_vectors(candidates)
    queries, query_count = _index_valid_vectors(queries)
    query_blocks = max(1, math.ceil(query_count / block_rows))
    num_cores = candidates.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = math.ceil(
        max(candidate_count / block_rows, num_cores / query_blocks)
    )

    # The tile count grows with the product of the table sizes, so each task processes many tiles sequentially.
    num_tasks = min(
        candidate_blocks * query_blocks,
        max(num_cores, shuffle_partitions(candidates.sparkSession)),
    )
    tile = F.col("block").cast("bigint") * query_blocks + F.col("query_block")
    tile_columns = (
        (tile % num_tasks).cast("int").alias("task"),
        tile.alias("tile"),
        "row",
        "id",
        "vector",
    )
    left, right = (
        side.select(*tile_columns)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "tile")
        for side in (
            _replicate_to_tiles(
                candidates, "block", candidate_blocks, "query_block", query_blocks
            ),
            _replicate_to_tiles(
                queries, "query_block", query_blocks, "block", candidate_blocks
            ),
        )
    )
    register_package_by_value()
    hits = left.cogroup(right).applyInArrow(
        lambda candidate_block, query_block: _search_block(
            candidate_block, query_block, k
        ),
        "row bigint, query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
