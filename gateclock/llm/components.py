"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateclock.llm.skew import lookup
from gateclock.runtime import checkpoint_rows, resolve_output_folder
from gateclock.sources.files import delete_if_owned, make_folder, register_owned_folder


class _ContractionStep(NamedTuple):
    """A mapping from `node` to `leader`, with `nodes` as an upper bound on its row count."""

    leaders: DataFrame
    nodes: int


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` a `leader`: the node with the lowest seeded hash among itself and its neighbours."""
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(endpoint, F.lit(seed)).alias("order"),
                F.col(endpoint).alias("id"),
            )
            for endpoint in "ab"
        )
    )
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints_df.groupBy("node").agg(
        F.min_by("first.id", "first.order").alias("leader")
    )


def _contract_edges(edges_df: DataFrame, step: _ContractionStep) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges.

    Edges of high-degree nodes are distributed by their opposite endpoint to avoid join skew.
    """
    for endpoint, opposite in ("ab", "ba"):
        edges_df = lookup(
            edges_df,
            step.leaders.toDF(endpoint, f"leader_{endpoint}"),
            step.nodes,
            endpoint,
            F.col(opposite),
        )
    leader_cols = ("leader_a", "leader_b")
    return (
        edges_df.select(
            F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
        )
        .filter("a != b")
        .distinct()
    )


def _compose_steps(
    later: _ContractionStep, earlier: _ContractionStep
) -> _ContractionStep:
    joined_df = lookup(
        earlier.leaders,
        later.leaders.toDF("leader", "final"),
        later.nodes,
        "leader",
        F.col("node"),
    )
    return _ContractionStep(
        joined_df.select("node", F.coalesce("final", "leader").alias("leader")),
        earlier.nodes,
    )


def _materialize_and_count(edges_df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write the edges to Parquet and return the reloaded DataFrame and its row count.

    Reloading makes Spark estimate the size from the files, whereas a checkpoint would keep the plan's estimate. Joins
    multiply those estimates, so the number of digits would triple on each iteration until planning takes hours.
    """
    edges_df.write.parquet(path)
    materialized_df = edges_df.sparkSession.read.schema(edges_df.schema).parquet(path)
    return materialized_df, materialized_df.count()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` of an edge list with integer endpoints `a` and `b` to its component's representative `leader`.

    Each iteration contracts nodes into their neighbours, removing a constant expected fraction of the nodes regardless
    of graph topology. Adjacency lists are never collected, and iteration continues until no edges remain.
    """
    spark, steps = edges_df.sparkSession, []
    temp_dir = make_folder(spark, resolve_output_folder(spark))
    register_owned_folder(temp_dir)
    edges_df, num_edges = _materialize_and_count(
        edges_df.select("a", "b"), f"{temp_dir}/0"
    )
    while num_edges:
        steps.append(
            _ContractionStep(
                checkpoint_rows(_select_leaders(edges_df, len(steps))), 2 * num_edges
            )
        )
        edges_df, num_edges = _materialize_and_count(
            _contract_edges(edges_df, steps[-1]), f"{temp_dir}/{len(steps)}"
        )
    delete_if_owned(spark, temp_dir)
    return (
        reduce(_compose_steps, reversed(steps)).leaders
        if steps
        else edges_df.filter(F.lit(False)).toDF("node", "leader")
    )
