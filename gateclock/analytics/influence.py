"""Score airports by their contribution to network delay, using weighted PageRank on the reversed delayed-flight graph.

Flights are aggregated by route once, before iterating. Each iteration joins scores to routes and sums them per airport,
so it stays distributed at any scale, and partial aggregation reduces hub airports' rows before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateclock.functions.text import has_text
from gateclock.operators.totals import sum_by_keys
from gateclock.runtime import checkpoint_rows
from gateclock.schemas import ROUTE_KEY

MAX_ITERATIONS = 400
# Iterations per job, after which the lineage is truncated and convergence is checked.
CHECKPOINT_INTERVAL = 5


class ConvergenceError(RuntimeError):
    """Raised when an algorithm does not converge within its iteration limit."""


def _delay_by_route(flights: DataFrame) -> DataFrame:
    """Sum delay minutes per route. Scores propagate from the destination (`giver`) to the origin (`taker`)."""
    origin, dest = map(F.col, ROUTE_KEY)
    delayed = flights.filter(
        F.col("is_delayed") & has_text(origin) & has_text(dest) & (origin != dest)
    )
    return delayed.groupBy(origin.alias("taker"), dest.alias("giver")).agg(
        F.sum("dep_delay_min").alias("minutes")
    )


def _delay_totals_by_airport(routes: DataFrame) -> DataFrame:
    outgoing = routes.select("taker", "minutes").toDF(
        "airport_code", "exported_delay_min"
    )
    incoming = routes.select("giver", "minutes").toDF(
        "airport_code", "imported_delay_min"
    )
    return sum_by_keys(["airport_code"], outgoing, incoming).fillna(0)


def _build_transition_edges(
    routes: DataFrame, airports: DataFrame, damping: float
) -> DataFrame:
    """Build edges with damped transition weights (`share`). Zero-weight self-loops keep every airport in the result."""
    source_totals = airports.select("airport_code", "imported_delay_min").toDF(
        "giver", "all_minutes"
    )
    weight = damping * F.col("minutes") / F.col("all_minutes")
    edges = routes.join(source_totals, "giver").select(
        "giver", "taker", weight.alias("share")
    )
    return edges.union(source_totals.select("giver", "giver", F.lit(0.0)))


def _propagate_scores(
    scores: DataFrame, edges: DataFrame, teleport_score: float
) -> DataFrame:
    """Run one PageRank iteration, returning each node's new `score` and its previous one as `earlier_score`."""
    return (
        edges.join(scores, "giver")
        .groupBy("taker")
        .agg(
            (teleport_score + F.sum(F.col("share") * F.col("score"))).alias("score"),
            F.max(F.when(F.col("giver") == F.col("taker"), F.col("score"))).alias(
                "earlier_score"
            ),
        )
        .withColumnRenamed("taker", "giver")
    )


def compute_delay_influence(
    flights: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Compute each airport's exported and imported delay minutes and its `influence`, normalized to sum to 1.

    Converges when an iteration's relative L1 change in scores is within `tolerance`. Raises `ConvergenceError` if that
    has not happened after `max_iterations`.
    """
    routes = checkpoint_rows(_delay_by_route(flights))
    airports = checkpoint_rows(_delay_totals_by_airport(routes))
    edges = checkpoint_rows(_build_transition_edges(routes, airports, damping))

    score = F.col("score")
    previous_score = F.col("earlier_score")
    scores = airports.select(
        F.col("airport_code").alias("giver"), F.lit(1.0).alias("score")
    )
    teleport_score = 1 - damping
    for _ in range(0, max_iterations, CHECKPOINT_INTERVAL):
        for _ in range(CHECKPOINT_INTERVAL):
            scores = _propagate_scores(scores, edges, teleport_score)
        scores = checkpoint_rows(scores)
        total, l1_delta, mean_lost_mass = scores.agg(
            F.sum(score),
            F.sum(F.abs(score - previous_score)),
            F.avg(previous_score - score),
        ).first()
        if total is None or l1_delta <= tolerance * total:
            influence = scores.select(
                F.col("giver").alias("airport_code"), (score / total).alias("influence")
            )
            return airports.join(influence, "airport_code")
        # Any uniform teleport score gives the same normalized result. Convergence is fastest when it exactly offsets
        # the mass lost to damping and dangling nodes.
        teleport_score += mean_lost_mass
    raise ConvergenceError(
        f"The influence of the airports has not settled after {max_iterations} steps"
    )
