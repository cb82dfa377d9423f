"""K-means clustering of airports by their distribution of delay causes."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateclock.functions.columns import added
from gateclock.runtime import checkpoint_rows, run_concurrently
from gateclock.schemas import CAUSES

SHARE_COLUMNS = tuple(f"{cause}_share" for cause in CAUSES)


def compute_cause_shares(flights: DataFrame) -> DataFrame:
    """Compute the five causes' shares of delay minutes per origin. Origins with no delay minutes are excluded."""
    return (
        flights.filter(F.isnotnull("origin_airport_code"))
        .groupBy("origin_airport_code")
        .agg(
            *(
                F.sum(F.greatest(f"{cause}_delay_min", F.lit(0))).alias(cause)
                for cause in CAUSES
            )
        )
        .withColumn("total", added(CAUSES))
        .filter("total > 0")
        .select(
            "origin_airport_code",
            *(F.try_divide(cause, "total").alias(f"{cause}_share") for cause in CAUSES),
        )
    )


def cluster_cause_shares(
    shares: DataFrame, k: int = 4, num_seeds: int = 3
) -> DataFrame:
    """Add `cluster_id` from the best of several seeded k-means fits: most non-empty clusters, then lowest cost."""
    # K-means picks initial centroids by row position, so sort to make them independent of input partitioning.
    shares = checkpoint_rows(shares.orderBy(*shares.columns))
    if shares.isEmpty():
        return shares.withColumn("cluster_id", F.lit(0))
    points = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(shares)

    def fit(seed: int) -> tuple[tuple[int, float], KMeansModel]:
        model = KMeans(k=k, seed=seed, initSteps=k, predictionCol="cluster_id").fit(
            points
        )
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return (k - num_nonempty, model.summary.trainingCost), model

    fits = run_concurrently(
        shares.sparkSession, [partial(fit, seed) for seed in range(num_seeds)]
    )
    _, best_model = min(fits, key=lambda result: result[0])
    return best_model.transform(points).drop("features")


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return the airport count and mean cause shares for each cluster."""
    means = (F.avg(share_col).alias(share_col) for share_col in SHARE_COLUMNS)
    return clustered.groupBy("cluster_id").agg(F.count("*").alias("airports"), *means)
