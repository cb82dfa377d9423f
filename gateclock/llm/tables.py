"""Input tables for the corpus queries."""

from pyspark.sql import DataFrame, SparkSession

from gateclock.schemas import Table
from gateclock.sources.tables import read_table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")
CONVERSATION_TURNS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough parallelism for compute-heavy work.

    A table with no more splits than cores may be a single row group, so it is repartitioned across all cores. Larger
    tables are not shuffled.
    """
    docs = read_table(spark, data_dir, DOCUMENTS)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(num_cores)
        if docs.rdd.getNumPartitions() <= num_cores
        else docs
    )
