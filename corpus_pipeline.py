"""Convert raw documents to training tokens: language filtering, deduplication, PII redaction, mixing and tokenization.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <folder of tables> <output folder>

Each stage takes a SparkSession, the documents output by the previous stage, and the input table directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateclock.llm import bpe, language, mixing, pii, simhash
from gateclock.llm.queries import default_mix_config
from gateclock.llm.rows import unique_column_name
from gateclock.llm.tables import read_repartitioned_documents
from gateclock.llm.tokenizer import load_tokenizer
from gateclock.runtime import build_session, resolve_output_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on the labelled documents and drop unidentified ones, including null and empty texts."""
    return language.filter_identified_languages(docs, language.train_filters(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping one row with the smallest id per group."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute `n_chars`. All rows and null texts are preserved."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times so that every source, including the null source, approximates its target."""
    return mixing.mix_documents(docs, default_mix_config())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `decoded_sha256`, the hash of the decoded tokens.

    Null and empty texts produce no tokens and decode to an empty string.
    """
    round_trip_col = unique_column_name(docs, "both")
    encoded = docs.withColumn(round_trip_col, bpe.round_trip("text", load_tokenizer()))
    token_ids = F.col(round_trip_col)["token_ids"]
    decoded = F.col(round_trip_col)["decoded"]
    output_columns = {
        "token_ids": token_ids,
        "n_tokens": F.size(token_ids).cast("bigint"),
        "decoded_sha256": F.sha2(decoded, 256),
    }
    return encoded.withColumns(output_columns).drop("text", round_trip_col)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each output is written under its stage name and read back by the next stage."""
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_repartitioned_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables, arguments.output)
