"""Per-operator reports over a whole table: one narrow row per input row, with long values replaced by digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateclock.llm import bpe, language, licenses, mixing, pii, sharding, simhash, top_k
from gateclock.llm.license_templates import FAMILY_NAMES, TEMPLATES
from gateclock.llm.mentions import RULE_KINDS
from gateclock.llm.tables import DOCUMENTS, EMBEDDINGS, read_repartitioned_documents
from gateclock.llm.tokenizer import load_tokenizer
from gateclock.sources.tables import read_table

QUERY_STRIDE = 100
NUM_FOLDS = 5

# DuckDB equivalent of `nearest_vectors`, assuming unique ids and equal-length vectors. Tests compare the two.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def default_mix_config() -> mixing.MixConfig:
    """Return the default mix: source weights cycling 5, 2, 1, a budget of 150% of all words, and at most 2 epochs."""
    return mixing.MixConfig(mixing.cyclic_weights(5, 2, 1), budget=1.5, max_epochs=2)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document match counts and a digest for the four PII rules, plus all `spans` as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.with_pii_spans(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's MIT, Apache and GPL family mentions (base matches), all `labels` and the top `score`."""

    def format_labels(spans_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{spans_col}.label")), ",")

    family_ids = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    docs = read_table(spark, data_dir, DOCUMENTS).withColumn(
        "n_words", licenses.word_count("text")
    )
    scanned = licenses.with_license_spans(docs)
    return scanned.withColumn(
        "base", F.filter("license_spans", lambda span: span.template.isin(family_ids))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"),
        F.array_max("base.start").cast("bigint").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("license_spans").alias("labels"),
        F.coalesce(F.array_max("license_spans.score"), F.lit(0.0)).alias("score"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_repartitioned_documents(spark, data_dir)
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document (`taken`) under the default mix, with the source's size and target."""
    counts = mixing.mix_counts(
        read_table(spark, data_dir, DOCUMENTS), default_mix_config()
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, shards: int = sharding.NUM_SHARDS
) -> DataFrame:
    """Report each document's shard and slot.

    Shards are balanced by row count, so `grown_shard` (the assignment after adding one shard) is always null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.shuffle_into_shards(
        read_table(spark, data_dir, DOCUMENTS), shards
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    round_trip = bpe.round_trip("text", load_tokenizer(tokenizer_path))
    encoded = read_repartitioned_documents(spark, data_dir).select(
        "doc_id", round_trip.alias("both")
    )
    return encoded.select(
        "doc_id",
        F.size("both.token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(
            F.array_join(F.col("both.token_ids").cast("array<string>"), ","), 256
        ).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = top_k.K) -> DataFrame:
    """Find the top `k` inner-product neighbours of every 100th embedding, after flooring to multiples of 1/1024."""
    vectors = read_table(spark, data_dir, EMBEDDINGS).select(
        "vec_id", top_k.quantise("embedding").alias("vector")
    )
    return top_k.top_k(vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and score. One of five folds is `held_out` from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    filters = language.train_filters(
        read_table(spark, data_dir, DOCUMENTS).filter(fold != 0)
    )
    predictions = language.with_language(
        read_repartitioned_documents(spark, data_dir), filters
    )
    return predictions.select(
        "doc_id", (fold == 0).alias("held_out"), "lang_pred", "score"
    )
