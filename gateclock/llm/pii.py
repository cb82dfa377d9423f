"""PII detection and redaction by bootstrapped contextual extraction (based on Agichtein and Gravano, 2000).

Seeds are validated email and IP addresses, card and phone numbers, long values assigned to names such as `token` or
`password`, and any identifiers supplied by the caller. The words around each seed and candidate identifier form lexical
patterns. A pattern is high-confidence if most of its distinct instances are PII. Its other instances are then labelled
as PII too, which may lift more patterns above the confidence threshold.

Mentions are extracted in a single pass over the texts. The pattern-instance graph is scored by joins on hashes, with
pairs deduplicated so that a heavily duplicated page neither inflates confidence nor skews a task. The joins handle hot
keys of both kinds: patterns that occur with most instances, and instances that occur with most patterns.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateclock.llm.batches import map_chunks, map_texts, sanitize_utf8
from gateclock.llm.mentions import (
    IDENTIFIER,
    RULE_KINDS,
    Span,
    find_mentions,
    instance_hash,
    replace_spans,
)
from gateclock.llm.rows import document_key, unique_column_name
from gateclock.llm.skew import lookup, checkpoint_with_row_ids, with_findings
from gateclock.runtime import checkpoint_rows, checkpoint_with_count

MIN_CONFIDENCE = 0.8
# Each iteration propagates confidence one pattern further from the seeds. Keep this low to limit semantic drift.
ITERATIONS = 3
# Pseudocount of non-PII instances added to every pattern, so that rare patterns get low confidence.
CONFIDENCE_SMOOTHING = 1

_CONVERGENCE_TOLERANCE = 1e-6
_MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "is_seed": pa.bool_(),
            "is_part": pa.bool_(),
            "instance": pa.int64(),
            "patterns": pa.list_(pa.int64()),
        }
    )
)


def _select_confident_patterns(
    scored_pairs_df: DataFrame, min_confidence: float
) -> DataFrame:
    # Part of a multi-part number may be just a fragment of one identifier, so count it only once it is labelled as PII.
    confidence = F.sum("score") / (
        F.count_if(~F.col("is_part") | F.isnotnull("score")) + CONFIDENCE_SMOOTHING
    )
    return (
        scored_pairs_df.groupBy("pattern")
        .agg(confidence.alias("score"))
        .filter(F.col("score") >= min_confidence)
    )


def _get_seed_instances(mentions_df: DataFrame, known: DataFrame | None) -> DataFrame:
    seeds_df = mentions_df.filter("is_seed").select("instance")
    if known is not None:
        seeds_df = seeds_df.union(
            known.select(map_texts("value", instance_hash, pa.int64()))
        )
    return seeds_df.distinct().withColumn("score", F.lit(1.0))


def _bootstrap_pii_instances(
    mentions_df: DataFrame, seeds_df: DataFrame, min_confidence: float, iterations: int
) -> tuple[DataFrame, int]:
    """Return the scored PII instances and their count. Seeds score 1; others take their best pattern's score."""
    pairs_df = mentions_df.select(
        "instance", F.explode("patterns").alias("pattern"), "is_part"
    )
    edges_df = checkpoint_rows(
        pairs_df.groupBy("instance", "pattern").agg(F.every("is_part").alias("is_part"))
    )
    instances_df, instance_count = checkpoint_with_count(seeds_df)
    total_score = float(instance_count)
    for _ in range(iterations):
        scored_pairs_df = lookup(
            edges_df, instances_df, instance_count, "instance", F.col("pattern")
        )
        patterns_df, pattern_count = checkpoint_with_count(
            _select_confident_patterns(scored_pairs_df, min_confidence)
        )
        if not pattern_count:
            break
        matched_df = lookup(
            edges_df, patterns_df, pattern_count, "pattern", F.col("instance")
        ).filter("score IS NOT NULL")
        scores_df = instances_df.unionByName(matched_df.select("instance", "score"))
        instances_df = checkpoint_rows(
            scores_df.groupBy("instance").agg(F.max("score").alias("score"))
        )
        # Scores never decrease, so they have converged once their sum stops changing.
        previous_total = total_score
        instance_count, total_score = instances_df.agg(
            F.count("*"), F.sum("score")
        ).first()
        if total_score - previous_total < _CONVERGENCE_TOLERANCE:
            break
    return instances_df, instance_count


def with_pii_spans(
    docs: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    iterations: int = ITERATIONS,
    name: str = "pii_spans",
    known: DataFrame | None = None,
) -> DataFrame:
    """Add each row's PII spans as column `name`: `kind`, `start`, `end` (code points, exclusive) and `score`.

    Spans are ordered by kind (email, ip, card, phone, identifier), then by start. The first four kinds are exactly the
    rule matches; `identifier` covers all other detections. Null and empty texts have no spans, and long texts are not
    truncated. Duplicate rows and rows with null or duplicate ids are preserved. Any existing `name` column is replaced;
    other columns are unchanged.

    `known` supplies additional seeds, such as customer numbers, in its `value` column and may be of any size. They only
    match candidates (at least 7 characters, with three digits or an @), either standalone or in a multi-part number.
    Nulls never match. A multi-part number and its parts may each produce a span.
    """
    exploded_mentions = F.inline(map_texts("text", find_mentions, _MENTIONS_TYPE))
    mentions_df = checkpoint_with_row_ids(
        docs.filter(F.col("text").rlike("[0-9@]")).select(
            document_key().alias("document"), exploded_mentions
        )
    )
    instances_df, instance_count = _bootstrap_pii_instances(
        mentions_df, _get_seed_instances(mentions_df, known), min_confidence, iterations
    )
    scored_df = lookup(
        mentions_df.drop("patterns"),
        instances_df,
        instance_count,
        "instance",
        F.col("row"),
    )

    kind_order = F.array_position(F.lit([*RULE_KINDS, IDENTIFIER]), F.col("kind"))
    spans = F.collect_set(
        F.struct(
            kind_order.alias("order"),
            F.struct("kind", "start", "end", "score").alias("span"),
        )
    )
    findings_df = (
        scored_df.filter("score IS NOT NULL")
        .groupBy("document")
        .agg(F.sort_array(spans)["span"].alias(name))
    )
    return with_findings(docs, findings_df, name)


def _redact_texts(marked_texts: pa.Array) -> list[str | None]:
    return [
        record
        and replace_spans(
            record["text"],
            (
                Span(span["kind"], span["start"], span["end"])
                for span in record["spans"]
            ),
            lambda span: f"[{span.kind.upper()}]",
        )
        for record in marked_texts.to_pylist()
    ]


def redact(
    docs: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    iterations: int = ITERATIONS,
    known: DataFrame | None = None,
) -> DataFrame:
    """Replace each span that `with_pii_spans` finds in `text` with a placeholder for its kind, such as `[EMAIL]`.

    All rows are preserved. Texts without spans, including nulls, and all other columns are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    text_with_spans = F.when(
        F.size(spans_col) > 0,
        F.struct(sanitize_utf8("text").alias("text"), F.col(spans_col).alias("spans")),
    )
    redacted_text = F.coalesce(
        map_chunks(text_with_spans, lambda: _redact_texts, pa.string()), "text"
    )
    return (
        with_pii_spans(docs, min_confidence, iterations, spans_col, known)
        .withColumn("text", redacted_text)
        .drop(spans_col)
    )
