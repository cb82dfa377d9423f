"""License detection by diagonal voting, using only built-in Spark functions.

Each word n-gram of a document is joined by hash to its occurrences in the templates. A match votes for a diagonal: its
document position minus its template position. A verbatim quote puts all its votes on one diagonal, while insertions and
deletions shift later votes to a nearby one. Nearby diagonals are therefore merged, and the span that they cover is
verified. Only the matches are shuffled.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gateclock.functions.columns import ColumnOrName
from gateclock.llm.license_templates import TEMPLATES, LicenseTemplate
from gateclock.llm.rows import document_key
from gateclock.llm.skew import with_findings

# Matches runs of ASCII alphanumerics and non-ASCII characters. Separators are listed individually because Java's regex
# engine checks single characters with a table lookup, but needs a separate call for each range.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
NGRAM_SIZE = 3
# Maximum number of words that may be inserted or deleted at a single position in a template.
MAX_DRIFT = 8
# Broadcast threshold in total template words (about 150 bytes each). Above it, Spark chooses the join strategy.
MAX_BROADCAST_WORDS = 500_000


def word_count(text: ColumnOrName) -> Column:
    """Count words as defined by `WORD_PATTERN`, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )


def _explode_word_windows(texts_df: DataFrame, width: int) -> DataFrame:
    """Explode `text` into one row per word, with its `position` and the null-padded `window` starting there."""
    words = F.regexp_extract_all(
        F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(WORD_PATTERN), 0
    )
    shifted = (
        F.slice("words", offset + 1, F.size("words")).alias(f"w{offset}")
        for offset in range(width)
    )
    windows = F.posexplode(F.arrays_zip(*shifted)).alias("position", "window")
    return (
        texts_df.withColumn("words", words).select("*", windows).drop("text", "words")
    )


def _leading_words(count: int) -> list[Column]:
    return [F.col(f"window.w{offset}") for offset in range(count)]


def _ngram_words(ngram_size: int) -> list[Column]:
    """Return the window's words, nulling those past the template's `width` so hashing and concatenation skip them."""
    return [
        F.when(F.col("width") > offset, word)
        for offset, word in enumerate(_leading_words(ngram_size))
    ]


def _build_template_ngrams(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    ngram_size: int,
    prefix_size: int,
) -> DataFrame:
    """Build one row per template n-gram. A template with fewer than `ngram_size` words yields one shorter n-gram."""
    template_array = F.array(
        *(
            F.struct(F.lit(template.text), F.lit(float(template.min_score)))
            for template in templates
        )
    )
    texts_df = (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(template_array))
        .select("pos", "col.*")
    )
    templates_df = texts_df.toDF("template", "text", "min_score").withColumn(
        "length", word_count("text").cast("int")
    )
    ngrams_df = _explode_word_windows(
        templates_df.withColumn("width", F.least("length", F.lit(ngram_size))),
        ngram_size,
    )
    return ngrams_df.filter("position + width <= length").select(
        "template",
        "min_score",
        "length",
        "width",
        F.col("position").alias("place"),
        F.xxhash64(*_leading_words(prefix_size)).alias("head"),
        F.xxhash64(*_ngram_words(ngram_size)).alias("gram_hash"),
        F.concat_ws(" ", *_ngram_words(ngram_size)).alias("gram"),
    )


def _count_diagonal_matches(
    docs: DataFrame, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Aggregate hash matches into a span per document, template and diagonal. `places` lists only exact matches."""
    lengths = [len(re.findall(WORD_PATTERN, template.text)) for template in templates]
    if not min(lengths, default=0):
        raise ValueError("There must be templates, and each must have a word")
    # N-grams of all widths share one join key: the hash of a prefix as long as the shortest n-gram.
    prefix_size = min(ngram_size, *lengths)
    ngrams_df = _build_template_ngrams(
        docs.sparkSession, templates, ngram_size, prefix_size
    )
    windows_df = _explode_word_windows(
        docs.select(document_key().alias("document"), "text"), ngram_size
    )
    matches_df = (
        windows_df.withColumn("head", F.xxhash64(*_leading_words(prefix_size)))
        .join(
            (
                F.broadcast(ngrams_df)
                if sum(lengths) <= MAX_BROADCAST_WORDS
                else ngrams_df
            ),
            "head",
        )
        .filter(F.xxhash64(*_ngram_words(ngram_size)) == F.col("gram_hash"))
        .withColumn("diagonal", F.col("position") - F.col("place"))
    )
    is_exact_match = F.concat_ws(" ", *_ngram_words(ngram_size)) == F.col("gram")
    return matches_df.groupBy(
        "document", "template", "min_score", "length", "width", "diagonal"
    ).agg(
        F.min("position").alias("start"),
        F.max(F.col("position") + F.col("width")).alias("end"),
        F.collect_set(F.when(is_exact_match, F.col("place"))).alias("places"),
    )


def _merge_diagonals(diagonals_df: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into bands, starting a new band when the gap exceeds the template's allowed drift."""
    diagonal_window = Window.partitionBy("document", "template").orderBy("diagonal")
    allowed_drift = F.least(
        F.lit(max_drift), (1 - F.col("min_score")) * F.col("length")
    )
    flagged_df = diagonals_df.withColumn(
        "is_apart",
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > allowed_drift,
    )
    banded_df = flagged_df.withColumn(
        "band", F.count_if("is_apart").over(diagonal_window)
    )
    return banded_df.groupBy(
        "document", "template", "min_score", "length", "width", "band"
    ).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
    )


def _filter_bands_by_score(bands_df: DataFrame) -> DataFrame:
    """Keep bands that reach `min_score`, where `score` is matched template words / max(template length, span length)."""
    covered_positions = F.flatten(
        F.transform("places", lambda pos: F.sequence(pos, pos + F.col("width") - 1))
    )
    score = F.size(F.array_distinct(covered_positions)) / F.greatest(
        "length", F.col("end") - F.col("start")
    )
    return bands_df.withColumn("score", score).filter("score >= min_score")


def with_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Add `license_spans` to `docs`: a sorted array of (`start`, `end`, `template`, `label`, `score`) structs.

    Positions are zero-based word offsets, `end` is exclusive, and `template` is an index into `templates`. Matching
    ignores ASCII case and punctuation. Null and empty texts have no spans, and long texts are not truncated. Duplicate
    rows and rows with null or duplicate ids are preserved. Any existing `license_spans` column is replaced; other
    columns are unchanged.
    """
    spans_df = _filter_bands_by_score(
        _merge_diagonals(
            _count_diagonal_matches(docs, templates, ngram_size), max_drift
        )
    )
    label = F.get(F.lit([template.label for template in templates]), "template").alias(
        "label"
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "end", "template", label, "score"))
    )
    return with_findings(
        docs,
        spans_df.groupBy("document").agg(sorted_spans.alias("license_spans")),
        "license_spans",
    )
