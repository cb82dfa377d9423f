"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and are stored by slot,
one bit per language, so a few lookups return a bitmask of all languages that contain an n-gram. Counting each bit over
a text and correcting for false positives estimates the fraction of the text's n-grams that match each language.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateclock.functions.columns import ColumnOrName
from gateclock.llm.batches import map_chunks, iter_chunks, sanitize_utf8
from gateclock.llm.rows import deterministic_uniform, unique_column_name
from gateclock.runtime import checkpoint_rows, register_package_by_value

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# Maximum number of distinct training texts per language. Texts are not truncated.
MAX_TEXTS_PER_LANGUAGE = 2000
MAX_LANGUAGES = 256
# Minimum relative frequency for an n-gram to be characteristic of a language. This bounds the entries per filter.
MIN_RATE = 5e-6
# That frequency must also be at least this fraction of the n-gram's highest frequency in any language.
MIN_RELATIVE_RATE = 0.2
# A text is unidentified if no language reaches this score.
MIN_SCORE = 0.5

SLOT_BITS = 20
# Odd multipliers: one for the rolling hash, and one per Bloom filter hash function.
_ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROBE_MULTIPLIERS = (0x2C1B3C6D, 0x297A2D39, 0x7FEB352D)

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def iter_ngram_hashes(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the text index and 32-bit hash of every n-gram in the lowercased words.

    A word is a run of letters with a boundary marker at each end, so n-grams capture prefixes and suffixes.
    """
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), list(map(len, padded))
    )
    is_letter = np.char.isalpha(code_points.view("<U1"))
    code_points = code_points * is_letter
    hashes = np.ones(len(code_points) + 1, np.uint32)
    within_word = is_letter
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * _ROLLING_HASH_MULTIPLIER
        hashes ^= hashes >> 15
        if offset == 1:
            within_word = is_letter[:-1] | is_letter[1:]
        elif offset > 1:
            within_word = within_word[:-1] & is_letter[offset - 1 : -1]
        yield text_indices[: len(hashes)][within_word], hashes[within_word]


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters and their false positive rates. `masks` takes one megabyte per eight languages."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positives: np.ndarray

    def shares(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's estimated fraction of matching n-grams per language, and its total n-gram count."""
        histograms = np.zeros((len(self.masks), len(texts) * 256), np.int64)
        for text_indices, hashes in iter_ngram_hashes(texts):
            slots = [
                hashes * np.uint32(probe) >> (32 - SLOT_BITS)
                for probe in _PROBE_MULTIPLIERS
            ]
            for histogram, masks in zip(histograms, self.masks):
                hit_masks = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
                histogram += np.bincount(
                    text_indices * 256 + hit_masks, minlength=len(histogram)
                )
        histograms = histograms.reshape(len(self.masks), len(texts), 256)
        totals = histograms[0].sum(axis=1)
        hits = np.concatenate(histograms @ _BYTE_TO_BITS, axis=1)[
            :, : len(self.languages)
        ]
        return (hits / np.maximum(totals, 1)[:, None] - self.false_positives) / (
            1 - self.false_positives
        ), totals

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the top language and its score for each text. Ties go to the first language by name."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        scores, totals = self.shares(texts)
        best = zip(
            scores.argmax(axis=1).tolist(),
            scores.max(axis=1).clip(0, 1).tolist(),
            totals.tolist(),
        )
        return [
            (self.languages[index], score) if total else (UNDETERMINED, 0.0)
            for index, score, total in best
        ]


def _sample_by_language(
    labelled_df: DataFrame, text_counts: dict[str, int], sample_texts: int
) -> DataFrame:
    """Sample the distinct texts with the smallest hashes per `language` index, prefiltering to limit the shuffle."""
    language_index = (
        F.array_position(F.lit(list(text_counts)), F.col("lang")).cast("int") - 1
    )
    sample_rates = F.lit(
        [(1.25 * sample_texts + 25) / max(count, 1) for count in text_counts.values()]
    )
    hashed_df = labelled_df.select(
        language_index.alias("language"),
        deterministic_uniform(F.col("text")).alias("draw"),
        "text",
    )
    candidates_df = hashed_df.filter(
        F.col("draw") < F.get(sample_rates, "language")
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("language").orderBy("draw", "text"))
    return (
        candidates_df.withColumn("place", rank)
        .filter(F.col("place") <= sample_texts)
        .select("language", "text")
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        languages = chunk["language"].to_numpy().astype(np.int64)
        packed_keys = [
            languages[text_indices] << 32 | hashes
            for text_indices, hashes in iter_ngram_hashes(chunk["text"].to_pylist())
        ]
        keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        yield pa.record_batch(
            {"language": keys >> 32, "ngram": keys & 0xFFFFFFFF, "count": counts}
        )


def _select_characteristic_ngrams(sample_df: DataFrame) -> DataFrame:
    register_package_by_value()
    repartitioned_df = sample_df.repartition(
        sample_df.sparkSession.sparkContext.defaultParallelism
    )
    partial_counts_df = repartitioned_df.mapInArrow(
        _count_ngrams, "language bigint, ngram bigint, count bigint"
    )
    counts_df = checkpoint_rows(
        partial_counts_df.groupBy("language", "ngram").agg(
            F.sum("count").alias("count")
        )
    )
    totals_df = F.broadcast(
        counts_df.groupBy("language").agg(F.sum("count").alias("total"))
    )
    rates_df = counts_df.join(totals_df, "language").withColumn(
        "rate", F.col("count") / F.col("total")
    )
    relative_rates_df = rates_df.filter(F.col("rate") >= MIN_RATE).withColumn(
        "relative", F.col("rate") / F.max("rate").over(Window.partitionBy("ngram"))
    )
    return relative_rates_df.filter(F.col("relative") >= MIN_RELATIVE_RATE).select(
        "language", "ngram"
    )


def _build_bloom_filters(
    ngrams_df: DataFrame, languages: tuple[str, ...]
) -> LanguageFilters:
    """Build the filters as 64-bit words in Spark, so the data collected to the driver is bounded by their size."""
    slots = (
        F.shiftright((F.col("ngram") * probe).bitwiseAND(2**32 - 1), 32 - SLOT_BITS)
        for probe in _PROBE_MULTIPLIERS
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (F.col("slot") % 64).cast("int")
    )
    slots_df = ngrams_df.select("language", F.explode(F.array(*slots)).alias("slot"))
    words_table = (
        slots_df.groupBy("language", F.shiftright("slot", 6))
        .agg(F.bit_or(bit_mask))
        .toArrow()
    )
    language_indices, word_indices, word_values = (
        column.to_numpy() for column in words_table.columns
    )
    words = np.zeros((len(languages), 2**SLOT_BITS // 64), "<i8")
    words[language_indices, word_indices] = word_values

    masks = np.zeros((math.ceil(len(languages) / 8), 2**SLOT_BITS), np.uint8)
    fill_ratios = []
    for language_index, filter_words in enumerate(words):
        bits = np.unpackbits(filter_words.view(np.uint8), bitorder="little")
        masks[language_index // 8] |= bits << language_index % 8
        fill_ratios.append(bits.mean())
    return LanguageFilters(
        languages, masks, np.array(fill_ratios) ** len(_PROBE_MULTIPLIERS)
    )


def train_filters(
    docs: DataFrame, sample_texts: int = MAX_TEXTS_PER_LANGUAGE
) -> LanguageFilters:
    """Train one Bloom filter per `lang` value on at most `sample_texts` distinct texts, sampled by hash.

    Rows with no letters or with a null or `und` label are ignored, and texts are deduplicated. Only `lang` and `text`
    are read. Empty input produces filters with no languages.
    """
    valid_df = docs.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    )
    labelled_df = valid_df.select("lang", sanitize_utf8("text").alias("text"))
    count_rows = (
        labelled_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(count_rows) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    if not count_rows:
        return LanguageFilters((), np.zeros((0, 2**SLOT_BITS), np.uint8), np.zeros(0))
    text_counts = dict(count_rows)
    return _build_bloom_filters(
        _select_characteristic_ngrams(
            _sample_by_language(labelled_df, text_counts, sample_texts)
        ),
        tuple(text_counts),
    )


def predict_language(text: ColumnOrName, filters: LanguageFilters) -> Column:
    """Return a (`lang_pred`, `score`) struct for the full text, or (`und`, 0) with no letters or trained languages."""
    return map_chunks(
        sanitize_utf8(text),
        lambda: lambda texts: filters.predict(texts.to_pylist()),
        _PREDICTION_TYPE,
    )


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score` to every row of `docs`, including duplicates, without truncating `text`.

    Null and empty texts get `und`. Existing columns with these names are replaced; all others pass through unchanged.
    """
    return docs.drop(*_PREDICTION_TYPE.names).select(
        "*", F.inline(F.array(predict_language("text", filters)))
    )


def filter_identified_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text is in a trained language, preserving columns and filling null `lang` with the prediction.

    If the filters have no languages, no prediction is possible and only texts with no letters are dropped.
    """
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction_col = unique_column_name(docs, "prediction")
    # Using explode stops the optimiser from evaluating the prediction twice, for the filter and for the label.
    predicted_df = docs.withColumn(
        prediction_col, F.explode(F.array(predict_language("text", filters)))
    )
    language, score = (F.col(prediction_col)[field] for field in _PREDICTION_TYPE.names)
    identified_df = predicted_df.filter(
        (language != UNDETERMINED) & (score >= min_score)
    )
    return identified_df.withColumn("lang", F.coalesce("lang", language)).drop(
        prediction_col
    )
