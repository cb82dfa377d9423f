"""Mixing sources to target weights by weighted sampling without replacement, in built-in functions only.

A source is first taken in complete epochs. For the fraction of an epoch that remains, each document draws an
exponential key divided by its quality (Efraimidis and Spirakis, 2006), and documents are taken in the order of their
keys until their sizes add up to the remaining budget. The outcome is one cutoff key per source, so only keys and sizes
are sorted and the texts stay where they are.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateclock.llm.rows import document_key, deterministic_uniform, unique_column_name
from gateclock.llm.skew import lookup, checkpoint_with_row_ids, with_preceding_size
from gateclock.runtime import checkpoint_rows, checkpoint_with_count

MIN_QUALITY = 0.01


def cyclic_weights(*weights: float) -> Column:
    """The given weights over and over, for the sources in the order of their code points, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.get(F.lit(list(map(float, weights))), place % len(weights))


def prose_quality(size: Column) -> Column:
    """1 for plain prose, falling to 0 as the runs of markup symbols in `text` become as many as its words."""
    return 1 - F.try_divide(F.regexp_count("text", F.lit(r"[#$%&*<=>^{|}~]+")), size)


@dataclass(frozen=True)
class MixConfig:
    """What to mix.

    `source_weight` is a column over one row per source, with its `source` and `source_size`; one without a positive
    weight is left out. The sources share `budget` times the size of all documents, but none is taken more than
    `max_epochs` times. `quality` makes a document's sampling weight from its size and any of its columns.
    """

    source_weight: Column
    budget: float = 1.0
    max_epochs: float = 2.0
    quality: Callable[[Column], Column] = prose_quality
    seed: int = 0


def _with_sampling_key(docs: DataFrame, recipe: MixConfig, name: str) -> DataFrame:
    """Append a struct of the document's `size` in words and its sampling `key`."""
    size = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("bigint")
    quality = F.greatest(
        F.nanvl(recipe.quality(F.col(name)).cast("double"), F.lit(0.0)),
        F.lit(MIN_QUALITY),
    )
    key = -F.log(deterministic_uniform(F.lit(recipe.seed), document_key())) / quality
    return docs.withColumn(name, size).withColumn(
        name, F.struct(F.col(name).alias("size"), key.alias("key"))
    )


def _source_id() -> Column:
    """A key of fixed width for a source's name, which is not null for the null source either."""
    return F.coalesce(F.unhex(F.sha2("source", 256)), F.lit(b""))


def _build_sampling_keys(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    draw = unique_column_name(docs, "draw")
    drawn = _with_sampling_key(docs, recipe, draw)
    return checkpoint_with_row_ids(
        drawn.select("doc_id", "source", _source_id().alias("source_id"), f"{draw}.*")
    )


def _compute_source_targets(draws: DataFrame, recipe: MixConfig) -> DataFrame:
    """One row per source with its `target`, split into complete `epochs` and a `remainder`.

    Resharing the excess of capped sources until none is above its cap ends at one level of words per unit of weight.
    Sources reach their caps in the order of cap over weight, and that level is the highest that any such prefix leaves.
    """
    sizes = draws.groupBy("source_id", "source").agg(F.sum("size").alias("source_size"))
    sources = sizes.withColumn(
        "weight", F.greatest(recipe.source_weight.cast("double"), F.lit(0.0))
    )
    cap = F.col("source_size") * float(recipe.max_epochs)
    filling = Window.orderBy(F.try_divide(cap, "weight").asc_nulls_last(), "source_id")
    all_sources = filling.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped = filling.rowsBetween(Window.unboundedPreceding, -1)

    words_left = recipe.budget * F.sum("source_size").over(all_sources) - F.zeroifnull(
        F.sum(cap).over(capped)
    )
    weight_left = F.sum("weight").over(all_sources) - F.zeroifnull(
        F.sum("weight").over(capped)
    )
    return (
        sources.withColumn("level", F.try_divide(words_left, weight_left))
        .withColumn(
            "target",
            F.least(
                cap, F.zeroifnull(F.max("level").over(all_sources)) * F.col("weight")
            ),
        )
        .withColumn(
            "epochs", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        )
        .withColumn(
            "remainder", F.col("target") - F.col("epochs") * F.col("source_size")
        )
        .select("source_id", "source_size", "target", "epochs", "remainder")
    )


def _build_sampling_plans(draws: DataFrame, recipe: MixConfig) -> DataFrame:
    """Each `source_id` with its `plan`. A document is within the `cutoff` if over half of it fits the remainder."""
    targets = checkpoint_rows(_compute_source_targets(draws, recipe))
    units = draws.groupBy("source_id", "key").agg(F.sum("size").alias("size"))
    remainders = targets.select("source_id", "remainder")
    summed = with_preceding_size(
        units, remainders, "source_id", "key", needed="offset < remainder"
    )
    chosen = summed.filter(F.col("before") + F.col("size") / 2 < F.col("remainder"))
    cutoffs = chosen.groupBy("source_id").agg(F.max("key").alias("cutoff"))
    plan = F.struct("source_size", "target", "epochs", "cutoff").alias("plan")
    return targets.join(cutoffs, "source_id", "left").select("source_id", plan)


def _with_sampling_plan(
    rows: DataFrame, plans: DataFrame, name: str, spread_by: Column
) -> DataFrame:
    """Append the plan of each row's source as `name`."""
    key = unique_column_name(rows, "source_id")
    plans, sources = checkpoint_with_count(plans.toDF(key, name))
    return lookup(
        rows.withColumn(key, _source_id()), plans, sources, key, spread_by
    ).drop(key)


def _num_copies(plan: Column, key: Column) -> Column:
    return (plan["epochs"] + F.when(key <= plan["cutoff"], 1).otherwise(0)).cast("int")


def mix_counts(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """For every row of `docs`: `doc_id`, `source`, `size`, its source's `source_size` and `target`, and its `copies`.

    Documents are taken whole, so a source misses its target by at most half a document. The result does not depend on
    the order or partitioning of the rows. Null texts have size 0, null is a source of its own, ids may be null, and a
    null or tiny quality counts as `MIN_QUALITY`. Rows equal in id, source and text all count, and are drawn as one.
    """
    draws = _build_sampling_keys(docs, recipe)
    planned = _with_sampling_plan(
        draws, _build_sampling_plans(draws, recipe), "plan", F.col("row")
    )
    copies = _num_copies(F.col("plan"), F.col("key")).alias("copies")
    return planned.select(
        "doc_id", "source", "size", "plan.source_size", "plan.target", copies
    )


def mix_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Each row of `docs`, with all its columns, as many times as `mix_counts` says."""
    draw, plan, copy = (
        unique_column_name(docs, name) for name in ("draw", "plan", "copy")
    )
    planned = _with_sampling_key(
        _with_sampling_plan(
            docs,
            _build_sampling_plans(_build_sampling_keys(docs, recipe), recipe),
            plan,
            document_key(),
        ),
        recipe,
        draw,
    )
    repeats = F.array_repeat(F.lit(True), _num_copies(F.col(plan), F.col(draw)["key"]))
    return planned.withColumn(copy, F.explode(repeats)).drop(draw, plan, copy)
