"""Curriculum data mixing: sample sources by target weights that change over training. JVM only.

Training time runs from 0 to 1. A source's *schedule* gives its weight at evenly spaced times, with
linear interpolation in between. The integral of the weight determines the source's target amount,
and the normalized cumulative integral (the CDF) gives the fraction of that target consumed at each
time. Each source's documents are queued in a random order that repeats every epoch, and each is
scheduled at the time when consumption reaches its offset in the queue. The few documents that are
large relative to their source go to the front or back of the queue, so that the cutoff at the
target falls among small documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lulltrack.llm.documents import (
    document_keys,
    alias_columns,
    repartition_if_small,
    word_count,
)
from lulltrack.llm.repeats import join_with_duplicate_index
from lulltrack.llm.steps import with_exclusive_prefix_sum, materialize

BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

# A document is large if it exceeds 1/N of its source's size, so each source has fewer than N.
_LARGE_DOC_DIVISOR = 100
_HASH_RANGE = 2**20


def schedule_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = BUDGET_RATIO,
    max_epochs: float = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``positions`` (the row's training times).

    ``schedules`` has one row per ``source`` with ``weights``, an array of non-negative numbers; a
    single value is a constant weight. Null is treated as a regular source. A source without a
    schedule has weight zero, and if it has several, the greatest array is used. ``size`` defaults
    to the word count.

    A total of ``budget`` times the size of all rows is allocated to the sources in proportion to
    their mean weights. Each target is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed until no target exceeds its cap. Documents are never split, so a source
    misses its target by at most half a document, and by at most 0.5% of its size if it has enough
    small documents. Zero-size documents are never sampled. Duplicate rows are queued consecutively.
    """
    keys = document_keys("source", F.lit(seed))
    size = word_count() if size is None else F.zeroifnull(size).cast("bigint")
    doc_sizes = repartition_if_small(docs).select(
        *alias_columns(keys), "source", size.alias("size")
    )
    doc_sizes = doc_sizes.groupBy(*keys, "source").agg(
        F.max("size").alias("size"),
        F.sum("size").alias("total"),
        F.count("*").alias("rows"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = _allocate_targets(
        _compute_source_stats(doc_sizes, schedules), budget, max_epochs
    )
    doc_sizes = doc_sizes.join(
        _prioritize_large_documents(doc_sizes, sources), list(keys), "left"
    ).fillna(0, "end")
    queued = with_exclusive_prefix_sum(
        doc_sizes, "source", ["end", "tag", "doc"], "total", "before"
    )
    queued = materialize(queued.drop("end"), "queue")
    queued = queued.withColumn("source", F.struct("source")).join(sources, "source")

    joined, result_col = join_with_duplicate_index(
        docs, keys, queued.drop("source", "total")
    )
    entry = F.col(result_col)
    midpoint = entry["before"] + entry["size"] * (entry["repeat"] + 0.5)
    epochs = F.sequence(F.lit(0), F.lit(math.ceil(max_epochs) - 1))
    sampled_offsets = F.filter(
        F.transform(epochs, lambda epoch: midpoint + epoch * entry["source_size"]),
        lambda offset: (offset < entry["target"]) & (entry["size"] > 0),
    )
    positions = F.transform(
        sampled_offsets,
        lambda offset: _invert_schedule_cdf(
            offset / entry["target"], entry["weights"], entry["areas"]
        ),
    )
    columns = {name: entry[name] for name in ("size", "source_size", "target")}
    return joined.withColumns(columns | {"positions": positions}).drop(result_col)


def sort_by_training_order(scheduled: DataFrame) -> DataFrame:
    """Explode ``positions`` into one row per ``position`` and sort by it, then by ``doc_id``."""
    exploded = scheduled.withColumn("position", F.explode("positions")).drop(
        "positions"
    )
    return exploded.orderBy("position", "doc_id")


def _compute_source_stats(doc_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each source's size, weights, cumulative weight integrals and mean weight."""
    clipped_weights = F.transform(
        F.col("weights").cast("array<double>"),
        lambda weight: F.greatest(weight, F.lit(0.0)),
    )
    # Wrap the join key in a struct to make the join null-safe.
    source_key = F.struct("source").alias("source")
    schedules = schedules.groupBy(source_key).agg(F.max(clipped_weights).alias("given"))
    sources = doc_sizes.groupBy(source_key).agg(F.sum("total").alias("source_size"))
    weights = F.when(F.array_size("given") > 1, F.col("given")).otherwise(
        F.array_repeat(F.zeroifnull(F.get("given", 0)), 2)
    )
    num_segments = F.size("weights") - 1
    cumulative_areas = F.aggregate(
        F.sequence(F.lit(1), num_segments),
        F.array(F.lit(0.0)).cast("array<double>"),
        lambda acc, i: F.array_append(
            acc, acc[i - 1] + (F.col("weights")[i - 1] + F.col("weights")[i]) / 2
        ),
    )
    sources = (
        sources.join(schedules, "source", "left")
        .select("source", "source_size", weights.alias("weights"))
        .withColumn("areas", cumulative_areas)
        .withColumn("weight", F.col("areas")[num_segments] / num_segments)
    )
    return materialize(sources, "sources")


def _allocate_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Water-fill: raise the allocation per unit weight until capped targets sum to the budget."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * size_per_weight)
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap, weight * size_per_weight)
            ).drop("weight")
        size_per_weight = (budget * total_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped


def _prioritize_large_documents(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Assign each large document a sort key ``end``: -1 if in the final partial epoch, else 1.

    Documents are processed largest first. A document is excluded if it would overshoot the target,
    and included if the remaining documents could not reach it. Otherwise it is sampled with the
    same probability as a small document.
    """
    source_size = F.col("source_size")
    last_epoch_size = F.col("target") % source_size

    def assign_priority(state: Column, row: Column) -> Column:
        gap = state["gap"]
        remaining = state["rest"] - row["total"]
        overshoot = F.greatest(row["total"] - gap, F.lit(0))
        shortfall = F.greatest(gap - remaining, F.lit(0))
        is_sampled = (
            F.pmod(row["tag"], F.lit(_HASH_RANGE)) / _HASH_RANGE
            < last_epoch_size / source_size
        )
        is_included = F.when(overshoot == shortfall, is_sampled).otherwise(
            overshoot < shortfall
        )
        assignment = row.dropFields("total").withField(
            "end", F.when(is_included, -1).otherwise(1)
        )
        return F.struct(
            F.when(is_included, gap - row["total"]).otherwise(gap).alias("gap"),
            remaining.alias("rest"),
            F.array_append(state["ends"], assignment).alias("ends"),
        )

    initial_state = F.struct(
        last_epoch_size.alias("gap"),
        source_size.alias("rest"),
        F.array()
        .cast("ARRAY<STRUCT<doc: BIGINT, tag: BIGINT, end: INT>>")
        .alias("ends"),
    )
    large_docs = (
        doc_sizes.withColumn("source", F.struct("source"))
        .join(sources, "source")
        .filter(F.col("total") * _LARGE_DOC_DIVISOR > source_size)
        .groupBy("source", "source_size", "target")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("total", "doc", "tag")), asc=False
            ).alias("rows")
        )
    )
    return materialize(
        large_docs.select(
            F.inline(F.aggregate("rows", initial_state, assign_priority)["ends"])
        ),
        "queue-ends",
    )


def _invert_schedule_cdf(quantile: Column, weights: Column, areas: Column) -> Column:
    """Return the time at which a schedule's CDF reaches ``quantile``, which must be below 1."""
    num_segments = F.size(weights) - 1
    target_area = quantile * areas[num_segments]
    segment = (
        F.least(F.size(F.filter(areas, lambda area: area <= target_area)), num_segments)
        - 1
    )
    intercept = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    residual = target_area - areas[segment]
    # Solve intercept * x + slope * x^2 / 2 = residual, in a form that also holds for zero slope.
    sqrt_discriminant = F.sqrt(
        F.greatest(intercept * intercept + 2 * slope * residual, F.lit(0.0))
    )
    return (
        segment
        + F.zeroifnull(F.try_divide(2 * residual, intercept + sqrt_discriminant))
    ) / num_segments
