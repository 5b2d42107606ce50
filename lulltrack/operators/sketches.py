"""Approximate aggregations based on fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lulltrack.functions.clock import utc_date
from lulltrack.operators.reports import start_date

# 2**14 registers: 16 kB per sketch, with a standard error below 1%.
_KEY_SKETCH_BITS = 14


def daily_key_sketches(events: DataFrame) -> DataFrame:
    """Return the exact event count and a HyperLogLog sketch of the keys for each arrival date."""
    # Hash the keys first because the sketch ignores empty strings, which are valid keys here.
    key_sketch = F.hll_sketch_agg(F.xxhash64("id"), _KEY_SKETCH_BITS)
    return events.groupBy(utc_date("arrived_ms").alias("arrival_date")).agg(
        F.count("*").alias("num_events"), key_sketch.alias("keys")
    )


def key_growth(sketches: DataFrame, recent_days: int = 3) -> DataFrame:
    """Estimate daily, rolling (over ``recent_days``) and cumulative distinct key counts."""
    date_window = Window.orderBy(F.unix_date("arrival_date"))
    sketch_union = F.hll_union_agg("keys")
    rolling_sketch = sketch_union.over(
        date_window.rangeBetween(1 - recent_days, Window.currentRow)
    )
    return sketches.select(
        "arrival_date",
        "num_events",
        F.hll_sketch_estimate("keys").alias("day_keys"),
        F.hll_sketch_estimate(rolling_sketch).alias("recent_keys"),
        F.hll_sketch_estimate(sketch_union.over(date_window)).alias("total_keys"),
    )


def daily_quantiles(
    sessions: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return approximate percentiles of session duration and event count for each date.

    The relative rank error is at most ``1 / accuracy``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    daily_stats = sessions.groupBy(start_date()).agg(
        F.count("*").alias("num_sessions"),
        F.lit(list(percentiles)).alias("pct"),
        F.percentile_approx("duration_ms", probabilities, accuracy).alias(
            "duration_ms"
        ),
        F.percentile_approx("num_events", probabilities, accuracy).alias("num_events"),
    )
    return daily_stats.select(
        "start_date",
        "num_sessions",
        F.inline(F.arrays_zip("pct", "duration_ms", "num_events")),
    ).select("start_date", "pct", "num_sessions", "duration_ms", "num_events")


def frequent_key_summary(events: DataFrame, min_share: float) -> DataFrame:
    """Return one row with the event count and the top keys from a frequent-items sketch.

    In a streaming query, the sketch is the only state. Its error is at most
    ``3.5 / max_items_tracked`` of all events, which here is 5% of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(70 / min_share)
    return events.agg(
        F.count("*").alias("total_events"),
        F.expr(f"approx_top_k(id, {top_k}, {max_items_tracked})").alias("top"),
    )


def extract_frequent_keys(summary: DataFrame, min_share: float) -> DataFrame:
    """Return all keys with at least ``min_share`` of events and none below ``0.85 * min_share``."""
    top_keys = summary.select(F.inline("top").alias("id", "est_events"), "total_events")
    return top_keys.filter(
        F.col("est_events") >= F.col("total_events") * 0.9 * min_share
    )
