"""Estimate session table merge costs for candidate trigger intervals from stored events."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lulltrack.defaults import IDLE_TIMEOUT_MS
from lulltrack.functions.clock import SECOND_MS, period_index
from lulltrack.operators.sessions import preceding_rows_window

_CELLS_PER_CHUNK = 1_000
_TICKS_PER_BLOCK = 10_000
_COST_METRICS = ("upserts", "sessions", "new_keys")


def compare_trigger_intervals(
    events: DataFrame, intervals_s: Sequence[int], idle_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Return session, upsert and merge counts and the mean event wait per candidate interval.

    Each key with events in a tick counts as one upsert, as does each expiry up to the last tick
    with events. Each tick with upserts counts as one merge. ``target_rows`` sums the table size
    before each merge, and ``mean_wait_ms`` is the mean time from arrival to the end of the tick.

    Events are pre-aggregated once into cells whose width divides every interval. Wait times do not
    depend on the key, so they are summed map-side and kept out of the shuffles.
    """
    intervals_s = sorted(set(intervals_s))
    cells = (
        _build_occupied_cells(events, math.gcd(*intervals_s) * SECOND_MS)
        .withColumn("clock_ms", events.agg(F.max("arrived_ms")).scalar())
        .withColumn("interval_s", F.explode(F.lit(intervals_s)))
    )

    tick_ms = F.col("interval_s").cast("bigint") * SECOND_MS
    tick, prev_tick, next_tick, last_tick = (
        F.floor(F.col(time_column) / tick_ms)
        for time_column in ("at_ms", "before_ms", "after_ms", "clock_ms")
    )
    idle_ticks = F.floor(F.lit(idle_ms) / tick_ms) + 1
    expires = F.coalesce(next_tick - tick > idle_ticks, tick + idle_ticks <= last_tick)
    activity_cost = _tick_cost_struct(
        tick,
        upserts=F.coalesce(tick > prev_tick, F.lit(True)),
        sessions=F.coalesce(tick - prev_tick > idle_ticks, F.lit(True)),
        new_keys=prev_tick.isNull(),
    )
    expiry_cost = _tick_cost_struct(
        F.when(expires, tick + idle_ticks), upserts=F.lit(1)
    )
    merges = (
        cells.select("interval_s", F.inline(F.array(activity_cost, expiry_cost)))
        .filter(F.isnotnull("tick"))
        .groupBy("interval_s", "tick")
        .agg(*_sum_cost_metrics())
        .withColumn("block", period_index("tick", _TICKS_PER_BLOCK))
    )

    # Table size is a running sum of new keys, computed within blocks of ticks and then across them.
    def count_prior_keys(*partition_by: str, order_by: str) -> Column:
        preceding_window = preceding_rows_window(
            Window.partitionBy(*partition_by).orderBy(order_by)
        )
        return F.zeroifnull(F.sum("new_keys").over(preceding_window))

    blocks = (
        merges.withColumn(
            "rows", count_prior_keys("interval_s", "block", order_by="tick")
        )
        .groupBy("interval_s", "block")
        .agg(
            *_sum_cost_metrics(),
            F.count("*").alias("merges"),
            F.max("upserts").alias("peak"),
            F.sum("rows").alias("rows"),
        )
        .withColumn("earlier_keys", count_prior_keys("interval_s", order_by="block"))
    )
    costs = blocks.groupBy("interval_s").agg(
        F.sum("sessions").alias("num_sessions"),
        F.sum("upserts").alias("num_upserts"),
        F.sum("merges").alias("num_merges"),
        F.max("peak").alias("peak_upserts"),
        F.sum(F.col("rows") + F.col("merges") * F.col("earlier_keys")).alias(
            "target_rows"
        ),
    )
    return costs.withColumn(
        "mean_wait_ms", _mean_wait_by_interval(events, intervals_s)[F.col("interval_s")]
    )


def _build_occupied_cells(events: DataFrame, cell_ms: int) -> DataFrame:
    """Return each key's non-empty cells: the start (``at_ms``) and the previous and next starts.

    A key's cells are shuffled as one small array per time chunk, so even the hottest key has at
    most one row per chunk to sort.
    """
    cell = period_index("arrived_ms", cell_ms)
    offset_in_chunk = F.pmod(cell, F.lit(_CELLS_PER_CHUNK)).cast("smallint")
    chunks = events.groupBy(
        "id", period_index(cell, _CELLS_PER_CHUNK).alias("stretch")
    ).agg(F.sort_array(F.collect_set(offset_in_chunk)).alias("cells"))

    def cell_start_ms(chunk: Column, offset: Column) -> Column:
        return (chunk * _CELLS_PER_CHUNK + offset) * cell_ms

    key_window = Window.partitionBy("id").orderBy("stretch")
    prev_cell_ms = cell_start_ms(
        F.lag("stretch").over(key_window), F.array_max(F.lag("cells").over(key_window))
    )
    next_cell_ms = cell_start_ms(
        F.lead("stretch").over(key_window),
        F.array_min(F.lead("cells").over(key_window)),
    )
    with_neighbours = chunks.withColumns(
        {"earlier_ms": prev_cell_ms, "later_ms": next_cell_ms}
    )

    chunk, position = F.col("stretch"), F.col("place")
    return with_neighbours.select(
        "*", F.posexplode("cells").alias("place", "cell")
    ).select(
        cell_start_ms(chunk, F.col("cell")).alias("at_ms"),
        F.coalesce(
            cell_start_ms(chunk, F.get("cells", position - 1)), "earlier_ms"
        ).alias("before_ms"),
        F.coalesce(
            cell_start_ms(chunk, F.get("cells", position + 1)), "later_ms"
        ).alias("after_ms"),
    )


def _mean_wait_by_interval(events: DataFrame, intervals_s: Sequence[int]) -> Column:
    """Return a map from each interval to the mean time from arrival to the end of the tick."""
    mean_waits = [
        F.try_divide(
            F.sum(tick_ms - F.pmod("arrived_ms", tick_ms)), F.count("arrived_ms")
        )
        for tick_ms in (F.lit(interval_s * SECOND_MS) for interval_s in intervals_s)
    ]
    return events.agg(
        F.map_from_arrays(F.lit(intervals_s), F.array(*mean_waits))
    ).scalar()


def _tick_cost_struct(tick: Column, **metrics: Column) -> Column:
    """Build a struct of a cell's contribution to a tick's cost metrics; omitted ones are zero."""
    return F.struct(
        tick.alias("tick"),
        *[
            metrics.get(name, F.lit(0)).cast("bigint").alias(name)
            for name in _COST_METRICS
        ],
    )


def _sum_cost_metrics() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COST_METRICS]
