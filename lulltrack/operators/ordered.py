"""Skew-tolerant window functions over each key's ordered rows.

A regular window sends all rows of a key to one task. Here, hot keys are range-partitioned into
contiguous slices instead. Each slice is windowed independently, then combined with a carry-in
value from the other slices, looked up in a table with one row per slice. All other keys use a
regular window. The task count scales with the row count, so task size stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lulltrack.functions.clock import as_column, period_index
from lulltrack.operators.sessions import preceding_rows_window
from lulltrack.operators.task_size import repartition_if_large, partitions_for_rows
from lulltrack.sources.workspace import materialize

# A key with fewer rows fits easily in one task, regardless of its share of the data.
MIN_HOT_ROWS = 20_000

_SAMPLED_ROWS_OF_HOT_KEY = 200
_SLICE, _PLACE = "_slice", "_place"


class WindowScan(NamedTuple):
    """A window function decomposed into steps so that it can be evaluated per slice."""

    value: Column
    within: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def lag_scan(*columns: Column | str) -> WindowScan:
    """Build a scan for a struct of ``columns`` from the key's previous row, or null if none."""
    return WindowScan(F.struct(*columns), _lag, F.max_by, _lag, F.coalesce)


def lead_scan(*columns: Column | str) -> WindowScan:
    """Build a scan for a struct of ``columns`` from the key's next row, or null if none."""
    return WindowScan(F.struct(*columns), _lead, F.min_by, _lead, F.coalesce)


def running_sum(value: Column) -> WindowScan:
    """Build a scan for the per-key cumulative sum of an integer or boolean column."""
    return _cumulative_scan(
        F.sum, value.cast("bigint"), lambda total, carry: total + F.zeroifnull(carry)
    )


def running_max(value: Column | str) -> WindowScan:
    """Build a scan for the per-key maximum up to and including the current row."""
    return _cumulative_scan(F.max, as_column(value), F.greatest)


def suffix_min(value: Column | str) -> WindowScan:
    """Build a scan for the per-key minimum over the current and all following rows."""
    return _cumulative_scan(F.min, as_column(value), F.least)._replace(backwards=True)


def hot_keys(rows: DataFrame, key: str = "id") -> list:
    """Return the keys with more rows than one shuffle partition should hold.

    There are at most as many hot keys as partitions. They are estimated from a sample, and a
    wrong estimate affects only performance, not correctness.
    """
    return _estimate_count_and_hot_keys(rows, key)[1]


@dataclass(frozen=True)
class KeyedWindow:
    """Rows partitioned by a non-null key and ordered within it. Construct with ``of``."""

    _rows: DataFrame
    _key: str
    _order: Sequence[str]
    _sliced: bool
    _count: float

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order: Sequence[str],
        key: str = "id",
        hot: list | None = None,
        sized_by: DataFrame | None = None,
    ) -> KeyedWindow:
        """Create a window over ``rows``. Rows that tie on ``order`` must be interchangeable.

        Pass ``sized_by`` to sample keys from an upstream DataFrame that is cheaper to compute,
        and ``hot`` to specify which keys are sliced.
        """
        row_count, detected_hot_keys = _estimate_count_and_hot_keys(
            rows if sized_by is None else sized_by, key
        )
        hot = detected_hot_keys if hot is None else hot
        if not hot:
            return cls(rows.withColumn(_SLICE, F.lit(0)), key, order, False, row_count)
        is_hot = F.col(key).isin(hot)
        # Break ties on the source partition ID so that even exact duplicates are distributed.
        # Range boundaries are sampled, so materialize the slices to keep them stable across uses.
        sliced_rows = (
            rows.filter(is_hot)
            .withColumn(_SLICE, F.spark_partition_id())
            .repartitionByRange(
                partitions_for_rows(rows.sparkSession, row_count), key, *order, _SLICE
            )
            .withColumn(_SLICE, F.spark_partition_id() + 1)
        )
        unsliced_rows = rows.filter(~is_hot).withColumn(_SLICE, F.lit(0))
        return cls(
            unsliced_rows.unionByName(materialize(sliced_rows, "slices")),
            key,
            order,
            True,
            row_count,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE, _PLACE)

    def scan(self, **scans: WindowScan) -> KeyedWindow:
        """Add one column per scan. Later calls can reference columns added by earlier ones."""
        slice_window = Window.partitionBy(self._key, _SLICE)
        columns = {
            name: scan.within(
                scan.value, _apply_ordering(slice_window, self._order, scan.backwards)
            )
            for name, scan in scans.items()
        }
        rows = self._rows
        # New columns can make tied rows differ, so record the row order for later scans to reuse.
        if _PLACE not in self._order:
            columns[_PLACE] = F.row_number().over(slice_window.orderBy(*self._order))
            # Spark drops a constant slice column from the window's partition key, so
            # repartitioning by it would cause a second shuffle.
            partition_cols = [self._key, _SLICE] if self._sliced else [self._key]
            rows = repartition_if_large(rows, self._count, *partition_cols)
        rows = rows.withColumns(columns)
        if self._sliced:
            rows = self._with_handovers(rows, scans)
        return replace(self, _rows=rows, _order=[_PLACE])

    def _with_handovers(
        self, rows: DataFrame, scans: dict[str, WindowScan]
    ) -> DataFrame:
        carry_cols = {name: f"_handed_{name}" for name in scans}
        sort_key = F.struct(*self._order)
        slice_summaries = (
            self._rows.filter(F.col(_SLICE) > 0)
            .groupBy(self._key, _SLICE)
            .agg(
                *[
                    scan.summarize(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                ]
            )
        )
        key_window = Window.partitionBy(self._key)
        carry_values = slice_summaries.select(
            self._key,
            _SLICE,
            *[
                scan.across(
                    F.col(name), _apply_ordering(key_window, [_SLICE], scan.backwards)
                ).alias(carry_cols[name])
                for name, scan in scans.items()
            ],
        )
        # Safe to broadcast: one row per slice plus one per hot key, at most 2x the partition count.
        joined = rows.join(F.broadcast(carry_values), [self._key, _SLICE], "left")
        return joined.withColumns(
            {
                name: scan.combine(F.col(name), F.col(carry_cols[name]))
                for name, scan in scans.items()
            }
        ).drop(*carry_cols.values())


def with_global_scan(
    rows: DataFrame, time_col: str, name: str, scan: WindowScan, block: int = 10_000
) -> DataFrame:
    """Add a scan over all rows, ordered by ``time_col``, which must hold unique integers.

    Blocks of ``block`` consecutive values are windowed in parallel. Only one summary row per
    block goes through the single-partition window.
    """
    blocks = rows.withColumn(_SLICE, period_index(time_col, block))
    block_summaries = blocks.groupBy(_SLICE).agg(
        scan.summarize(scan.value, F.col(time_col)).alias(name)
    )
    carry_value = scan.across(
        F.col(name), _apply_ordering(Window.partitionBy(), [_SLICE], scan.backwards)
    )
    local_value = scan.within(
        scan.value,
        _apply_ordering(Window.partitionBy(_SLICE), [time_col], scan.backwards),
    )
    return (
        blocks.withColumn(name, local_value)
        .join(block_summaries.select(_SLICE, carry_value.alias("_handed")), _SLICE)
        .withColumn(name, scan.combine(F.col(name), F.col("_handed")))
        .drop(_SLICE, "_handed")
    )


def _cumulative_scan(
    agg_func: Callable[[Column], Column],
    value: Column,
    combine: Callable[[Column, Column], Column],
) -> WindowScan:
    return WindowScan(
        value,
        within=lambda v, w: agg_func(v).over(
            w.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summarize=lambda v, _: agg_func(v),
        across=lambda v, w: agg_func(v).over(preceding_rows_window(w)),
        combine=combine,
    )


def _lag(value: Column, window: WindowSpec) -> Column:
    return F.lag(value).over(window)


def _lead(value: Column, window: WindowSpec) -> Column:
    return F.lead(value).over(window)


def _apply_ordering(
    window: WindowSpec, order: Sequence[str], backwards: bool
) -> WindowSpec:
    return window.orderBy(
        *[F.desc(name) if backwards else F.asc(name) for name in order]
    )


def _estimate_count_and_hot_keys(rows: DataFrame, key: str) -> tuple[float, list]:
    """Estimate the row count and the hot keys from a single sample."""
    spark = rows.sparkSession
    fraction = min(1.0, _SAMPLED_ROWS_OF_HOT_KEY / MIN_HOT_ROWS)
    sampled_keys = rows.select(key).dropna().sample(fraction, seed=0)
    key_counts = sampled_keys.rollup(key).count().orderBy(F.desc("count"))
    top_counts = key_counts.take(partitions_for_rows(spark, 0) + 1)
    if not top_counts:
        return 0, []
    sample_size = top_counts[0]["count"]
    num_partitions = partitions_for_rows(spark, sample_size / fraction)
    threshold = max(sample_size / num_partitions, MIN_HOT_ROWS * fraction)
    if (
        num_partitions > partitions_for_rows(spark, 0)
        and top_counts[-1]["count"] > threshold
    ):
        top_counts = key_counts.take(num_partitions + 1)
    return sample_size / fraction, [
        value for value, count in top_counts if value is not None and count > threshold
    ]
