"""Gap-based sessionization: a new session starts when a key's idle timeout is exceeded.

Raw events are never sorted by key. They are first pre-aggregated into *cells*: time buckets short
enough that all of a key's events in one bucket belong to the same session. This is a regular
aggregation, mostly done map-side before the shuffle. Only the cells are then sorted per key, so
even the hottest key has at most about 480 rows per day by default, regardless of its event count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lulltrack.defaults import IDLE_TIMEOUT_MS
from lulltrack.functions.clock import SECOND_MS, period_index
from lulltrack.operators.task_size import repartition_if_large

SESSION_COLUMNS = ("id", "start_ms", "duration_ms", "num_events")


class SessionMetric(NamedTuple):
    """A custom session metric: a partial aggregate over events and a function to merge partials."""

    of_events: Column
    combine: Callable[[str], Column]


def cell_index(time_col: Column | str, gap_ms: int) -> Column:
    """Return a timestamp's cell index. Timestamps in one cell are at most ``gap_ms`` apart."""
    if gap_ms < 0:
        raise ValueError(f"an idle limit cannot be negative: {gap_ms}")
    return period_index(time_col, gap_ms + 1).alias("cell")


def event_span_aggregates(time_col: str = "event_ms") -> list[Column]:
    """Return aggregates that reduce events to a span: ``start_ms``, ``end_ms``, ``num_events``."""
    return [
        F.min(time_col).alias("start_ms"),
        F.max(time_col).alias("end_ms"),
        F.count("*").alias("num_events"),
    ]


def span_merge_aggregates() -> list[Column]:
    """Return aggregates that merge multiple spans into one."""
    return [
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("num_events").alias("num_events"),
    ]


def duration_column() -> Column:
    return (F.col("end_ms") - F.col("start_ms")).alias("duration_ms")


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def aggregate_to_cells(
    events: DataFrame,
    gap_ms: int,
    time_col: str = "event_ms",
    by: Sequence[Column | str] = ("id",),
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate events into one span per key and non-empty cell, with any extra aggregates."""
    return events.groupBy(*by, cell_index(time_col, gap_ms)).agg(
        *event_span_aggregates(time_col), *alias_columns(extra_aggs)
    )


def assign_session_numbers(
    spans: DataFrame,
    deadline: Column,
    at: str = "start_ms",
    forced: Column | None = None,
) -> DataFrame:
    """Add an ``opens`` flag and a 1-based, per-key ``session_no`` to possibly overlapping spans.

    A span starts a new session if its ``at`` column is later than the ``deadline`` of every
    earlier span for the same key, or if ``forced`` is true.
    """
    key_window = Window.partitionBy("id").orderBy(at)
    max_prior_deadline = F.max(deadline).over(preceding_rows_window(key_window))
    is_session_start = F.coalesce(F.col(at) > max_prior_deadline, F.lit(True))
    return spans.withColumn(
        "opens", is_session_start if forced is None else is_session_start | forced
    ).withColumn("session_no", F.count_if("opens").over(key_window))


def aggregate_sessions(numbered_spans: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate numbered spans into sessions, reusing their partitioning to avoid a shuffle."""
    sessions = numbered_spans.groupBy("id", "session_no").agg(
        *span_merge_aggregates(), *alias_columns(extra_aggs)
    )
    return sessions.select("*", duration_column())


def sessionize(
    events: DataFrame,
    gap_ms: int = IDLE_TIMEOUT_MS,
    time_col: str = "event_ms",
    *,
    expected_events: int = 0,
    **metrics: SessionMetric,
) -> DataFrame:
    """Group events into sessions. Events exactly ``gap_ms`` apart belong to the same session.

    Returns one row per session with ``id``, ``session_no``, ``start_ms``, ``end_ms``,
    ``num_events``, ``duration_ms`` and one column per metric. Pass ``expected_events`` to scale
    the number of partitions with the input size.
    """
    cells = aggregate_to_cells(
        events, gap_ms, time_col, **{n: m.of_events for n, m in metrics.items()}
    )
    numbered_cells = assign_session_numbers(
        repartition_if_large(cells, expected_events, "id"), F.col("end_ms") + gap_ms
    )
    return aggregate_sessions(
        numbered_cells, **{n: m.combine(n) for n, m in metrics.items()}
    )


def has_expired(clock_ms: Column, gap_ms: int = IDLE_TIMEOUT_MS) -> Column:
    """Return whether a session has timed out as of ``clock_ms``."""
    return (F.col("end_ms") + gap_ms < clock_ms).alias("expired")


def sessionize_by_feed_timeout(
    events: DataFrame, feeds: DataFrame, default_timeout_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Sessionize events using the idle timeout of each event's feed.

    A shorter timeout never shortens an earlier event's deadline. Unknown feeds and null or
    non-positive timeouts fall back to ``default_timeout_ms``. Adds ``deadline_ms``, the latest
    deadline in the session.
    """
    feed_timeouts = feeds.filter(F.col("idle_timeout_s") > 0).select(
        "feed_id",
        (F.col("idle_timeout_s").cast("bigint") * SECOND_MS).alias("limit_ms"),
    )
    events_with_timeout = events.join(feed_timeouts, "feed_id", "left").fillna(
        {"limit_ms": default_timeout_ms}
    )
    feed_cell = F.floor(F.col("event_ms") / F.col("limit_ms"))
    cells = events_with_timeout.groupBy("id", "limit_ms", feed_cell).agg(
        *event_span_aggregates()
    )
    deadline = F.col("end_ms") + F.col("limit_ms")
    return aggregate_sessions(
        assign_session_numbers(cells, deadline), deadline_ms=F.max(deadline)
    )


def sessionize_by_normalized_key(
    events: DataFrame, normalize: Callable[[str], Column], gap_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Sessionize by normalized key, counting each session's distinct raw keys as ``num_spellings``.

    Keys that normalize to an empty string are dropped. Normalization runs once per cell rather
    than once per event.
    """
    cells = aggregate_to_cells(events, gap_ms, by=[F.col("id").alias("spelling")])
    # Use explode rather than a filter, which Spark would push down and evaluate for every event.
    normalized_cells = cells.withColumn(
        "id", F.explode(F.array_remove(F.array(normalize("spelling")), ""))
    )
    numbered_cells = assign_session_numbers(normalized_cells, F.col("end_ms") + gap_ms)
    return aggregate_sessions(
        numbered_cells, num_spellings=F.count_distinct("spelling")
    )


def aggregate_by_key(events: DataFrame) -> DataFrame:
    """Return each key's event count and the span from its first event to its last."""
    return (
        events.groupBy("id")
        .agg(*event_span_aggregates())
        .select("*", duration_column())
    )


def sample_keys(events: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all events for about ``fraction`` of the keys, sampled by a hash of key and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1: {fraction}")
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / 2**53
    return events.filter(uniform_hash < fraction)
