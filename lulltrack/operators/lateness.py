"""Measure event lateness and its effect on sessions. Requires ``event_ms`` and ``arrived_ms``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lulltrack.defaults import IDLE_TIMEOUT_MS, LATENESS_MS, TICK_MS
from lulltrack.functions.clock import period_index
from lulltrack.operators.events import is_on_time
from lulltrack.operators.ordered import with_global_scan, running_max
from lulltrack.operators.quantiles import exact_percentiles
from lulltrack.operators.sessions import (
    SessionMetric,
    preceding_rows_window,
    assign_session_numbers,
    sessionize,
    aggregate_to_cells,
    aggregate_sessions,
)
from lulltrack.sources.workspace import materialize


def find_events_behind_watermark(
    events: DataFrame, lateness_ms: int = LATENESS_MS, tick_ms: int = TICK_MS
) -> DataFrame:
    """Return the events a watermark would drop, with ``behind_ms``, how far they lag behind it.

    A tick's watermark is the maximum event time of all earlier ticks minus ``lateness_ms``.
    Events timestamped after their own arrival do not advance it.
    """
    event_time = F.col("event_ms")
    events_with_tick = events.withColumn("tick", period_index("arrived_ms", tick_ms))
    # A watermark never exceeds its tick's start minus the lateness, so this rules out most events.
    late_candidates = events_with_tick.filter(
        event_time < F.col("tick") * tick_ms - lateness_ms
    )

    next_tick = (F.col("tick") + 1).alias("tick")
    watermark_inputs = events_with_tick.filter(
        event_time <= F.col("arrived_ms")
    ).select(next_tick, event_time)
    max_event_times = (
        watermark_inputs.unionByName(
            late_candidates.select("tick"), allowMissingColumns=True
        )
        .groupBy("tick")
        .agg(F.max(event_time).alias("newest_ms"))
    )
    watermarks = with_global_scan(
        max_event_times, "tick", "reached_ms", running_max("newest_ms")
    ).select("tick", (F.col("reached_ms") - lateness_ms).alias("watermark_ms"))
    return (
        late_candidates.join(materialize(watermarks, "watermarks"), "tick")
        .filter(event_time < F.col("watermark_ms"))
        .select(
            *events.columns, (F.col("watermark_ms") - event_time).alias("behind_ms")
        )
    )


def profile_delays(
    events: DataFrame, group_column: str, lateness_ms: int = LATENESS_MS
) -> DataFrame:
    """Return early and late event counts and the exact p50 and p99 arrival delay per group."""
    delay = (F.col("arrived_ms") - F.col("event_ms")).alias("delay_ms")
    histogram = events.groupBy(group_column, delay).count()
    count, delay = F.col("count"), F.col("delay_ms")
    counts = histogram.groupBy(group_column).agg(
        F.sum(count).alias("num_events"),
        F.sum(F.when(delay < 0, count).otherwise(0)).alias("num_early"),
        F.sum(F.when(delay > lateness_ms, count).otherwise(0)).alias("num_late"),
    )
    percentiles = exact_percentiles(histogram, group_column, "delay_ms", [50, 99]).toDF(
        "measured", "p50_ms", "p99_ms"
    )
    return counts.join(
        percentiles, F.col(group_column).eqNullSafe(F.col("measured"))
    ).drop("measured")


def compute_late_corrections(
    events: DataFrame, gap_ms: int = IDLE_TIMEOUT_MS, lateness_ms: int = LATENESS_MS
) -> DataFrame:
    """Return the sessions that contain late events, and how those events changed them.

    ``num_replaced`` counts the sessions built from on-time events alone that the corrected session
    replaces. It determines ``kind``: 'new' (none), 'extended' (one) or 'joined' (several).
    """
    is_late = F.col("arrived_ms") - F.col("event_ms") > lateness_ms
    on_time_ms = F.when(~is_late, F.col("event_ms"))
    cells = aggregate_to_cells(
        events,
        gap_ms,
        num_late=F.count_if(is_late),
        first_on_time_ms=F.min(on_time_ms),
        last_on_time_ms=F.max(on_time_ms),
    )
    key_window = Window.partitionBy("id").orderBy("start_ms")
    first_on_time = F.col("first_on_time_ms")
    prev_on_time = F.max("last_on_time_ms").over(preceding_rows_window(key_window))
    cells = cells.withColumn(
        "published",
        F.coalesce(first_on_time - prev_on_time > gap_ms, first_on_time.isNotNull()),
    )
    sessions = aggregate_sessions(
        assign_session_numbers(cells, F.col("end_ms") + gap_ms),
        num_late=F.sum("num_late"),
        num_replaced=F.count_if("published"),
    )
    num_replaced = F.col("num_replaced")
    kind = (
        F.when(num_replaced == 0, "new")
        .when(num_replaced == 1, "extended")
        .otherwise("joined")
    )
    return sessions.filter(F.col("num_late") > 0).withColumn("kind", kind)


def sessionize_repaired(
    events: DataFrame, max_delay_ms: int, gap_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Sessionize events, falling back to arrival time where the event time is invalid.

    An event time is invalid if it is after the arrival time or more than ``max_delay_ms`` before
    it. ``num_repaired`` counts these events.
    """
    has_valid_time = is_on_time(max_delay_ms)
    event_time = F.when(has_valid_time, F.col("event_ms")).otherwise(
        F.col("arrived_ms")
    )
    repaired_events = events.select(
        "id", event_time.alias("event_ms"), (~has_valid_time).alias("repaired")
    )
    return sessionize(
        repaired_events,
        gap_ms,
        num_repaired=SessionMetric(F.count_if("repaired"), F.sum),
    )


def compare_arrival_and_event_sessions(
    events: DataFrame, gap_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Compare each key's arrival-time sessions with its event-time sessions.

    ``split_sessions`` counts the event-time sessions that span several arrival-time sessions,
    and ``mixed_sessions`` the arrival-time sessions that span several event-time sessions.
    """
    # One task sorts a key's cells by both time columns and then its sessions, so use the event
    # count to keep the number of keys per task low.
    num_events = events.count()

    def build_session_markers(time_column: str, other_time_column: str) -> DataFrame:
        """Return each session's start in ``time_column`` and range in ``other_time_column``."""
        sessions = sessionize(
            events,
            gap_ms,
            time_column,
            expected_events=num_events,
            from_ms=SessionMetric(F.min(other_time_column), F.min),
            to_ms=SessionMetric(F.max(other_time_column), F.max),
        )
        null = F.lit(None).cast("bigint")
        start_marker = F.struct(F.lit(time_column), "start_ms", null, "duration_ms")
        range_marker = F.struct(F.lit(other_time_column), "from_ms", "to_ms", null)
        marker_schema = (
            "struct<clock: string, at_ms: bigint, to_ms: bigint, duration_ms: bigint>"
        )
        return sessions.select(
            "id",
            F.inline(
                F.array(
                    start_marker.cast(marker_schema), range_marker.cast(marker_schema)
                )
            ),
        )

    # A range spans several sessions of a time column if and only if one of them starts inside it.
    is_start = F.col("to_ms").isNull()
    descending_window = Window.partitionBy("id").orderBy(F.desc("at_ms"), is_start)
    markers = build_session_markers("arrived_ms", "event_ms").union(
        build_session_markers("event_ms", "arrived_ms")
    )
    time_filters = {
        time_column: F.col("clock") == time_column
        for time_column in ("arrived_ms", "event_ms")
    }
    for time_column, time_filter in time_filters.items():
        next_start = F.min(F.when(time_filter & is_start, F.col("at_ms"))).over(
            preceding_rows_window(descending_window)
        )
        markers = markers.withColumn(
            f"spans_{time_column}", time_filter & (next_start <= F.col("to_ms"))
        )
    return markers.groupBy("id").agg(
        F.count_if(time_filters["arrived_ms"] & is_start).alias("arrival_sessions"),
        F.count_if(time_filters["event_ms"] & is_start).alias("event_sessions"),
        F.sum(F.when(time_filters["arrived_ms"], F.col("duration_ms"))).alias(
            "arrival_duration_ms"
        ),
        F.sum(F.when(time_filters["event_ms"], F.col("duration_ms"))).alias(
            "event_duration_ms"
        ),
        F.count_if("spans_arrived_ms").alias("split_sessions"),
        F.count_if("spans_event_ms").alias("mixed_sessions"),
    )
