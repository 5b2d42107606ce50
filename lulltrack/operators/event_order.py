"""Operators that depend on the order of individual events, not just their timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lulltrack.defaults import IDLE_TIMEOUT_MS
from lulltrack.operators.ordered import (
    KeyedWindow,
    lead_scan,
    lag_scan,
    suffix_min,
    running_max,
    running_sum,
)
from lulltrack.operators.sessions import (
    SessionMetric,
    duration_column,
    sessionize,
    event_span_aggregates,
)


def label_events(events: DataFrame, gap_ms: int = IDLE_TIMEOUT_MS) -> DataFrame:
    """Label each event with its session and position, ordered by time and then ``event_id``.

    Adds ``session_no`` and ``event_no`` (both 1-based), the session's ``start_ms`` and ``end_ms``,
    and ``gap_ms``, the time since the previous event in the session.
    """
    event_time = F.col("event_ms")
    time_since_previous = event_time - F.col("before.event_ms")
    is_session_start = F.coalesce(time_since_previous > gap_ms, F.lit(True))
    is_session_end = F.coalesce(
        F.col("after.event_ms") - event_time > gap_ms, F.lit(True)
    )
    labelled = (
        KeyedWindow.of(events, ["event_ms", "event_id"])
        .scan(
            before=lag_scan(event_time),
            after=lead_scan(event_time),
            position=running_sum(F.lit(1)),
        )
        .scan(
            session_no=running_sum(is_session_start),
            opening_position=running_max(F.when(is_session_start, F.col("position"))),
            start_ms=running_max(F.when(is_session_start, event_time)),
            end_ms=suffix_min(F.when(is_session_end, event_time)),
        )
    )
    return labelled.rows.select(
        *events.columns,
        "session_no",
        (F.col("position") - F.col("opening_position") + 1).alias("event_no"),
        "start_ms",
        "end_ms",
        F.when(~is_session_start, time_since_previous).alias("gap_ms"),
    )


def sessionize_until(
    events: DataFrame, end_condition: Column, gap_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Sessionize events, ending a session on inactivity or an event matching ``end_condition``.

    Events are ordered by time, then ``event_id``, with matching events last on ties. ``closed``
    is true if a matching event ended the session.
    """
    flagged_events = events.select(
        "id",
        "event_ms",
        "event_id",
        F.coalesce(end_condition, F.lit(False)).alias("closes"),
    )
    exceeds_gap = F.col("event_ms") - F.col("before.event_ms") > gap_ms
    is_session_start = F.coalesce(exceeds_gap | F.col("before.closes"), F.lit(True))
    numbered = (
        KeyedWindow.of(flagged_events, ["event_ms", "event_id", "closes"])
        .scan(before=lag_scan("event_ms", "closes"))
        .scan(session_no=running_sum(is_session_start))
    )
    return (
        numbered.rows.groupBy("id", "session_no")
        .agg(*event_span_aggregates(), F.bool_or("closes").alias("closed"))
        .select("*", duration_column())
    )


def sessionize_with_ends(
    events: DataFrame, column: str, gap_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Sessionize events, adding each session's ``first`` and ``last`` value of ``column``.

    Events are ordered by time, then ``event_id``, then the value with nulls first.
    """
    sort_key = F.struct("event_ms", "event_id", F.col(column).alias("value"))
    sessions = sessionize(
        events,
        gap_ms,
        first=SessionMetric(F.min(sort_key), F.min),
        last=SessionMetric(F.max(sort_key), F.max),
    )
    return sessions.withColumns(
        {"first": F.col("first.value"), "last": F.col("last.value")}
    )


def count_transitions(
    events: DataFrame, column: str, gap_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Count transitions between consecutive ``column`` values in a session, with their mean wait.

    ``kind`` is 'step' between events, 'entry' at session start (null ``from_value``) or 'exit' at
    session end (null ``to_value``). Events are ordered by time, then ``event_id``, then the value
    with nulls first.
    """
    event_time = F.col("event_ms")
    value = F.col(column)
    keyed_window = KeyedWindow.of(events, ["event_ms", "event_id", column])
    with_neighbours = keyed_window.scan(
        before=lag_scan(event_time), after=lead_scan(event_time, value)
    ).rows

    def build_transition(
        kind: str, source: Column, target: Column, wait_ms: Column
    ) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            source.alias("from_value"),
            target.alias("to_value"),
            wait_ms.alias("wait_ms"),
        )

    null = F.lit(None)
    wait_ms = F.col("after.event_ms") - event_time
    is_session_start = F.coalesce(
        event_time - F.col("before.event_ms") > gap_ms, F.lit(True)
    )
    entry = F.when(is_session_start, build_transition("entry", null, value, null))
    outgoing = F.when(
        wait_ms <= gap_ms,
        build_transition("step", value, F.col("after")[column], wait_ms),
    ).otherwise(build_transition("exit", value, null, null))
    transitions = with_neighbours.select(F.inline(F.array(entry, outgoing))).dropna(
        subset="kind"
    )
    return transitions.groupBy("kind", "from_value", "to_value").agg(
        F.count("*").alias("num_moves"), F.avg("wait_ms").alias("mean_wait_ms")
    )
