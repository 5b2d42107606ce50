"""Batch jobs that sessionize stored events using different session boundary rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lulltrack.functions.clock import DAY_MS, MINUTE_MS, epoch_day_to_date, period_index
from lulltrack.functions.text import clean_key
from lulltrack.operators import event_order, ticks
from lulltrack.operators.capped import sessionize_capped
from lulltrack.operators.session_store import SessionStore
from lulltrack.operators.sessions import (
    SESSION_COLUMNS,
    has_expired,
    aggregate_by_key,
    sample_keys,
    sessionize,
    sessionize_by_normalized_key,
    sessionize_by_feed_timeout,
)
from lulltrack.plans import inputs
from lulltrack.plans.inputs import VISIT_IDLE_MS
from lulltrack.sources.datasets import read_table
from lulltrack.sources.replay import iter_partitions_by
from lulltrack.sources.workspace import new_folder_path


def sessionize_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions on gaps over 180 seconds and flag those expired as of the last arrival."""
    records = read_table(spark, data_dir, "session_events")
    now_ms = records.agg(F.unix_millis(F.max("arrived_at"))).scalar()
    return sessionize(inputs.events(spark, data_dir)).select(
        *SESSION_COLUMNS, has_expired(now_ms)
    )


def session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's event count and the time span from its first event to its last."""
    totals = aggregate_by_key(inputs.events(spark, data_dir))
    return totals.select("id", "num_events", "start_ms", "end_ms", "duration_ms")


def session_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each key incrementally, as the streaming job does, and report start-time error."""
    return ticks.aggregate_incremental_totals(
        inputs.read_events(spark, data_dir), ticks.TickClock()
    )


def backfill_session_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update history that the streaming job would have emitted for the stored events."""
    events = inputs.read_events(spark, data_dir)
    clock = ticks.TickClock()
    running_sessions = ticks.compute_running_sessions(events, clock)
    updates = ticks.build_tick_updates(running_sessions, ticks.last_tick(events, clock))
    return updates.select("tick", "id", "duration_ms", "num_events", "expired")


def backfill_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in one pass the latest-session table that the streaming job would have produced."""
    events = inputs.read_events(spark, data_dir)
    clock = ticks.TickClock()
    running_sessions = ticks.compute_running_sessions(events, clock, every_tick=False)
    return ticks.get_latest_sessions(running_sessions, ticks.last_tick(events, clock))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions (six-hour idle timeout) with their first and last event types."""
    visits = inputs.visits(spark, data_dir)
    now_ms = visits.agg(F.max("event_ms")).scalar()
    return event_order.sessionize_with_ends(visits, "event_type", VISIT_IDLE_MS).select(
        *SESSION_COLUMNS,
        has_expired(now_ms, VISIT_IDLE_MS),
        F.col("first").alias("first_type"),
        F.col("last").alias("last_type"),
    )


def events_with_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event with its session and its position within that session."""
    labelled = event_order.label_events(
        inputs.events(spark, data_dir, keep=["event_id"])
    )
    return labelled.select(
        "id",
        "session_no",
        "event_no",
        "event_id",
        "event_ms",
        "start_ms",
        "end_ms",
        "gap_ms",
    )


def sessionize_feed_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events using the idle timeout of each event's source feed."""
    events = inputs.events(spark, data_dir, keep=["feed_id"])
    sessions = sessionize_by_feed_timeout(events, read_table(spark, data_dir, "feeds"))
    return sessions.select(*SESSION_COLUMNS, "deadline_ms")


def sessionize_max_length(
    spark: SparkSession, data_dir: str, max_length_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Cap sessions at ``max_length_ms`` so that continuously active keys also complete sessions."""
    sessions = sessionize_capped(inputs.events(spark, data_dir), max_length_ms)
    return sessions.select(*SESSION_COLUMNS, "continued")


def sessionize_until_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions that end on a purchase or after six hours of inactivity."""
    sessions = event_order.sessionize_until(
        inputs.visits(spark, data_dir), F.col("event_type") == "purchase", VISIT_IDLE_MS
    )
    return sessions.select(
        F.col("id").cast("bigint").alias("user_id"),
        "session_no",
        *SESSION_COLUMNS[1:],
        F.col("closed").alias("purchased"),
    )


def sessionize_normalized_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize by normalized key, ignoring case, surrounding punctuation and Unicode form."""
    sessions = sessionize_by_normalized_key(inputs.events(spark, data_dir), clean_key)
    return sessions.select(*SESSION_COLUMNS, "num_spellings")


def sample_whole_sessions(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all sessions for a deterministic key sample; sampling events would break sessions."""
    sampled_events = sample_keys(inputs.events(spark, data_dir), share, seed)
    return sessionize(sampled_events).select(*SESSION_COLUMNS)


def daily_session_load(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Build a stored table of all sessions incrementally, one arrival date at a time.

    Pass the ``table_path`` of an earlier run to resume from the first date not yet loaded. Each
    date is loaded only once, so the input should contain only complete days.
    """
    store = SessionStore(spark, table_path or new_folder_path(spark, "daily-sessions"))
    events = inputs.read_events(spark, data_dir)
    for epoch_day, daily_events in iter_partitions_by(
        events, period_index("arrived_ms", DAY_MS)
    ):
        store.load_day(daily_events, epoch_day_to_date(epoch_day))
    return store.sessions().select(*SESSION_COLUMNS, "first_load", "last_load")
