"""Jobs that measure how late events, clock skew and restarts affect sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lulltrack.functions.clock import DAY_MS
from lulltrack.operators import lateness
from lulltrack.operators.sessions import SESSION_COLUMNS
from lulltrack.operators.triggers import compute_restart_losses
from lulltrack.operators.update_log import compute_expiry_lags
from lulltrack.plans import inputs
from lulltrack.sources.datasets import read_table


def watermark_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that a 10-second watermark would drop under event-time sessionization."""
    late_df = lateness.find_events_behind_watermark(
        inputs.read_events(spark, data_dir, keep=["event_id"])
    )
    return late_df.select("event_id", "id", "event_ms", "arrived_ms", "behind_ms")


def feed_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival delay statistics per feed, to help choose the allowed lateness."""
    records_df = read_table(spark, data_dir, "session_events").filter(
        F.col("event_time").isNotNull()
    )
    events_df = records_df.select(
        "feed_id",
        F.unix_millis("event_time").alias("event_ms"),
        F.unix_millis("arrived_at").alias("arrived_ms"),
    )
    profile_df = lateness.profile_delays(events_df, "feed_id")
    return profile_df.join(
        read_table(spark, data_dir, "feeds"), "feed_id", "left"
    ).select(
        "feed_id", "endpoint", "num_events", "num_early", "num_late", "p50_ms", "p99_ms"
    )


def late_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions created, extended or merged by late events, to correct published results."""
    corrections_df = lateness.compute_late_corrections(
        inputs.read_events(spark, data_dir)
    )
    return corrections_df.select(*SESSION_COLUMNS, "num_late", "num_replaced", "kind")


def arrival_vs_event_time_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrival-time and event-time sessions for each key."""
    return lateness.compare_arrival_and_event_sessions(
        inputs.read_events(spark, data_dir)
    )


def restart_cut_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions and events each restart would have affected had the job lost its state."""
    return compute_restart_losses(
        inputs.arrivals(spark, data_dir), inputs.fired(spark, data_dir)
    )


def sessionize_repaired_times(
    spark: SparkSession, data_dir: str, max_delay_ms: int = 30 * DAY_MS
) -> DataFrame:
    """Sessionize events, using arrival time if the event time is in the future or too old."""
    sessions_df = lateness.sessionize_repaired(
        inputs.read_events(spark, data_dir), max_delay_ms
    )
    return sessions_df.select(*SESSION_COLUMNS, "num_repaired")


def expiry_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly statistics on the lag between session deadline and expiry, to detect stalls."""
    updates_df = read_table(spark, data_dir, "session_updates")
    return compute_expiry_lags(updates_df, inputs.fired(spark, data_dir))
