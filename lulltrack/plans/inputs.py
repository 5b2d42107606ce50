"""Read the input tables and convert them to the schemas the operators expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lulltrack.functions.clock import HOUR_MS
from lulltrack.operators.events import to_keyed_events
from lulltrack.operators.triggers import firings
from lulltrack.sources.datasets import read_table

# Visitors in the ``events`` table can be inactive for hours, so they get a longer idle timeout.
VISIT_IDLE_MS = 6 * HOUR_MS


def as_events(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert ``session_events`` rows to keyed events with both event time and arrival time."""
    return to_keyed_events(records, "session_id", "event_time", "arrived_at", keep)


def as_arrival_events(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert ``session_events`` rows to keyed events, using arrival time as the event time."""
    return to_keyed_events(records, "session_id", "arrived_at", "arrived_at", keep)


def events(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Read ``session_events`` as keyed events with the sender's event time."""
    records = read_table(spark, data_dir, "session_events")
    return to_keyed_events(records, "session_id", "event_time", keep=keep)


def read_events(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    return as_events(read_table(spark, data_dir, "session_events"), keep)


def arrivals(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    return as_arrival_events(read_table(spark, data_dir, "session_events"), keep)


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``events`` table as events keyed by user."""
    records = read_table(spark, data_dir, "events")
    return to_keyed_events(
        records, "user_id", "ts", keep=["event_id", "event_type", "value"]
    )


def fired(spark: SparkSession, data_dir: str) -> DataFrame:
    return firings(read_table(spark, data_dir, "trigger_log"))
