"""Emit one alert per session, in the micro-batch where its event count reaches a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lulltrack.defaults import IDLE_TIMEOUT_MS
from lulltrack.operators.sessions import (
    cell_index,
    assign_session_numbers,
    aggregate_to_cells,
    aggregate_sessions,
)
from lulltrack.sources.stored_table import BatchId, StoredTable
from lulltrack.sources.workspace import held
from lulltrack.streaming.arrival_clock import STATE_RETENTION_S
from lulltrack.streaming.runner import (
    LIVE,
    RunOptions,
    foreach_batch_writer,
    with_materialized_batch,
    start_query,
)

ALERT_SCHEMA = "id STRING, start_ms BIGINT, alert_ms BIGINT"
_OPEN_SESSION_SCHEMA = "id STRING, start_ms BIGINT, end_ms BIGINT, num_events BIGINT"


class AlertJob:
    """Appends an alert to ``path`` when a gap-based session reaches ``threshold`` events.

    Each alert records the session's start time and the time of its ``threshold``-th event.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: int = 50,
        gap_ms: int = IDLE_TIMEOUT_MS,
    ) -> None:
        self.alerts = StoredTable.ensure(spark, path, ALERT_SCHEMA)
        self.state = StoredTable.ensure(
            spark,
            self.alerts.companion("open"),
            _OPEN_SESSION_SCHEMA,
            retention_s=STATE_RETENTION_S,
        )
        self._threshold, self._gap_ms = threshold, gap_ms

    def start(self, events: DataFrame, options: RunOptions = LIVE) -> StreamingQuery:
        """Start the job on a stream of events ordered by ``event_ms``."""
        writer = foreach_batch_writer(
            events.select("id", "event_ms"), with_materialized_batch(self._advance)
        )
        checkpoint = self.alerts.companion("checkpoint")
        return start_query(self.alerts.spark, writer, "alerts", checkpoint, options)

    def _advance(self, events: DataFrame, batch_id: BatchId) -> None:
        if self.state.has_applied(batch_id):
            return
        # A session loaded from state has a null cell, so it sorts before its key's new cells.
        cells_df = aggregate_to_cells(events, self._gap_ms)
        spans_df = self.state.read().unionByName(cells_df, allowMissingColumns=True)
        with held(assign_session_numbers(spans_df, F.col("end_ms") + self._gap_ms)) as (
            sessionized_df,
            _,
        ):
            self.alerts.append(self._crossings(sessionized_df, events), batch_id)
            max_event_ms = sessionized_df.agg(F.max("end_ms")).scalar()
            open_sessions_df = aggregate_sessions(sessionized_df).filter(
                F.col("end_ms") + self._gap_ms >= max_event_ms
            )
            self.state.overwrite(open_sessions_df, batch_id)

    def _crossings(self, sessionized_df: DataFrame, events: DataFrame) -> DataFrame:
        """Find the cell where a session's count reaches the threshold, then the event within it."""
        session_window = Window.partitionBy("id", "session_no").orderBy("cell")
        preceding_count = F.sum("num_events").over(session_window) - F.col("num_events")
        threshold_cells_df = sessionized_df.select(
            "id",
            "cell",
            "num_events",
            F.min("start_ms").over(session_window).alias("start_ms"),
            (self._threshold - preceding_count).alias("place"),
        ).filter(F.col("place").between(1, F.col("num_events")))

        # Each task keeps only a cell's first `threshold` events, limiting the shuffle for hot keys.
        rank_in_cell = F.row_number().over(
            Window.partitionBy("id", "cell").orderBy("alert_ms")
        )
        first_events_df = (
            events.select("id", F.col("event_ms").alias("alert_ms"))
            .withColumn("cell", cell_index("alert_ms", self._gap_ms))
            .withColumn("place", rank_in_cell)
            .filter(F.col("place") <= self._threshold)
        )
        return threshold_cells_df.join(first_events_df, ["id", "cell", "place"])
