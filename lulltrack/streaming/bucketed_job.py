"""Streaming session job backed by Spark's state store, with restore, repartitioning and audit."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lulltrack.operators.ticks import TickClock
from lulltrack.sources.stored_table import BatchId
from lulltrack.sources.workspace import materialize, summarized
from lulltrack.streaming import state_history
from lulltrack.streaming.buckets import CHANGE_SCHEMA, UPDATE_SCHEMA, tick_clock_updates
from lulltrack.streaming.handover import CheckpointManager
from lulltrack.streaming.progress import BatchMetricsCollector, ProgressLog
from lulltrack.streaming.runner import (
    LIVE,
    BatchHandler,
    RunOptions,
    await_all,
    foreach_batch_writer,
    start_query,
    stateful_query_settings,
)
from lulltrack.streaming.sinks import (
    ensure_optional_log_table,
    session_table,
    upsert_and_mirror,
)

ARCHIVE_SCHEMA = "id STRING, start_ms BIGINT, duration_ms BIGINT, num_events BIGINT"

# Batch IDs restart at 0 for each checkpoint, so the log also records the checkpoint name.
LOG_SCHEMA = f"checkpoint STRING, batch_id BIGINT, {UPDATE_SCHEMA}"


class BucketedJob(ABC):
    """Base class for jobs that upsert each key's latest session into the table at ``table_path``.

    Optional outputs: ``archive_path`` receives each closed session exactly once, ``log_path``
    every update, and ``progress_path`` the metrics of each micro-batch. ``mirror`` is called with
    the rows of every upsert; see ``upsert_and_mirror``.

    ``partitions`` and ``buckets`` set the state layout on the first start; use ``move`` to change
    it later. A bucket is rewritten in full on every change and a task holds all of its buckets, so
    allow about one partition per million open sessions. ``settings`` holds additional Spark
    configuration for the query.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        *,
        archive_path: str | None = None,
        log_path: str | None = None,
        progress_path: str | None = None,
        mirror: BatchHandler | None = None,
        partitions: int | None = None,
        buckets: int | None = None,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        self.table = session_table(spark, table_path)
        self.archive = ensure_optional_log_table(spark, archive_path, ARCHIVE_SCHEMA)
        self.log = ensure_optional_log_table(spark, log_path, LOG_SCHEMA)
        self.progress = ProgressLog(spark, progress_path) if progress_path else None
        self.checkpoints = CheckpointManager(self.table, partitions, buckets)
        self._spark = spark
        self._mirror = mirror
        self._settings = dict(settings or {})
        self._query: StreamingQuery | None = None

    def start(self, events: DataFrame, options: RunOptions = LIVE) -> StreamingQuery:
        """Start the job on an event stream, resuming from its checkpoint.

        A restart triggers a micro-batch immediately, so overdue sessions expire even without input.
        """
        if self.checkpoints.must_skip:
            await_all(
                self._start(events.filter(F.lit(False)), RunOptions(one_batch=True))
            )
        self._query = self._start(events, options)
        return self._query

    def restore(self, table: DataFrame, open_sessions: DataFrame) -> None:
        """Initialize the job from snapshots of the session table and the open sessions.

        ``open_sessions`` has the columns ``id, num_events, start_ms, end_ms, deadline_ms``. The
        first micro-batch loads them into state and upserts them into the table, marking overdue
        ones as expired. Until then, calling this again replaces the previous snapshots.
        """
        self._require_stopped()
        self.checkpoints.begin_with(open_sessions)
        self.table.overwrite(table)

    def move(self, partitions: int, buckets: int | None = None) -> None:
        """Repartition the state of a stopped job, preserving session aggregates and deadlines.

        Restart the job on the same stream afterwards; earlier rows are not reprocessed. The input
        stream must be stateless, because upstream state is not migrated.
        """
        self._require_stopped()
        self.checkpoints.move(partitions, buckets)

    def open_sessions(self) -> DataFrame:
        """Return the job's open sessions, including their ``deadline_ms``."""
        return self.checkpoints.open_sessions()

    def audited_changes(
        self, first: int | None = None, last: int | None = None
    ) -> DataFrame:
        """Return the ``state_changes`` for a batch range, validated against the update log."""
        if self.log is None:
            raise ValueError("this job keeps no log of its updates")
        if self.checkpoints.last_batch is None:
            return self._spark.createDataFrame([], CHANGE_SCHEMA)
        path = self.checkpoints.path
        retained_history = state_history.history(self._spark, path)
        batch_range = state_history.resolve_batch_range(retained_history, first, last)
        changes = materialize(
            state_history.state_changes(self._spark, path, *batch_range), "changes"
        )
        is_current_checkpoint = (
            F.col("checkpoint") == self.checkpoints.layout.checkpoint
        )
        updates = self.log.read().filter(
            is_current_checkpoint & F.col("batch_id").between(*batch_range)
        )
        if mismatch := state_history.find_mismatches(changes, updates).first():
            raise RuntimeError(
                f"the saved state and the updates disagree: {mismatch.asDict()}"
            )
        return changes

    @abstractmethod
    def _updates(
        self, events: DataFrame, initial_state: DataFrame, buckets: int
    ) -> DataFrame:
        """Build the stream of session updates using this job's clock."""

    def _start(self, events: DataFrame, options: RunOptions) -> StreamingQuery:
        initial_state = self.checkpoints.prepare_start()
        layout = self.checkpoints.layout
        return start_query(
            self._spark,
            foreach_batch_writer(
                self._updates(events, initial_state, layout.buckets),
                self._store,
                "update",
            ),
            "sessions",
            self.checkpoints.path,
            options,
            stateful_query_settings(options) | self._settings,
            partitions=layout.partitions,
            progress=self.progress,
        )

    def _require_stopped(self) -> None:
        if self._query is not None and self._query.isActive:
            raise RuntimeError("stop the job first")

    def _store(self, updates: DataFrame, batch: BatchId) -> None:
        """Compute a micro-batch once and write it to each sink.

        Every write is idempotent on replay, so the order of the writes does not matter.
        """
        collector = BatchMetricsCollector()
        with summarized(updates, **_progress_aggregates()) as (updates, metrics):
            if self.archive and metrics["sessions_expired"]:
                self.archive.append(updates.filter("expired"), batch)
            if metrics.pop("count"):
                self._append_to_log(updates, batch)
                upsert_and_mirror(
                    self.table, updates.filter("latest"), batch, self._mirror
                )
        if self.progress:
            metrics["open_sessions"] = self._open_before(batch) + metrics.pop("growth")
            self.progress.record(
                batch, skipped_rows=0, elapsed_ms=collector.elapsed_ms(), **metrics
            )

    def _append_to_log(self, updates: DataFrame, batch: BatchId) -> None:
        if self.log:
            checkpoint = F.lit(self.checkpoints.layout.checkpoint)
            batch_id = F.lit(batch.number)
            log_df = updates.withColumns(
                {"checkpoint": checkpoint, "batch_id": batch_id}
            )
            self.log.append(log_df, batch)

    def _open_before(self, batch: BatchId) -> int:
        if batch.number == 0:
            return 0
        if previous_metrics := self.progress.recorded(
            batch._replace(number=batch.number - 1)
        ):
            return previous_metrics["open_sessions"]
        path = self.checkpoints.path
        return state_history.read_open_sessions(
            self._spark, path, batch.number - 1
        ).count()


class TickStateJob(BucketedJob):
    """Expires sessions on arrival-time ticks, so results are deterministic.

    Unlike ``ArrivalClockJob``, it treats a tick as complete when its micro-batch ends. A session
    due in that tick is evicted from state and is not resumed by later data for the same tick.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        clock: TickClock = TickClock(),
        **options,
    ) -> None:
        super().__init__(spark, table_path, **options)
        self._clock = clock

    def _updates(
        self, events: DataFrame, initial_state: DataFrame, buckets: int
    ) -> DataFrame:
        return tick_clock_updates(events, buckets, self._clock, initial_state)


def _progress_aggregates() -> dict[str, Column]:
    return {
        "clock_ms": F.max("clock_ms"),
        "input_rows": F.zeroifnull(F.sum("new_events")),
        "sessions_opened": F.count_if("opened"),
        "sessions_expired": F.count_if("expired"),
        "upserted_rows": F.count_if("latest"),
        "growth": F.count_if(~F.col("was_held")) - F.count_if("expired"),
    }
