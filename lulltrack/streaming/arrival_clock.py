"""Streaming sessionization that expires sessions based on the arrival times in the data.

The clock is the maximum arrival tick seen so far, so results are deterministic regardless of
micro-batch boundaries, even those in the middle of a tick. This makes the job suitable for
replays and for catching up after downtime.

No rows pass through Python. Each micro-batch is aggregated by key and tick, appended to the open
sessions and processed with the same window functions as a backfill. Sessions that are still open
are saved for the next micro-batch; all others are evicted from the state.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lulltrack.operators.sessions import duration_column
from lulltrack.operators.ticks import (
    OPEN_SESSION_SCHEMA,
    TickClock,
    as_open_sessions,
    get_latest_sessions,
    compute_running_sessions,
    compute_tick_metrics,
    build_tick_updates,
)
from lulltrack.operators.upsert import upsert
from lulltrack.sources.stored_table import BatchId, StoredTable
from lulltrack.sources.workspace import summarized
from lulltrack.streaming.progress import BatchMetricsCollector, ProgressLog
from lulltrack.streaming.runner import (
    LIVE,
    BatchHandler,
    RunOptions,
    foreach_batch_writer,
    start_query,
)
from lulltrack.streaming.sinks import (
    SESSION_TABLE_SCHEMA,
    ensure_optional_log_table,
    session_table,
    upsert_and_mirror,
)

LOG_SCHEMA = f"tick BIGINT, {SESSION_TABLE_SCHEMA}"
METRICS_SCHEMA = (
    "tick BIGINT, num_events BIGINT, active_keys BIGINT, sessions_opened BIGINT, "
    "sessions_expired BIGINT, open_sessions BIGINT"
)

# Only the job itself runs long reads on its state, so superseded versions need little retention.
STATE_RETENTION_S = 300

_RESTORE = BatchId("restore", 0)
_BACKFILL = BatchId("backfill", 0)
_EMPTY_INPUT_METRICS = {"input_rows": 0, "skipped_rows": 0}


def with_heartbeat(events: DataFrame) -> DataFrame:
    """Add null-key heartbeat rows that advance the clock to wall-clock time, even when idle.

    Sessions then expire on wall-clock time, at tick granularity, and results are no longer
    deterministic.
    """
    now_ms = F.unix_millis(F.current_timestamp())
    heartbeats_df = (
        events.sparkSession.readStream.format("rate").option("numPartitions", 1).load()
    )
    return events.select("id", "event_ms", "arrived_ms").union(
        heartbeats_df.select(F.lit(None), now_ms, now_ms)
    )


class ArrivalClockJob:
    """Maintains the latest session for each key in the table at ``table_path``.

    If ``log_path`` or ``metrics_path`` is set, per-tick updates or counts are appended there.
    A tick is appended once it is complete: when a later tick has arrived, or on ``finish``. If
    ``progress_path`` is set, metrics for each micro-batch are logged there. The optional ``mirror``
    handler receives the rows of every upsert, as in ``upsert_and_mirror``.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        clock: TickClock = TickClock(),
        log_path: str | None = None,
        metrics_path: str | None = None,
        progress_path: str | None = None,
        mirror: BatchHandler | None = None,
    ) -> None:
        self.table = session_table(spark, table_path)
        self.log = ensure_optional_log_table(spark, log_path, LOG_SCHEMA)
        self.metrics = ensure_optional_log_table(spark, metrics_path, METRICS_SCHEMA)
        self.progress = ProgressLog(spark, progress_path) if progress_path else None
        self.state = StoredTable.ensure(
            spark,
            self.table.companion("open"),
            OPEN_SESSION_SCHEMA,
            retention_s=STATE_RETENTION_S,
        )
        self.checkpoint = self.table.companion("arrival-checkpoint")
        self._clock, self._mirror = clock, mirror
        saved_clock = TickClock(**self.state.notes.get("clock", asdict(clock)))
        if saved_clock != clock:
            raise ValueError(
                f"the saved state was made with {saved_clock}; reset the table first"
            )

    def restore(self, snapshot_df: DataFrame, open_sessions_df: DataFrame) -> None:
        """Restore from a table snapshot and open sessions (``id, num_events, start_ms, end_ms``).

        Open sessions take precedence on conflict. Repeated calls are no-ops.
        """
        if "now" in self.state.notes and not self.state.has_applied(_RESTORE):
            raise RuntimeError(
                "this job has already run; reset its table before restoring it"
            )
        updates_df = open_sessions_df.select(
            "id", duration_column(), "num_events", F.lit(False).alias("expired")
        )
        self.table.overwrite(upsert(snapshot_df, updates_df), _RESTORE)
        self._save(as_open_sessions(open_sessions_df, self._clock), _RESTORE)

    def backfill(self, events: DataFrame) -> None:
        """Process historical events as one batch, so the stream can start where they end.

        Repeated calls are no-ops.
        """
        self.advance(events, _BACKFILL)

    def start(self, events: DataFrame, options: RunOptions = LIVE) -> StreamingQuery:
        """Start the job on a stream of events in arrival order, resuming from its checkpoint.

        A late event, whose arrival time is behind the clock, is treated as arriving now. A row with
        a null ID is not counted as an event, but advances the clock unless its event time is also
        null.
        """
        writer = foreach_batch_writer(
            events.select("id", "event_ms", "arrived_ms"), self.advance
        )
        spark = events.sparkSession
        checkpoint = self.checkpoint
        return start_query(
            spark, writer, "sessions", checkpoint, options, progress=self.progress
        )

    def finish(self) -> None:
        """Mark the current tick complete. Call after the stream has ended and been stopped."""
        current_tick = self.state.notes.get("now")
        if current_tick is not None:
            state_df = self.state.read().withColumns(
                {"final": F.lit(True), "latest": F.lit(True)}
            )
            self._complete_ticks(state_df, None, current_tick, through=current_tick)

    def open_sessions(self) -> DataFrame:
        """Return the sessions in the state that have not expired."""
        state_df = self.state.read()
        current_tick = self.state.notes.get("now")
        unexpired_df = (
            state_df
            if current_tick is None
            else state_df.filter(F.col("expiry_tick") > current_tick)
        )
        return unexpired_df.select("id", "num_events", "start_ms", "end_ms")

    def check_state_size(self) -> None:
        """Raise if a finished job's state size differs from its reported open session count."""
        if self.metrics is None:
            raise ValueError("this job keeps no metrics")
        reported_count = (
            self.metrics.read().agg(F.max_by("open_sessions", "tick")).first()[0]
        )
        state_count = self.state.read().count()
        if reported_count not in (None, state_count):
            raise RuntimeError(
                f"the metrics report {reported_count} open sessions, the state has {state_count}"
            )

    def advance(self, events: DataFrame, batch_id: BatchId) -> None:
        """Process one micro-batch. State is committed last, so a retry sees the same state."""
        if self.state.has_applied(batch_id):
            return
        collector = BatchMetricsCollector()
        is_skipped = F.isnull("event_ms")
        if self.progress:
            events = collector.observe(
                events,
                last_arrival_ms=F.max("arrived_ms"),
                input_rows=F.count_if(F.isnotnull("id") | is_skipped),
                skipped_rows=F.count_if(is_skipped),
            )
        events = events.withColumn(
            "arrived_ms", F.when(~is_skipped, F.col("arrived_ms"))
        )
        last_complete_tick = self.state.notes.get("complete")
        first_tick = None if last_complete_tick is None else last_complete_tick + 1
        every_tick = bool(self.log or self.metrics)
        running_df = compute_running_sessions(
            events, self._clock, self.state.read(), first_tick, every_tick=every_tick
        )
        is_fresh = F.col("fresh")
        has_key = F.isnotnull("id")
        with summarized(
            running_df,
            has_input=F.bool_or(is_fresh),
            now=F.max(F.when(is_fresh, F.col("tick"))),
            first_change=F.min(F.when(has_key, self._change_tick())),
        ) as (running_df, stats):
            sessions_df = running_df.filter(has_key)
            current_tick = stats["now"]
            if (
                None not in (current_tick, stats["first_change"])
                and stats["first_change"] <= current_tick
            ):
                self._upsert_changes(sessions_df, batch_id, current_tick)
            if self.progress:
                input_metrics = (
                    collector.figures() if stats["has_input"] else _EMPTY_INPUT_METRICS
                )
                batch_metrics = input_metrics | self._session_counts(
                    sessions_df, current_tick
                )
                self.progress.record(
                    batch_id, **batch_metrics, elapsed_ms=collector.elapsed_ms()
                )
            if current_tick is not None:
                self._complete_ticks(
                    sessions_df, batch_id, current_tick, through=current_tick - 1
                )

    def _upsert_changes(
        self, sessions_df: DataFrame, batch_id: BatchId, current_tick: int
    ) -> None:
        """Upsert changes as of ``current_tick``. More data in that tick can still undo an expiry."""
        changed_df = sessions_df.filter(self._change_tick() <= current_tick)
        upsert_and_mirror(
            self.table,
            get_latest_sessions(changed_df, current_tick),
            batch_id,
            self._mirror,
        )

    def _change_tick(self) -> Column:
        """Return the tick when a session's table row next changes, or null if marked expired."""
        previous_tick = self.state.notes.get("now")
        expiry_tick = F.col("expiry_tick")
        is_open_in_table = (
            F.lit(True) if previous_tick is None else expiry_tick > previous_tick
        )
        return F.when(F.col("fresh"), F.col("tick")).when(is_open_in_table, expiry_tick)

    def _session_counts(
        self, sessions_df: DataFrame, current_tick: int | None
    ) -> dict[str, int | None]:
        """Compute a micro-batch's session metrics from the latest row for each key."""
        previous_tick = self.state.notes.get("now")
        current_tick = previous_tick if current_tick is None else current_tick
        counts_df = sessions_df.filter("latest").agg(
            F.zeroifnull(F.sum("openings")).alias("sessions_opened"),
            F.count_if(self._change_tick() <= F.lit(current_tick)).alias(
                "upserted_rows"
            ),
            F.count_if(F.col("expiry_tick") > F.lit(current_tick)).alias(
                "open_sessions"
            ),
        )
        previous_open_count = self.open_sessions().agg(F.count("*")).scalar()
        expired_count = (
            previous_open_count + F.col("sessions_opened") - F.col("open_sessions")
        )
        clock_ms = F.lit(current_tick).cast("bigint") * self._clock.tick_ms
        metrics_df = counts_df.withColumns(
            {"sessions_expired": expired_count, "clock_ms": clock_ms}
        )
        return metrics_df.first().asDict()

    def _complete_ticks(
        self,
        sessions_df: DataFrame,
        batch_id: BatchId | None,
        current_tick: int,
        through: int,
    ) -> None:
        """Append the newly completed ticks and save only the sessions still open after them."""
        last_complete_tick = self.state.notes.get("complete")
        updates_df = build_tick_updates(sessions_df, through, after=last_complete_tick)
        tick_batch_id = BatchId(self.table.generation, through)
        if self.log:
            self.log.append(updates_df, tick_batch_id)
        if self.metrics:
            not_yet_counted = F.col("opened") & (F.col("tick") > last_complete_tick)
            previous_open_count_df = self.state.read().agg(
                F.count("*") - F.count_if(not_yet_counted)
            )
            self.metrics.append(
                compute_tick_metrics(updates_df, previous_open_count_df.scalar()),
                tick_batch_id,
            )
        open_sessions_df = sessions_df.filter(
            F.col("latest") & (F.col("expiry_tick") > through)
        )
        self._save(open_sessions_df, batch_id, now=current_tick, complete=through)

    def _save(
        self, sessions_df: DataFrame, batch_id: BatchId | None, **ticks: int
    ) -> None:
        self.state.overwrite(
            sessions_df, batch_id, {"clock": asdict(self._clock), **ticks}
        )
