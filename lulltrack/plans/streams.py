"""Streaming jobs that run over stored tables until all input has been processed.

Where order matters, the table is replayed in several batches and the job is stopped and
restarted between them. Each function returns its job's persisted output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lulltrack.defaults import BATCH_BYTES, LATENESS_MS
from lulltrack.functions.clock import DAY_MS, to_epoch_ms, period_index, utc_date
from lulltrack.functions.text import words
from lulltrack.operators.events import (
    explode_block_lines,
    to_events_or_placeholders,
    to_word_events,
)
from lulltrack.operators.session_store import SessionStore
from lulltrack.operators.sessions import SESSION_COLUMNS
from lulltrack.operators.upkeep import assert_state_matches_table
from lulltrack.plans import inputs
from lulltrack.sources.datasets import read_table, stream_table, table_size_bytes
from lulltrack.sources.growing import tail_lines
from lulltrack.sources.lines import write_text_files, stream_text_file_lines
from lulltrack.sources.replay import (
    append_text,
    replay_in_batches,
    replay_by_value,
    split_into_ranges,
)
from lulltrack.sources.stored_table import StoredTable
from lulltrack.sources.workspace import new_folder_path, new_scratch_folder
from lulltrack.streaming import event_time, repeats, silence
from lulltrack.streaming.alerts import AlertJob
from lulltrack.streaming.arrival_clock import ArrivalClockJob
from lulltrack.streaming.bucketed_job import TickStateJob
from lulltrack.streaming.reorder import ReorderingJob
from lulltrack.streaming.rollups import HourlyRollupJob
from lulltrack.streaming.runner import (
    CATCH_UP,
    RunOptions,
    await_all,
    partitions_for_keys,
    partitions_for_bytes,
    stop_when_drained,
)
from lulltrack.streaming.sinks import session_table, start_upserts
from lulltrack.streaming.spool import LineSpool
from lulltrack.streaming.tracking import track_lines
from lulltrack.streaming.wall_clock import WallClockJob

LONGER_THAN_A_RUN_MS = 365 * DAY_MS

_WHOLE_STATE_HISTORY = {"spark.sql.streaming.minBatchesToRetain": str(2**31 - 1)}
_ONLY_ON_INPUT = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
_EAGERLY = RunOptions(trigger_ms=100)


def stream_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream text lines into a table of each word's latest session and its expiry status."""
    path = new_folder_path(spark, "sessions")
    for lines in _replay_lines(read_table(spark, data_dir, "raw_lines")):
        await_all(track_lines(lines, path, options=CATCH_UP))
    return StoredTable(spark, path).read()


def stream_event_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's latest session, with expiry by arrival time and duration by event time."""
    job = ArrivalClockJob(spark, new_folder_path(spark, "sessions"))
    for records in _replay_events(spark, data_dir, "session_id", "event_time"):
        await_all(job.start(inputs.as_events(records), CATCH_UP))
    return job.table.read()


def stream_after_backfill(
    spark: SparkSession,
    data_dir: str,
    handover: datetime = datetime(2025, 3, 9, tzinfo=UTC),
) -> DataFrame:
    """Backfill the latest-session table up to ``handover``, then stream the remaining events."""
    records = read_table(spark, data_dir, "session_events")
    is_history = F.col("arrived_at") < F.timestamp_millis(F.lit(to_epoch_ms(handover)))
    job = ArrivalClockJob(spark, new_folder_path(spark, "sessions"))
    job.backfill(inputs.as_events(records.filter(is_history)))
    for stream in replay_in_batches(
        records.filter(~is_history), F.unix_micros("arrived_at"), at_least=1
    ):
        await_all(job.start(inputs.as_events(stream), CATCH_UP))
    return job.table.read()


def stream_session_table_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session table after resuming from a saved table and saved open sessions."""
    job = ArrivalClockJob(spark, new_folder_path(spark, "sessions"))
    job.restore(
        read_table(spark, data_dir, "session_table"),
        read_table(spark, data_dir, "session_state"),
    )
    _run_word_session_job(job, read_table(spark, data_dir, "raw_lines"))
    return job.table.read()


def stream_session_table_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the session table and stream only the lines received since the last run began."""
    path = new_folder_path(spark, "sessions")
    session_table(spark, path).overwrite(read_table(spark, data_dir, "session_table"))

    last_run_start = F.min_by(
        F.unix_micros("fired_at"), F.struct(-F.col("run_id"), "fired_at")
    )
    reset_us = read_table(spark, data_dir, "trigger_log").agg(last_run_start).first()[0]
    lines_since_reset = read_table(spark, data_dir, "raw_lines").filter(
        F.col("arrived_at") >= F.timestamp_micros(F.lit(reset_us))
    )
    for batch_index, lines in enumerate(_replay_lines(lines_since_reset)):
        await_all(track_lines(lines, path, reset=batch_index == 0, options=CATCH_UP))
    return StoredTable(spark, path).read()


def stream_session_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update log: running totals per active word and one row per expired session."""
    folder = new_folder_path(spark, "updates")
    job = ArrivalClockJob(spark, f"{folder}/sessions", log_path=f"{folder}/log")
    _run_word_session_job(job, read_table(spark, data_dir, "raw_lines"))
    job.finish()
    return job.log.read()


def stream_state_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-tick counts of sessions opened, expired and held in state."""
    folder = new_folder_path(spark, "metrics")
    job = ArrivalClockJob(spark, f"{folder}/sessions", metrics_path=f"{folder}/metrics")
    _run_word_session_job(job, read_table(spark, data_dir, "raw_lines"))
    job.finish()
    job.check_state_size()
    return job.metrics.read()


def stream_open_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open sessions in the stopped job's state, validated against its session table."""
    job = ArrivalClockJob(spark, new_folder_path(spark, "sessions"))
    _run_word_session_job(job, read_table(spark, data_dir, "raw_lines"))
    assert_state_matches_table(job.open_sessions(), job.table.read())
    return job.open_sessions()


def stream_text_to_session_table(
    spark: SparkSession, data_dir: str, idle_ms: int = LONGER_THAN_A_RUN_MS
) -> DataFrame:
    """Stream text files into per-word totals; the default wall-clock timeout outlasts the run."""
    input_dir = new_scratch_folder(spark, "text")
    path = new_folder_path(spark, "sessions")
    blocks = read_table(spark, data_dir, "text_blocks")
    write_text_files(blocks, input_dir)
    keys = explode_block_lines(blocks).select(F.explode(words("line")).alias("id"))
    job_kwargs = {
        "clock": "wall",
        "idle_ms": idle_ms,
        "partitions": partitions_for_keys(keys),
    }
    await_all(
        track_lines(
            stream_text_file_lines(spark, input_dir),
            path,
            options=CATCH_UP,
            **job_kwargs,
        )
    )
    return StoredTable(spark, path).read()


def stream_drain_sessions(
    spark: SparkSession, data_dir: str, idle_ms: int = 100
) -> DataFrame:
    """Run until every session hits its wall-clock timeout, then aggregate the sessions by key."""
    folder = new_folder_path(spark, "drain")
    partitions = partitions_for_keys(inputs.events(spark, data_dir))
    job = WallClockJob(
        spark, f"{folder}/sessions", idle_ms, f"{folder}/archive", partitions=partitions
    )
    for records in _replay_events(spark, data_dir, "session_id", "event_time"):
        stop_when_drained(
            job.start(inputs.as_events(records), RunOptions(trigger_ms=idle_ms))
        )
    archived_totals = (
        job.archive.read()
        .groupBy("id")
        .agg(
            F.sum("num_events").alias("num_events"), F.count("*").alias("num_sessions")
        )
    )
    return archived_totals.join(job.table.read().select("id", "expired"), "id").select(
        "id", "num_events", "expired", "num_sessions"
    )


def stream_timer_state(
    spark: SparkSession, data_dir: str, idle_ms: int = LONGER_THAN_A_RUN_MS
) -> DataFrame:
    """Return the sessions in the wall-clock job's state store, validated against its table."""
    partitions = partitions_for_keys(
        to_word_events(read_table(spark, data_dir, "raw_lines"))
    )
    job = WallClockJob(
        spark, new_folder_path(spark, "sessions"), idle_ms, partitions=partitions
    )
    await_all(
        job.start(to_word_events(stream_table(spark, data_dir, "raw_lines")), CATCH_UP)
    )
    assert_state_matches_table(job.open_sessions(), job.table.read())
    return job.open_sessions().select("id", "num_events", "end_ms")


def stream_expiry_after_restart(
    spark: SparkSession, data_dir: str, idle_ms: int = 1
) -> DataFrame:
    """Return archived totals per key after a restart with no new input expires every session."""
    folder = new_folder_path(spark, "restart")
    path = f"{folder}/sessions"
    archive_path = f"{folder}/archive"
    partitions = partitions_for_keys(inputs.events(spark, data_dir))
    job = WallClockJob(
        spark, path, idle_ms, archive_path, moving_start=True, partitions=partitions
    )
    events = inputs.as_events(stream_table(spark, data_dir, "session_events"))
    await_all(job.start(events, CATCH_UP))
    stop_when_drained(job.start(events, _EAGERLY))
    archived_totals = (
        job.archive.read()
        .groupBy("id")
        .agg(
            F.sum("num_events").alias("num_events"),
            F.min("start_ms").alias("start_ms"),
            F.max(F.col("start_ms") + F.col("duration_ms")).alias("end_ms"),
        )
    )
    return archived_totals.join(
        job.table.read().select("id", "expired"), "id", "full_outer"
    )


def stream_state_handover(
    spark: SparkSession,
    data_dir: str,
    move_at: datetime = datetime(2025, 3, 7, tzinfo=UTC),
    idle_ms: int = LONGER_THAN_A_RUN_MS,
) -> DataFrame:
    """The wall-clock job restored from saved sessions, and later moved to more state partitions.

    ``carried_events`` is the count with which a key's open session went through the move.
    """
    saved_state = read_table(spark, data_dir, "session_state")
    arrivals = inputs.arrivals(spark, data_dir).select("id", "event_ms")
    partitions = partitions_for_keys(saved_state, arrivals)
    job = WallClockJob(
        spark, new_folder_path(spark, "sessions"), idle_ms, partitions=partitions
    )
    job.restore(read_table(spark, data_dir, "session_table"), saved_state)
    # The first run has no input, and only lets the overdue timers fire.
    run_index_col = F.when(F.col("event_ms") < to_epoch_ms(move_at), 1).otherwise(2)
    for run_index, events in enumerate(
        replay_by_value(arrivals, run_index_col, range(3), many=False)
    ):
        if run_index == 2:
            job.move(job.checkpoints.layout.partitions * 3 // 2 + 1)
            migrated_counts = job.open_sessions().select(
                "id", F.col("num_events").alias("carried_events")
            )
        await_all(job.start(events, CATCH_UP))
    return (
        job.table.read().join(migrated_counts, "id", "left").fillna(0, "carried_events")
    )


def stream_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that each daily micro-batch added, updated or removed in the state.

    Changes are read from the state store's history and must match the job's update log.
    """
    folder = new_folder_path(spark, "state-changes")
    lines = (
        read_table(spark, data_dir, "raw_lines").select("line", "arrived_at").dropna()
    )
    job = TickStateJob(
        spark,
        f"{folder}/sessions",
        log_path=f"{folder}/log",
        partitions=partitions_for_keys(to_word_events(lines)),
        settings=_WHOLE_STATE_HISTORY,
    )
    for daily_lines in _replay_by_day(lines):
        await_all(job.start(to_word_events(daily_lines, keep_wordless=True), CATCH_UP))
    arrival_date = utc_date(F.max("clock_ms")).alias("arrival_date")
    batch_dates = job.log.read().groupBy("batch_id").agg(arrival_date)
    return batch_dates.join(job.audited_changes(), "batch_id").drop("batch_id")


def stream_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts, session counts and elapsed time logged for each daily micro-batch."""
    folder = new_folder_path(spark, "progress")
    job = ArrivalClockJob(
        spark, f"{folder}/sessions", progress_path=f"{folder}/progress"
    )
    columns = ["session_id", "event_time", "arrived_at"]
    for daily_records in _replay_by_day(
        read_table(spark, data_dir, "session_events").select(columns)
    ):
        await_all(
            job.start(to_events_or_placeholders(daily_records, *columns), CATCH_UP)
        )
    return job.progress.read().select(
        utc_date("last_arrival_ms").alias("arrival_date"),
        "batch_id",
        "input_rows",
        "skipped_rows",
        "sessions_opened",
        "upserted_rows",
        "open_sessions",
        "elapsed_ms",
    )


def stream_reordered_session_table(
    spark: SparkSession, data_dir: str, delay_ms: int = LATENESS_MS
) -> DataFrame:
    """Return each key's latest event-time session, buffering events to process them in order."""
    job = ReorderingJob(spark, new_folder_path(spark, "sessions"), delay_ms)
    for records in _replay_events(
        spark, data_dir, "session_id", "event_time", at_least=3
    ):
        await_all(job.start(inputs.as_events(records), CATCH_UP))
    return job.table.read()


def stream_growing_files(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Tail one file per feed and return every line with its byte offset and read time.

    The blocks are appended in four chunks, the third while the job is stopped.
    """
    input_dir = new_scratch_folder(spark, "feeds")
    spool = LineSpool(spark, new_folder_path(spark, "spool"))
    start = partial(spool.start, input_dir, _EAGERLY, batch_bytes=batch_bytes)
    _run_while_files_grow(read_table(spark, data_dir, "text_blocks"), input_dir, start)
    return spool.read().select(
        F.split_part("file", F.lit("."), F.lit(2)).try_cast("bigint").alias("feed_id"),
        "byte_offset",
        "line",
        F.unix_millis("arrived_at").alias("read_ms"),
    )


def stream_followed_session_table(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Tail files into per-word totals, measuring session duration from each line's timestamp.

    The job is stopped and restarted partway through, and its wall-clock timeout outlasts the run.
    """
    input_dir = new_scratch_folder(spark, "feeds")
    path = new_folder_path(spark, "sessions")
    partitions = partitions_for_bytes(
        spark, table_size_bytes(spark, data_dir, "text_blocks")
    )
    job = WallClockJob(
        spark,
        path,
        LONGER_THAN_A_RUN_MS,
        partitions=partitions,
        settings=_ONLY_ON_INPUT,
    )
    events = to_word_events(tail_lines(spark, input_dir, batch_bytes=batch_bytes))
    start = partial(job.start, events, _EAGERLY)
    _run_while_files_grow(read_table(spark, data_dir, "text_blocks"), input_dir, start)
    return job.table.read()


def stream_upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of update batches into the session table and return the result."""
    existing_sessions = read_table(spark, data_dir, "session_table")
    table = StoredTable.holding(
        existing_sessions.withColumn("batch_id", F.lit(None).cast("bigint")),
        new_folder_path(spark, "sessions"),
        ["id"],
    )
    for updates in replay_in_batches(
        read_table(spark, data_dir, "session_updates"), F.col("batch_id")
    ):
        await_all(start_upserts(updates, table, CATCH_UP))
    return table.read().drop("batch_id")


def stream_update_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cumulative updates into hourly counts of new events, opened and expired sessions."""
    job = HourlyRollupJob(
        spark, new_folder_path(spark, "hours"), inputs.fired(spark, data_dir)
    )
    for updates in replay_in_batches(
        read_table(spark, data_dir, "session_updates"), F.col("batch_id")
    ):
        await_all(job.start(updates, CATCH_UP))
    return job.hours.read()


def stream_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each text block into lines, each carrying the block's arrival time."""
    folder = new_folder_path(spark, "lines")
    blocks = stream_table(spark, data_dir, "text_blocks")
    await_all(repeats.start_line_splitting(blocks, folder, CATCH_UP))
    return repeats.read_split_lines(spark, folder)


def stream_sessions_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each event-time session once, when the 10-second watermark finalizes it."""
    job = event_time.EventTimeJob(spark, new_folder_path(spark, "event-time"))
    for records in _replay_events(
        spark, data_dir, "event_id", "session_id", "event_time"
    ):
        await_all(*job.start(inputs.as_events(records, keep=["event_id"]), CATCH_UP))
    return job.sessions()


def stream_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct keys in 180-second windows that slide every minute."""
    table = event_time.ensure_active_keys_table(
        spark, new_folder_path(spark, "active-keys")
    )
    for records in _replay_events(spark, data_dir, "session_id", "event_time"):
        await_all(
            event_time.start_active_keys(inputs.as_events(records), table, CATCH_UP)
        )
    return table.read()


def stream_dedup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of all sessions, deduplicating events across retries and late arrivals."""
    store = SessionStore(spark, new_folder_path(spark, "all-sessions"))
    for records in _replay_events(
        spark, data_dir, "event_id", "session_id", "event_time"
    ):
        await_all(repeats.start_session_merges(records, store, CATCH_UP))
    return store.sessions().select(*SESSION_COLUMNS)


def stream_session_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per session when its 50th event arrives."""
    job = AlertJob(spark, new_folder_path(spark, "alerts"))
    for records in _replay_events(spark, data_dir, "session_id"):
        await_all(job.start(inputs.as_arrival_events(records), CATCH_UP))
    return job.alerts.read()


def stream_feed_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period of feed inactivity longer than 180 seconds, and when the feed resumed."""
    table = silence.silence_table(spark, new_folder_path(spark, "silences"))
    feeds = read_table(spark, data_dir, "feeds")
    for records in _replay_events(spark, data_dir, "feed_id"):
        await_all(silence.start_silence_watch(records, feeds, table, CATCH_UP))
    return table.read()


def _run_while_files_grow(
    blocks: DataFrame, folder: str, start: Callable[[], StreamingQuery]
) -> None:
    """Append blocks to one file per feed in four chunks, the third while the query is stopped."""
    chunks = split_into_ranges(
        blocks.dropna(subset="payload"), F.unix_micros("arrived_at"), 4
    )

    def append_chunk(chunk: DataFrame) -> None:
        file_name = F.format_string("feed.%s.log", "feed_id")
        # Duplicate blocks have the same arrival time, so deduplicating per chunk is sufficient.
        append_text(chunk.distinct(), folder, file_name, ["arrived_at", "block_id"])

    for chunks_while_stopped, chunks_while_running in (
        ([], chunks[:2]),
        (chunks[2:3], chunks[3:]),
    ):
        for chunk in chunks_while_stopped:
            append_chunk(chunk)
        query = start()
        try:
            for chunk in chunks_while_running:
                query.processAllAvailable()
                append_chunk(chunk)
            query.processAllAvailable()
        finally:
            query.stop()


def _run_word_session_job(job: ArrivalClockJob, lines: DataFrame) -> None:
    for line_stream in _replay_lines(lines):
        await_all(job.start(to_word_events(line_stream, keep_wordless=True), CATCH_UP))


def _replay_lines(lines: DataFrame) -> Iterator[DataFrame]:
    return replay_in_batches(
        lines.select("line", "arrived_at"), F.unix_micros("arrived_at")
    )


def _replay_by_day(rows: DataFrame) -> Iterator[DataFrame]:
    return replay_by_value(rows, period_index(F.unix_millis("arrived_at"), DAY_MS))


def _replay_events(
    spark: SparkSession, data_dir: str, *columns: str, at_least: int = 2
) -> Iterator[DataFrame]:
    records = read_table(spark, data_dir, "session_events").select(
        *columns, "arrived_at"
    )
    return replay_in_batches(records, F.unix_micros("arrived_at"), at_least=at_least)
