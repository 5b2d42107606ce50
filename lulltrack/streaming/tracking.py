"""The whole job in one call: a stream of lines in, a table of each word's latest session out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lulltrack.defaults import IDLE_TIMEOUT_MS
from lulltrack.operators.events import require_columns, to_word_events
from lulltrack.operators.ticks import TickClock
from lulltrack.sources.lines import LINE_SCHEMA
from lulltrack.streaming.arrival_clock import ArrivalClockJob, with_heartbeat
from lulltrack.streaming.reorder import ReorderingJob
from lulltrack.streaming.runner import LIVE, RunOptions
from lulltrack.streaming.sinks import create_catalog_mirror, session_table
from lulltrack.streaming.wall_clock import WallClockJob

CLOCKS = ("arrival", "heartbeat", "wall")


def track_lines(
    lines: DataFrame,
    table_path: str,
    *,
    clock: str = "arrival",
    idle_ms: int = IDLE_TIMEOUT_MS,
    delay_ms: int | None = None,
    reset: bool = False,
    log_path: str | None = None,
    progress_path: str | None = None,
    catalog_table: str | None = None,
    partitions: int | None = None,
    options: RunOptions = LIVE,
) -> StreamingQuery:
    """Sessionize the words of ``lines`` (``line, arrived_at``) into the table at ``table_path``.

    The table is created if it does not exist; otherwise the job resumes from its checkpoint.
    ``reset`` instead truncates the table and discards the open sessions and progress.

    The 'arrival' clock expires sessions by the lines' arrival times; with ``delay_ms`` it waits
    that long for out-of-order lines. The other two use processing time: 'wall' with timers in
    Spark's state store, and 'heartbeat' with ticks, which needs no Python on the executors.
    ``partitions`` sets the number of state partitions for 'wall' on its first start.

    Updates are also appended to ``log_path`` and per-batch metrics to ``progress_path``, if given.
    ``catalog_table`` is kept in sync with the table by a MERGE in every micro-batch, so that other
    tools can query the sessions by table name; ``reset`` truncates it too.
    """
    if lines is None or not lines.isStreaming:
        raise ValueError("tracking needs a stream of lines")
    if clock not in CLOCKS:
        raise ValueError(f"the clock is one of {CLOCKS}, not {clock!r}")
    if delay_ms is not None and clock != "arrival":
        raise ValueError("only the arrival clock waits for lines that are out of order")
    if partitions is not None and clock != "wall":
        raise ValueError("only the wall clock keeps its sessions in state partitions")
    require_columns(lines, LINE_SCHEMA)
    spark = lines.sparkSession
    if reset:
        session_table(spark, table_path).reset()
    outputs = {"log_path": log_path, "progress_path": progress_path}
    if catalog_table:
        outputs["mirror"] = create_catalog_mirror(
            session_table(spark, table_path), catalog_table, reset
        )
    if clock == "wall":
        job = WallClockJob(spark, table_path, idle_ms, partitions=partitions, **outputs)
        return job.start(to_word_events(lines), options)
    events = to_word_events(lines, keep_wordless=True)
    tick_clock = TickClock(idle_ms=idle_ms)
    if delay_ms is not None:
        return ReorderingJob(spark, table_path, delay_ms, tick_clock, **outputs).start(
            events, options
        )
    job = ArrivalClockJob(spark, table_path, tick_clock, **outputs)
    return job.start(
        with_heartbeat(events) if clock == "heartbeat" else events, options
    )
