from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lulltrack.operators.events import to_events_or_placeholders
from lulltrack.operators.ticks import TickClock
from lulltrack.plans import streams, streams_sql
from lulltrack.streaming.arrival_clock import ArrivalClockJob
from lulltrack.streaming.progress import BatchMetricsCollector
from lulltrack.streaming.runner import CATCH_UP, RunOptions, await_all
from lulltrack.streaming.wall_clock import WallClockJob
from tests.support import (
    EVENT_SCHEMA,
    FileStreamSource,
    to_multiset,
    crash,
    delete_last_commit,
    run_duckdb_query,
    wait_for,
)

RECORD_SCHEMA = "key STRING, at BIGINT, arrival BIGINT"
CLOCK = TickClock(tick_ms=10, idle_ms=20)
METRIC_COLUMNS = (
    "batch_id input_rows skipped_rows sessions_opened sessions_expired upserted_rows open_sessions"
).split()

BATCHES = [
    [(None, 1, 1), ("a", None, 2)],
    [("a", 3, 3), ("a", 3, 3), ("b", 5, 5), ("b", 45, 45), ("c", 46, 46)],
    [(None, 0, 9_000)],
    [("c", 70, 70), (None, None, 71)],
]
EXPECTED_METRICS = [
    (0, 2, 2, 0, 0, 0, 0),
    (1, 5, 0, 4, 2, 3, 2),
    (2, 1, 1, 0, 0, 0, 2),
    (3, 2, 1, 0, 1, 2, 1),
]


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox", RECORD_SCHEMA)


@pytest.fixture
def job(spark, tmp_path):
    return ArrivalClockJob(
        spark, f"{tmp_path}/table", CLOCK, progress_path=f"{tmp_path}/progress"
    )


def start(job, records_df, options=CATCH_UP):
    return job.start(
        to_events_or_placeholders(records_df, "key", "at", "arrival"), options
    )


def test_metrics_are_logged_while_job_runs_and_input_is_read_once(spark, job, inbox):
    listener_count = len(spark.streams._jsqm.listListeners())
    assert job.progress.read().collect() == []
    query = start(job, inbox.deliver(*BATCHES), RunOptions("watched", trigger_ms=50))
    try:
        query.processAllAvailable()
        wait_for(
            lambda: job.progress.read().filter("name = 'watched'").count()
            == len(BATCHES)
        )
    finally:
        query.stop()
    progress_df = job.progress.read()
    assert to_multiset(progress_df.select(METRIC_COLUMNS)) == to_multiset(
        EXPECTED_METRICS
    )
    # Spark counts source rows again each time a micro-batch is evaluated.
    for row in progress_df.collect():
        assert (
            row.source_rows == row.input_rows and 0 <= row.elapsed_ms <= row.trigger_ms
        )
    assert len(spark.streams._jsqm.listListeners()) == listener_count


def test_metrics_are_logged_exactly_once_across_crashes(job, inbox, monkeypatch):
    inbox.deliver(*BATCHES[:2])
    for target, method_name in ((job.progress, "record"), (job.state, "overwrite")):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(target, method_name, crash)
            await_all(start(job, inbox.stream))
    await_all(start(job, inbox.stream))
    delete_last_commit(job.checkpoint)
    await_all(start(job, inbox.deliver(*BATCHES[2:], [])))
    assert to_multiset(job.progress.read().select(METRIC_COLUMNS)) == to_multiset(
        [*EXPECTED_METRICS, (4, 0, 0, 0, 0, 0, 1)]
    )


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr("lulltrack.streaming.progress._REPORT_WAIT_S", 0.1)
    collector = BatchMetricsCollector()
    observed_df = collector.observe(spark.range(5), input_rows=F.count("*"))
    assert collector.figures() == {"input_rows": 5}
    assert observed_df.count() == 5


def test_progress_log_enabled_later_counts_existing_open_sessions(spark, tmp_path):
    inbox = FileStreamSource(spark, tmp_path / "events", EVENT_SCHEMA)
    table_path = f"{tmp_path}/table"
    await_all(
        WallClockJob(spark, table_path).start(
            inbox.deliver([("a", 1), ("b", 1)]), CATCH_UP
        )
    )
    job = WallClockJob(spark, table_path, progress_path=f"{tmp_path}/progress")
    await_all(job.start(inbox.deliver([("b", 2), ("c", 2), ("c", 3)]), CATCH_UP))
    assert to_multiset(job.progress.read().select(METRIC_COLUMNS)) == to_multiset(
        [(1, 3, 0, 1, 0, 2, 3)]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_daily_progress_log_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    progress_df = streams.stream_progress_log(spark, data_dir).filter("elapsed_ms >= 0")
    assert to_multiset(progress_df.drop("elapsed_ms")) == to_multiset(
        run_duckdb_query(data_dir, streams_sql.UNTIMED_PROGRESS_LOG)
    )
