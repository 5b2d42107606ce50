from __future__ import annotations

import random
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle

from lulltrack.functions.clock import DAY_MS
from lulltrack.plans import streams
from lulltrack.sources.lines import LINE_SCHEMA, stream_socket_lines
from lulltrack.streaming.buckets import wall_clock_updates
from lulltrack.streaming.combine import combine_within_partitions
from lulltrack.streaming.runner import (
    CATCH_UP,
    RunOptions,
    await_all,
    stop_when_drained,
)
from lulltrack.streaming.sinks import merge_into_catalog
from lulltrack.streaming.wall_clock import (
    WallClockJob,
    advance_session,
    session_updates,
    start_update_stream,
)
from tests.support import (
    EVENT_SCHEMA,
    SESSION_ROW_SCHEMA,
    FileStreamSource,
    to_multiset,
    delete_last_commit,
    make_df,
    run_duckdb_query,
)


class FakeGroupState:
    def __init__(self, value=None, timed_out=False):
        self.get = value
        self.hasTimedOut = timed_out
        self.timer_ms = None

    @property
    def exists(self):
        return self.get is not None

    def update(self, value):
        self.get = value

    def remove(self):
        self.get = None

    def setTimeoutDuration(self, duration_ms):
        self.timer_ms = duration_ms


def advance(state, *chunks, **options):
    pdfs = [
        pd.DataFrame({"span": [np.array(span) for span in chunk]}) for chunk in chunks
    ]
    (update_pdf,) = advance_session(("a",), pdfs, state, **options)
    return tuple(update_pdf.loc[0, ["duration_ms", "num_events", "expired"]])


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox", EVENT_SCHEMA)


def test_new_session_aggregates_all_chunks():
    state = FakeGroupState()
    assert advance(state, [(2, 100, 300), (1, 50, 50)], [(1, 999, 999)]) == (
        949,
        4,
        False,
    )
    assert (state.get, state.timer_ms) == ((4, 50, 999), 180_000)


@pytest.mark.parametrize("moving_start, duration_ms", [(False, 100), (True, 150)])
def test_new_data_extends_session_and_resets_timeout(moving_start, duration_ms):
    state = FakeGroupState((2**31 - 1, 100, 200))
    assert advance(state, [(1, 50, 60)], moving_start=moving_start) == (
        duration_ms,
        2**31,
        False,
    )
    assert state.timer_ms == 180_000


def test_timeout_expires_session_and_removes_state():
    state = FakeGroupState((3, 100, 200), timed_out=True)
    assert advance(state) == (100, 3, True)
    assert not state.exists and state.timer_ms is None


def test_combine_reduces_hot_key_to_one_row_per_partition(spark):
    df = spark.range(90_000, numPartitions=3).selectExpr(
        "'hot' AS id", "1L AS n", "id AS at"
    )
    assert to_multiset(
        combine_within_partitions(df, ["id"], n="sum", at="max")
    ) == to_multiset(("hot", 30_000, max_at) for max_at in (29_999, 59_999, 89_999))


def test_new_data_overrides_overdue_timeout_and_late_rows_are_kept(inbox, tmp_path):
    outputs = []
    stream = inbox.deliver(
        [("a", 9_000_000)], [("a", 9_000_500)], [("b", 5)], [("a", 7)]
    )
    updates_df = session_updates(stream, idle_ms=1).drop("start_ms")
    checkpoint = str(tmp_path / "checkpoint")
    await_all(
        start_update_stream(
            updates_df,
            lambda df, _: outputs.append(to_multiset(df)),
            checkpoint,
            CATCH_UP,
        )
    )
    assert outputs == [
        to_multiset([("a", 0, 1, False)]),
        to_multiset([("a", 500, 2, False)]),
        to_multiset([("a", 500, 2, True), ("b", 0, 1, False)]),
        to_multiset([("a", 0, 1, False), ("b", 0, 1, True)]),
    ]


def test_bucketed_updates_match_per_key_updates(inbox, tmp_path):
    rng = random.Random(0)
    batch_sizes = (900, 50, 0, 600)
    batches = [
        [(str(rng.randrange(500)), rng.randint(-99, 99)) for _ in range(n)]
        for n in batch_sizes
    ]
    stream = inbox.deliver(*batches)

    def collect_updates(updates_df, name):
        outputs, checkpoint = [], str(tmp_path / name)
        await_all(
            start_update_stream(
                updates_df,
                lambda df, _: outputs.append(to_multiset(df)),
                checkpoint,
                CATCH_UP,
            )
        )
        return outputs

    per_key_df = session_updates(stream, idle_ms=1)
    per_bucket_df = wall_clock_updates(stream, buckets=7, idle_ms=1).select(
        per_key_df.columns
    )
    assert (
        collect_updates(per_bucket_df, "buckets")
        == collect_updates(per_key_df, "keys")
        != []
    )


def test_merge_does_not_duplicate_state_and_replay_is_idempotent(
    spark, inbox, tmp_path
):
    job = WallClockJob(
        spark, str(tmp_path / "table"), DAY_MS, str(tmp_path / "archive")
    )
    query = job.start(inbox.deliver([("a", 1), ("b", 2), ("a", 4)]), CATCH_UP)
    await_all(query)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2

    delete_last_commit(job.table.companion("checkpoint"))
    await_all(job.start(inbox.deliver([("b", 9)]), CATCH_UP))
    assert to_multiset(job.table.read()) == to_multiset(
        [("a", 3, 2, False), ("b", 7, 2, False)]
    )
    assert to_multiset(job.open_sessions().drop("deadline_ms")) == to_multiset(
        [("a", 2, 1, 4), ("b", 2, 2, 9)]
    )


def test_timeouts_fire_without_input_and_each_session_is_archived_once(
    spark, inbox, tmp_path
):
    job = WallClockJob(spark, str(tmp_path / "table"), 1, str(tmp_path / "archive"))
    stream = inbox.deliver([("a", 1), ("a", 3)], [("b", 5)], [("a", 7)])
    stop_when_drained(job.start(stream, RunOptions(trigger_ms=50)), timeout_s=120)
    assert to_multiset(job.archive.read()) == to_multiset(
        [("a", 1, 2, 2), ("b", 5, 0, 1), ("a", 7, 0, 1)]
    )
    assert to_multiset(job.table.read()) == to_multiset(
        [("a", 0, 1, True), ("b", 0, 1, True)]
    )
    assert job.open_sessions().count() == 0


def test_replayed_empty_batch_does_not_mark_job_as_drained(spark, inbox, tmp_path):
    job = WallClockJob(spark, str(tmp_path / "table"), 1, partitions=1)
    await_all(job.start(inbox.deliver([("a", 1)]), CATCH_UP))
    await_all(job.start(inbox.stream, CATCH_UP))
    # Simulate a crash during a no-data micro-batch, which leaves an uncommitted copy of the last offsets.
    offsets_dir = Path(job.checkpoints.path) / "offsets"
    last_batch_id = job.checkpoints.last_batch
    (offsets_dir / str(last_batch_id + 1)).write_text(
        (offsets_dir / str(last_batch_id)).read_text()
    )

    stop_when_drained(
        job.start(inbox.deliver([("b", 2)]), RunOptions(trigger_ms=50)), 120
    )
    assert to_multiset(job.table.read()) == to_multiset(
        [("a", 0, 1, True), ("b", 0, 1, True)]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_text_stream_event_counts_match_word_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = Counter()
    for payload in run_duckdb_query(data_dir, "SELECT payload FROM text_blocks")[
        "payload"
    ].to_pylist():
        *lines, remainder = re.split("\r\n|\n|\r", payload or "")
        for line in lines + [remainder] * bool(remainder):
            expected.update(
                line.rstrip(" ").split(" ") if line.strip(" ") or not line else []
            )

    sessions = streams.stream_text_to_session_table(spark, data_dir).collect()
    assert {row.id: row.num_events for row in sessions} == expected and len(
        sessions
    ) == len(expected)
    assert all(not row.expired and row.duration_ms >= 0 for row in sessions)
    assert all(row.duration_ms == 0 for row in sessions if row.num_events == 1)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_drain_preserves_all_events(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    drained_df = streams.stream_drain_sessions(spark, data_dir)
    expected = """SELECT session_id, count(*), true FROM session_events
                  WHERE session_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1"""
    assert to_multiset(drained_df.drop("num_sessions")) == to_multiset(
        run_duckdb_query(data_dir, expected)
    )
    assert drained_df.where("num_sessions NOT BETWEEN 1 AND num_events").isEmpty()
    assert drained_df.where("num_sessions > 1").isEmpty() == (tables == "empty_dir")


def test_socket_source_matches_line_schema(spark):
    # The socket does not connect until a query starts.
    assert (
        stream_socket_lines(spark, "feed.invalid", 9).dtypes
        == make_df(spark, [], LINE_SCHEMA).dtypes
    )


def test_catalog_merge_resolves_but_is_unsupported_on_parquet_table(spark):
    spark.sql(f"CREATE TABLE plain_sessions ({SESSION_ROW_SCHEMA}) USING parquet")
    with pytest.raises(Exception, match="does not support MERGE INTO TABLE"):
        merge_into_catalog("plain_sessions")(
            make_df(spark, [("a", 0, 1, False)], SESSION_ROW_SCHEMA), None
        )


def test_state_function_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['lulltrack'] = None; pickle.load(sys.stdin.buffer)"
    pickled_func = cloudpickle.dumps(advance_session)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_func, cwd=tmp_path, check=True
    )
