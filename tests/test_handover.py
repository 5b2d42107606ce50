"""Restoring the wall-clock job, waking its timers, and moving it to other state partitions."""

from __future__ import annotations

import time

import pytest

from lulltrack.functions.clock import DAY_MS
from lulltrack.operators.ticks import TickClock
from lulltrack.streaming.bucketed_job import TickStateJob
from lulltrack.streaming.buckets import SESSION_STATE_SCHEMA
from lulltrack.streaming.handover import CheckpointManager
from lulltrack.streaming.runner import (
    CATCH_UP,
    RunOptions,
    await_all,
    stop_when_drained,
)
from lulltrack.streaming.state_history import history
from lulltrack.streaming.wall_clock import WallClockJob
from tests.support import (
    DELIVERED_EVENT_SCHEMA,
    EVENT_SCHEMA,
    SESSION_ROW_SCHEMA,
    FileStreamSource,
    to_multiset,
    crash,
    delete_last_commit,
    make_df,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox", EVENT_SCHEMA)


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that creates new instances of the same job, simulating a process restart."""
    return lambda idle_ms=DAY_MS: WallClockJob(
        spark, f"{tmp_path}/table", idle_ms, partitions=2
    )


def epoch_ms_in_days(days: int) -> int:
    return int(time.time() * 1_000) + days * DAY_MS


@pytest.mark.parametrize("options", [CATCH_UP, RunOptions(trigger_ms=50)])
def test_restart_without_input_expires_all_saved_sessions(reopen, inbox, options):
    await_all(reopen(1).start(inbox.deliver([("a", 1), ("a", 4), ("b", 2)]), CATCH_UP))
    job = reopen(1)
    assert job.open_sessions().count() == 2
    stop_when_drained(job.start(inbox.stream, options), timeout_s=120)
    assert to_multiset(job.table.read()) == to_multiset(
        [("a", 3, 2, True), ("b", 0, 1, True)]
    )
    assert job.open_sessions().count() == 0


def test_overdue_restored_sessions_expire_before_pending_input(spark, inbox, tmp_path):
    job = WallClockJob(
        spark, f"{tmp_path}/table", DAY_MS, f"{tmp_path}/archive", partitions=2
    )
    table_df = make_df(
        spark, [("old", 1, 1, False), ("due", 9, 9, False)], SESSION_ROW_SCHEMA
    )
    future_ms = epoch_ms_in_days(30)
    saved = [
        ("due", 3, 0, 5, 6),
        ("back", 4, 0, 5, 6),
        ("open", 2**31 - 1, 10, 90, future_ms),
    ]
    job.restore(
        table_df.limit(0),
        make_df(spark, [("replaced", 1, 0, 0, future_ms)], SESSION_STATE_SCHEMA),
    )
    job.restore(
        table_df,
        make_df(spark, [*saved, ("quiet", 1, 7, 7, future_ms)], SESSION_STATE_SCHEMA),
    )
    await_all(job.start(inbox.deliver([("back", 50), ("open", 3)]), CATCH_UP))

    assert to_multiset(job.table.read()) == to_multiset(
        [("old", 1, 1, False), ("due", 5, 3, True), ("back", 0, 1, False)]
        + [("open", 80, 2**31, False), ("quiet", 0, 1, False)]
    )
    assert to_multiset(job.archive.read()) == to_multiset(
        [("due", 0, 5, 3), ("back", 0, 5, 4)]
    )
    deadlines = {row.id: row.deadline_ms for row in job.open_sessions().collect()}
    assert deadlines.pop("quiet") == future_ms and deadlines["open"] == deadlines[
        "back"
    ] <= epoch_ms_in_days(1)
    with pytest.raises(RuntimeError, match="already run"):
        job.restore(table_df, make_df(spark, saved, SESSION_STATE_SCHEMA))


@pytest.mark.parametrize("saved", [[("a", 1, 0, 0, 5)] * 2, [("a", 1, 0, 0, None)]])
def test_restore_rejects_invalid_saved_sessions(spark, reopen, saved):
    with pytest.raises(ValueError, match="saved session of 'a'"):
        reopen().restore(
            make_df(spark, [], SESSION_ROW_SCHEMA),
            make_df(spark, saved, SESSION_STATE_SCHEMA),
        )


def test_state_migration_preserves_totals_and_deadlines_without_reprocessing(
    spark, reopen, inbox, tmp_path, monkeypatch
):
    keys = [str(i) for i in range(300)]
    stream = inbox.deliver([(key, 5) for key in keys], [(key, 9) for key in keys[:100]])
    await_all(reopen().start(stream, CATCH_UP))
    before = to_multiset(reopen().open_sessions())
    assert history(spark, reopen().checkpoints.path).partitions == 2

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CheckpointManager, "_publish", crash)
        reopen().move(7)
    reopen().move(1)
    reopen().move(5, buckets=11)
    job = reopen()
    assert to_multiset(job.open_sessions()) == before

    # Corrupt the processed files so that any attempt to reread them fails.
    for file in (tmp_path / "inbox").iterdir():
        file.write_bytes(b"not Parquet")
    await_all(job.start(inbox.deliver([("0", 12), ("new", 1)]), CATCH_UP))
    assert history(spark, job.checkpoints.path).partitions == 5
    after = to_multiset(job.open_sessions())
    assert to_multiset(row[:4] for row in after - before) == to_multiset(
        [("0", 3, 5, 12), ("new", 1, 1, 1)]
    )
    assert [row[0] for row in before - after] == ["0"]
    assert job.table.read().groupBy().sum("num_events").first()[0] == 402


def test_state_migration_requires_stopped_job_with_no_uncommitted_batch(reopen, inbox):
    job = reopen()
    await_all(job.start(inbox.deliver([("a", 1)]), CATCH_UP))
    delete_last_commit(job.checkpoints.path)
    with pytest.raises(RuntimeError, match="unfinished"):
        job.move(3)
    query = job.start(inbox.stream)
    try:
        with pytest.raises(RuntimeError, match="stop the job"):
            job.move(3)
    finally:
        query.stop()


def test_tick_job_resumes_after_state_migration(spark, tmp_path):
    inbox = FileStreamSource(spark, tmp_path / "arrivals", DELIVERED_EVENT_SCHEMA)
    job = TickStateJob(spark, f"{tmp_path}/table", TickClock(10, 20), partitions=1)
    await_all(job.start(inbox.deliver([("a", 1, 1), ("b", 2, 2)]), CATCH_UP))
    job.move(3)
    await_all(job.start(inbox.stream, CATCH_UP))
    assert to_multiset(job.open_sessions()) == to_multiset(
        [("a", 1, 1, 1, 30), ("b", 1, 2, 2, 30)]
    )
    await_all(job.start(inbox.deliver([("a", 39, 39)]), CATCH_UP))
    assert to_multiset(job.table.read()) == to_multiset(
        [("a", 38, 2, False), ("b", 0, 1, True)]
    )
