from __future__ import annotations

import random
import time
from collections import Counter
from itertools import pairwise

import pytest

from lulltrack.operators.ticks import TickClock
from lulltrack.sources.lines import LINE_SCHEMA
from lulltrack.sources.stored_table import StoredTable
from lulltrack.streaming.arrival_clock import ArrivalClockJob
from lulltrack.streaming.runner import CATCH_UP, RunOptions, await_all
from lulltrack.streaming.tracking import track_lines
from tests.support import (
    DELIVERED_EVENT_SCHEMA,
    SESSION_ROW_SCHEMA,
    FileStreamSource,
    to_multiset,
    delete_last_commit,
    make_df,
    wait_for,
)

SHORT_CLOCK = TickClock(tick_ms=10, idle_ms=20)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox", DELIVERED_EVENT_SCHEMA)


@pytest.fixture
def new_job(spark, tmp_path):
    paths = {
        "log_path": str(tmp_path / "log"),
        "metrics_path": str(tmp_path / "metrics"),
    }
    return lambda clock=SHORT_CLOCK: ArrivalClockJob(
        spark, str(tmp_path / "table"), clock, **paths
    )


def simulate_ticks(
    events: list[tuple], clock: TickClock
) -> tuple[Counter, Counter, Counter]:
    """Return the expected table, log and metrics by simulating one job run per tick."""
    state, table, log, metrics = {}, {}, [], []
    for tick in range(events[-1][2] // clock.tick_ms + 1):
        tick_events = [event for event in events if event[2] // clock.tick_ms == tick]
        active = {key for key, _, _ in tick_events}
        opened = active - state.keys()
        for key in active:
            times = [
                time_ms for event_key, time_ms, _ in tick_events if event_key == key
            ]
            count, start, end, _ = state.get(key, (0, min(times), max(times), None))
            state[key] = (count + len(times), start, max(end, *times), tick)
        expired = {key for key in state if tick - state[key][3] == clock.idle_ticks}
        for key in active | expired:
            count, start, end, _ = state.pop(key) if key in expired else state[key]
            table[key] = (key, end - start, count, key in expired)
            log.append((tick, *table[key]))
        if active or expired:
            metrics.append(
                (
                    tick,
                    len(tick_events),
                    len(active),
                    len(opened),
                    len(expired),
                    len(state),
                )
            )
    return to_multiset(table.values()), to_multiset(log), to_multiset(metrics)


def collect_job_outputs(job: ArrivalClockJob) -> tuple[Counter, Counter, Counter]:
    return (
        to_multiset(job.table.read()),
        to_multiset(job.log.read()),
        to_multiset(job.metrics.read()),
    )


def test_mid_tick_batch_boundaries_do_not_affect_output(inbox, new_job):
    rng = random.Random(4)
    arrivals = sorted(rng.randint(0, 199) for _ in range(70))
    events = [
        (rng.choice("abcdefgh"), rng.randint(0, 999), arrival_ms)
        for arrival_ms in arrivals
    ]
    boundaries = [0, 9, 10, 11, 30, 47, 69, 70]
    job = new_job()
    query = job.start(
        inbox.deliver(*[events[a:b] for a, b in pairwise(boundaries)]), CATCH_UP
    )
    await_all(query)
    job.finish()

    assert collect_job_outputs(job) == simulate_ticks(events, SHORT_CLOCK)
    job.check_state_size()
    assert job.state.read().count() == job.table.read().filter("NOT expired").count()
    # Recomputing a micro-batch would count its rows twice in numInputRows.
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        events
    )


def test_job_without_logs_merges_ticks_and_produces_same_table(spark, inbox, tmp_path):
    rng = random.Random(8)
    arrivals = sorted(rng.randint(0, 119) for _ in range(300))
    events = [
        (f"k{rng.randint(0, 39)}", rng.randint(-999, 999), arrival_ms)
        for arrival_ms in arrivals
    ]
    job = ArrivalClockJob(spark, str(tmp_path / "table"), SHORT_CLOCK)
    for start, end in pairwise([0, 110, 115, 230, 300]):
        await_all(job.start(inbox.deliver(events[start:end]), CATCH_UP))
        assert (
            to_multiset(job.table.read())
            == simulate_ticks(events[:end], SHORT_CLOCK)[0]
        )


def test_expiry_is_retracted_by_later_event_in_same_tick(inbox, new_job):
    job = new_job()
    await_all(job.start(inbox.deliver([("a", 0, 0), ("b", 30, 30)]), CATCH_UP))
    assert to_multiset(job.table.read())[("a", 0, 1, True)] == 1
    assert to_multiset(job.open_sessions()) == to_multiset([("b", 1, 30, 30)])

    await_all(job.start(inbox.deliver([("a", 39, 39)]), CATCH_UP))
    job.finish()
    assert collect_job_outputs(job) == simulate_ticks(
        [("a", 0, 0), ("b", 30, 30), ("a", 39, 39)], SHORT_CLOCK
    )


def test_replay_is_idempotent_after_crash_before_or_after_state_write(
    inbox, new_job, monkeypatch
):
    events = [("a", 0, 0), ("b", 15, 15), ("a", 21, 21), ("c", 90, 90)]
    await_all(new_job().start(inbox.deliver(events[:2]), CATCH_UP))

    failing_job = new_job()
    monkeypatch.setattr(failing_job.state, "overwrite", lambda *_: 1 / 0)
    with pytest.raises(Exception, match="division by zero"):
        await_all(failing_job.start(inbox.deliver(events[2:]), CATCH_UP))
    job = new_job()
    await_all(job.start(inbox.stream, CATCH_UP))

    delete_last_commit(job.table.companion("arrival-checkpoint"))
    await_all(job.start(inbox.stream, CATCH_UP))
    job.finish()
    job.finish()
    assert collect_job_outputs(job) == simulate_ticks(events, SHORT_CLOCK)


def test_small_micro_batch_writes_one_file_per_table(inbox, new_job, tmp_path):
    job = new_job()
    await_all(job.start(inbox.deliver([(f"k{n}", n, n) for n in range(50)]), CATCH_UP))
    data_dirs = list(tmp_path.glob("**/data/*"))
    assert [len(list(data_dir.glob("*.parquet"))) for data_dir in data_dirs] == [1] * 4


def test_late_row_is_assigned_to_current_tick(inbox, new_job):
    job = new_job()
    await_all(job.start(inbox.deliver([("a", 500, 500)], [("late", 5, 5)]), CATCH_UP))
    job.finish()
    assert to_multiset(job.log.read()) == to_multiset(
        [(50, "a", 0, 1, False), (50, "late", 0, 1, False)]
    )


def test_restored_sessions_resume_or_expire_without_count_overflow(
    spark, inbox, new_job
):
    int_max = 2**31 - 1
    table_df = make_df(
        spark, [("gone", 1, 1, False), ("back", 0, 1, True)], SESSION_ROW_SCHEMA
    )
    state_df = make_df(
        spark,
        [("back", int_max, 0, 75), ("silent", 2, 0, 5)],
        "id STRING, num_events INT, start_ms BIGINT, end_ms BIGINT",
    )
    job = new_job()
    job.restore(table_df, state_df)
    await_all(job.start(inbox.deliver([("back", 100, 100)]), CATCH_UP))
    job.restore(table_df, state_df)
    assert to_multiset(job.table.read()) == to_multiset(
        [
            ("gone", 1, 1, False),
            ("back", 100, int_max + 1, False),
            ("silent", 5, 2, True),
        ]
    )
    with pytest.raises(ValueError, match="saved state was made with"):
        new_job(TickClock())


def test_query_name_is_set_and_reset_clears_previous_run(spark, tmp_path):
    path = str(tmp_path / "table")
    first_source = FileStreamSource(spark, tmp_path / "first", LINE_SCHEMA)
    query = track_lines(
        first_source.stream, path, options=RunOptions("words", trigger_ms=200)
    )
    table = StoredTable(spark, path)
    try:
        assert query.name == "words"
        assert to_multiset(table.read()) == to_multiset([])
        first_source.deliver([("a b a", 1_000_000), ("b", 4_000_000)])
        wait_for(
            lambda: any(progress.numInputRows for progress in query.recentProgress)
        )
    finally:
        query.stop()
    assert to_multiset(table.read()) == to_multiset(
        [("a", 0, 2, False), ("b", 3_000, 2, False)]
    )

    second_stream = FileStreamSource(spark, tmp_path / "second", LINE_SCHEMA).deliver(
        [("a", 5_000_000)]
    )
    await_all(track_lines(second_stream, path, reset=True, options=CATCH_UP))
    assert to_multiset(table.read()) == to_multiset([("a", 0, 1, False)])


def test_heartbeat_expires_sessions_without_input_after_restart(spark, tmp_path):
    path = str(tmp_path / "table")
    now_us = time.time_ns() // 1_000
    lines = FileStreamSource(spark, tmp_path / "lines", LINE_SCHEMA).deliver(
        [("a a", now_us)]
    )

    def start_tracking(options):
        return track_lines(
            lines, path, clock="heartbeat", idle_ms=9_999, options=options
        )

    await_all(start_tracking(CATCH_UP))
    query = start_tracking(RunOptions(trigger_ms=1_000))
    try:
        wait_for(
            lambda: to_multiset(StoredTable(spark, path).read())
            == to_multiset([("a", 0, 2, True)])
        )
    finally:
        query.stop()


def test_track_lines_requires_valid_source_and_table_path(spark, tmp_path, inbox):
    lines = FileStreamSource(spark, tmp_path / "lines", LINE_SCHEMA).stream
    with pytest.raises(ValueError, match="stream of lines"):
        track_lines(None, str(tmp_path))
    with pytest.raises(ValueError, match="needs a path"):
        track_lines(lines, "")
    with pytest.raises(ValueError, match="column line is missing"):
        track_lines(inbox.stream, str(tmp_path))
    assert RunOptions().trigger_ms == 10_000
