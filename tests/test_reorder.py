from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from lulltrack.operators.ticks import TickClock
from lulltrack.sources.lines import LINE_SCHEMA
from lulltrack.sources.stored_table import StoredTable
from lulltrack.streaming.arrival_clock import ArrivalClockJob
from lulltrack.streaming.reorder import ReorderingJob
from lulltrack.streaming.runner import CATCH_UP, await_all
from lulltrack.streaming.tracking import track_lines
from tests.support import (
    DELIVERED_EVENT_SCHEMA,
    FileStreamSource,
    to_multiset,
    crash,
    delete_last_commit,
    make_df,
    sessionize_by_gap,
    group_times_by_key,
)

CLOCK = TickClock(tick_ms=10, idle_ms=20)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox", DELIVERED_EVENT_SCHEMA)


def reference_latest_sessions(events: list[tuple], through: int) -> list[tuple]:
    """Return each key's latest session as of tick `through`, applying events in time order."""
    rows = []
    for key, times in group_times_by_key(
        row for row in events if row[1] // 10 <= through
    ).items():
        ticks = sessionize_by_gap(
            [time_ms // 10 for time_ms in times], CLOCK.idle_ticks
        )[-1]
        session_times = sorted(times)[-len(ticks) :]
        rows.append(
            (
                key,
                session_times[-1] - session_times[0],
                len(session_times),
                ticks[-1] + CLOCK.idle_ticks <= through,
            )
        )
    return rows


def test_out_of_order_files_match_in_order_result_across_crashes(
    spark, inbox, tmp_path, monkeypatch
):
    rng = random.Random(0)
    times = [*rng.choices(range(-200, 200), k=300), 199]
    events = [(str(rng.randint(1, 40)), time_ms, time_ms) for time_ms in times]
    files = [
        [row for row in events if row[1] // 100 == time_bucket]
        for time_bucket in (-1, -2, 1, 0)
    ]
    files.append([("last", 395, 395)])
    job = ReorderingJob(spark, f"{tmp_path}/table", delay_ms=200, clock=CLOCK)

    await_all(job.start(inbox.deliver(*files[:2]), CATCH_UP))
    assert job.table.read().isEmpty()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.buffer, "overwrite", crash)
        await_all(job.start(inbox.deliver(files[2]), CATCH_UP))
    await_all(job.start(inbox.deliver(files[3]), CATCH_UP))
    assert to_multiset(job.table.read()) == to_multiset(
        reference_latest_sessions(events, through=-2)
    )

    delete_last_commit(job.sessions.checkpoint)
    await_all(job.start(inbox.deliver(files[4]), CATCH_UP))
    assert to_multiset(job.table.read()) == to_multiset(
        reference_latest_sessions(events, through=18)
    )
    assert to_multiset(job.buffer.read()) == to_multiset(
        row[:2] for row in events + files[4] if row[1] >= 190
    )
    assert job.set_aside.read().isEmpty()

    backfill_job = ArrivalClockJob(spark, f"{tmp_path}/backfilled", CLOCK)
    backfill_job.backfill(make_df(spark, events + files[4], DELIVERED_EVENT_SCHEMA))
    for _ in range(2):
        job.flush()
        assert (
            to_multiset(job.table.read()) == to_multiset(backfill_job.table.read())
            and job.buffer.read().isEmpty()
        )


def test_rejected_rows_are_quarantined_with_reason(spark, inbox, tmp_path):
    job = ReorderingJob(
        spark, f"{tmp_path}/table", 10, CLOCK, progress_path=f"{tmp_path}/progress"
    )
    stream = inbox.deliver(
        [("future", 9_000, 5), ("late", 4, 15)],
        [("a", 5, 15), ("a", 39, 39), ("held", 40, 40), (None, 50, 50)],
        [("overtaken", 39, 39)],
        [],
    )
    await_all(job.start(stream, CATCH_UP))
    assert to_multiset(job.set_aside.read().select("id", "reason")) == to_multiset(
        (reason, reason) for reason in ("future", "late", "overtaken")
    )
    assert to_multiset(job.table.read()) == to_multiset([("a", 34, 2, False)])
    released_counts_df = job.progress.read().select("batch_id", "input_rows")
    assert to_multiset(released_counts_df) == to_multiset(enumerate([0, 2, 0, 0]))


def test_adding_delay_to_existing_job_does_not_double_count_lines(spark, tmp_path):
    inbox = FileStreamSource(spark, tmp_path / "lines", LINE_SCHEMA)
    table_path = f"{tmp_path}/table"
    await_all(track_lines(inbox.deliver([("a a", 0)]), table_path, options=CATCH_UP))
    stream = inbox.deliver(*[[("a", seconds * 10**6)] for seconds in (300, 150, 999)])
    await_all(track_lines(stream, table_path, delay_ms=200_000, options=CATCH_UP))
    assert to_multiset(StoredTable(spark, table_path).read()) == to_multiset(
        [("a", 300_000, 4, True)]
    )
