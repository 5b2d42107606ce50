"""Tests for per-batch state store changes and their reconciliation with the update log."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lulltrack.operators.ticks import TickClock
from lulltrack.streaming.bucketed_job import TickStateJob
from lulltrack.streaming.buckets import CHANGE_SCHEMA
from lulltrack.streaming.runner import CATCH_UP, await_all
from lulltrack.streaming.state_history import (
    CheckpointHistory,
    resolve_batch_range,
    history,
    find_mismatches,
    read_open_sessions,
)
from tests.support import (
    DELIVERED_EVENT_SCHEMA,
    FileStreamSource,
    to_multiset,
    delete_last_commit,
    make_df,
)

# Sessions expire on the third idle tick. A row with a null key only advances the clock.
CLOCK = TickClock(tick_ms=10, idle_ms=20)
BATCHES = [
    [("stays", 1), ("goes", 2), ("returns", 3), ("fades", 4)],
    [("stays", 30), ("fades", 10), ("brief", 11), ("returns", 41)],
    [(None, 50)],
    [(None, 900)],
]
EXPECTED_CHANGES = [
    *[(0, key, "added", 1, time_ms, time_ms) for key, time_ms in BATCHES[0]],
    (1, "stays", "changed", 2, 1, 30),
    (1, "goes", "removed", 1, 2, 2),
    (1, "returns", "changed", 1, 41, 41),
    (1, "fades", "removed", 1, 4, 4),
    (3, "stays", "removed", 2, 1, 30),
    (3, "returns", "removed", 1, 41, 41),
]


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    """Return a job that crashed before committing its second micro-batch, then ran to completion."""
    base_dir = tmp_path_factory.mktemp("history")
    inbox = FileStreamSource(spark, base_dir / "inbox", DELIVERED_EVENT_SCHEMA)
    output_paths = {
        "log_path": f"{base_dir}/log",
        "progress_path": f"{base_dir}/progress",
    }
    job = TickStateJob(
        spark, f"{base_dir}/table", CLOCK, partitions=2, buckets=3, **output_paths
    )
    batches = [[(key, time_ms, time_ms) for key, time_ms in rows] for rows in BATCHES]
    await_all(job.start(inbox.deliver(*batches[:2]), CATCH_UP))
    delete_last_commit(job.checkpoints.path)
    await_all(job.start(inbox.deliver(*batches[2:]), CATCH_UP))
    return job


def test_audit_lists_all_changes_without_modifying_checkpoint(job):
    def read_checkpoint_files():
        files = Path(job.checkpoints.path).rglob("*")
        return {file: file.read_bytes() for file in files if file.is_file()}

    before = read_checkpoint_files()
    assert to_multiset(job.audited_changes()) == to_multiset(EXPECTED_CHANGES)
    assert read_checkpoint_files().items() >= before.items()


def test_later_batch_range_starts_from_previous_batch_state(spark, job):
    assert history(spark, job.checkpoints.path) == CheckpointHistory(0, 3, 2)
    assert to_multiset(job.audited_changes(first=2)) == to_multiset(
        EXPECTED_CHANGES[-2:]
    )
    assert to_multiset(
        read_open_sessions(spark, job.checkpoints.path, 1)
    ) == to_multiset([("stays", 2, 1, 30, 60), ("returns", 1, 41, 41, 70)])


def test_batch_range_requires_previous_batch_state():
    assert resolve_batch_range(CheckpointHistory(40, 139, 8), None, None) == (41, 139)
    with pytest.raises(ValueError, match="41 to 139"):
        resolve_batch_range(CheckpointHistory(40, 139, 8), 40, None)


def test_reports_each_mismatch_type(spark, job):
    invalid_changes = [
        (0, "goes", "changed", 1, 2, 2),
        (0, "returns", "added", 2, 3, 3),
        (2, "stranger", "added", 1, 0, 0),
    ]
    mismatches_df = find_mismatches(
        make_df(spark, invalid_changes + EXPECTED_CHANGES[3:], CHANGE_SCHEMA),
        job.log.read(),
    )
    assert to_multiset(mismatches_df) == to_multiset(
        [
            (0, "stays", "no_change"),
            (0, "goes", "other_change"),
            (0, "returns", "other_totals"),
            (2, "stranger", "no_update"),
        ]
    )


def test_audit_fails_on_missing_update(job, monkeypatch):
    incomplete_log_df = job.log.read().filter(
        ~((F.col("id") == "goes") & F.col("expired"))
    )
    monkeypatch.setattr(job.log, "read", lambda: incomplete_log_df)
    with pytest.raises(
        RuntimeError, match="'batch_id': 1, 'id': 'goes', 'problem': 'no_update'"
    ):
        job.audited_changes()


def test_multiple_sinks_and_replay_do_not_double_count_metrics(job):
    columns = "batch_id input_rows sessions_opened sessions_expired upserted_rows open_sessions"
    rows = sorted(
        job.progress.read()
        .select(*columns.split(), "source_rows", "state_rows")
        .collect()
    )
    assert [row[:7] for row in rows] == [
        (0, 4, 4, 0, 4, 4, 4),
        (1, 4, 2, 4, 5, 2, 4),
        (2, 0, 0, 0, 0, 2, 1),
        (3, 0, 0, 2, 2, 0, 1),
    ]
    assert all(row.state_rows <= min(3, row.open_sessions) for row in rows)
