"""Tests for state management and micro-batch replay in the smaller streaming jobs."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lulltrack.operators.session_store import SessionStore
from lulltrack.operators.sessions import SESSION_COLUMNS
from lulltrack.sources.datasets import SCHEMAS
from lulltrack.sources.replay import replay_in_batches
from lulltrack.sources.stored_table import StoredTable
from lulltrack.streaming import event_time, repeats, rollups, silence
from lulltrack.streaming.alerts import AlertJob
from lulltrack.streaming.runner import CATCH_UP, await_all
from lulltrack.streaming.sinks import LOGGED_TABLE_SCHEMA, start_upserts
from tests.support import (
    DELIVERED_EVENT_SCHEMA,
    EVENT_SCHEMA,
    FileStreamSource,
    to_multiset,
    delete_last_commit,
    make_df,
)


@pytest.fixture
def inbox_of(spark, tmp_path):
    return lambda schema: FileStreamSource(spark, tmp_path / "inbox", schema)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "out")


def on_time(*events):
    return [(key, time_ms, time_ms) for key, time_ms in events]


def state_rows(query) -> list[int]:
    return [operator.numRowsTotal for operator in query.lastProgress.stateOperators]


@pytest.mark.parametrize("size, count", [(1_000, 2), (12, 9)])
def test_replay_delivers_every_row_once_and_in_order(spark, path, size, count):
    values = [None, *range(100), *[50] * 5]
    df = make_df(
        spark, [(value,) for value in values[::-1]], "value BIGINT"
    ).repartition(3)
    batches = []
    for stream in replay_in_batches(df, F.col("value"), rows_per_delivery=size):
        writer = stream.writeStream.foreachBatch(
            lambda batch, _: batches.append(to_multiset(batch))
        )
        await_all(
            writer.option("checkpointLocation", path).trigger(availableNow=True).start()
        )
    assert len(batches) == count and sum(batches, to_multiset([])) == to_multiset(df)
    ranges = [
        sorted(value for (value,) in batch if value is not None) for batch in batches
    ]
    assert all(earlier[-1] < later[0] for earlier, later in zip(ranges, ranges[1:]))


def test_event_time_sessions_are_emitted_after_watermark_passes(spark, inbox_of, path):
    source = inbox_of(DELIVERED_EVENT_SCHEMA)
    job = event_time.EventTimeJob(spark, path)
    rejected = [("late", 1_000, 11_001), ("future", 10**9, 11_001)]
    source.deliver(
        on_time(("a", 1_000)) + rejected, on_time(("a", 181_000), ("b", 371_000))
    )
    await_all(*job.start(source.stream, CATCH_UP))
    assert job.sessions().count() == 0

    queries = job.start(source.deliver(on_time(("b", 371_001))), CATCH_UP)
    await_all(*queries)
    assert state_rows(queries[0]) == [1]
    delete_last_commit(f"{path}/checkpoints/sessions")
    await_all(*job.start(source.stream, CATCH_UP))
    assert to_multiset(job.sessions()) == to_multiset([("a", 1_000, 180_000, 2)])
    assert to_multiset(job.set_aside()) == to_multiset(
        (*row, row[0]) for row in rejected
    )


def test_active_keys_are_counted_once_and_old_windows_are_evicted(
    spark, inbox_of, path
):
    source = inbox_of(DELIVERED_EVENT_SCHEMA)
    table = event_time.ensure_active_keys_table(spark, path)
    source.deliver(on_time(("a", 600_000)))
    source.deliver(on_time(("a", 600_001), ("b", 660_000), ("c", 9_000_000)))
    query = event_time.start_active_keys(source.stream, table, CATCH_UP)
    await_all(query)
    assert to_multiset(table.read().filter("window_ms < 1000000")) == to_multiset(
        [(480_000, 2, 1), (540_000, 3, 2), (600_000, 3, 2), (660_000, 1, 1)]
    )
    assert state_rows(query) == [3, 3]


def test_alert_fires_once_in_batch_that_reaches_threshold(spark, inbox_of, path):
    source = inbox_of(EVENT_SCHEMA)
    job = AlertJob(spark, path, threshold=3, gap_ms=100)
    source.deliver([("a", 0), ("b", 1)], [("a", 90), ("a", 90), ("a", 95)])
    await_all(job.start(source.stream, CATCH_UP))
    assert to_multiset(job.alerts.read()) == to_multiset([("a", 0, 90)])

    delete_last_commit(job.alerts.companion("checkpoint"))
    next_batch = [("a", 195), ("a", 296), ("a", 297), ("a", 390)]
    await_all(job.start(source.deliver(next_batch), CATCH_UP))
    assert to_multiset(job.alerts.read()) == to_multiset(
        [("a", 0, 90), ("a", 296, 390)]
    )
    assert to_multiset(job.state.read()) == to_multiset([("a", 296, 390, 3)])


def test_silence_is_recorded_immediately_and_updated_when_feed_resumes(
    spark, inbox_of, path
):
    source = inbox_of("feed_id BIGINT, arrived_at TIMESTAMP")
    table = silence.silence_table(spark, path)
    feeds_df = make_df(spark, [(1, "one.invalid:9")], "feed_id BIGINT, endpoint STRING")

    def run_batch(*arrivals):
        stream = source.deliver(
            [(feed_id, time_ms * 1_000) for feed_id, time_ms in arrivals]
        )
        await_all(silence.start_silence_watch(stream, feeds_df, table, CATCH_UP))
        return to_multiset(table.read().select("last_ms", "resumed_ms"))

    assert run_batch((1, 1_000), (None, 181_000)) == to_multiset([])
    assert run_batch((7, 181_001)) == to_multiset([(1_000, None)])
    assert run_batch((1, 181_001)) == to_multiset([(1_000, 181_001)])


def test_retries_are_deduplicated_across_restarts_and_late_events_merge(
    spark, inbox_of, path
):
    source = inbox_of(SCHEMAS["session_events"])
    store = SessionStore(spark, path)
    first = (1, "a", 0, 0)
    last = (2, "a", 360_000_000, 1)
    late = (3, "a", 180_000_000, 10**12)
    for batch in ([first, last, first], [(*first[:3], 10**12), late], [late]):
        await_all(repeats.start_session_merges(source.deliver(batch), store, CATCH_UP))
        delete_last_commit(store.table.companion("checkpoint"))
    assert to_multiset(store.sessions().select(*SESSION_COLUMNS)) == to_multiset(
        [("a", 0, 360_000, 3)]
    )


def test_session_merge_scans_events_once_and_caches_one_rdd_per_batch(
    spark, inbox_of, path, monkeypatch
):
    source = inbox_of(SCHEMAS["session_events"])
    store = SessionStore(spark, path)
    cached_counts = []
    original_upsert = store.table.upsert
    get_cached_rdds = spark.sparkContext._jsc.sc().getPersistentRDDs

    def upsert_spy(*args, **kwargs):
        cached_counts.append(get_cached_rdds().size() - baseline_count)
        original_upsert(*args, **kwargs)

    baseline_count = get_cached_rdds().size()
    monkeypatch.setattr(store.table, "upsert", upsert_spy)
    stream = source.deliver(
        [(1, "a", 0, 0), (2, "b", 0, 0)], [(1, "a", 0, 1), (3, "a", 1_000, 1)]
    )
    query = repeats.start_session_merges(stream, store, CATCH_UP)
    await_all(query)
    assert cached_counts == [1, 1]
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [2, 1]


def test_session_merges_continue_after_batches_without_new_events(
    spark, inbox_of, path
):
    source = inbox_of(SCHEMAS["session_events"])
    store = SessionStore(spark, path)
    event = (1, "", 0, 0)
    incomplete_events = [(2, None, 0, 0), (3, "a", None, 0)]
    same_id_events = [(1, "", 5_000, 0), (1, "a", 0, 0)]
    stream = source.deliver(
        incomplete_events, [event, event], [], [event], [event, *same_id_events]
    )
    await_all(repeats.start_session_merges(stream, store, CATCH_UP))
    sessions_df = store.sessions().select(*SESSION_COLUMNS)
    assert to_multiset(sessions_df) == to_multiset([("", 0, 5, 2), ("a", 0, 0, 1)])


def test_line_splitting_deduplicates_blocks_across_restarts(spark, inbox_of, path):
    source = inbox_of(SCHEMAS["text_blocks"])
    block = (1, None, "a\r\n\nb", 5_999)
    for batch in ([block, block], [block, (2, 1, "c", 7_000)]):
        await_all(repeats.start_line_splitting(source.deliver(batch), path, CATCH_UP))
        delete_last_commit(f"{path}/checkpoint")
    assert to_multiset(repeats.read_split_lines(spark, path)) == to_multiset(
        [(1, 1, "a", 5), (1, 2, "", 5), (1, 3, "b", 5), (2, 1, "c", 7)]
    )


def test_upserts_ignore_replays_and_empty_batches(spark, inbox_of, path):
    source = inbox_of(SCHEMAS["session_updates"])
    table = StoredTable.ensure(spark, path, LOGGED_TABLE_SCHEMA, ["id"])
    null_key_row = (2, None, 0, 1, False)
    source.deliver(
        [(1, "a", 9, 9, False), (2, "a", 1, 1, False), null_key_row], [null_key_row]
    )
    await_all(start_upserts(source.deliver([(3, *null_key_row[1:])]), table, CATCH_UP))
    versions = sorted(Path(path, "versions").iterdir())

    delete_last_commit(table.companion("checkpoint"))
    await_all(start_upserts(source.deliver([]), table, CATCH_UP))
    assert sorted(Path(path, "versions").iterdir()) == versions
    assert to_multiset(table.read()) == to_multiset(
        [("a", 1, 1, False, 2), (None, 0, 1, False, 2), (None, 0, 1, False, 3)]
    )


def test_hourly_rollup_ignores_duplicates_and_replays(spark, inbox_of, path):
    source = inbox_of(SCHEMAS["session_updates"])
    triggers_df = make_df(
        spark, [(1, 0), (2, 10), (3, 3_600_000)], "batch_id BIGINT, fired_ms BIGINT"
    )
    job = rollups.HourlyRollupJob(spark, path, triggers_df)
    opened = (1, "a", 0, 2, False)
    extended = (2, "a", 5, 7, False)
    closed = (3, "a", 5, 7, True)
    for batch in ([opened], [opened, extended, closed], [closed], [opened], [extended]):
        await_all(job.start(source.deliver(batch), CATCH_UP))
        delete_last_commit(job.hours.companion("checkpoint"))
    assert to_multiset(job.hours.read()) == to_multiset(
        [(0, 7, 1, 0), (3_600_000, 0, 0, 1)]
    )


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, inbox_of, path
):
    source = inbox_of("id STRING")
    table = rollups.ensure_hot_keys_table(spark, path)
    counts = {"": 500, "rare at first": 5_000, "not quite": 399}
    unique_rows = [(f"k{n}",) for n in range(100_000 - sum(counts.values()))]
    frequent_rows = [(key,) for key, count in counts.items() for _ in range(count)]
    source.deliver(
        frequent_rows[:510] + unique_rows[:50_000],
        unique_rows[50_000:] + frequent_rows[510:],
    )
    query = rollups.start_hot_keys(source.stream, table, options=CATCH_UP)
    await_all(query)
    hot_keys = table.read().collect()
    assert {row.id for row in hot_keys} == {"", "rare at first"}
    assert all(abs(row.est_events - counts[row.id]) <= 100 for row in hot_keys)
    assert {row.total_events for row in hot_keys} == {100_000} and state_rows(
        query
    ) == [1]


def test_event_time_jobs_handle_pre_epoch_timestamps(spark, inbox_of, path):
    source = inbox_of(DELIVERED_EVENT_SCHEMA)
    year_1_ms = -62_135_596_800_000
    stream = source.deliver(
        on_time(("a", year_1_ms)),
        on_time(("a", -70_000)),
        on_time(("a", -1), ("b", 600_000)),
    )
    job = event_time.EventTimeJob(spark, path)
    table = event_time.ensure_active_keys_table(spark, path)
    await_all(
        *job.start(stream, CATCH_UP),
        event_time.start_active_keys(stream, table, CATCH_UP),
    )
    assert to_multiset(job.sessions()) == to_multiset(
        [("a", year_1_ms, 0, 1), ("a", -70_000, 69_999, 2)]
    )
    assert to_multiset(table.read().filter("window_ms < 0")) == to_multiset(
        [(year_1_ms - minutes * 60_000, 1, 1) for minutes in range(3)]
        + [(-240_000, 1, 1), (-180_000, 2, 1), (-120_000, 2, 1), (-60_000, 1, 1)]
    )
