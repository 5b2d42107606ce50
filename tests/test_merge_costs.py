from __future__ import annotations

import random
from collections import Counter

import pytest

from lulltrack.defaults import IDLE_TIMEOUT_MS
from lulltrack.operators.merge_costs import compare_trigger_intervals
from tests.support import (
    to_multiset,
    make_df,
    sessionize_by_gap,
    get_physical_plan,
    count_shuffled_rows,
    group_times_by_key,
)

ARRIVAL_SCHEMA = "id STRING, arrived_ms BIGINT"


def reference_merge_costs(arrivals: list[tuple], interval_s: int) -> tuple:
    """Compute the expected merge costs for one trigger interval, tick by tick."""
    tick_ms = interval_s * 1_000
    idle_ticks = IDLE_TIMEOUT_MS // tick_ms + 1
    valid_arrivals = [row for row in arrivals if row[1] is not None]
    ticks_per_key = [
        {time_ms // tick_ms for time_ms in times}
        for times in group_times_by_key(valid_arrivals).values()
    ]
    sessions = [
        session
        for ticks in ticks_per_key
        for session in sessionize_by_gap(ticks, idle_ticks)
    ]
    last_tick = max(map(max, ticks_per_key))
    upserts_by_tick = Counter(tick for session in sessions for tick in session)
    upserts_by_tick.update(
        ticks[-1] + idle_ticks
        for ticks in sessions
        if ticks[-1] + idle_ticks <= last_tick
    )
    target_rows = sum(
        first_tick < tick
        for first_tick in map(min, ticks_per_key)
        for tick in upserts_by_tick
    )
    avg_wait_ms = sum(
        tick_ms - time_ms % tick_ms for _, time_ms in valid_arrivals
    ) / len(valid_arrivals)
    upserts = upserts_by_tick.values()
    return (
        interval_s,
        len(sessions),
        sum(upserts),
        len(upserts_by_tick),
        max(upserts),
        target_rows,
        avg_wait_ms,
    )


@pytest.mark.parametrize("intervals_s", [[1, 10, 300], [21, 14, 14], [86_400]])
def test_costs_match_reference_with_duplicates_nulls_and_pre_epoch_times(
    spark, intervals_s
):
    rng = random.Random(0)
    arrivals = [
        (rng.choice(["a", "A", "", None]), rng.randint(-8_000_000, 8_000_000))
        for _ in range(400)
    ]
    arrivals += [
        ("edge", time_ms)
        for time_ms in (-1, 0, 999_999, 1_000_000, 1_181_000, 1_363_000)
    ]
    arrivals += [*arrivals[:50], ("a", None), ("never", None)]
    costs_df = compare_trigger_intervals(
        make_df(spark, arrivals, ARRIVAL_SCHEMA), intervals_s
    )
    assert to_multiset(costs_df) == to_multiset(
        reference_merge_costs(arrivals, interval_s) for interval_s in set(intervals_s)
    )


@pytest.mark.parametrize("arrivals", [[], [("a", None)]])
def test_returns_no_rows_without_valid_arrivals(spark, arrivals):
    assert to_multiset(
        compare_trigger_intervals(make_df(spark, arrivals, ARRIVAL_SCHEMA), [1, 10])
    ) == to_multiset([])


def test_hot_key_does_not_shuffle_one_row_per_second(spark):
    arrivals_df = make_df(
        spark, [("a", second * 1_000) for second in range(3_000)], ARRIVAL_SCHEMA
    )
    assert (
        max(
            count_shuffled_rows(
                compare_trigger_intervals(arrivals_df, [1, 10]), by="id"
            )
        )
        < 30
    )


def test_clock_and_wait_times_share_one_subquery(spark):
    costs_df = compare_trigger_intervals(
        make_df(spark, [("a", 0)], ARRIVAL_SCHEMA), [1, 10]
    )
    costs_df.collect()
    assert "ReusedSubquery" in get_physical_plan(costs_df)
