"""Tests that compare the session operators with pure Python reference implementations."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lulltrack.operators.capped import sessionize_capped
from lulltrack.operators.quantiles import exact_percentiles
from lulltrack.operators.sessions import (
    SESSION_COLUMNS,
    SessionMetric,
    sample_keys,
    sessionize,
)
from lulltrack.operators.ticks import (
    TickClock,
    compute_running_sessions,
    build_tick_updates,
)
from lulltrack.plans.sessions import sample_whole_sessions, sessionize_gap
from tests.support import (
    DELIVERED_EVENT_SCHEMA,
    EVENT_SCHEMA,
    to_multiset,
    make_df,
    sessionize_by_gap,
    group_times_by_key,
)

EVENTS = st.lists(
    st.tuples(st.sampled_from(["a", "b", ""]), st.integers(-150, 150)), max_size=60
)
EVENTS_STRATEGY = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def test_gap_equal_to_timeout_does_not_split_session(spark):
    events_df = make_df(spark, [("a", 0), ("a", 180_000), ("a", 360_001)], EVENT_SCHEMA)
    assert to_multiset(sessionize(events_df).select(*SESSION_COLUMNS)) == to_multiset(
        [("a", 0, 180_000, 2), ("a", 360_001, 0, 1)]
    )


@EVENTS_STRATEGY
@given(events=EVENTS, gap_ms=st.integers(0, 40))
def test_sessionize_matches_reference(spark, events, gap_ms):
    total = SessionMetric(F.sum("event_ms"), F.sum)
    actual = sessionize(make_df(spark, events, EVENT_SCHEMA), gap_ms, total=total)
    assert to_multiset(actual.drop("duration_ms")) == to_multiset(
        (key, session_no, session[0], session[-1], len(session), sum(session))
        for key, times in group_times_by_key(events).items()
        for session_no, session in enumerate(sessionize_by_gap(times, gap_ms), 1)
    )


def test_sessionize_rejects_negative_gap(spark):
    with pytest.raises(ValueError, match="negative"):
        sessionize(make_df(spark, [], EVENT_SCHEMA), -1)


@pytest.mark.parametrize(
    "gap_ms, max_length_ms", [(50, 300), (300, 50), (7, 7), (5_000, 1_000)]
)
def test_capped_sessions_match_reference(spark, gap_ms, max_length_ms):
    rng = random.Random(gap_ms)
    events = [("sparse", rng.randint(-9_000, 9_000)) for _ in range(900)]
    events += [("dense", time_ms) for time_ms in range(-700, 2_000)] * 2

    expected = []
    for key, times in group_times_by_key(events).items():
        for session in sessionize_by_gap(times, gap_ms):
            remaining = session
            while remaining:
                segment = [
                    time_ms
                    for time_ms in remaining
                    if time_ms <= remaining[0] + max_length_ms
                ]
                expected.append(
                    (
                        key,
                        segment[0],
                        segment[-1] - segment[0],
                        len(segment),
                        remaining is not session,
                    )
                )
                remaining = remaining[len(segment) :]

    actual = sessionize_capped(
        make_df(spark, events, EVENT_SCHEMA), max_length_ms, gap_ms
    )
    assert to_multiset(actual.select(*SESSION_COLUMNS, "continued")) == to_multiset(
        expected
    )


def collect_updates(spark, events, through, **clock):
    running_sessions = compute_running_sessions(
        make_df(spark, events, DELIVERED_EVENT_SCHEMA), TickClock(**clock)
    )
    updates_df = build_tick_updates(running_sessions, through)
    return to_multiset(
        updates_df.select("tick", "duration_ms", "num_events", "expired")
    )


def test_session_expires_on_nineteenth_idle_tick(spark):
    assert collect_updates(spark, [("a", 0, 0)], through=18) == to_multiset(
        [(0, 0, 1, False)]
    )
    assert collect_updates(spark, [("a", 0, 0)], through=19) == to_multiset(
        [(0, 0, 1, False), (19, 0, 1, True)]
    )


def test_event_in_expiry_tick_keeps_session_open(spark):
    events = [("a", 0, 0), ("a", 199_999, 199_999)]
    assert collect_updates(spark, events, 19) == to_multiset(
        [(0, 0, 1, False), (19, 199_999, 2, False)]
    )


def test_event_time_gap_does_not_split_tick_session(spark):
    assert collect_updates(spark, [("a", 0, 0), ("a", 999_000, 1)], 0) == to_multiset(
        [(0, 999_000, 2, False)]
    )


@pytest.mark.parametrize("moving_start, duration_ms", [(False, 0), (True, 50_000)])
def test_first_tick_fixes_session_start_unless_moving_start_is_enabled(
    spark, moving_start, duration_ms
):
    events = [("a", 100_000, 0), ("a", 50_000, 10_000)]
    assert (
        collect_updates(spark, events, 1, moving_start=moving_start)[
            (1, duration_ms, 2, False)
        ]
        == 1
    )


def test_exact_percentiles_across_buckets_and_null_groups(spark):
    rng = random.Random(3)
    values_by_group = {
        "wide": [rng.randint(-(10**7), 10**7) for _ in range(997)],
        "tied": [5] * 50 + [70_000] * 50,
        None: [-1],
    }
    df = make_df(
        spark,
        [(g, v) for g in values_by_group for v in values_by_group[g]],
        "g STRING, v BIGINT",
    )
    percentiles = [1, 50, 99, 100]
    assert to_multiset(
        exact_percentiles(df.groupBy("g", "v").count(), "g", "v", percentiles)
    ) == to_multiset(
        (
            group,
            *[
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles
            ],
        )
        for group, values in values_by_group.items()
    )


def test_sample_contains_complete_sessions_for_ten_percent_of_keys(spark, sample_dir):
    all_sessions = to_multiset(sessionize_gap(spark, sample_dir).drop("expired"))
    sample = to_multiset(sample_whole_sessions(spark, sample_dir))
    all_keys = {row[0] for row in all_sessions}
    sampled_keys = {row[0] for row in sample}
    assert sample == to_multiset(row for row in all_sessions if row[0] in sampled_keys)
    assert (
        abs(len(sampled_keys) - len(all_keys) / 10)
        <= 1.5 * math.sqrt(len(all_keys)) + 1
    )


def test_key_sampling_depends_only_on_key_and_seed(spark):
    def get_sampled_keys(keys, seed=0):
        events_df = make_df(spark, [(str(key), key) for key in keys], EVENT_SCHEMA)
        return {int(key) for key, _ in to_multiset(sample_keys(events_df, 0.5, seed))}

    assert get_sampled_keys([*range(100), *range(50)][::-1]) == get_sampled_keys(
        range(300)
    ) & set(range(100))
    assert get_sampled_keys(range(100)) != get_sampled_keys(range(100), seed=1)
