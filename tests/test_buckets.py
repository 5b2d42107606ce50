"""Test the bucketed state functions against per-key implementations."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from lulltrack.streaming.buckets import advance_on_ticks, advance_on_wall_clock
from lulltrack.streaming.wall_clock import advance_session
from tests.support import to_multiset, sessionize_by_gap, group_times_by_key

SPAN_COLUMNS = ["id", "num_events", "start_ms", "end_ms", "deadline_ms", "heard_ms"]
UPDATE_COLUMNS = ["id", "start_ms", "duration_ms", "num_events", "expired"]
IDLE_MS = 20

keys = st.sampled_from(
    ["a", "A", "", "a\x00b", "a\x00c", "\xe9", "e\N{COMBINING ACUTE ACCENT}"]
)
pauses = st.sampled_from([IDLE_MS - 10, IDLE_MS, IDLE_MS + 10])
spans = st.tuples(
    keys, st.sampled_from([1, 2, 2**53 + 1]), st.integers(-9, 0), st.integers(0, 9)
)


class FakeGroupState:
    """In-memory fake of Spark's GroupState, including its processing-time timeout."""

    def __init__(self):
        self.get = None
        self.now = 0
        self.timer = None
        self.hasTimedOut = False

    @property
    def exists(self):
        return self.get is not None

    def update(self, value):
        self.get = value

    def remove(self):
        self.get = None

    def getCurrentProcessingTimeMs(self):
        return self.now

    def setTimeoutDuration(self, duration_ms):
        self.timer = self.now + duration_ms

    def run(self, state_func, key, chunks, now, **options) -> list[tuple]:
        """Invoke a state function as Spark would: only when there is input or the timeout has expired."""
        self.now, self.hasTimedOut = now, not chunks
        if not chunks and (self.timer is None or self.timer >= now):
            return []
        self.timer = None
        outputs = list(state_func(key, chunks, self, **options))
        return [
            row
            for pdf in outputs
            for row in pdf[UPDATE_COLUMNS].itertuples(index=False, name=None)
        ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.tuples(pauses, st.lists(spans, max_size=6)), max_size=8), st.booleans()
)
def test_bucketed_updates_match_per_key_updates(batches, moving_start):
    bucket_state = FakeGroupState()
    key_states = {}
    now = 0
    options = {"idle_ms": IDLE_MS, "moving_start": moving_start}
    for pause_ms, rows in [*batches, (100, [])]:
        now += pause_ms
        expected = []
        for key in {*key_states, *(row[0] for row in rows)}:
            chunks = [
                pd.DataFrame({"span": [np.array(row[1:])]})
                for row in rows
                if row[0] == key
            ]
            key_state = key_states.setdefault(key, FakeGroupState())
            expected += key_state.run(advance_session, (key,), chunks, now, **options)
        parts = [
            [(*row, 0, 0) for row in part] for part in (rows[:2], rows[2:]) if part
        ]
        chunks = [pd.DataFrame(part, columns=SPAN_COLUMNS) for part in parts]
        assert to_multiset(
            bucket_state.run(advance_on_wall_clock, (0,), chunks, now, **options)
        ) == to_multiset(expected)
    assert not bucket_state.exists and bucket_state.timer is None


@settings(deadline=None, max_examples=150)
@given(st.lists(st.tuples(keys, st.integers(-15, 15))), st.sets(st.integers(-15, 15)))
def test_tick_sessions_are_independent_of_batch_boundaries(events, boundaries):
    state, updates, last_tick = FakeGroupState(), [], -99
    for now in sorted({*boundaries, 99}):
        rows = [
            (key, 1, tick, tick, tick, tick)
            for key, tick in events
            if last_tick < tick <= now
        ]
        chunks = [
            pd.DataFrame([(None, 0, 0, 0, now, now), *rows], columns=SPAN_COLUMNS)
        ]
        updates += state.run(
            advance_on_ticks, (0,), chunks, 0, wait_ms=3, moving_start=False
        )
        last_tick = now
        assert to_multiset(update for update in updates if update[-1]) == to_multiset(
            (key, session[0], session[-1] - session[0], len(session), True)
            for key, times in group_times_by_key(events).items()
            for session in sessionize_by_gap(times, 3)
            if session[-1] + 3 <= now
        )
    assert not state.exists


def test_state_functions_unpickle_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['lulltrack'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps([advance_on_wall_clock, advance_on_ticks])
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
