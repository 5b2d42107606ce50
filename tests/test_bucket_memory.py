"""Test that a bucket's memory usage scales with its key count, not its span count."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa

from lulltrack.streaming import buckets
from tests.support import to_multiset
from tests.test_buckets import SPAN_COLUMNS, FakeGroupState

KEYS = [f"key-{i}" for i in range(1_000)]


def fold(
    state: FakeGroupState, chunks: list[pd.DataFrame], now: int
) -> tuple[list[tuple], int]:
    """Process one batch and return its updates and the peak Arrow bytes allocated while reading it."""
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = [0]

    def profile_chunks():
        for chunk in chunks:
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            yield chunk

    return state.run(
        buckets.advance_on_wall_clock, (0,), profile_chunks(), now, idle_ms=50
    ), max(allocated_bytes)


def make_span_batches(times: range) -> list[pd.DataFrame]:
    return [
        pd.DataFrame([(key, 1, ts, ts, 0, 0) for key in KEYS], columns=SPAN_COLUMNS)
        for ts in times
    ]


def test_spans_are_merged_incrementally_per_key():
    state = FakeGroupState()
    updates, peak_bytes = fold(state, make_span_batches(range(300)), now=0)
    assert to_multiset(updates) == to_multiset(
        (key, 0, 299, 300, False) for key in KEYS
    )
    assert peak_bytes < 2**20
    expired = state.run(buckets.advance_on_wall_clock, (0,), [], 51, idle_ms=50)
    assert to_multiset(expired) == to_multiset((key, 0, 299, 300, True) for key in KEYS)


def test_large_bucket_emits_updates_in_bounded_frames():
    rows = [(str(i), 1, i, i, 0, 0) for i in range(25_000)]
    chunks = [pd.DataFrame(rows, columns=SPAN_COLUMNS)]
    frames = list(buckets.advance_on_wall_clock((0,), chunks, FakeGroupState()))
    assert max(map(len, frames)) <= 10_000
    updates = pd.concat(frames)
    assert to_multiset(zip(updates.id, updates.start_ms)) == to_multiset(
        (row[0], row[2]) for row in rows
    )


def test_restored_sessions_keep_deadlines_when_merging_many_spans():
    deadlines = {KEYS[0]: 99, KEYS[1]: 500, "silent": 130}
    restored_rows = [
        (key, 7, -5, -1, deadline, buckets._HANDED)
        for key, deadline in deadlines.items()
    ]
    state = FakeGroupState()
    chunks = [
        pd.DataFrame(restored_rows, columns=SPAN_COLUMNS),
        *make_span_batches(range(300)),
    ]
    updates, peak_bytes = fold(state, chunks, now=100)
    assert to_multiset(updates) == to_multiset(
        [
            (KEYS[0], -5, 4, 7, True),
            (KEYS[1], -5, 304, 307, False),
            ("silent", -5, 4, 7, False),
        ]
        + [(key, 0, 299, 300, False) for key in KEYS if key != KEYS[1]]
    )
    assert state.timer == 130
    assert peak_bytes < 2**20
