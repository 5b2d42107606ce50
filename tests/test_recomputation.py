"""Tests that recomputing a micro-batch partway through produces the same tables."""

from __future__ import annotations

import pytest

from lulltrack.plans.catalog import JOBS
from tests.support import (
    to_multiset,
    evict_cache_before_writes,
    run_duckdb_query,
    get_reference_sql,
)


@pytest.mark.parametrize(
    "name",
    [
        "stream_session_updates",
        "stream_timer_state",
        "stream_dedup_sessions",
        "stream_active_keys",
        "stream_feed_silence",
        "stream_state_changes",
        "stream_reordered_session_table",
    ],
)
def test_cache_eviction_does_not_change_results(spark, awkward_dir, monkeypatch, name):
    evict_cache_before_writes(spark, monkeypatch)
    assert to_multiset(JOBS[name](spark, awkward_dir)) == to_multiset(
        run_duckdb_query(awkward_dir, get_reference_sql(name))
    )
