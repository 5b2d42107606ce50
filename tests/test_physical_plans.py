"""Tests for the physical plan properties that jobs need to run at scale."""

from __future__ import annotations

import re

import pytest

from lulltrack.plans.catalog import JOBS
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_physical_plan(JOBS[name](spark, sample_dir))


def get_shuffle_keys(plan_text: str) -> list[list[str]]:
    """Return the key columns of each hash shuffle, from the last shuffle to the first."""
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan_text)
    return [re.findall(r"(\w+)#", key) for key in keys]


def test_events_are_preaggregated_before_shuffle_by_key(plan):
    plan_text = plan("key_session_profile")
    assert [len(key) for key in get_shuffle_keys(plan_text)] == [1, 2]
    assert plan_text.rindex("partial_count") > plan_text.rindex("Exchange")


def test_scan_prunes_columns_and_pushes_down_filters(plan):
    plan_text = plan("session_totals")
    assert "ReadSchema: struct<session_id:string,event_time:timestamp>" in plan_text
    assert "PushedFilters: [IsNotNull(session_id), IsNotNull(event_time)]" in plan_text


def test_line_splitting_uses_no_shuffle_or_python_udf(plan):
    assert not re.search("Exchange|Python", plan("lines_to_events"))


def test_candidate_timeouts_share_one_scan(plan):
    assert plan("timeout_sensitivity").count("FileScan") == 1


def test_longest_sessions_applies_partial_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit.*Partial", plan("longest_sessions"))


def test_keys_are_normalized_once_after_aggregation(plan):
    plan_text = plan("sessionize_normalized_keys")
    assert plan_text.count("ArrowEvalPython") == 1
    assert plan_text.index("ArrowEvalPython") < plan_text.rindex("Exchange")


def test_sampling_runs_before_first_shuffle(plan):
    plan_text = plan("sample_whole_sessions")
    assert plan_text.index("xxhash64") > plan_text.rindex("Exchange")


def test_candidate_intervals_share_one_shuffle_by_key(plan):
    assert get_shuffle_keys(plan("trigger_interval_costs")).count(["id"]) == 1


@pytest.mark.parametrize(
    "name",
    [
        "sessionize_gap",
        "restart_cut_sessions",
        "session_funnel",
        "feed_delay_profile",
        "purchase_attribution",
        "trigger_interval_costs",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(plan, name):
    assert not re.search("CartesianProduct|NestedLoop", plan(name))
