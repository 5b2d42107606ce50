"""Tests that slicing a hot key distributes its rows without changing the results."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lulltrack.operators import ordered
from lulltrack.operators.ordered import (
    KeyedWindow,
    with_global_scan,
    lead_scan,
    hot_keys,
    lag_scan,
    suffix_min,
    running_max,
    running_sum,
)
from lulltrack.plans import inputs
from lulltrack.plans.catalog import JOBS
from lulltrack.plans.reports import state_partition_balance
from tests.support import to_multiset, make_df, run_duckdb_query, get_reference_sql


def test_detects_hot_key_with_one_third_of_rows(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    assert hot_keys(spark.range(150_000).select(key.alias("id"))) == ["hot"]


def test_small_or_empty_table_has_no_hot_keys(spark):
    assert hot_keys(spark.range(5_000).select(F.lit("a").alias("id"))) == []
    assert hot_keys(make_df(spark, [], "id STRING")) == []


def test_sliced_scans_match_unsliced_windows(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaabc"), time, rng.choice([None, time % 7])) for time in range(400)
    ]
    rows = make_df(spark, rows, "id STRING, time BIGINT, value BIGINT").repartition(3)

    def run_scans(sliced_keys):
        window = KeyedWindow.of(rows, ["time"], hot=sliced_keys).scan(
            before=lag_scan("value"),
            after=lead_scan("value"),
            count=running_sum(F.lit(1)),
        )
        sparse_count = F.when(F.col("count") % 90 == 45, F.col("count"))
        return window.scan(
            most=running_max(sparse_count), least=suffix_min(sparse_count)
        ).rows.collect()

    assert sorted(run_scans(["a", "b"]), key=str) == sorted(run_scans([]), key=str)


def test_duplicate_rows_are_spread_across_slices_and_numbered_uniquely(spark):
    duplicates_df = spark.range(4_000, numPartitions=8).selectExpr(
        "'a' AS id", "0 AS at"
    )
    numbered = KeyedWindow.of(duplicates_df, ["at"], hot=["a"]).scan(
        place=running_sum(F.lit(1))
    )
    assert sorted(row.place for row in numbered.rows.collect()) == list(range(1, 4_001))
    assert (
        numbered._rows.groupBy("_slice").count().agg(F.max("count")).first()[0] <= 1_500
    )


def test_global_scan_spans_block_boundaries_and_gaps(spark):
    times = [-25, -3, 0, 1, 9, 10, 500]
    df = make_df(spark, [(time,) for time in times], "time BIGINT")
    totals_df = with_global_scan(
        df, "time", "total", running_sum(F.col("time")), block=10
    )
    assert to_multiset(totals_df) == to_multiset(
        (time, sum(t for t in times if t <= time)) for time in times
    )


@pytest.mark.parametrize(
    "name",
    [
        "events_with_session",
        "sessionize_until_purchase",
        "events_with_table_state",
        "session_table_change_feed",
        "session_history_from_updates",
        "validate_update_log",
        "stream_update_rollup",
        "session_transitions",
        "expiry_lag_profile",
    ],
)
def test_job_results_are_unchanged_when_keys_are_sliced(
    spark, awkward_dir, monkeypatch, name
):
    calls, materialize = [], ordered.materialize
    monkeypatch.setattr(ordered, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(
        ordered, "materialize", lambda *args: calls.append(args) or materialize(*args)
    )
    assert to_multiset(JOBS[name](spark, awkward_dir)) == to_multiset(
        run_duckdb_query(awkward_dir, get_reference_sql(name))
    )
    assert calls


def test_predicted_partition_balance_matches_actual_shuffle(spark, awkward_dir):
    events_df = inputs.events(spark, awkward_dir)
    expected = []
    for num_partitions in (3, 40):
        assignments = (
            events_df.repartition(num_partitions, "id")
            .select(F.spark_partition_id(), "id")
            .collect()
        )
        row_counts = Counter(partition for partition, _ in assignments).values()
        key_counts = Counter(partition for partition, _ in set(assignments)).values()
        skews = [
            max(counts) / sum(counts) * num_partitions
            for counts in (key_counts, row_counts)
        ]
        expected.append(
            (
                num_partitions,
                num_partitions - len(key_counts),
                max(key_counts),
                max(row_counts),
                *skews,
            )
        )
    assert to_multiset(
        state_partition_balance(spark, awkward_dir, [3, 40])
    ) == to_multiset(expected)
