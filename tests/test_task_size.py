"""Tests that task size stays bounded and results stay correct as the input grows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lulltrack.operators import ordered, task_size
from lulltrack.operators.event_order import label_events
from lulltrack.operators.lateness import compare_arrival_and_event_sessions
from tests.support import to_multiset


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(task_size, "ROWS_PER_TASK", 5_000)


def generate_events(spark, count: int):
    """Generate ten events per key, one second apart, with the last five arriving an hour late."""
    return spark.range(count).selectExpr(
        "string(id div 10) AS id",
        "id AS event_id",
        "id % 10 * 1000 AS event_ms",
        "id % 10 * 1000 + if(id % 10 < 5, 0, 3600000) AS arrived_ms",
    )


def max_rows_per_task(df) -> int:
    partition_ids_df = df.select(
        F.spark_partition_id().alias("task"), F.xxhash64(*df.columns)
    )
    return partition_ids_df.toPandas().task.value_counts().max()


@pytest.mark.parametrize("count", [40_000, 120_000])
def test_arrival_and_event_session_comparison_has_bounded_task_size(spark, count):
    comparison_df = compare_arrival_and_event_sessions(generate_events(spark, count))
    assert to_multiset(comparison_df.drop("id")) == {
        (2, 1, 8_000, 9_000, 1, 0): count // 10
    }
    assert max_rows_per_task(comparison_df) <= 750


@pytest.mark.parametrize("count", [40_000, 120_000])
def test_label_events_has_bounded_task_size(spark, count):
    labelled_df = label_events(generate_events(spark, count))
    labels_df = labelled_df.select(
        "session_no", "event_no", "start_ms", "end_ms", "gap_ms"
    )
    assert to_multiset(labels_df) == {
        (1, event_no, 0, 9_000, 1_000 if event_no > 1 else None): count // 10
        for event_no in range(1, 11)
    }
    assert max_rows_per_task(labelled_df) <= 7_500


def test_hot_key_count_can_exceed_shuffle_partitions(spark):
    df = spark.range(400_000).selectExpr("string(id % 8) AS id")
    assert sorted(ordered.hot_keys(df)) == list("01234567")
