from __future__ import annotations

import re
import uuid
from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from lulltrack.operators.upsert import validate_updates
from lulltrack.plans.tables import upsert_sessions
from lulltrack.sources.datasets import read_table
from lulltrack.sources.editions import SNAPSHOT_SCHEMA, SnapshotStore
from tests.support import (
    SESSION_ROW_SCHEMA,
    to_multiset,
    crash,
    make_df,
    get_physical_plan,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
FIRST_BATCH = [
    ("a", 5, 1, 2, False),
    ("a", 5, 1, 2, False),
    ("a", 4, 9, 9, True),
    (None, 5, 0, 1, False),
]
EXPECTED_AFTER_FIRST_BATCH = to_multiset(
    [("a", 5, 1, 2, False), ("", None, 7, 7, True)]
)


@pytest.fixture
def editions(spark, tmp_path):
    store = SnapshotStore(
        spark, f"sessions_{uuid.uuid4().hex}", f"{tmp_path}/it's here", buckets=3
    )
    store.begin_with(
        make_df(spark, [("a", 8, 8, True), ("", 7, 7, True)], SESSION_ROW_SCHEMA)
    )
    return store


def list_parquet_files(store: SnapshotStore, day: date) -> list[Path]:
    return sorted(Path(store.folder(day).removeprefix("file:")).glob("*.parquet"))


def test_snapshots_are_immutable_and_readable_by_name_and_path(spark, editions):
    editions.publish(MONDAY, make_df(spark, FIRST_BATCH, SNAPSHOT_SCHEMA))
    files = list_parquet_files(editions, MONDAY)
    second_batch = make_df(
        spark, [("a", 3, 0, 1, False), ("", 6, 0, 1, False)], SNAPSHOT_SCHEMA
    )
    editions.publish(
        TUESDAY,
        second_batch.union(make_df(spark, [("A", 6, 0, 1, False)], SNAPSHOT_SCHEMA)),
    )
    editions.publish(MONDAY, second_batch)

    assert list_parquet_files(editions, MONDAY) == files
    assert (
        to_multiset(spark.table(f"{editions.name}_20250303"))
        == EXPECTED_AFTER_FIRST_BATCH
    )
    duckdb_result = duckdb.read_parquet(list(map(str, files)), hive_partitioning=False)
    assert to_multiset(duckdb_result.fetchall()) == EXPECTED_AFTER_FIRST_BATCH
    assert to_multiset(spark.table(editions.name)) == to_multiset(
        [("a", 5, 1, 2, False), ("", 6, 0, 1, False), ("A", 6, 0, 1, False)]
    )
    with pytest.raises(ValueError, match="before the newest"):
        editions.publish(date(2025, 3, 2), second_batch)


def test_interrupted_publish_is_atomic(spark, editions, monkeypatch):
    updates = make_df(spark, FIRST_BATCH, SNAPSHOT_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(editions._files, "move", crash)
        editions.publish(MONDAY, updates)
    assert editions.read_all().isEmpty() and not list_parquet_files(editions, MONDAY)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(editions, "register", crash)
        editions.publish(MONDAY, updates)
    assert not spark.catalog.tableExists(editions.table_name(MONDAY))
    editions.publish(MONDAY, updates.limit(0))
    assert to_multiset(spark.table(editions.name)) == EXPECTED_AFTER_FIRST_BATCH


def test_snapshots_can_be_reregistered_but_name_conflicts_are_rejected(
    spark, editions, tmp_path
):
    editions.publish(MONDAY, make_df(spark, FIRST_BATCH, SNAPSHOT_SCHEMA))
    reopened = SnapshotStore(spark, f"{editions.name}_again", editions.path, buckets=4)
    reopened.register()
    assert (
        reopened.buckets == 3
        and to_multiset(spark.table(reopened.name)) == EXPECTED_AFTER_FIRST_BATCH
    )
    with pytest.raises(ValueError, match="another table"):
        SnapshotStore(spark, editions.name, f"{tmp_path}/elsewhere").merged(
            spark.table(reopened.name)
        )


def test_merge_matches_upsert_without_shuffling_bucketed_table(
    spark, sample_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "11")
    store = SnapshotStore(
        session, f"sessions_{uuid.uuid4().hex}", str(tmp_path), buckets=3
    )
    store.begin_with(read_table(session, sample_dir, "session_table"))
    staged = validate_updates(read_table(session, sample_dir, "staged_updates"))
    updates = staged.filter(F.isnull("reason")).withColumn(
        "batch_id", F.lit(1).cast("bigint")
    )

    merged = store.merged(updates)
    merged.collect()
    plan_above_scan = re.match(
        r"(?s).*?Bucketed: true", get_physical_plan(merged)
    ).group()
    assert "isFinalPlan=true" in plan_above_scan
    assert "Exchange" not in plan_above_scan

    store.publish(MONDAY, updates)
    assert len(list_parquet_files(store, MONDAY)) == 3
    expected = (
        upsert_sessions(spark, sample_dir).drop("outcome").filter(F.isnotnull("id"))
    )
    assert to_multiset(session.table(store.name).drop("batch_id")) == to_multiset(
        expected
    )
