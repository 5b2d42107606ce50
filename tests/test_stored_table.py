from __future__ import annotations

import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lulltrack.operators.upsert import upsert
from lulltrack.sources.stored_table import (
    MIN_FOLDERS_TO_COMPACT,
    BatchId,
    StoredTable,
    count_folders_to_compact,
)
from tests.support import SESSION_ROW_SCHEMA, to_multiset, make_df

TARGET = [
    ("a", 5_000, 3, False),
    ("b", 7_000, 4, True),
    ("c", 0, 1, False),
    (None, 1, 1, False),
]
UPDATES = [
    ("a", 5_000, 3, True),
    ("b", 0, 1, False),
    ("", 0, 2, False),
    (None, 2, 2, False),
]
EXPECTED_MERGED = to_multiset([*UPDATES, *TARGET[2:]])


@pytest.fixture
def rows(spark):
    return lambda values: make_df(spark, values, SESSION_ROW_SCHEMA)


@pytest.fixture
def table(rows, tmp_path):
    return StoredTable.holding(rows(TARGET), str(tmp_path / "table"), ["id"])


def list_data_dirs(table: StoredTable) -> list[Path]:
    return list(Path(table.path, "data").iterdir())


def test_upsert_updates_inserts_and_never_matches_null_keys(rows):
    assert to_multiset(upsert(rows(TARGET), rows(UPDATES))) == EXPECTED_MERGED
    assert to_multiset(upsert(rows([]), rows(UPDATES))) == to_multiset(UPDATES)
    assert to_multiset(upsert(rows(TARGET), rows([]))) == to_multiset(TARGET)


def test_upsert_is_visible_after_reopen_but_not_in_earlier_snapshot(spark, rows, table):
    snapshot_df = table.read()
    table.upsert(rows(UPDATES))
    assert to_multiset(StoredTable(spark, table.path).read()) == EXPECTED_MERGED
    assert to_multiset(snapshot_df) == to_multiset(TARGET)


def test_batch_writes_are_idempotent_per_writer(spark, rows, table):
    table.upsert(rows(UPDATES), BatchId("first", 4))
    reopened = StoredTable(spark, table.path)
    reopened.upsert(rows(UPDATES), BatchId("first", 4))
    reopened.overwrite(rows([]), BatchId("first", 3))
    assert to_multiset(reopened.read()) == EXPECTED_MERGED
    reopened.upsert(rows([("d", 0, 1, False)]), BatchId("second", 0))
    assert reopened.read().count() == EXPECTED_MERGED.total() + 1


def test_upsert_rejects_duplicate_keys(rows, table):
    with pytest.raises(ValueError, match="several rows have the key {'id': 'a'}"):
        table.upsert(rows([("a", 0, 1, False), ("a", 0, 2, False)]))
    assert to_multiset(table.read()) == to_multiset(TARGET)


def test_failed_write_leaves_table_unchanged(rows, table):
    failing_df = rows(UPDATES).withColumn(
        "num_events", F.raise_error("lost").cast("bigint")
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, BatchId("writer", 0))
    assert to_multiset(table.read()) == to_multiset(TARGET)
    table.upsert(rows(UPDATES), BatchId("writer", 0))
    assert to_multiset(table.read()) == EXPECTED_MERGED


def test_reset_preserves_schema_and_discards_streaming_progress(rows, table):
    table.upsert(rows(UPDATES), BatchId("writer", 7))
    checkpoint = table.companion("checkpoint")
    dtypes = table.read().dtypes
    table.reset()
    assert table.read().count() == 0 and table.read().dtypes == dtypes
    assert table.companion("checkpoint") != checkpoint
    assert not table.has_applied(BatchId("writer", 7))


def test_table_can_be_overwritten_from_itself(table):
    table.overwrite(table.read().filter("expired"), notes={"clock": 3})
    assert to_multiset(table.read()) == to_multiset([TARGET[1]])
    assert table.notes == {"clock": 3}


@pytest.mark.parametrize("base_rows", [0, 50_000])
def test_random_upserts_and_deletes_match_dict_model(spark, rows, tmp_path, base_rows):
    rng = random.Random(2)
    expected = {
        str(n): (str(n), rng.getrandbits(60), 1, False) for n in range(base_rows)
    }
    table = StoredTable.ensure(
        spark, str(tmp_path), SESSION_ROW_SCHEMA, ["id"], retention_s=0
    )
    table.overwrite(rows(expected.values()))
    (base_dir,) = list_data_dirs(table)

    for step in range(2 * MIN_FOLDERS_TO_COMPACT + 3):
        changes = [
            (key, step, 1, rng.random() < 0.3) for key in rng.sample("01234567", 3)
        ]
        table.upsert(rows(changes), delete_where=F.col("expired"), check_keys=False)
        expected |= {row[0]: row for row in changes}
    active_rows = to_multiset(row for row in expected.values() if not row[3])
    assert to_multiset(table.read()) == active_rows
    assert len(list_data_dirs(table)) <= MIN_FOLDERS_TO_COMPACT
    assert base_dir.exists() == bool(base_rows), "only a small base is worth rewriting"

    table.compact()
    assert to_multiset(table.read()) == active_rows
    assert len(list_data_dirs(table)) == 1


def test_compaction_bounds_folder_count_and_write_amplification():
    num_writes = 100_000
    folder_sizes = []
    rows_rewritten = 0
    for _ in range(num_writes):
        folder_sizes.append(1)
        if num_to_compact := count_folders_to_compact(folder_sizes):
            folder_sizes[-num_to_compact:] = [sum(folder_sizes[-num_to_compact:])]
            rows_rewritten += folder_sizes[-1]
        assert len(folder_sizes) <= MIN_FOLDERS_TO_COMPACT + math.log2(num_writes)
    assert rows_rewritten <= num_writes * math.log2(num_writes)


def test_cleanup_only_deletes_data_written_by_current_process(
    spark, rows, table, monkeypatch
):
    (existing_dir,) = list_data_dirs(table)
    # Simulate a new process, which has not written anything yet.
    monkeypatch.setattr("lulltrack.sources.stored_table._MADE_HERE", {})
    no_retention_table = StoredTable(spark, table.path, retention_s=0)
    no_retention_table.overwrite(rows(UPDATES))
    no_retention_table.overwrite(rows(TARGET))
    assert existing_dir.exists() and len(list_data_dirs(table)) == 2


def test_invalid_usage_raises_errors(spark, rows, table, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "nothing")).read()
    with pytest.raises(ValueError, match="holds struct"):
        StoredTable.ensure(spark, table.path, "id STRING", ["id"])
    with pytest.raises(ValueError, match="use upsert"):
        table.append(rows([]))
    with pytest.raises(ValueError, match="use append"):
        StoredTable.ensure(spark, str(tmp_path / "log"), SESSION_ROW_SCHEMA).upsert(
            rows([])
        )
