"""Tests that the number of open sessions per task stays constant as key cardinality grows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lulltrack.plans import streams
from lulltrack.streaming import runner
from lulltrack.streaming.bucketed_job import BucketedJob
from lulltrack.streaming.handover import BUCKETS_PER_PARTITION
from lulltrack.streaming.tracking import track_lines
from tests.support import to_multiset, run_duckdb_query, get_reference_sql

# Expressions for synthetic rows with one distinct key per id.
_KEY = "concat('key-', id)"
_TIME = "timestamp_seconds(id)"
_TABLE_EXPRESSIONS = {
    "session_events": [
        f"{_KEY} AS session_id",
        f"{_TIME} AS event_time",
        f"{_TIME} AS arrived_at",
    ],
    "raw_lines": [f"{_KEY} AS line", f"{_TIME} AS arrived_at"],
    "text_blocks": ["id AS block_id", f"{_KEY} AS payload", f"{_TIME} AS arrived_at"],
}


class JobStarted(Exception):
    """Raised to abort a run at job startup and expose the job's state layout."""


@pytest.fixture(scope="module")
def many_keys_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("many-keys")
    for name, columns in _TABLE_EXPRESSIONS.items():
        spark.range(1_000).selectExpr(*columns).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    numeric_columns = ["num_events", "start_ms", "end_ms", "deadline_ms", "duration_ms"]
    saved_df = spark.range(1_000, 2_000).selectExpr(
        f"{_KEY} AS id", *[f"1L AS {c}" for c in numeric_columns]
    )
    for name in ("session_state", "session_table"):
        saved_df.withColumn("expired", F.lit(False)).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (streams.stream_state_handover, 2_000),
        (streams.stream_expiry_after_restart, 1_000),
        (streams.stream_drain_sessions, 1_000),
        (streams.stream_timer_state, 1_000),
        (streams.stream_text_to_session_table, 1_000),
        (streams.stream_state_changes, 1_000),
    ],
)
def test_state_partitions_scale_with_key_count(
    spark, many_keys_dir, monkeypatch, job, keys
):
    def fake_start(self, *_):
        raise JobStarted(self.checkpoints.layout)

    monkeypatch.setattr(BucketedJob, "start", fake_start)
    monkeypatch.setattr(runner, "_KEYS_PER_STATE_PARTITION", 10, raising=False)
    with pytest.raises(JobStarted) as exc_info:
        job(spark, many_keys_dir)
    (layout,) = exc_info.value.args
    assert layout.partitions == pytest.approx(keys / 10, rel=0.15)
    assert layout.buckets == layout.partitions * BUCKETS_PER_PARTITION


def test_partition_count_depends_on_distinct_keys_not_rows(spark):
    df = spark.range(2_000_000)
    assert runner.partitions_for_keys(df, df) == pytest.approx(20, abs=3)
    assert runner.partitions_for_keys(df.select((df.id % 5).alias("id"))) == 4
    assert runner.partitions_for_keys(df.limit(0)) == 4


def test_state_migration_from_higher_partition_count_produces_same_table(
    spark, awkward_dir, monkeypatch
):
    original_move, migrations = BucketedJob.move, []

    def spy_move(self, partitions):
        migrations.append((self.checkpoints.layout.partitions, partitions))
        original_move(self, partitions)

    monkeypatch.setattr(BucketedJob, "move", spy_move)
    monkeypatch.setattr(runner, "_KEYS_PER_STATE_PARTITION", 3, raising=False)
    table_df = streams.stream_state_handover(spark, awkward_dir)
    assert to_multiset(table_df) == to_multiset(
        run_duckdb_query(awkward_dir, get_reference_sql("stream_state_handover"))
    )
    ((old_partitions, new_partitions),) = migrations
    assert 4 < old_partitions < new_partitions


def test_state_partitions_option_requires_wall_clock(spark, tmp_path):
    lines_df = spark.readStream.schema("line STRING, arrived_at TIMESTAMP").parquet(
        str(tmp_path)
    )
    with pytest.raises(ValueError, match="state partitions"):
        track_lines(lines_df, f"{tmp_path}/table", partitions=8)
