"""The state partition count grows with the key count, so partitions must not over-allocate disk."""

from __future__ import annotations

from pathlib import Path

from pyspark import SparkFiles

from lulltrack.streaming.runner import CATCH_UP, await_all
from lulltrack.streaming.wall_clock import WallClockJob


def test_small_state_partition_uses_little_local_disk(spark, tmp_path):
    local_dir = Path(SparkFiles.getRootDirectory()).parent
    existing_stores = set(local_dir.glob("StateStoreId*"))
    bytes_by_store = {}

    def record_disk_usage(*_):
        # State stores are unloaded when the job stops, so measure them during the micro-batch.
        for store in set(local_dir.glob("StateStoreId*")) - existing_stores:
            bytes_by_store[store] = sum(
                path.stat().st_blocks * 512 for path in store.rglob("*")
            )

    events_df = spark.range(100).selectExpr(
        "concat('key-', id) AS id", "id AS event_ms"
    )
    events_df.write.parquet(f"{tmp_path}/events")
    stream = spark.readStream.schema(events_df.schema).parquet(f"{tmp_path}/events")
    job = WallClockJob(
        spark, f"{tmp_path}/table", partitions=2, mirror=record_disk_usage
    )
    await_all(job.start(stream, CATCH_UP))
    assert job.table.read().count() == 100
    assert len(bytes_by_store) == 2
    assert max(bytes_by_store.values()) < 2**20
