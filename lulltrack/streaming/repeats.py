"""Deduplication of at-least-once streams whose duplicates arrive in any order, with any delay.

An unbounded delay rules out a watermark, so one small state row per deduplication key is retained
on disk indefinitely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lulltrack.operators.events import explode_block_lines, to_keyed_events
from lulltrack.operators.session_store import SessionStore
from lulltrack.streaming.combine import combine_within_partitions
from lulltrack.streaming.runner import (
    LARGE_STATE,
    LIVE,
    RunOptions,
    foreach_batch_writer,
    with_materialized_batch,
    start_query,
)


def start_session_merges(
    records: DataFrame, store: SessionStore, options: RunOptions = LIVE
) -> StreamingQuery:
    """Deduplicate events by event id, session id and event time, and merge them into the store."""
    dedup_keys = ["event_id", "session_id", "event_time"]
    deduplicated = combine_within_partitions(
        records.dropna(subset=dedup_keys[1:]), dedup_keys, arrived_at="min"
    ).dropDuplicates(dedup_keys)
    events = to_keyed_events(deduplicated, "session_id", "event_time", "arrived_at")
    # store.load scans a new batch once but skips a replayed one, which must still be materialized
    # to commit its state.
    handler = with_materialized_batch(
        store.load, single_pass=lambda batch_id: not store.table.has_applied(batch_id)
    )
    writer = foreach_batch_writer(events, handler)
    checkpoint = store.table.companion("checkpoint")
    return start_query(
        records.sparkSession, writer, "merges", checkpoint, options, LARGE_STATE
    )


def start_line_splitting(
    blocks: DataFrame, output_dir: str, options: RunOptions = LIVE
) -> StreamingQuery:
    """Deduplicate blocks by ``block_id`` and append their lines to a table under ``output_dir``."""
    combined = combine_within_partitions(blocks, ["block_id", "payload", "arrived_at"])
    lines = explode_block_lines(combined.dropDuplicates(["block_id"]))
    writer = lines.writeStream.format("parquet").option("path", f"{output_dir}/lines")
    checkpoint = f"{output_dir}/checkpoint"
    return start_query(
        blocks.sparkSession, writer, "lines", checkpoint, options, LARGE_STATE
    )


def read_split_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = "block_id BIGINT, line_no INT, line STRING, arrived_ms BIGINT"
    return spark.read.schema(schema).parquet(f"{output_dir}/lines")
