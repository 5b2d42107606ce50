"""Input tables for the built-in jobs, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lulltrack.sources.files import HadoopFileSystem

# Counts are stored as INT but read as BIGINT to avoid overflow when adding to them. Timestamps
# stored without a time zone are read as UTC.
SCHEMAS = {
    "session_events": (
        "event_id BIGINT, session_id STRING, event_time TIMESTAMP, arrived_at TIMESTAMP, "
        "feed_id BIGINT"
    ),
    "raw_lines": "line_id BIGINT, feed_id BIGINT, line STRING, arrived_at TIMESTAMP",
    "text_blocks": "block_id BIGINT, feed_id BIGINT, payload STRING, arrived_at TIMESTAMP",
    "session_table": "id STRING, duration_ms BIGINT, num_events BIGINT, expired BOOLEAN",
    "session_state": (
        "id STRING, num_events BIGINT, start_ms BIGINT, end_ms BIGINT, deadline_ms BIGINT"
    ),
    "session_updates": (
        "batch_id BIGINT, id STRING, duration_ms BIGINT, num_events BIGINT, expired BOOLEAN"
    ),
    "staged_updates": "id STRING, duration_ms BIGINT, num_events BIGINT, expired BOOLEAN",
    "key_labels": "id STRING, automated BOOLEAN, labelled_at TIMESTAMP",
    "trigger_log": "batch_id BIGINT, run_id BIGINT, fired_at TIMESTAMP",
    "feeds": "feed_id BIGINT, endpoint STRING, idle_timeout_s INT",
    "events": "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, value DOUBLE",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_size_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    path = table_path(data_dir, name)
    return HadoopFileSystem(spark, path).size(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Read a table's files in place as a stream. Row order is not guaranteed."""
    path = table_path(data_dir, name)
    reader = (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .option("maxFileAge", "36500d")
    )
    if HadoopFileSystem(spark, path).is_file(path):
        # The file stream source accepts directories and globs, but not a plain single-file path.
        return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
    return reader.parquet(path)
