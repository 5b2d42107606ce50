"""Jobs over stored text lines, where each word is treated as a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lulltrack.operators import linking
from lulltrack.operators.events import line_status, require_columns, to_word_events
from lulltrack.operators.sessions import SESSION_COLUMNS
from lulltrack.operators.triggers import sessionize_on_triggers
from lulltrack.plans import inputs
from lulltrack.sources.datasets import SCHEMAS, read_table, table_path
from lulltrack.sources.stored_table import StoredTable
from lulltrack.sources.workspace import new_folder_path

# A key seen on more feeds than this is treated as a common word rather than a visitor.
MAX_FEEDS_PER_VISITOR = 4


def lines_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each timestamped line into one event per word, keyed by the word."""
    return to_word_events(
        read_table(spark, data_dir, "raw_lines"), keep=["line_id"]
    ).select(
        "line_id",
        F.col("word_no").alias("token_no"),
        F.col("id").alias("session_id"),
        F.col("event_ms").alias("time_ms"),
    )


def validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lines, quarantine those with null text or time, and count by feed and status."""
    lines = spark.read.parquet(table_path(data_dir, "raw_lines"))
    require_columns(lines, SCHEMAS["raw_lines"])
    validated = lines.withColumn("status", line_status())
    is_valid = F.col("status").isin("ok", "blank")

    output_dir = new_folder_path(spark, "validate-lines")
    validated.filter(is_valid).select(*lines.columns).write.parquet(
        f"{output_dir}/accepted"
    )
    validated.filter(~is_valid).write.parquet(f"{output_dir}/quarantine")
    return validated.groupBy("feed_id", "status").agg(
        F.count("*").alias("num_rows"),
        (F.count("*") - F.count_distinct("line_id")).alias("num_repeats"),
    )


def backfill_sessions_on_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the sessions the streaming job would have produced at its recorded trigger times."""
    lines = read_table(spark, data_dir, "raw_lines")
    sessions = sessionize_on_triggers(lines, inputs.fired(spark, data_dir))
    return sessions.select(*SESSION_COLUMNS, "expired_ms")


def linked_key_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist groups of keys linked by shared lines and sessionize each group as one visitor."""
    word_events = to_word_events(
        read_table(spark, data_dir, "raw_lines"), keep=["line_id", "feed_id"]
    )
    events = word_events.filter(F.col("id") != "")
    common_keys = linking.find_common_keys(events, MAX_FEEDS_PER_VISITOR)
    groups_table = StoredTable.holding(
        linking.key_groups(events, "line_id", common_keys),
        new_folder_path(spark, "key-groups"),
        ["id"],
    )
    return linking.sessionize_groups(events, groups_table.read()).select(
        F.col("id").alias("group_id"), "group_keys", *SESSION_COLUMNS[1:]
    )
