"""Sinks for session updates: a stored table, or a catalog table that supports MERGE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lulltrack.operators.update_log import UPDATE_VALUE_COLUMNS, get_latest_updates
from lulltrack.sources.stored_table import BatchId, StoredTable
from lulltrack.streaming.runner import (
    LIVE,
    BatchHandler,
    RunOptions,
    foreach_batch_writer,
    with_materialized_batch,
    start_query,
)

SESSION_TABLE_SCHEMA = (
    "id STRING, duration_ms BIGINT, num_events BIGINT, expired BOOLEAN"
)

# A session table built from an update log also records the batch that wrote each row.
LOGGED_TABLE_SCHEMA = f"{SESSION_TABLE_SCHEMA}, batch_id BIGINT"


def session_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table of each key's latest session, creating an empty one if it does not exist."""
    if not path:
        raise ValueError("a session table needs a path")
    return StoredTable.ensure(spark, path, SESSION_TABLE_SCHEMA, ["id"])


def ensure_optional_log_table(
    spark: SparkSession, path: str | None, schema: str
) -> StoredTable | None:
    """Open or create an append-only table, or return None if no path is given."""
    return StoredTable.ensure(spark, path, schema) if path else None


def upsert_and_mirror(
    table: StoredTable,
    sessions: DataFrame,
    batch_id: BatchId,
    mirror: BatchHandler | None = None,
) -> None:
    """Upsert a micro-batch's sessions, unique by ``id``, and pass the same rows to ``mirror``.

    The batch commits only after both writes succeed and is replayed if either fails, so the mirror
    has at-least-once delivery and may receive the last batch twice.
    """
    table.upsert(sessions, batch_id, check_keys=False)
    if mirror:
        mirror(sessions.select("id", *UPDATE_VALUE_COLUMNS), batch_id)


def create_catalog_mirror(
    table: StoredTable, table_name: str, refill: bool = False
) -> BatchHandler:
    """Return a handler that keeps a MERGE-capable catalog table in sync with a stored table.

    A missing catalog table is created from the stored rows, in the session's default format. With
    ``refill``, an existing one is overwritten with them.
    """
    if not table.spark.catalog.tableExists(table_name):
        table.read().write.saveAsTable(table_name)
    elif refill:
        table.read().select(table.spark.table(table_name).columns).write.insertInto(
            table_name, overwrite=True
        )
    return merge_into_catalog(table_name)


def merge_into_catalog(table_name: str) -> BatchHandler:
    """Return a handler that upserts each micro-batch by ``id`` into a MERGE-capable catalog table."""

    def merge_batch(updates: DataFrame, _: BatchId) -> None:
        source = updates.select("id", *UPDATE_VALUE_COLUMNS).alias("updates")
        merge_condition = F.col(f"{table_name}.id") == F.col("updates.id")
        writer = source.mergeInto(table_name, merge_condition)
        writer.whenMatched().updateAll().whenNotMatched().insertAll().merge()

    return merge_batch


def start_upserts(
    update_log: DataFrame, table: StoredTable, options: RunOptions = LIVE
) -> StreamingQuery:
    """Upsert an update log that arrives in batch order into a ``LOGGED_TABLE_SCHEMA`` table.

    A null id never matches an existing row, so such updates are inserted, once per ``batch_id``.
    """

    def upsert_batch(updates: DataFrame, batch_id: BatchId) -> None:
        is_null_id = F.col("id").isNull()
        existing_null_rows = table.read().filter(is_null_id)
        new_null_rows = (
            updates.filter(is_null_id)
            .distinct()
            .join(existing_null_rows, "batch_id", "left_anti")
        )
        table.upsert(
            get_latest_updates(updates).unionByName(new_null_rows),
            batch_id,
            check_keys=False,
        )

    writer = foreach_batch_writer(update_log, with_materialized_batch(upsert_batch))
    return start_query(
        update_log.sparkSession,
        writer,
        "upserts",
        table.companion("checkpoint"),
        options,
    )
