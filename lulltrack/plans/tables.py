"""Jobs that maintain, restore and validate the session table and its update log."""

from __future__ import annotations

import uuid
import warnings
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lulltrack.functions.clock import (
    DAY_MS,
    epoch_day_to_date,
    to_epoch_ms,
    period_index,
)
from lulltrack.operators import update_log, upkeep
from lulltrack.operators.sessions import duration_column
from lulltrack.operators.update_log import UPDATE_VALUE_COLUMNS
from lulltrack.operators.upsert import upsert
from lulltrack.plans import inputs
from lulltrack.sources.datasets import SCHEMAS, read_table, table_size_bytes
from lulltrack.sources.editions import BUCKET_BYTES, SnapshotStore
from lulltrack.sources.replay import iter_partitions_by
from lulltrack.sources.stored_table import BatchId, StoredTable
from lulltrack.sources.workspace import new_folder_path
from lulltrack.streaming.sinks import SESSION_TABLE_SCHEMA


def upsert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged rows, quarantine invalid ones and upsert the rest into the session table."""
    work_dir = new_folder_path(spark, "upsert")
    sessions_df = read_table(spark, data_dir, "session_table").withColumn(
        "outcome", F.lit("kept")
    )
    table = StoredTable.holding(sessions_df, f"{work_dir}/sessions", ["id"])
    quarantine = StoredTable.ensure(
        spark, f"{work_dir}/quarantine", f"{SESSION_TABLE_SCHEMA}, reason STRING"
    )
    upkeep.validate_and_merge(
        read_table(spark, data_dir, "staged_updates"), table, quarantine
    )
    return StoredTable(spark, table.path).read()


def publish_session_table(
    spark: SparkSession, data_dir: str, name: str | None = None, path: str | None = None
) -> DataFrame:
    """Publish a plain Parquet snapshot of the session table for each date that has updates.

    Pass the ``name`` and ``path`` of a previous run to resume from the first unpublished date.
    """
    name = name or f"sessions_{uuid.uuid4().hex}"
    total_bytes = sum(
        table_size_bytes(spark, data_dir, table)
        for table in ("session_table", "session_updates")
    )
    num_buckets = max(
        spark.sparkContext.defaultParallelism, total_bytes // BUCKET_BYTES
    )
    snapshots = SnapshotStore(
        spark, name, path or new_folder_path(spark, "editions"), num_buckets
    )
    snapshots.begin_with(read_table(spark, data_dir, "session_table"))
    updates_df = update_log.filter_keyed_updates(
        read_table(spark, data_dir, "session_updates")
    )
    timestamped_df = update_log.with_fired_ms(updates_df, inputs.fired(spark, data_dir))
    for epoch_day, daily_updates_df in iter_partitions_by(
        timestamped_df, period_index("fired_ms", DAY_MS)
    ):
        snapshots.publish(epoch_day_to_date(epoch_day), daily_updates_df)
    return snapshots.read_all()


def rebuild_table_from_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the session table and rebuild it from the update log alone."""
    sessions_df = read_table(spark, data_dir, "session_table").select(
        "id", F.lit(None).cast("bigint").alias("batch_id"), *UPDATE_VALUE_COLUMNS
    )
    table = StoredTable.holding(sessions_df, new_folder_path(spark, "rebuild"), ["id"])
    table.reset()
    latest_df = update_log.get_latest_updates(
        read_table(spark, data_dir, "session_updates")
    )
    table.upsert(latest_df, check_keys=False)
    return StoredTable(spark, table.path).read()


def expire_idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire sessions in the saved state that timed out before the job's first trigger."""
    work_dir = new_folder_path(spark, "expire")
    sessions_df = read_table(spark, data_dir, "session_table").withColumn(
        "closed_now", F.lit(False)
    )
    table = StoredTable.holding(sessions_df, f"{work_dir}/sessions", ["id"])
    state = StoredTable.holding(
        read_table(spark, data_dir, "session_state"), f"{work_dir}/state"
    )
    first_trigger_ms = inputs.fired(spark, data_dir).agg(F.min("fired_ms")).first()[0]
    if first_trigger_ms is not None:
        upkeep.expire_overdue(state, table, first_trigger_ms)
    return table.read()


def open_session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every open session with any mismatch between the saved state and the session table."""
    return upkeep.audit_open_sessions(
        read_table(spark, data_dir, "session_state"),
        read_table(spark, data_dir, "session_table"),
    )


def archive_expired_sessions(
    spark: SparkSession, data_dir: str, keep_ms: int = DAY_MS
) -> DataFrame:
    """Apply updates to the session table and archive rows expired for longer than ``keep_ms``."""
    triggers_df = inputs.fired(spark, data_dir)
    current_df = update_log.apply_updates(
        read_table(spark, data_dir, "session_table"),
        read_table(spark, data_dir, "session_updates"),
    )
    timestamped_df = update_log.with_fired_ms(current_df, triggers_df, "left").select(
        "id", *UPDATE_VALUE_COLUMNS, F.col("fired_ms").alias("changed_ms")
    )
    work_dir = new_folder_path(spark, "archive")
    table = StoredTable.holding(timestamped_df, f"{work_dir}/sessions", ["id"])
    archive = StoredTable.ensure(
        spark, f"{work_dir}/archive", timestamped_df.schema, ["id"]
    )
    upkeep.archive_expired(
        table, archive, triggers_df.agg(F.max("fired_ms") - keep_ms).first()[0]
    )
    return upsert(
        archive.read().withColumn("archived", F.lit(True)),
        table.read().withColumn("archived", F.lit(False)),
    )


def erase_keys(
    spark: SparkSession,
    data_dir: str,
    keys: DataFrame | None = None,
    path: str | None = None,
) -> DataFrame:
    """Erase keys (by default, those labelled automated) from the table, state and update log.

    The three stores are loaded once under ``path``; rerun with the same path to resume an
    interrupted run. Warns about any directories from a previous run that still contain erased keys.
    """
    if keys is None:
        keys = (
            read_table(spark, data_dir, "key_labels").filter("automated").select("id")
        )
    work_dir = path or new_folder_path(spark, "erase")

    def load_store(name: str, key_columns: tuple[str, ...] = ()) -> StoredTable:
        store = StoredTable.ensure(
            spark, f"{work_dir}/{name}", SCHEMAS[name], key_columns
        )
        store.overwrite(read_table(spark, data_dir, name), BatchId("fill", 0))
        return store

    state = load_store("session_state")
    log = load_store("session_updates")
    table = load_store("session_table", ("id",))
    if stale_dirs := upkeep.erase(keys, state, log, table):
        warnings.warn(
            f"remove these folders to complete the erasure: {stale_dirs}", stacklevel=2
        )

    state_df = state.read().select(
        "*", duration_column(), F.lit(False).alias("expired")
    )
    return (
        log.read()
        .withColumn("store", F.lit("log"))
        .unionByName(
            state_df.withColumn("store", F.lit("state")), allowMissingColumns=True
        )
        .unionByName(
            table.read().withColumn("store", F.lit("table")), allowMissingColumns=True
        )
        .select("store", "id", "batch_id", *UPDATE_VALUE_COLUMNS)
    )


def session_table_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 3, 7, tzinfo=UTC),
) -> DataFrame:
    """Return a point-in-time view of the session table as of ``moment``."""
    return update_log.table_as_of(
        read_table(spark, data_dir, "session_table"),
        read_table(spark, data_dir, "session_updates"),
        read_table(spark, data_dir, "trigger_log"),
        to_epoch_ms(moment),
    ).select("id", "batch_id", *UPDATE_VALUE_COLUMNS)


def session_table_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session table's change feed, with the before and after values of each upsert."""
    return update_log.build_change_feed(
        read_table(spark, data_dir, "session_table"),
        read_table(spark, data_dir, "session_updates"),
    )


def session_history_from_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every session in the update log, including those since overwritten in the table."""
    return update_log.build_session_history(
        read_table(spark, data_dir, "session_updates")
    )


def validate_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates that indicate missing rows, lost state or a duplicate batch write."""
    return update_log.find_lifecycle_violations(
        read_table(spark, data_dir, "session_updates")
    )


def events_with_table_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to its key's row in the session table as of the event's arrival time."""
    events_df = inputs.arrivals(spark, data_dir, keep=["event_id"])
    return update_log.attach_table_state(
        events_df.select("event_id", "id", "arrived_ms"),
        read_table(spark, data_dir, "session_table"),
        read_table(spark, data_dir, "session_updates"),
        inputs.fired(spark, data_dir),
    )
