"""Maintenance operations for the session table and the saved state of a stopped job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lulltrack.operators.sessions import duration_column
from lulltrack.operators.upsert import label_outcomes, validate_updates
from lulltrack.sources.stored_table import StoredTable
from lulltrack.sources.workspace import held


def validate_and_merge(
    staged: DataFrame, table: StoredTable, quarantine: StoredTable
) -> None:
    """Upsert the valid rows of a staged batch and quarantine the rest with a rejection reason.

    If the table has an ``outcome`` column, it records whether a row was updated or inserted. The
    table is written last and atomically, so a failure leaves it unchanged.
    """
    with held(validate_updates(staged)) as (validated, _):
        is_valid = F.col("reason").isNull()
        quarantine.append(validated.filter(~is_valid))
        table.upsert(
            label_outcomes(validated.filter(is_valid), table.read()), check_keys=False
        )


def expire_overdue(state: StoredTable, table: StoredTable, now_ms: int) -> None:
    """Expire saved sessions whose ``deadline_ms`` is before ``now_ms`` and evict their state.

    If the table has a ``closed_now`` column, it flags the rows written by this call. The table is
    written before the state, so a failure in between loses no sessions and a rerun completes the
    operation.
    """
    saved_sessions = state.read()
    is_overdue = F.col("deadline_ms") < now_ms
    overdue_sessions = saved_sessions.filter(is_overdue).select(
        "id", duration_column(), "num_events"
    )
    flags = {"expired": F.lit(True), "closed_now": F.lit(True)}
    table.upsert(overdue_sessions.withColumns(flags), check_keys=False)
    state.overwrite(saved_sessions.filter(~is_overdue))


def archive_expired(
    table: StoredTable, archive: StoredTable, cutoff_ms: Column | int
) -> None:
    """Move expired rows whose ``changed_ms`` is null or before ``cutoff_ms`` to the archive.

    Rows are upserted into the archive first, so a failure between the two writes loses no rows
    and a rerun creates no duplicates.
    """
    sessions = table.read()
    changed_ms = F.col("changed_ms")
    should_archive = F.col("expired") & F.coalesce(
        changed_ms < cutoff_ms, changed_ms.isNull()
    )
    if not sessions.filter(should_archive).isEmpty():
        archive.upsert(sessions.filter(should_archive), check_keys=False)
        table.overwrite(sessions.filter(~should_archive))


def erase(
    keys: DataFrame, state: StoredTable, log: StoredTable, table: StoredTable
) -> list[str]:
    """Delete all rows for the ids in ``keys`` from a stopped job's state, log and table.

    The table is written last, so neither an expiry nor a rebuild can reinsert a deleted key. Each
    store is updated atomically, and a rerun completes an interrupted deletion.

    Earlier versions written by these ``StoredTable`` instances are purged. Versions from other
    writers are left in place, and the folders of those that still contain a listed key are
    returned.
    """
    unpurged_folders = []
    for store in (state, log, table):
        store.overwrite(store.read().join(keys, "id", "left_anti"))
        reader = store.spark.read.schema(store.schema).option(
            "recursiveFileLookup", True
        )
        unpurged_folders += [
            folder
            for folder in store.purge()
            if not reader.parquet(folder).join(keys, "id", "left_semi").isEmpty()
        ]
    return unpurged_folders


def audit_open_sessions(state: DataFrame, table: DataFrame) -> DataFrame:
    """Reconcile saved open sessions with the session table and classify each mismatch.

    ``status`` is 'no_state', 'no_row', 'marked_expired', 'totals_differ' or 'ok'.
    """
    state_totals = state.select(
        "id",
        F.col("num_events").alias("state_events"),
        duration_column().alias("state_duration_ms"),
    )
    table_totals = table.select(
        "id",
        F.col("num_events").alias("table_events"),
        F.col("duration_ms").alias("table_duration_ms"),
        "expired",
    )
    has_state = F.col("state_events").isNotNull()
    totals_differ = (F.col("state_events") != F.col("table_events")) | (
        F.col("state_duration_ms") != F.col("table_duration_ms")
    )
    status = (
        F.when(~has_state, "no_state")
        .when(F.col("expired").isNull(), "no_row")
        .when(F.col("expired"), "marked_expired")
        .when(totals_differ, "totals_differ")
        .otherwise("ok")
    )
    return (
        state_totals.join(table_totals, "id", "full_outer")
        .filter(has_state | ~F.col("expired"))
        .select(
            "id",
            status.alias("status"),
            *state_totals.columns[1:],
            *table_totals.columns[1:3],
        )
    )


def assert_state_matches_table(state: DataFrame, table: DataFrame) -> None:
    """Raise ``RuntimeError`` unless the open sessions exactly match the table's unexpired rows."""
    mismatch = audit_open_sessions(state, table).filter(F.col("status") != "ok").first()
    if mismatch:
        raise RuntimeError(
            f"the saved state and the session table disagree: {mismatch.asDict()}"
        )
