"""Operators over the session update log: ``batch_id, id, duration_ms, num_events, expired``.

Each update holds its session's cumulative totals, not increments. Rows with the same ``batch_id``
and ``id`` are duplicates from a replayed batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lulltrack.defaults import IDLE_TIMEOUT_MS
from lulltrack.functions.clock import HOUR_MS, period_start
from lulltrack.operators.ordered import (
    KeyedWindow,
    lead_scan,
    lag_scan,
    suffix_min,
    running_max,
)
from lulltrack.operators.upsert import get_latest_per_key

UPDATE_VALUE_COLUMNS = ("duration_ms", "num_events", "expired")


def filter_keyed_updates(log: DataFrame) -> DataFrame:
    return log.filter(F.col("id").isNotNull())


def with_fired_ms(log: DataFrame, triggers: DataFrame, how: str = "inner") -> DataFrame:
    return log.join(triggers.select("batch_id", "fired_ms"), "batch_id", how)


def get_latest_updates(log: DataFrame) -> DataFrame:
    """Return the update with the highest ``batch_id`` per id, even if its totals are lower."""
    return get_latest_per_key(filter_keyed_updates(log), "batch_id")


def apply_updates(table: DataFrame, log: DataFrame) -> DataFrame:
    """Upsert the log into the table. Rows with no matching update have a null ``batch_id``."""
    combined = filter_keyed_updates(log).unionByName(table, allowMissingColumns=True)
    min_long = F.lit(-(2**63))
    sequenced = combined.withColumn("turn", F.coalesce("batch_id", min_long))
    return get_latest_per_key(sequenced, "turn").drop("turn")


def table_as_of(
    table: DataFrame, log: DataFrame, trigger_log: DataFrame, as_of_ms: int
) -> DataFrame:
    """Return the table after applying the batches with ``fired_at`` at or before ``as_of_ms``."""
    eligible_batches = trigger_log.filter(
        F.col("fired_at") <= F.timestamp_millis(F.lit(as_of_ms))
    )
    return apply_updates(table, log.join(eligible_batches, "batch_id", "left_semi"))


def build_change_feed(table: DataFrame, log: DataFrame) -> DataFrame:
    """Return one row per update, with its change ``kind`` and the ``old_`` values it replaced."""
    combined = (
        filter_keyed_updates(log)
        .distinct()
        .unionByName(table, allowMissingColumns=True)
    )
    changes = (
        KeyedWindow.of(combined, ["batch_id"], sized_by=log)
        .scan(old=lag_scan(*UPDATE_VALUE_COLUMNS))
        .rows
    )
    return changes.filter(F.col("batch_id").isNotNull()).select(
        "batch_id",
        "id",
        F.when(F.col("old").isNull(), "insert").otherwise("update").alias("kind"),
        *UPDATE_VALUE_COLUMNS,
        *[F.col(f"old.{name}").alias(f"old_{name}") for name in UPDATE_VALUE_COLUMNS],
    )


def build_session_history(log: DataFrame) -> DataFrame:
    """Reconstruct every session in the log, including those since overwritten in the table.

    ``ending`` is 'expired', 'open', or 'lost' if the writer lost the session's state and started
    a new session.
    """
    current = F.struct("num_events", "expired")
    is_first_update = F.coalesce(
        _is_session_start(current, F.col("before")), F.lit(True)
    )
    is_last_update = F.coalesce(_is_session_start(F.col("after"), current), F.lit(True))
    updates = (
        KeyedWindow.of(filter_keyed_updates(log).distinct(), ["batch_id"], sized_by=log)
        .scan(
            before=lag_scan("num_events", "expired"),
            after=lead_scan("num_events", "expired"),
        )
        .scan(first_batch_id=running_max(F.when(is_first_update, F.col("batch_id"))))
        .rows
    )
    end_reason = F.when(F.col("expired"), "expired").when(
        F.col("after").isNotNull(), "lost"
    )
    return updates.filter(is_last_update).select(
        "id",
        "first_batch_id",
        F.col("batch_id").alias("last_batch_id"),
        "duration_ms",
        "num_events",
        end_reason.otherwise("open").alias("ending"),
    )


def _is_session_start(current: Column, previous: Column) -> Column:
    is_state_lost = ~current["expired"] & (
        current["num_events"] <= previous["num_events"]
    )
    return F.when(
        current["expired"].isNotNull() & previous["expired"].isNotNull(),
        previous["expired"] | is_state_lost,
    )


def find_lifecycle_violations(log: DataFrame) -> DataFrame:
    """Return updates that violate the session lifecycle, with the first matching ``problem``."""
    deduplicated = log.groupBy("batch_id", "id", *UPDATE_VALUE_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    window = KeyedWindow.of(
        filter_keyed_updates(deduplicated), ["batch_id"], sized_by=log
    )
    with_previous = window.scan(
        before=lag_scan(*UPDATE_VALUE_COLUMNS)
    ).rows.unionByName(
        deduplicated.filter(F.col("id").isNull()), allowMissingColumns=True
    )

    duration, count, expired = (F.col(name) for name in UPDATE_VALUE_COLUMNS)
    prev_duration, prev_count, prev_expired = (
        F.col(f"before.{name}") for name in UPDATE_VALUE_COLUMNS
    )
    was_open = F.coalesce(~prev_expired, F.lit(False))
    totals_changed = (count != prev_count) | (duration != prev_duration)
    violation = (
        F.when(F.col("id").isNull(), "null_id")
        .when(expired & ~was_open, "expiry_without_session")
        .when(expired & totals_changed, "expiry_changed_totals")
        .when(~expired & was_open & (count <= prev_count), "count_not_rising")
        .when(~expired & was_open & (duration < prev_duration), "duration_fell")
        .when(F.col("copies") > 1, "written_twice")
    )
    labeled = with_previous.select(
        "batch_id", "id", violation.alias("problem"), "copies"
    )
    return labeled.filter(F.col("problem").isNotNull())


def attach_table_state(
    events: DataFrame, table: DataFrame, log: DataFrame, triggers: DataFrame
) -> DataFrame:
    """Enrich each event with the table's ``batch_id`` and totals as of its ``arrived_ms``.

    This is an as-of join. Events and updates are unioned into one timeline per key and the latest
    update is forward-filled, so each event matches at most one update.
    """
    table_state = F.struct("batch_id", *UPDATE_VALUE_COLUMNS).alias("shown")
    updates = with_fired_ms(filter_keyed_updates(log), triggers).unionByName(
        table, allowMissingColumns=True
    )
    timeline = events.withColumn("is_event", F.lit(True)).unionByName(
        updates.select(
            "id",
            F.col("fired_ms").alias("arrived_ms"),
            F.lit(False).alias("is_event"),
            table_state,
        ),
        allowMissingColumns=True,
    )
    forward_filled = (
        KeyedWindow.of(timeline, ["arrived_ms", "is_event"])
        .scan(seen=running_max("shown"))
        .rows
    )
    return forward_filled.filter("is_event").select(*events.columns, "seen.*")


def compute_expiry_lags(
    log: DataFrame, triggers: DataFrame, idle_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Aggregate the lag between session deadlines and actual expiries, by hour of expiry.

    The deadline is ``idle_ms`` after the batch of the session's last update. Expiries without a
    preceding open session are excluded; ``find_lifecycle_violations`` reports those.
    """
    updates = with_fired_ms(filter_keyed_updates(log).distinct(), triggers)
    window = KeyedWindow.of(updates, ["batch_id"], sized_by=log)
    with_previous = window.scan(before=lag_scan("fired_ms", "expired")).rows
    lag_ms = F.col("fired_ms") - F.col("before.fired_ms") - idle_ms
    return (
        with_previous.filter(F.col("expired") & ~F.col("before.expired"))
        .groupBy(period_start("fired_ms", HOUR_MS).alias("hour_ms"))
        .agg(
            F.count("*").alias("num_expiries"),
            F.count_if(lag_ms <= 0).alias("num_early"),
            F.avg(lag_ms).alias("mean_lag_ms"),
            F.max(lag_ms).alias("max_lag_ms"),
        )
    )


def compute_hourly_increments(
    updates: DataFrame, applied_updates: DataFrame
) -> DataFrame:
    """Convert cumulative ``updates`` into hourly increments, bucketed by ``fired_ms``.

    ``applied_updates`` holds the last update already counted for each id. That update and any
    older ones are skipped to avoid double counting.
    """
    df = updates.distinct().unionByName(applied_updates, allowMissingColumns=True)
    df = df.withColumn("is_applied", F.col("fired_ms").isNull())
    scanned = KeyedWindow.of(df, ["batch_id", "is_applied"], sized_by=updates).scan(
        before=lag_scan("num_events", "expired"),
        counted_through=suffix_min(F.when(F.col("is_applied"), F.col("batch_id"))),
    )
    df = scanned.rows.filter(F.col("counted_through").isNull())

    count = F.col("num_events")
    expired = F.col("expired")
    is_first_update = _is_session_start(F.struct(count, expired), F.col("before"))
    opens_session = ~expired & F.coalesce(is_first_update, F.lit(True))
    event_delta = (
        F.when(expired, 0)
        .when(opens_session, count)
        .otherwise(count - F.col("before.num_events"))
    )
    return df.groupBy(period_start("fired_ms", HOUR_MS).alias("hour_ms")).agg(
        F.sum(event_delta).alias("new_events"),
        F.count_if(opens_session).alias("sessions_opened"),
        F.count_if(expired).alias("sessions_expired"),
    )
