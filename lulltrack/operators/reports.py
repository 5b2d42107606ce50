"""Session reports. Each session is attributed to the UTC date of its first event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lulltrack.defaults import IDLE_TIMEOUT_MS
from lulltrack.functions.clock import DAY_MS, HOUR_MS, SECOND_MS, period_index, utc_date
from lulltrack.operators.sessions import (
    SESSION_COLUMNS,
    cell_index,
    assign_session_numbers,
    aggregate_to_cells,
)


def start_date(time_col: str = "start_ms") -> Column:
    return utc_date(time_col).alias("start_date")


def daily_summary(sessions: DataFrame) -> DataFrame:
    """Return daily session, key, event and single-event session counts, and mean/max duration."""
    return sessions.groupBy(start_date()).agg(
        F.count("*").alias("num_sessions"),
        F.count_distinct("id").alias("num_keys"),
        F.sum("num_events").alias("num_events"),
        F.count_if(F.col("num_events") == 1).alias("single_sessions"),
        F.avg("duration_ms").alias("mean_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
    )


def longest_sessions_per_day(sessions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's longest sessions. Tasks keep only their local top N before the shuffle."""
    rank_window = Window.partitionBy("start_date").orderBy(
        F.desc("duration_ms"), F.desc("num_events"), "start_ms", "id"
    )
    ranked = sessions.select(start_date(), *SESSION_COLUMNS).select(
        "start_date", F.row_number().over(rank_window).alias("place"), *SESSION_COLUMNS
    )
    return ranked.filter(F.col("place") <= top_n)


def hourly_concurrency(
    sessions: DataFrame, hold_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Return each hour's open session count, peak concurrency and the time it first peaked.

    A session stays open until ``hold_ms`` after its last event. Sessions are clipped to each hour
    they overlap, so the sweep line runs independently per hour, over at most one row per
    millisecond.
    """
    open_until = F.col("end_ms") + hold_ms
    hours = F.sequence(
        period_index("start_ms", HOUR_MS), period_index(open_until, HOUR_MS)
    )
    hour_start = F.col("hour") * HOUR_MS
    deltas = F.array(
        F.struct(
            F.greatest("start_ms", hour_start).alias("at_ms"), F.lit(1).alias("step")
        ),
        F.struct((open_until + 1).alias("at_ms"), F.lit(-1).alias("step")),
    )
    net_changes = (
        sessions.withColumn("hour", F.explode(hours))
        .select(hour_start.alias("hour_ms"), F.inline(deltas))
        .filter(F.col("at_ms") < F.col("hour_ms") + HOUR_MS)
        .groupBy("hour_ms", "at_ms")
        .agg(
            F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("entering")
        )
    )
    concurrency = net_changes.withColumn(
        "open", F.sum("step").over(Window.partitionBy("hour_ms").orderBy("at_ms"))
    )
    return concurrency.groupBy("hour_ms").agg(
        F.sum("entering").alias("num_sessions"),
        F.max("open").alias("peak_open"),
        F.min_by("at_ms", F.struct(-F.col("open"), "at_ms")).alias("peak_ms"),
    )


def key_profiles(sessions: DataFrame) -> DataFrame:
    """Return session statistics for each key. The idle timeout must not exceed one day.

    ``overwritten_events`` counts the events outside the key's latest session, which a table of
    latest sessions no longer shows.
    """
    # No gap within a session skips a date, so it is active on every date from its start to its end.
    first_day = period_index("start_ms", DAY_MS)
    last_day = period_index("end_ms", DAY_MS)
    prev_last_day = F.lag(last_day).over(Window.partitionBy("id").orderBy("start_ms"))
    new_days = last_day - F.greatest(first_day - 1, prev_last_day)
    total_gap_ms = F.max("end_ms") - F.min("start_ms") - F.sum("duration_ms")
    return (
        sessions.withColumn("new_days", new_days)
        .groupBy("id")
        .agg(
            F.count("*").alias("num_sessions"),
            F.sum("num_events").alias("num_events"),
            F.sum("duration_ms").alias("total_duration_ms"),
            F.max("duration_ms").alias("max_duration_ms"),
            F.sum("new_days").alias("active_days"),
            F.try_divide(total_gap_ms, F.count("*") - 1).alias("mean_pause_ms"),
            (F.sum("num_events") - F.max_by("num_events", "start_ms")).alias(
                "overwritten_events"
            ),
        )
    )


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Count keys that started a session, by cohort (first session date) and days since then."""
    key_days = (
        sessions.groupBy("id", start_date())
        .count()
        .withColumn("cohort_date", F.min("start_date").over(Window.partitionBy("id")))
    )
    retention = key_days.groupBy(
        "cohort_date", F.datediff("start_date", "cohort_date").alias("days_later")
    ).agg(F.count("*").alias("num_keys"), F.sum("count").alias("num_sessions"))
    cohort_size = F.max("num_keys").over(Window.partitionBy("cohort_date"))
    return retention.withColumn("key_share", F.col("num_keys") / cohort_size)


def return_curve(
    sessions: DataFrame, now_ms: Column, step_ms: int = HOUR_MS
) -> DataFrame:
    """Estimate the probability that a key has returned by each 1-based ``step`` after a session.

    This is a Kaplan-Meier estimate in which each key's last session is right-censored at
    ``now_ms``. That session counts as ``at_risk`` only for fully elapsed steps, so recently
    active keys are not mistaken for churned ones.
    """
    next_start = F.lead("start_ms").over(Window.partitionBy("id").orderBy("start_ms"))
    session_end = F.col("end_ms")
    last_step = F.coalesce(
        F.ceil((next_start - session_end) / step_ms),
        period_index(now_ms - session_end, step_ms),
    )
    step_counts = (
        sessions.select(
            last_step.alias("step"), next_start.isNotNull().alias("returned")
        )
        .filter(F.col("step") > 0)
        .groupBy("step")
        .agg(F.count("*").alias("leaving"), F.count_if("returned").alias("returned"))
    )
    # Only one row per step remains, so unpartitioned windows are safe here.
    at_risk = F.sum("leaving").over(Window.orderBy(F.desc("step")))
    survival = F.product(1 - F.col("returned") / F.col("at_risk")).over(
        Window.orderBy("step")
    )
    return step_counts.withColumn("at_risk", at_risk).select(
        "step", "at_risk", "returned", (1 - survival).alias("share_returned")
    )


def partition_balance(events: DataFrame, partition_counts: Sequence[int]) -> DataFrame:
    """Per number of state partitions: the fullest one's keys and events, against an even share.

    A stream's first start fixes that number for good. Keys are placed by Spark's own hash.
    """
    num_partitions = F.col("num_partitions")
    partition_sizes = (
        events.groupBy("id")
        .count()
        .withColumn("num_partitions", F.explode(F.lit(sorted(set(partition_counts)))))
        .groupBy(num_partitions, F.pmod(F.hash("id"), num_partitions))
        .agg(F.count("*").alias("keys"), F.sum("count").alias("events"))
    )
    return partition_sizes.groupBy(num_partitions).agg(
        (num_partitions - F.count("*")).alias("empty_partitions"),
        F.max("keys").alias("max_keys"),
        F.max("events").alias("max_events"),
        (F.max("keys") / F.sum("keys") * num_partitions).alias("key_skew"),
        (F.max("events") / F.sum("events") * num_partitions).alias("event_skew"),
    )


def daily_funnel(
    events: DataFrame,
    first_step: Column,
    second_step: Column,
    third_step: Column,
    gap_ms: int = IDLE_TIMEOUT_MS,
) -> DataFrame:
    """Count sessions per date that reach each of three funnel steps at strictly increasing times.

    Returns ``num_sessions``, ``reached_first``, ``reached_second`` and ``reached_third``.
    """
    event_time = F.col("event_ms")
    cells = aggregate_to_cells(
        events,
        gap_ms,
        first_ms=F.min(F.when(first_step, event_time)),
        second_ms=F.max(F.when(second_step, event_time)),
        third_ms=F.max(F.when(third_step, event_time)),
    )
    session_window = Window.partitionBy("id", "session_no")
    cells = assign_session_numbers(cells, F.col("end_ms") + gap_ms).select(
        "id",
        "cell",
        "opens",
        F.min("start_ms").over(session_window).alias("start_ms"),
        F.min("first_ms").over(session_window).alias("first_ms"),
        F.max("second_ms").over(session_window).alias("second_ms"),
        F.max("third_ms").over(session_window).alias("third_ms"),
    )
    early_step_counts = (
        cells.filter("opens")
        .groupBy(start_date())
        .agg(
            F.count("*").alias("num_sessions"),
            F.count("first_ms").alias("reached_first"),
            F.count_if(F.col("first_ms") < F.col("second_ms")).alias("reached_second"),
        )
    )

    # The funnel is complete if any second step lies between the earliest first and latest third.
    completed_counts = (
        events.filter(second_step)
        .select("id", event_time, cell_index(event_time, gap_ms))
        .join(cells.filter(F.col("first_ms") < F.col("third_ms")), ["id", "cell"])
        .filter((F.col("first_ms") < event_time) & (event_time < F.col("third_ms")))
        .groupBy(start_date())
        .agg(F.count_distinct("id", "start_ms").alias("reached_third"))
    )
    return early_step_counts.join(completed_counts, "start_date", "left").fillna(
        {"reached_third": 0}
    )


def compare_idle_timeouts(events: DataFrame, timeouts_s: Sequence[int]) -> DataFrame:
    """Return session statistics and ``held_ms``, the total time in state, for each idle timeout.

    All timeouts reuse the cells of the shortest one, so events are read and shuffled only once.
    """
    key_window = Window.partitionBy("id").orderBy("start_ms")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cells = aggregate_to_cells(events, min(timeouts_s) * SECOND_MS).withColumns(
        {
            "pause_before": F.col("start_ms") - F.lag("end_ms").over(key_window),
            "pause_after": F.lead("start_ms").over(key_window) - F.col("end_ms"),
            "counted": F.sum("num_events").over(running_window),
        }
    )

    def build_closed_session(timeout_s: int) -> Column:
        """Return the session that ends at this cell for the given timeout, or null if none does."""
        is_session_start, is_session_end = (
            F.coalesce(F.col(gap_col) > timeout_s * SECOND_MS, F.lit(True))
            for gap_col in ("pause_before", "pause_after")
        )
        session_start_ms = F.max(F.when(is_session_start, F.col("start_ms"))).over(
            running_window
        )
        prior_event_count = F.max(
            F.when(is_session_start, F.col("counted") - F.col("num_events"))
        ).over(running_window)
        return F.when(
            is_session_end,
            F.struct(
                F.lit(timeout_s).alias("limit_s"),
                (F.col("end_ms") - session_start_ms).alias("duration_ms"),
                (F.col("counted") - prior_event_count).alias("num_events"),
            ),
        )

    closed_sessions = cells.select(
        F.array(*map(build_closed_session, set(timeouts_s))).alias("closed")
    )
    sessions = closed_sessions.select(F.inline("closed")).dropna(subset="limit_s")
    placeholders = events.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(sorted(set(timeouts_s)))).alias("limit_s")
    )
    # Add a placeholder row per timeout so that it is reported even when there are no events.
    padded_sessions = sessions.unionByName(placeholders, allowMissingColumns=True)
    timeout_ms = F.col("limit_s").cast("bigint") * SECOND_MS
    return (
        padded_sessions.groupBy("limit_s")
        .agg(
            F.count("num_events").alias("num_sessions"),
            F.count_if(F.col("num_events") == 1).alias("single_sessions"),
            F.sum("duration_ms").alias("total_duration_ms"),
            F.max("num_events").alias("max_events"),
            F.sum(F.col("duration_ms") + timeout_ms).alias("held_ms"),
        )
        .fillna(0)
    )
