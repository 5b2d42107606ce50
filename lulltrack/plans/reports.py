"""Reporting jobs over sessionized stored events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lulltrack.functions.clock import DAY_MS
from lulltrack.operators import journeys, merge_costs, reports
from lulltrack.operators.event_order import count_transitions
from lulltrack.operators.sessions import sessionize
from lulltrack.plans import inputs
from lulltrack.sources.datasets import read_table

CANDIDATE_LIMITS_S = (10, 30, 60, 180, 600, 1800, 3600)
CANDIDATE_INTERVALS_S = (1, 10, 30, 60, 300)
CANDIDATE_PARTITIONS = (8, 32, 200, 1_000, 4_000)


def daily_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize session counts, durations and single-event sessions per day."""
    return reports.daily_summary(sessionize(inputs.events(spark, data_dir)))


def longest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten longest sessions, which hold state the longest."""
    return reports.longest_sessions_per_day(sessionize(inputs.events(spark, data_dir)))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per hour, for sizing the job's state."""
    return reports.hourly_concurrency(sessionize(inputs.events(spark, data_dir)))


def key_session_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-key session statistics, including events a latest-session table would omit."""
    return reports.key_profiles(sessionize(inputs.events(spark, data_dir)))


def return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of keys grouped by first session date."""
    return reports.cohort_retention(sessionize(inputs.events(spark, data_dir)))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user sessions that reach each step of the view, click, purchase funnel per day."""
    steps = [F.col("event_type") == step for step in ("view", "click", "purchase")]
    funnel = reports.daily_funnel(
        inputs.visits(spark, data_dir), *steps, inputs.VISIT_IDLE_MS
    )
    return funnel.toDF("start_date", "num_sessions", "viewed", "clicked", "purchased")


def session_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between event types in user sessions, including entries and exits."""
    transitions = count_transitions(
        inputs.visits(spark, data_dir), "event_type", inputs.VISIT_IDLE_MS
    )
    return transitions.withColumnsRenamed(
        {"from_value": "from_type", "to_value": "to_type"}
    )


def frequent_session_paths(
    spark: SparkSession, data_dir: str, min_share: float = 0.002, min_sessions: int = 5
) -> DataFrame:
    """Mine frequent sequences of event types across sessions to discover candidate funnels."""
    visits = inputs.visits(spark, data_dir)
    paths = journeys.frequent_paths(
        visits, "event_type", min_share, min_sessions, inputs.VISIT_IDLE_MS
    )
    return paths.withColumnRenamed("num_keys", "num_users")


def purchase_attribution(
    spark: SparkSession, data_dir: str, lookback_ms: int = 7 * DAY_MS
) -> DataFrame:
    """Attribute purchases to sessions using first-touch, last-touch and linear attribution."""
    purchase_value = F.when(F.col("event_type") == "purchase", F.col("value"))
    attribution = journeys.attribute_purchases(
        inputs.visits(spark, data_dir),
        purchase_value,
        lookback_ms,
        inputs.VISIT_IDLE_MS,
    )
    return attribution.select(
        F.col("id").cast("bigint").alias("user_id"), *attribution.columns[1:]
    )


def return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a key returns within N hours, for choosing when to archive."""
    records = read_table(spark, data_dir, "session_events")
    now_ms = records.agg(F.unix_millis(F.max("arrived_at"))).scalar()
    return reports.return_curve(sessionize(inputs.as_arrival_events(records)), now_ms)


def state_partition_balance(
    spark: SparkSession, data_dir: str, candidates: Sequence[int] = CANDIDATE_PARTITIONS
) -> DataFrame:
    """How evenly keys and events would fall on each candidate number of state partitions."""
    return reports.partition_balance(inputs.events(spark, data_dir), candidates)


def timeout_sensitivity(
    spark: SparkSession, data_dir: str, limits_s: Sequence[int] = CANDIDATE_LIMITS_S
) -> DataFrame:
    """Compare candidate idle timeouts by their resulting sessions and state retention time."""
    return reports.compare_idle_timeouts(inputs.events(spark, data_dir), limits_s)


def trigger_interval_costs(
    spark: SparkSession,
    data_dir: str,
    intervals_s: Sequence[int] = CANDIDATE_INTERVALS_S,
) -> DataFrame:
    """Compare candidate trigger intervals by merge cost and event latency."""
    return merge_costs.compare_trigger_intervals(
        inputs.arrivals(spark, data_dir), intervals_s
    )
