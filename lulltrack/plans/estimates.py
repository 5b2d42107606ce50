"""Jobs that compute approximate results from sketches or fit models to the data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lulltrack.functions.clock import to_epoch_ms
from lulltrack.models import behaviour, outliers
from lulltrack.models.clusters import cluster_sessions
from lulltrack.models.idle_limit import fit_idle_limit
from lulltrack.operators import sketches
from lulltrack.operators.events import to_word_events
from lulltrack.operators.sessions import SESSION_COLUMNS, sessionize
from lulltrack.plans import inputs
from lulltrack.sources.datasets import read_table, stream_table
from lulltrack.sources.stored_table import StoredTable
from lulltrack.sources.workspace import new_folder_path
from lulltrack.streaming.rollups import ensure_hot_keys_table, start_hot_keys
from lulltrack.streaming.runner import CATCH_UP, await_all


def approx_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, three-day and cumulative distinct keys from persisted daily sketches."""
    daily_sketches = sketches.daily_key_sketches(inputs.arrivals(spark, data_dir))
    sketch_table = StoredTable.holding(
        daily_sketches, new_folder_path(spark, "key-sketches"), ["arrival_date"]
    )
    return sketches.key_growth(sketch_table.read(), 3).withColumnRenamed(
        "recent_keys", "three_day_keys"
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of session duration and event count."""
    return sketches.daily_quantiles(sessionize(inputs.events(spark, data_dir)))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that make up at least 0.5% of the line stream, using bounded memory."""
    table = ensure_hot_keys_table(spark, new_folder_path(spark, "hot-keys"))
    word_events = to_word_events(stream_table(spark, data_dir, "raw_lines"))
    await_all(start_hot_keys(word_events, table, options=CATCH_UP))
    return table.read()


def learn_idle_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an idle timeout to the gaps between each key's events."""
    return fit_idle_limit(inputs.events(spark, data_dir))


def automated_key_model(
    spark: SparkSession, data_dir: str, train_before: date = date(2025, 3, 12)
) -> DataFrame:
    """Compute a bot score for each key, training on the keys labelled before ``train_before``."""
    labels = read_table(spark, data_dir, "key_labels").withColumn(
        "labelled_ms", F.unix_millis("labelled_at")
    )
    events = inputs.events(spark, data_dir)
    return behaviour.score_automated(events, labels, to_epoch_ms(train_before))


def key_return_model(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 8)
) -> DataFrame:
    """Predict the 24-hour return probability for the key of each session ending on ``day``."""
    return behaviour.score_returns(
        sessionize(inputs.events(spark, data_dir)), to_epoch_ms(day)
    )


def session_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each session to one of four clusters based on duration and event count."""
    return cluster_sessions(
        sessionize(inputs.events(spark, data_dir)).select(*SESSION_COLUMNS)
    )


def unusual_sessions(
    spark: SparkSession, data_dir: str, places: int | None = None
) -> DataFrame:
    """Rank sessions by deviation from key and feed baselines for duration, event rate and hour."""
    sessions = outliers.sessionize_with_feed(
        inputs.events(spark, data_dir, keep=["feed_id"])
    )
    return outliers.rank_outliers(sessions, places)
