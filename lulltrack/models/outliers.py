"""Detect the sessions that deviate most from the baselines of their key and feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lulltrack.defaults import IDLE_TIMEOUT_MS
from lulltrack.functions.clock import DAY_MS, HOUR_MS
from lulltrack.models.behaviour import log_mean_gap, log_seconds
from lulltrack.operators.ordered import KeyedWindow, running_sum
from lulltrack.operators.sessions import (
    SESSION_COLUMNS,
    assign_session_numbers,
    aggregate_to_cells,
    aggregate_sessions,
)
from lulltrack.sources.workspace import materialize

# The feed-level prior has the same weight as this many of the key's own sessions.
FEED_PRIOR_WEIGHT = 3.0

# Lower bound on a feature's standard deviation, on the natural log scale.
MIN_SPREAD = 0.25

_TIME_BUCKET_MS = 3 * HOUR_MS
_BUCKETS_PER_DAY = DAY_MS // _TIME_BUCKET_MS
_FEATURES = ("length", "pace")


def sessionize_with_feed(events: DataFrame, gap_ms: int = IDLE_TIMEOUT_MS) -> DataFrame:
    """Sessionize events, tagging each session with its earliest non-null ``feed_id``."""
    start_and_feed = F.when(
        F.col("feed_id").isNotNull(), F.struct("start_ms", "feed_id")
    )
    cells = aggregate_to_cells(events, gap_ms, by=["id", "feed_id"])
    numbered = assign_session_numbers(cells, F.col("end_ms") + gap_ms)
    return aggregate_sessions(numbered, feed_id=F.min(start_and_feed)["feed_id"])


def score_outliers(sessions: DataFrame) -> DataFrame:
    """Add each session's outlier ``score``, its three components, and the largest as ``reason``.

    Each session is compared with its key's *other* sessions, smoothed with a feed-level prior, so a
    key with little history falls back to its feed's baseline. ``length_z`` and ``pace_z`` are signed
    z-scores. ``hour_z`` is on the same scale, and increases the rarer the time of day is for the
    key relative to a uniform distribution.
    """
    features_df = materialize(
        sessions.withColumns(
            {
                "feed": F.struct("feed_id"),
                "length": log_seconds(F.col("duration_ms")),
                "pace": log_mean_gap(),
                "shift": F.floor(
                    F.pmod("start_ms", F.lit(DAY_MS)) / _TIME_BUCKET_MS
                ).cast("int"),
            }
        ),
        "sessions",
    )
    bucket_probs = [
        (F.count_if(F.col("shift") == bucket) + 1) / (F.count("*") + _BUCKETS_PER_DAY)
        for bucket in range(_BUCKETS_PER_DAY)
    ]
    feed_stats = features_df.groupBy("feed").agg(
        *[F.avg(feature).alias(f"feed_{feature}") for feature in _FEATURES],
        *[
            F.var_pop(feature).alias(f"feed_{feature}_variance")
            for feature in _FEATURES
        ],
        F.array(*bucket_probs).alias("feed_shifts"),
    )
    z_scores_df = features_df.join(
        materialize(feed_stats, "feed-habits"), "feed"
    ).select(
        *sessions.columns,
        *[_feature_deviation(feature).alias(f"{feature}_z") for feature in _FEATURES],
        _hour_rarity().alias("hour_z"),
    )
    z_scores = {
        "length": F.col("length_z"),
        "pace": F.col("pace_z"),
        "hour": F.col("hour_z"),
    }
    score = F.sqrt(sum(z * z for z in z_scores.values()))
    magnitudes = [
        F.struct(F.abs(z).alias("z"), F.lit(name).alias("name"))
        for name, z in z_scores.items()
    ]
    return z_scores_df.withColumns(
        {"score": score, "reason": F.greatest(*magnitudes)["name"]}
    )


def rank_outliers(sessions: DataFrame, top_n: int | None = None) -> DataFrame:
    """Return all sessions, or the ``top_n``, with a 1-based rank (``place``) by descending score."""
    scored = score_outliers(sessions).withColumn("score", F.round("score", 6))
    scored = scored.withColumns({"ranking": F.lit(0), "falling": -F.col("score")})
    sort_cols = ["falling", "id", "start_ms"]
    if top_n is not None:
        scored = scored.orderBy(*sort_cols).limit(top_n)
    # Treat the global ranking as one hot key, so rows are numbered in parallel by range.
    window = KeyedWindow.of(
        materialize(scored, "scores"), sort_cols, key="ranking", hot=[0]
    )
    return window.scan(place=running_sum(F.lit(1))).rows.select(
        "place",
        *SESSION_COLUMNS,
        "feed_id",
        "score",
        "reason",
        *[F.round(name, 6).alias(name) for name in ("length_z", "pace_z", "hour_z")],
    )


def _feature_deviation(feature: str) -> Column:
    """Return a feature's leave-one-out z-score, or 0 where the feature is null."""
    key_window = Window.partitionBy("id")
    value = F.col(feature)
    feed_mean = F.col(f"feed_{feature}")
    feed_mean_square = F.col(f"feed_{feature}_variance") + feed_mean * feed_mean
    total_weight = F.count(value).over(key_window) - 1 + FEED_PRIOR_WEIGHT

    def smoothed_mean(col: Column, prior: Column) -> Column:
        return (
            F.sum(col).over(key_window) - col + FEED_PRIOR_WEIGHT * prior
        ) / total_weight

    mean = smoothed_mean(value, feed_mean)
    mean_square = smoothed_mean(value * value, feed_mean_square)
    stddev = F.sqrt(F.greatest(mean_square - mean * mean, F.lit(MIN_SPREAD**2)))
    return F.zeroifnull((value - mean) / stddev)


def _hour_rarity() -> Column:
    bucket_count = F.count("*").over(Window.partitionBy("id", "shift")) - 1
    total_count = F.count("*").over(Window.partitionBy("id")) - 1
    feed_prob = F.col("feed_shifts")[F.col("shift")]
    smoothed_prob = (bucket_count + FEED_PRIOR_WEIGHT * feed_prob) / (
        total_count + FEED_PRIOR_WEIGHT
    )
    return F.sqrt(2 * F.greatest(-F.log(smoothed_prob * _BUCKETS_PER_DAY), F.lit(0.0)))
