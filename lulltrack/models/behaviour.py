"""Predict from session timing whether a key is automated and whether it will return."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lulltrack.defaults import IDLE_TIMEOUT_MS
from lulltrack.functions.clock import DAY_MS, HOUR_MS, SECOND_MS
from lulltrack.models.scoring import fit_score_expression
from lulltrack.operators.ordered import KeyedWindow, lead_scan, lag_scan
from lulltrack.operators.sessions import alias_columns
from lulltrack.sources.workspace import materialize

# Two consecutive gaps count as steady if their natural logarithms differ by less than this.
STEADY_JITTER_THRESHOLD = 0.3


def log_seconds(duration_ms: Column) -> Column:
    return F.log1p(duration_ms / SECOND_MS)


def log_mean_gap() -> Column:
    """Return the log of a session's mean gap between events, or null for a single-event session."""
    return log_seconds(F.try_divide("duration_ms", F.col("num_events") - 1))


def time_of_day_angle(time_col: str) -> Column:
    """Encode the time of day as an angle, so that 23:59 is adjacent to 00:00."""
    return F.pmod(time_col, F.lit(DAY_MS)) * (2 * math.pi / DAY_MS)


def key_features(events: DataFrame, gap_ms: int = IDLE_TIMEOUT_MS) -> DataFrame:
    """Compute per-key features for activity volume, rate, regularity and time of day.

    Regularity is the strongest signal: within a session, a bot's consecutive gaps are very similar.
    """
    event_ms = F.col("event_ms")
    window = KeyedWindow.of(events.select("id", event_ms), ["event_ms"])
    with_neighbors = window.scan(
        before=lag_scan(event_ms), after=lead_scan(event_ms)
    ).rows
    prev_gap_ms = event_ms - F.col("before.event_ms")
    next_gap_ms = F.col("after.event_ms") - event_ms
    is_session_start = F.coalesce(prev_gap_ms > gap_ms, F.lit(True))
    gap, next_gap = (
        F.when(ms.between(1, gap_ms), log_seconds(ms))
        for ms in (prev_gap_ms, next_gap_ms)
    )
    session_gap = F.when(is_session_start, log_seconds(prev_gap_ms))
    jitter = F.abs(next_gap - gap)

    features = {
        "events": F.log(F.count("*")),
        "sessions": F.log(F.count_if(is_session_start)),
        "has_gaps": (F.count(gap) > 0).cast("double"),
        "gap_mean": F.avg(gap),
        "gap_spread": F.log(F.stddev(gap) + 0.01),
        "jitter": F.log(F.avg(jitter) + 0.01),
        "steady_share": F.count_if(jitter < STEADY_JITTER_THRESHOLD)
        / (F.count(jitter) + 2),
        "has_pauses": (F.count(session_gap) > 0).cast("double"),
        "pause_mean": F.avg(session_gap),
        "hour_sin": F.avg(
            F.when(is_session_start, F.sin(time_of_day_angle("event_ms")))
        ),
        "hour_cos": F.avg(
            F.when(is_session_start, F.cos(time_of_day_angle("event_ms")))
        ),
    }
    return with_neighbors.groupBy("id").agg(*alias_columns(features)).fillna(0.0)


def score_automated(
    events: DataFrame, labels: DataFrame, train_before_ms: int
) -> DataFrame:
    """Return every key with a ``score`` for being automated and the ``fold`` of its label.

    ``labels`` has columns ``id, automated, labelled_ms``. The model is trained on labels assigned
    before ``train_before_ms``; later labels form the 'test' fold and do not affect any score.
    """
    features = materialize(key_features(events), "key-features")
    labelled = labels.filter(F.col("automated").isNotNull())
    is_training = F.col("labelled_ms") < train_before_ms
    train_df = features.join(labelled.filter(is_training), "id")
    score = fit_score_expression(train_df, features.columns[1:], "automated")

    folds = labelled.select(
        "id", F.when(is_training, "train").otherwise("test").alias("fold")
    )
    return features.join(folds, "id", "left").select(
        "id", F.coalesce("fold", F.lit("none")).alias("fold"), score.alias("score")
    )


def score_returns(
    sessions: DataFrame, day_start_ms: int, horizon_ms: int = DAY_MS
) -> DataFrame:
    """Return the sessions ending on the given day with a ``returned`` label and predicted ``score``.

    ``returned`` is true if the key's next session starts within ``horizon_ms`` of this one's end.
    Features come from the session itself and its key's earlier sessions. To avoid label leakage,
    the model is trained only on sessions whose outcome was known at the start of the day.
    """
    key_window = Window.partitionBy("id").orderBy("start_ms")
    end_ms = F.col("end_ms")
    session_gap_ms = F.col("start_ms") - F.lag(end_ms).over(key_window)
    features = {
        "size": F.log("num_events"),
        "length": log_seconds(F.col("duration_ms")),
        "pace": F.zeroifnull(log_mean_gap()),
        "is_first": session_gap_ms.isNull().cast("double"),
        "pause": F.zeroifnull(log_seconds(session_gap_ms)),
        "hour_sin": F.sin(time_of_day_angle("end_ms")),
        "hour_cos": F.cos(time_of_day_angle("end_ms")),
    }
    for hours in (3, 24, 72):
        lookback_window = key_window.rangeBetween(-hours * HOUR_MS, Window.currentRow)
        features[f"sessions_in_{hours}h"] = F.log(F.count("*").over(lookback_window))
    returned = F.coalesce(
        F.lead("start_ms").over(key_window) - end_ms <= horizon_ms, F.lit(False)
    )

    is_training = end_ms + horizon_ms < day_start_ms
    is_scored = (end_ms >= day_start_ms) & (end_ms < day_start_ms + DAY_MS)
    features_df = sessions.select(
        "id", "start_ms", "end_ms", returned.alias("returned"), *alias_columns(features)
    )
    features_df = materialize(
        features_df.filter(is_training | is_scored), "session-features"
    )
    score = fit_score_expression(
        features_df.filter(is_training), list(features), "returned"
    )
    return features_df.filter(is_scored).select(
        "id", "start_ms", "end_ms", "returned", score.alias("score")
    )
