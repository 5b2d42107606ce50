"""Test approximations against exact results, and models against held-out data."""

from __future__ import annotations

import math
import random
import shutil
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from lulltrack.functions.clock import DAY_MS, HOUR_MS, to_epoch_ms
from lulltrack.models.clusters import cluster_sessions
from lulltrack.models.outliers import rank_outliers, sessionize_with_feed
from lulltrack.plans import estimates
from lulltrack.plans.shared_sql import (
    ARRIVALS_CTE,
    EVENTS_CTE,
    SESSIONS_CTE,
    WORDS_CTE,
    date_of,
    floor_div,
    session_numbering_sql,
    totals,
)
from tests.support import EVENT_SCHEMA, to_multiset, make_df, run_duckdb_query

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    return list(to_multiset(run_duckdb_query(data_dir, sql)).elements())


def compute_roc_auc(labeled_scores: list[tuple[float, bool]]) -> float:
    positive = np.array([score for score, label in labeled_scores if label])[:, None]
    negative = np.array([score for score, label in labeled_scores if not label])
    return float(np.mean((positive > negative) + 0.5 * (positive == negative)))


def copy_with_replaced_table(
    target_dir: Path, data_dir: str, table_name: str, sql: str
) -> str:
    """Copy the event and label tables, replacing one of them with the result of `sql`."""
    for table in {"session_events", "key_labels"} - {table_name}:
        shutil.copyfile(f"{data_dir}/{table}.parquet", target_dir / f"{table}.parquet")
    pq.write_table(
        run_duckdb_query(data_dir, sql), target_dir / f"{table_name}.parquet"
    )
    return str(target_dir)


@pytest.mark.parametrize("data_dir", DATA_DIR_FIXTURES, indirect=True)
def test_approx_active_keys_are_within_five_percent(spark, data_dir):
    arrivals = query_rows(
        data_dir,
        f"WITH {ARRIVALS_CTE} SELECT {date_of('arrived_ms')}, id FROM arrivals",
    )
    result = estimates.approx_active_keys(spark, data_dir).collect()
    assert {row.arrival_date: row.num_events for row in result} == Counter(
        day for day, _ in arrivals
    )
    for row in result:
        for estimate, window_days in zip(row[2:], (1, 3, math.inf)):
            exact = len(
                {
                    key
                    for day, key in arrivals
                    if 0 <= (row.arrival_date - day).days < window_days
                }
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


@pytest.mark.parametrize("data_dir", DATA_DIR_FIXTURES, indirect=True)
def test_approx_session_quantiles_are_within_rank_error(spark, data_dir):
    metrics_by_day = defaultdict(list)
    sql = f"WITH {SESSIONS_CTE} SELECT {date_of('start_ms')}, duration_ms, num_events FROM sessions"
    for day, *metrics in query_rows(data_dir, sql):
        metrics_by_day[day].append(metrics)
    result = estimates.approx_session_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (day, pct, len(metrics_by_day[day]))
        for day in metrics_by_day
        for pct in (50, 90, 99)
    )
    for row in result:
        for estimate, values in zip(row[3:], zip(*metrics_by_day[row.start_date])):
            ranks = [
                n for n, value in enumerate(sorted(values), 1) if value == estimate
            ]
            target_rank = len(values) * row.pct / 100
            assert (
                min(abs(rank - target_rank) for rank in ranks)
                <= 0.005 * len(values) + 1
            )


@pytest.mark.parametrize("data_dir", DATA_DIR_FIXTURES, indirect=True)
def test_approx_hot_keys_are_within_frequency_bounds(spark, data_dir):
    counts = dict(
        query_rows(
            data_dir, f"WITH {WORDS_CTE} SELECT id, count(*) FROM words GROUP BY id"
        )
    )
    total = sum(counts.values())
    hot_keys = estimates.approx_hot_keys(spark, data_dir).collect()
    assert {key for key in counts if counts[key] >= 0.005 * total} <= {
        row.id for row in hot_keys
    }
    for row in hot_keys:
        assert counts[row.id] >= 0.004 * total and row.total_events == total
        assert abs(row.est_events - counts[row.id]) <= 0.001 * total


@pytest.mark.parametrize("data_dir", DATA_DIR_FIXTURES[:2], indirect=True)
def test_learned_idle_timeout_matches_reference_em_fit_on_all_gaps(spark, data_dir):
    sql = f"""WITH {EVENTS_CTE} SELECT event_ms - lag(event_ms) OVER (PARTITION BY id ORDER BY event_ms)
              AS gap FROM kept QUALIFY gap >= 1000"""
    x = np.log(run_duckdb_query(data_dir, sql)["gap"].to_numpy() / 1_000)[:, None]
    weight, mean, sd = np.array([0.5, 0.5]), np.log([10, 10_000]), np.ones(2)

    def density(log_gap):
        return weight / sd * np.exp(-(((log_gap - mean) / sd) ** 2) / 2)

    for _ in range(20):
        posterior = density(x) / density(x).sum(axis=1, keepdims=True)
        weight, mean = posterior.mean(axis=0), (posterior * x).sum(
            axis=0
        ) / posterior.sum(axis=0)
        sd = np.maximum(
            np.sqrt((posterior * (x - mean) ** 2).sum(axis=0) / posterior.sum(axis=0)),
            0.01,
        )
    candidates = np.log(np.arange(1, 86_401))[:, None]
    is_long = (candidates[:, 0] > mean[0]) & (np.diff(density(candidates))[:, 0] >= 0)
    timeout_s = int(is_long.argmax()) + 1 if is_long.any() else None

    fit = estimates.learn_idle_timeout(spark, data_dir).first()
    assert fit[:6] == pytest.approx(
        (len(x), weight[0], mean[0], sd[0], mean[1], sd[1]), rel=1e-9
    )
    assert fit.limit_s == timeout_s


def test_learned_idle_timeout_is_null_without_gaps(spark, empty_dir):
    assert to_multiset(estimates.learn_idle_timeout(spark, empty_dir)) == to_multiset(
        [(0, *[None] * 6)]
    )


def test_automated_key_model_meets_auc_without_test_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = to_multiset(estimates.automated_key_model(spark, sample_dir))
    labels = dict(query_rows(sample_dir, "SELECT id, automated FROM key_labels"))
    assert (
        compute_roc_auc([(s, labels[key]) for key, fold, s in scores if fold == "test"])
        >= 0.75
    )

    flipped_sql = """SELECT id, automated <> (labelled_at >= '2025-03-12') AS automated, labelled_at
                 FROM key_labels"""
    modified_dir = copy_with_replaced_table(
        tmp_path, sample_dir, "key_labels", flipped_sql
    )
    assert to_multiset(estimates.automated_key_model(spark, modified_dir)) == scores


@pytest.mark.parametrize("data_dir", DATA_DIR_FIXTURES, indirect=True)
def test_automated_key_model_assigns_fold_and_score_to_every_key(spark, data_dir):
    scores = estimates.automated_key_model(spark, data_dir)
    folds_sql = f"""WITH {EVENTS_CTE} SELECT DISTINCT id, CASE WHEN automated IS NULL THEN 'none'
                    WHEN labelled_at < '2025-03-12' THEN 'train' ELSE 'test' END
                FROM kept LEFT JOIN key_labels USING (id)"""
    assert to_multiset(scores.drop("score")) == to_multiset(
        run_duckdb_query(data_dir, folds_sql)
    )
    assert all(0 <= row.score <= 1 for row in scores.collect())


@pytest.mark.parametrize("data_dir", DATA_DIR_FIXTURES, indirect=True)
def test_key_return_model_labels_and_scores_every_session_on_test_date(spark, data_dir):
    scores = estimates.key_return_model(spark, data_dir)
    outcomes_sql = f"""WITH {SESSIONS_CTE} SELECT id, start_ms, end_ms, coalesce(lead(start_ms)
                       OVER (PARTITION BY id ORDER BY start_ms) - end_ms <= 86400000, false)
                   FROM sessions QUALIFY {date_of("end_ms")} = '2025-03-08'"""
    assert to_multiset(scores.drop("score")) == to_multiset(
        run_duckdb_query(data_dir, outcomes_sql)
    )
    assert all(0 <= row.score <= 1 for row in scores.collect())


def test_key_return_model_meets_auc_without_lookahead_leakage(
    spark, sample_dir, tmp_path
):
    scores = to_multiset(estimates.key_return_model(spark, sample_dir))
    assert (
        compute_roc_auc([(score, returned) for *_, returned, score in scores]) >= 0.68
    )

    until_noon_sql = (
        "SELECT * FROM session_events WHERE event_time < '2025-03-08 12:00'"
    )
    modified_dir = copy_with_replaced_table(
        tmp_path, sample_dir, "session_events", until_noon_sql
    )
    cutoff_ms = to_epoch_ms(date(2025, 3, 8)) + 11 * HOUR_MS

    def get_morning_scores(rows):
        return {
            (key, start): score for key, start, end, _, score in rows if end < cutoff_ms
        }

    assert get_morning_scores(
        to_multiset(estimates.key_return_model(spark, modified_dir))
    ) == get_morning_scores(scores)


def test_clusters_are_compact_converged_and_numbered_by_duration(spark, sample_dir):
    clustered = estimates.session_clusters(spark, sample_dir).toPandas()
    points = np.c_[
        np.log1p(clustered.duration_ms / 1_000), np.log(clustered.num_events)
    ]
    labels = clustered.cluster_no.to_numpy() - 1
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        sq_distances[range(len(labels)), labels].sum()
        <= 0.1 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("points", [0, 1, 4, 5])
def test_few_distinct_points_produce_no_empty_clusters(spark, points):
    rows = [(n, 2) for n in range(points)] + [(0, 2)] * 200 * bool(points)
    clustered = cluster_sessions(
        make_df(spark, rows, "duration_ms BIGINT, num_events BIGINT")
    )
    assert {cluster_no for *_, cluster_no in to_multiset(clustered)} == set(
        range(1, min(points, 4) + 1)
    )


def test_injected_anomalies_rank_first(spark):
    rng = random.Random(6)

    def make_session_events(key, day, hour, count, interval_ms):
        start = day * DAY_MS + hour * HOUR_MS + rng.randint(0, HOUR_MS)
        interval_ms = round(interval_ms * rng.uniform(0.9, 1.1))
        return [(key, start + n * interval_ms, 1) for n in range(count)]

    events = []
    for day in range(40):
        for i in range(6):
            events += make_session_events(f"by day {i}", day, 13, 6, 20_000)
        events += make_session_events("slow by night", day, 1, 6, 30_000)
    events += make_session_events("by day 0", 41, 13, 400, 20_000)
    events += make_session_events("by day 1", 41, 13, 200, 500)
    events += make_session_events("by day 2", 41, 1, 6, 20_000)

    sessions = sessionize_with_feed(
        make_df(spark, events, f"{EVENT_SCHEMA}, feed_id BIGINT")
    )
    top_outliers = rank_outliers(sessions, 3).collect()
    assert [row.place for row in top_outliers] == [1, 2, 3]
    assert {(row.id, row.start_ms // DAY_MS, row.reason) for row in top_outliers} == {
        ("by day 0", 41, "length"),
        ("by day 1", 41, "pace"),
        ("by day 2", 41, "hour"),
    }


def reference_anomaly_score(session: dict, sessions: list[dict]) -> float:
    """Compute a session's anomaly score against a weighted baseline of its key's and feed's sessions."""
    key_sessions = [
        other
        for other in sessions
        if other["id"] == session["id"] and other is not session
    ]
    feed_sessions = [
        other for other in sessions if other["feed_id"] == session["feed_id"]
    ]
    total = 0.0
    for feature in ("length", "pace"):
        if session[feature] is not None:
            key_obs = [
                other[feature] for other in key_sessions if other[feature] is not None
            ]
            feed_obs = [
                other[feature] for other in feed_sessions if other[feature] is not None
            ]
            weights = [1] * len(key_obs) + [3 / len(feed_obs)] * len(feed_obs)
            mean = np.average(key_obs + feed_obs, weights=weights)
            variance = np.average(
                (np.array(key_obs + feed_obs) - mean) ** 2, weights=weights
            )
            total += (session[feature] - mean) ** 2 / max(variance, 0.25**2)
    key_obs = sum(other["shift"] == session["shift"] for other in key_sessions)
    feed_obs = sum(other["shift"] == session["shift"] for other in feed_sessions)
    probability = (key_obs + 3 * (feed_obs + 1) / (len(feed_sessions) + 8)) / (
        len(key_sessions) + 3
    )
    return math.sqrt(total + 2 * max(-math.log(8 * probability), 0))


@pytest.mark.parametrize("data_dir", DATA_DIR_FIXTURES[1:], indirect=True)
def test_unusual_sessions_are_ranked_by_reference_anomaly_score(spark, data_dir):
    sql = f"""WITH {EVENTS_CTE} SELECT id, {totals()},
                  first(feed_id ORDER BY feed_id IS NULL, event_ms, feed_id) AS feed_id,
                  ln(1 + duration_ms / 1000) AS length,
                  ln(1 + duration_ms / 1000 / nullif(num_events - 1, 0)) AS pace,
                  {floor_div("start_ms", 3 * HOUR_MS)} & 7 AS shift
              FROM ({session_numbering_sql("kept")}) GROUP BY id, session_no"""
    sessions = run_duckdb_query(data_dir, sql).to_pylist()
    expected = {
        (s["id"], s["start_ms"]): reference_anomaly_score(s, sessions) for s in sessions
    }

    ranked = sorted(estimates.unusual_sessions(spark, data_dir).collect())
    scores = {(row.id, row.start_ms): row.score for row in ranked}
    assert scores == pytest.approx(expected, abs=1e-5)
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
