"""Estimate the idle timeout by separating within-session gaps from between-session gaps.

A two-component Gaussian mixture is fitted to the log gaps. The timeout is the point at which a gap
becomes more likely to belong to the long component.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lulltrack.functions.clock import SECOND_MS
from lulltrack.operators.ordered import KeyedWindow, lag_scan
from lulltrack.sources.workspace import held

MIN_SD = 0.01
MAX_LIMIT_S = 86_400

_PARAMETER_COLUMNS = ("short_weight", "short_mean", "short_sd", "long_mean", "long_sd")

# Each component's total responsibility and first two moments. The moments are centered on the
# previous mean, which is close to the new one, to avoid loss of floating-point precision.
_MOMENTS_SQL = """
WITH offsets AS (
    SELECT count, x - :short_mean AS s, x - :long_mean AS l,
           (:long_log_scale - pow(l / :long_sd, 2) / 2)
               - (:short_log_scale - pow(s / :short_sd, 2) / 2) AS log_odds
    FROM {points}
)
SELECT sum(short), sum(short * s), sum(short * s * s), sum(long), sum(long * l), sum(long * l * l)
FROM (
    SELECT s, l, count / (1 + exp(log_odds)) AS short, count / (1 + exp(-log_odds)) AS long
    FROM offsets
)"""


class GaussianComponent(NamedTuple):
    weight: float
    mean: float
    sd: float

    @property
    def log_scale(self) -> float:
        return math.log(self.weight / self.sd) if self.weight else -math.inf

    def log_density(self, x: float) -> float:
        """Return the log of the weighted density, up to an additive constant."""
        return self.log_scale - ((x - self.mean) / self.sd) ** 2 / 2

    def refitted(
        self, num_gaps: int, mass: float, first_moment: float, second_moment: float
    ) -> GaussianComponent:
        """Return the M-step update, given the mass and unnormalized moments about the current mean."""
        if not mass:
            return self._replace(weight=0.0)
        mean_shift = first_moment / mass
        sd = math.sqrt(max(second_moment / mass - mean_shift**2, MIN_SD**2))
        return GaussianComponent(mass / num_gaps, self.mean + mean_shift, sd)


INITIAL_COMPONENTS = (
    GaussianComponent(0.5, math.log(10), 1.0),
    GaussianComponent(0.5, math.log(10_000), 1.0),
)


def gap_histogram(events: DataFrame) -> DataFrame:
    """Count each ``gap_ms`` of at least one second between a key's consecutive events."""
    window = KeyedWindow.of(events.select("id", "event_ms"), ["event_ms"])
    gap = (F.col("event_ms") - F.col("before.event_ms")).alias("gap_ms")
    gaps = window.scan(before=lag_scan("event_ms")).rows.select(gap)
    return gaps.filter(F.col("gap_ms") >= SECOND_MS).groupBy("gap_ms").count()


def fit_idle_limit(events: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Fit the mixture by expectation-maximization; return one row of parameters and ``limit_s``.

    Each iteration is one aggregation over the distinct gaps. If there are no gaps, the parameters
    and ``limit_s`` are null.
    """
    points = gap_histogram(events).select(
        F.log(F.col("gap_ms") / SECOND_MS).alias("x"), "count"
    )
    num_gaps, params, limit_s = 0, [None] * len(_PARAMETER_COLUMNS), None
    with held(points) as (points, num_points):
        if num_points:
            num_gaps = points.agg(F.sum("count")).first()[0]
            short, long = INITIAL_COMPONENTS
            for _ in range(num_iterations):
                short, long = _run_em_step(points, num_gaps, short, long)
            params, limit_s = [*short, long.mean, long.sd], _compute_limit_s(
                short, long
            )
    return events.sparkSession.range(1, numPartitions=1).select(
        F.lit(num_gaps).cast("bigint").alias("num_gaps"),
        *[
            F.lit(value).cast("double").alias(name)
            for name, value in zip(_PARAMETER_COLUMNS, params)
        ],
        F.lit(limit_s).cast("bigint").alias("limit_s"),
    )


def _run_em_step(
    points: DataFrame, num_gaps: int, short: GaussianComponent, long: GaussianComponent
) -> tuple[GaussianComponent, GaussianComponent]:
    sql_params = {
        f"{name}_{attr}": getattr(component, attr)
        for name, component in (("short", short), ("long", long))
        for attr in ("log_scale", "mean", "sd")
    }
    moments = points.sparkSession.sql(_MOMENTS_SQL, sql_params, points=points).first()
    return short.refitted(num_gaps, *moments[:3]), long.refitted(num_gaps, *moments[3:])


def _compute_limit_s(short: GaussianComponent, long: GaussianComponent) -> int | None:
    for seconds in range(1, MAX_LIMIT_S + 1):
        x = math.log(seconds)
        if x > short.mean and long.log_density(x) >= short.log_density(x):
            return seconds
    return None
