"""Journey analysis: purchase attribution across sessions and frequent path mining within them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lulltrack.defaults import IDLE_TIMEOUT_MS
from lulltrack.functions.shipping import register_pickle_by_value
from lulltrack.operators.sessions import (
    cell_index,
    assign_session_numbers,
    aggregate_to_cells,
    aggregate_sessions,
)
from lulltrack.sources.workspace import materialize

register_pickle_by_value(__name__)

# A path whose sessions total at most this many events is mined to completion in a single task.
STEPS_PER_TASK = 500_000

# Longer sessions are salted into slices of about this many steps when joined to their paths.
STEPS_PER_SLICE = 10_000

_PATHS_AT_ONCE = 10_000


def attribute_purchases(
    events: DataFrame, value: Column, lookback_ms: int, gap_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Return each session's attributed purchase count and value under three attribution models.

    An event is a purchase if ``value`` is finite. Its touchpoints are its own session and the key's
    earlier sessions that ended at most ``lookback_ms`` before it. ``first_credit`` goes to the
    earliest (first-touch), ``last_credit`` to its own session (last-touch), and ``even_credit`` is
    split equally among them all (linear).
    """
    # Sessions are more than a gap apart, which bounds how many fit in the lookback window.
    max_prior_sessions = lookback_ms // (gap_ms + 1) + 1
    lookback_window = (
        Window.partitionBy("id")
        .orderBy("start_ms")
        .rowsBetween(-max_prior_sessions, Window.currentRow)
    )
    cells = assign_session_numbers(
        aggregate_to_cells(events, gap_ms), F.col("end_ms") + gap_ms
    )
    sessions = aggregate_sessions(cells, cells=F.collect_list("cell")).select(
        "id",
        "start_ms",
        "cells",
        F.collect_list(F.struct("start_ms", "end_ms")).over(lookback_window),
    )
    sessions = materialize(
        sessions.toDF("id", "start_ms", "cells", "recent"), "sessions"
    )

    purchases = events.select(
        "id", "event_ms", cell_index("event_ms", gap_ms), value.alias("value")
    )
    touchpoints = F.filter(
        "recent", lambda session: session.end_ms >= F.col("event_ms") - lookback_ms
    )
    journeys = (
        purchases.filter(F.abs("value") < float("inf"))
        .join(
            sessions.select("id", F.explode("cells").alias("cell"), "recent"),
            ["id", "cell"],
        )
        .groupBy("id", touchpoints["start_ms"].alias("touches"))
        .agg(F.count("*").alias("num_purchases"), F.sum("value").alias("value"))
    )
    touch_index = F.col("place")
    num_touches = F.size("touches")
    purchase_value = F.col("value")
    credits = journeys.select(
        "*", F.posexplode("touches").alias("place", "start_ms")
    ).select(
        "id",
        "start_ms",
        "num_purchases",
        F.when(touch_index == 0, purchase_value).alias("first_credit"),
        F.when(touch_index == num_touches - 1, purchase_value).alias("last_credit"),
        (purchase_value / num_touches).alias("even_credit"),
    )
    return (
        credits.unionByName(sessions.select("id", "start_ms"), allowMissingColumns=True)
        .groupBy("id", "start_ms")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in credits.columns[2:]])
    )


def frequent_paths(
    events: DataFrame,
    kind: str,
    min_share: float,
    min_sessions: int,
    gap_ms: int = IDLE_TIMEOUT_MS,
    steps_per_task: int = STEPS_PER_TASK,
) -> DataFrame:
    """Mine frequent sequential patterns (``path``) of event kinds, of any length.

    A session supports a path if it has events of those kinds at strictly increasing times, not
    necessarily consecutive; a null kind never matches. Returns ``num_sessions``, ``num_keys`` and
    the ``share`` of all sessions, for paths that meet both ``min_sessions`` and ``min_share``.

    Paths are grown as in PrefixSpan. While a path's sessions total over ``steps_per_task`` events,
    it is extended one step at a time with distributed joins. Each smaller path is sent with its
    projected suffixes to a single task that mines all its extensions. The threshold does not affect
    the result. The joins salt long sessions, so a skewed session is spread across many tasks.
    """
    session_keys = ["id", "session_no"]
    cells = assign_session_numbers(
        aggregate_to_cells(events, gap_ms), F.col("end_ms") + gap_ms
    )
    session_length = (
        F.sum("num_events").over(Window.partitionBy(*session_keys)).alias("length")
    )
    cells = materialize(
        cells.select(*session_keys, "cell", "opens", session_length), "cells"
    )
    total_sessions = cells.filter("opens").count()
    min_support = max(
        1, min_sessions, math.ceil(total_sessions * Fraction(str(min_share)))
    )

    steps = (
        events.select("id", F.col(kind).alias("kind"), "event_ms").dropna().distinct()
    )
    steps = steps.withColumn("cell", cell_index("event_ms", gap_ms)).join(
        cells, ["id", "cell"]
    )
    steps = materialize(
        steps.select(*session_keys, "kind", "event_ms", "length"), "steps"
    )

    results = []
    candidates = steps.withColumn("path", F.array("kind"))
    while True:
        matches = candidates.groupBy(*session_keys, "path").agg(
            F.min("event_ms").alias("reached_ms"), F.max("length").alias("length")
        )
        matches = materialize(matches, "paths")
        support_counts = matches.groupBy("path").agg(
            F.count("*").alias("num_sessions"),
            F.count_distinct("id").alias("num_keys"),
            (F.sum("length") > steps_per_task).alias("large"),
        )
        frequent = materialize(
            support_counts.filter(F.col("num_sessions") >= min_support),
            "frequent-paths",
        )
        # Prune steps: only a kind that ends a frequent path of this length can extend a path.
        last_kinds = frequent.select(F.element_at("path", -1).alias("kind"))
        eligible_steps = steps.join(last_kinds, "kind", "left_semi")
        small_paths = frequent.filter("NOT large")
        large_paths = frequent.filter("large")
        results += [
            frequent.drop("large"),
            _mine_path_extensions(
                _project_suffixes(matches, small_paths, eligible_steps), min_support
            ),
        ]
        if large_paths.isEmpty():
            share = F.col("num_sessions") / max(1, total_sessions)
            return reduce(DataFrame.union, results).withColumn("share", share)
        candidates = _project_suffixes(matches, large_paths, eligible_steps)
        candidates = candidates.withColumn(
            "path", F.array_append("path", F.col("kind"))
        )


def _project_suffixes(
    matches: DataFrame, paths: DataFrame, steps: DataFrame
) -> DataFrame:
    """For each path, return the steps after its earliest match in each supporting session."""
    num_slices = F.ceil(F.col("length") / STEPS_PER_SLICE)
    salted_steps = steps.withColumn(
        "slice", F.pmod(F.xxhash64("kind", "event_ms"), num_slices)
    )
    return (
        matches.join(paths, "path", "left_semi")
        .withColumn("slice", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .drop("length")
        .join(salted_steps, ["id", "session_no", "slice"])
        .filter(F.col("event_ms") > F.col("reached_ms"))
        .drop("slice")
    )


def _mine_path_extensions(suffixes: DataFrame, min_support: int) -> DataFrame:
    def mine_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        steps = pa.Table.from_batches(batches)
        paths = _grow_frequent_paths(
            key[0].as_py(), steps.drop_columns("path"), min_support
        )
        count_fields = [(name, pa.int64()) for name in ("num_sessions", "num_keys")]
        while path_batch := list(islice(paths, _PATHS_AT_ONCE)):
            yield pa.record_batch(
                list(zip(*path_batch)),
                pa.schema([("path", key[0].type), *count_fields]),
            )

    schema = (
        suffixes.select("path")
        .schema.add("num_sessions", "long")
        .add("num_keys", "long")
    )
    return (
        suffixes.drop("length", "reached_ms")
        .groupBy("path")
        .applyInArrow(mine_group, schema)
    )


def _grow_frequent_paths(
    prefix: list, steps: pa.Table, min_support: int
) -> Iterator[tuple[list, int, int]]:
    """Yield each frequent extension of ``prefix``, depth first, with its session and key counts."""
    steps = steps.sort_by(
        [(name, "ascending") for name in ("id", "session_no", "event_ms")]
    )
    encoded_ids, encoded_kinds = (
        steps[name].combine_chunks().dictionary_encode() for name in ("id", "kind")
    )
    key_codes = encoded_ids.indices.to_numpy()
    kind_codes = encoded_kinds.indices.to_numpy().astype(np.int64)
    kind_values = encoded_kinds.dictionary.to_pylist()
    is_session_start = (np.diff(key_codes, prepend=-1) != 0) | (
        np.diff(steps["session_no"], prepend=0) != 0
    )
    session_ids = np.cumsum(is_session_start)
    time_ranks = np.cumsum(
        is_session_start | (np.diff(steps["event_ms"], prepend=0) != 0)
    )
    # A step's suffix (the strictly later steps in its session) is a contiguous range of rows.
    suffix_starts = np.searchsorted(time_ranks, time_ranks, "right")
    suffix_lengths = np.searchsorted(session_ids, session_ids, "right") - suffix_starts

    stack = [(prefix, np.array([0]), np.array([len(steps)]))]
    while stack:
        path, starts, lengths = stack.pop()
        rows = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
            lengths.sum()
        )
        first_rows = rows[
            np.unique(
                kind_codes[rows] * len(steps) + session_ids[rows], return_index=True
            )[1]
        ]
        kind_bounds = np.flatnonzero(
            np.diff(kind_codes[first_rows], prepend=-1, append=-1)
        )
        for low, high in pairwise(kind_bounds.tolist()):
            if high - low >= min_support:
                match_rows = first_rows[low:high]
                extended_path = [*path, kind_values[kind_codes[first_rows[low]]]]
                yield extended_path, high - low, 1 + int(
                    np.count_nonzero(np.diff(key_codes[match_rows]))
                )
                stack.append(
                    (
                        extended_path,
                        suffix_starts[match_rows],
                        suffix_lengths[match_rows],
                    )
                )
