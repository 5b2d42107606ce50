"""Streaming sessionization with processing-time timeouts, using Spark's state store and timers.

A session expires once its key has received no data for the idle timeout, whether or not any other
input arrives. Event-time gaps do not split sessions, and no event is dropped as late. Results
depend on when the job runs; use ``arrival_clock`` for deterministic results.

``WallClockJob`` aggregates a whole bucket of keys at a time. ``session_updates`` keeps a state row
and a timer per key instead: it writes only changed state, but costs a Python call per active key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lulltrack.defaults import IDLE_TIMEOUT_MS, LATENESS_MS
from lulltrack.functions.clock import interval
from lulltrack.functions.shipping import register_pickle_by_value
from lulltrack.streaming.bucketed_job import ARCHIVE_SCHEMA, BucketedJob
from lulltrack.streaming.buckets import wall_clock_updates
from lulltrack.streaming.combine import combine_within_partitions
from lulltrack.streaming.runner import (
    LIVE,
    BatchHandler,
    RunOptions,
    foreach_batch_writer,
    with_materialized_batch,
    start_query,
    stateful_query_settings,
)

register_pickle_by_value(__name__)

UPDATE_SCHEMA = f"{ARCHIVE_SCHEMA}, expired BOOLEAN"
STATE_SCHEMA = "num_events BIGINT, start_ms BIGINT, end_ms BIGINT"

_UPDATE_COLUMNS = pd.Index(["id", "start_ms", "duration_ms", "num_events", "expired"])


def session_updates(
    events: DataFrame, idle_ms: int = IDLE_TIMEOUT_MS, moving_start: bool = False
) -> DataFrame:
    """Return a stream of running totals for active keys and final totals for expired sessions.

    A session's start time is fixed by its first micro-batch. With ``moving_start``, an earlier
    event in a later micro-batch can move it back.
    """
    if idle_ms <= 0:
        raise ValueError(f"the idle limit must be positive: {idle_ms}")
    event_ms = F.col("event_ms")
    spans = events.select(
        "id",
        F.lit(1).cast("bigint").alias("n"),
        event_ms.alias("start_ms"),
        event_ms.alias("end_ms"),
    )
    spans = combine_within_partitions(
        spans, ["id"], n="sum", start_ms="min", end_ms="max"
    )
    # The watermark only exposes event-time progress in the query's progress reports. It drops no
    # rows with processing-time timeouts.
    watermarked = spans.withColumn("time", F.timestamp_millis("end_ms")).withWatermark(
        "time", interval(LATENESS_MS)
    )
    # Each column costs one pandas conversion per key, so pack the three into a single array.
    packed = watermarked.select("id", F.array("n", "start_ms", "end_ms").alias("span"))
    return packed.groupBy("id").applyInPandasWithState(
        partial(advance_session, idle_ms=idle_ms, moving_start=moving_start),
        UPDATE_SCHEMA,
        STATE_SCHEMA,
        "update",
        GroupStateTimeout.ProcessingTimeTimeout,
    )


def advance_session(
    key: tuple[str],
    chunks: Iterable[pd.DataFrame],
    state: GroupState,
    idle_ms: int = IDLE_TIMEOUT_MS,
    moving_start: bool = False,
) -> Iterator[pd.DataFrame]:
    """Merge a key's ``[count, start, end]`` spans into its session, or expire it on timeout."""
    if state.hasTimedOut:
        count, start_ms, end_ms = state.get
        state.remove()
    else:
        spans = [span.tolist() for chunk in chunks for span in chunk["span"].array]
        if state.exists:
            spans.append(state.get)
        counts, starts, ends = zip(*spans)
        start_ms = starts[-1] if state.exists and not moving_start else min(starts)
        count, end_ms = sum(counts), max(ends)
        state.update((count, start_ms, end_ms))
        state.setTimeoutDuration(idle_ms)
    update = [key[0], start_ms, end_ms - start_ms, count, state.hasTimedOut]
    yield pd.DataFrame(np.array([update], dtype=object), columns=_UPDATE_COLUMNS)


def start_update_stream(
    updates: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    options: RunOptions = LIVE,
) -> StreamingQuery:
    """Write a ``session_updates`` stream through ``handler``, evaluating each micro-batch once."""
    settings = stateful_query_settings(options)
    writer = foreach_batch_writer(updates, with_materialized_batch(handler), "update")
    return start_query(
        updates.sparkSession, writer, "sessions", checkpoint, options, settings
    )


class WallClockJob(BucketedJob):
    """Expires a session once its key has received no data for ``idle_ms`` of processing time."""

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        idle_ms: int = IDLE_TIMEOUT_MS,
        archive_path: str | None = None,
        moving_start: bool = False,
        **options,
    ) -> None:
        super().__init__(spark, table_path, archive_path=archive_path, **options)
        self._idle_ms = idle_ms
        self._moving_start = moving_start

    def _updates(
        self, events: DataFrame, initial_sessions: DataFrame, num_buckets: int
    ) -> DataFrame:
        return wall_clock_updates(
            events, num_buckets, self._idle_ms, self._moving_start, initial_sessions
        )
