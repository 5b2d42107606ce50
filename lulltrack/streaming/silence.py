"""Detection of silent (inactive) feeds, reported without waiting for the feed to resume."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lulltrack.defaults import IDLE_TIMEOUT_MS
from lulltrack.functions.clock import DAY_MS, epoch_ms, interval
from lulltrack.functions.shipping import register_pickle_by_value
from lulltrack.operators.sessions import cell_index
from lulltrack.sources.stored_table import BatchId, StoredTable
from lulltrack.streaming.combine import combine_within_partitions
from lulltrack.streaming.runner import (
    LIVE,
    RunOptions,
    foreach_batch_writer,
    with_materialized_batch,
    start_query,
)

register_pickle_by_value(__name__)

SILENCE_SCHEMA = "feed_id BIGINT, endpoint STRING, last_ms BIGINT, resumed_ms BIGINT"

# Spark drops rows at or behind the watermark. Shifting timestamps forward by this offset and using
# it as the watermark delay puts the watermark exactly at the latest arrival with no row being late.
_WATERMARK_OFFSET_MS = 36_500 * DAY_MS


def silence_updates(
    records: DataFrame, feeds: DataFrame, limit_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Emit a row when a feed has been silent for more than ``limit_ms``, and again when it resumes.

    Records must arrive in ``arrived_at`` order, as that column drives the clock. Records from
    unknown feeds are grouped under a null id and only advance the clock.
    """
    arrived_ms = epoch_ms(records, "arrived_at")
    activity = records.select(
        "feed_id",
        cell_index(arrived_ms, limit_ms),
        arrived_ms.alias("start_ms"),
        arrived_ms.alias("end_ms"),
    )
    spans = combine_within_partitions(
        activity, ["feed_id", "cell"], start_ms="min", end_ms="max"
    )
    known_feeds = feeds.select("feed_id", F.col("feed_id").cast("string").alias("feed"))
    silences = (
        spans.join(known_feeds, "feed_id", "left")
        .select("feed", "start_ms", "end_ms")
        .withColumn("clock", F.timestamp_millis(F.col("end_ms") + _WATERMARK_OFFSET_MS))
        .withWatermark("clock", interval(_WATERMARK_OFFSET_MS))
        .groupBy("feed")
        .applyInPandasWithState(
            partial(watch_feed, limit_ms=limit_ms),
            "feed STRING, last_ms BIGINT, resumed_ms BIGINT",
            "last_ms BIGINT, reported BOOLEAN",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return silences.select(
        F.col("feed").cast("bigint").alias("feed_id"), "last_ms", "resumed_ms"
    )


def watch_feed(
    key: tuple[str | None],
    chunks: Iterable[pd.DataFrame],
    state: GroupState,
    limit_ms: int,
) -> Iterator[pd.DataFrame]:
    """Update one feed's state from its activity spans, emitting a row per gap or timeout."""
    (feed,) = key
    if feed is None:
        return
    last_ms, reported = state.getOption or (None, False)
    silences = []
    if state.hasTimedOut:
        silences.append((feed, last_ms, None))
        state.update((last_ms, True))
    else:
        spans = pd.concat(chunks).sort_values("start_ms")
        for start_ms, end_ms in zip(
            spans["start_ms"].tolist(), spans["end_ms"].tolist()
        ):
            if last_ms is not None and end_ms <= last_ms:
                continue
            if reported or (last_ms is not None and start_ms - last_ms > limit_ms):
                silences.append((feed, last_ms, start_ms))
            last_ms, reported = end_ms, False
        state.update((last_ms, reported))
        if not reported:
            state.setTimeoutTimestamp(
                max(last_ms + limit_ms, state.getCurrentWatermarkMs(), 1)
            )
    if silences:
        yield pd.DataFrame(
            silences, columns=["feed", "last_ms", "resumed_ms"], dtype=object
        )


def silence_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable.ensure(spark, path, SILENCE_SCHEMA, ["feed_id", "last_ms"])


def start_silence_watch(
    records: DataFrame,
    feeds: DataFrame,
    table: StoredTable,
    options: RunOptions = LIVE,
    limit_ms: int = IDLE_TIMEOUT_MS,
) -> StreamingQuery:
    """Upsert one row per silent period. ``resumed_ms`` is null until the feed resumes."""

    def upsert_silences(silences: DataFrame, batch_id: BatchId) -> None:
        table.upsert(silences.join(feeds, "feed_id"), batch_id, check_keys=False)

    writer = foreach_batch_writer(
        silence_updates(records, feeds, limit_ms),
        with_materialized_batch(upsert_silences),
        "update",
    )
    return start_query(
        table.spark, writer, "silences", table.companion("checkpoint"), options
    )
