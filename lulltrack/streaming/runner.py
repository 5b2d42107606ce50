"""Helpers for configuring, starting and stopping streaming queries and handling their batches."""

from __future__ import annotations

import math
import threading
import time
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from lulltrack.defaults import TICK_MS
from lulltrack.functions.clock import interval
from lulltrack.sources.stored_table import BatchId
from lulltrack.sources.workspace import held
from lulltrack.streaming.progress import ProgressLog

BatchHandler = Callable[[DataFrame, BatchId], None]

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# For state that grows with key cardinality: off-heap RocksDB with changelog checkpointing.
LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every partition preallocates megabytes of local disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# This much compressed input on disk contains at most a few million distinct keys.
_BYTES_PER_STATE_PARTITION = 16 * 2**20

# A Python worker may hold several copies of its partition's sessions, about 5 MB each at this size.
_KEYS_PER_STATE_PARTITION = 100_000

# Spark config is session-wide, so queries with different settings must start one at a time.
_STARTING = threading.Lock()


@dataclass(frozen=True)
class RunOptions:
    """Query name and trigger: every ``trigger_ms`` until stopped, until caught up, or one batch."""

    name: str | None = None
    trigger_ms: int = TICK_MS
    until_caught_up: bool = False
    one_batch: bool = False

    def for_part(self, suffix: str) -> RunOptions:
        """Return a copy with the name suffixed, since each query of a job needs a unique name."""
        return replace(self, name=self.name and f"{self.name}-{suffix}")


LIVE = RunOptions()
CATCH_UP = RunOptions(until_caught_up=True)


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    job: str,
    checkpoint: str,
    options: RunOptions,
    settings: Mapping[str, str] | None = None,
    *,
    partitions: int | None = None,
    progress: ProgressLog | None = None,
) -> StreamingQuery:
    """Start a named query, using ``settings`` as defaults for configs the session has not set.

    ``partitions`` sets the number of state partitions for a new checkpoint. ``progress`` receives
    Spark's progress reports.
    """
    name = options.name or f"{job}-{zlib.crc32(checkpoint.encode()):08x}"
    writer = writer.queryName(name).option("checkpointLocation", checkpoint)
    if options.one_batch:
        writer = writer.trigger(once=True)
    elif options.until_caught_up:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval(options.trigger_ms))
    with _STARTING:
        defaults = {
            key: value
            for key, value in (settings or {}).items()
            if not spark.conf.get(key, None)
        }
        with _settings(
            spark,
            defaults | {PARTITIONS_SETTING: partitions or default_partitions(spark)},
        ):
            return progress.watch(writer.start) if progress else writer.start()


def default_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, or the default parallelism if unset in local mode.

    State partitions are never coalesced, and Spark's default of 200 overloads a single machine.
    """
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(PARTITIONS_SETTING, None) is None
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(PARTITIONS_SETTING))


def partitions_for_bytes(spark: SparkSession, input_bytes: int) -> int:
    """Return the state partition count for an input size: one per core, or more for large inputs.

    Each partition adds a task, a commit and a call per bucket to every micro-batch, even if it
    holds little data.
    """
    min_partitions = min(
        default_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, math.ceil(input_bytes / _BYTES_PER_STATE_PARTITION))


def partitions_for_keys(*inputs: DataFrame) -> int:
    """Return the state partition count for stored inputs: the default, or more for many ids.

    The bucket count is per partition, so neither bucket size nor per-task state grows with the
    inputs.
    """
    keys = reduce(DataFrame.union, [df.select("id") for df in inputs])
    (num_keys,) = keys.agg(F.approx_count_distinct("id")).first()
    return max(
        default_partitions(keys.sparkSession),
        math.ceil(num_keys / _KEYS_PER_STATE_PARTITION),
    )


def stateful_query_settings(options: RunOptions) -> dict[str, str]:
    """Return the Spark settings for a query with per-key session state and optional timers."""
    if not options.until_caught_up:
        return dict(LARGE_STATE)
    # Pending timers would keep the query running on empty micro-batches indefinitely.
    return LARGE_STATE | {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def foreach_batch_writer(
    stream: DataFrame, handler: BatchHandler, mode: str = "append"
) -> DataStreamWriter:
    """Build a writer that passes ``handler`` each micro-batch and a ``BatchId`` to detect replays."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query id has the same lifetime as the checkpoint that assigns the batch numbers.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, BatchId(query_id, batch_number))

    return stream.writeStream.outputMode(mode).foreachBatch(process_batch)


def with_materialized_batch(
    handler: BatchHandler, single_pass: Callable[[BatchId], bool] | None = None
) -> BatchHandler:
    """Wrap ``handler`` so that each micro-batch is fully materialized once and skipped if empty.

    Micro-batches are lazy. Each action would rerun the stateful operator, doubling the work and
    the reported state size, while running no action would leave the state uncommitted.

    ``single_pass`` returns True for batches where ``handler`` itself makes exactly one full scan.
    These need no caching and are passed through unchanged, even if empty.
    """

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if single_pass and single_pass(batch_id):
            handler(batch_df, batch_id)
            return
        with held(batch_df) as (cached_df, row_count):
            if row_count:
                handler(cached_df, batch_id)

    return process_batch


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def stop_when_drained(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Stop a query that uses timers once a trigger completes with no input and no state left."""
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    try:
        while not query.awaitTermination(0.05):
            if _is_drained(query.lastProgress):
                return
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError(
                    f"{query.name} still has input or state after {timeout_s} s"
                )
    finally:
        query.stop()


def source_returned_no_input(
    progress: StreamingQueryProgress, source_index: int = 0
) -> bool:
    """Return whether a trigger polled a source and found no data. Replayed batches do not poll."""
    offsets = progress.sources[source_index]
    return (
        "latestOffset" in progress.durationMs
        and offsets.startOffset == offsets.endOffset
    )


def _is_drained(progress: StreamingQueryProgress | None) -> bool:
    return (
        progress is not None
        and all(
            source_returned_no_input(progress, index)
            for index in range(len(progress.sources))
        )
        and not any(operator.numRowsTotal for operator in progress.stateOperators)
    )


@contextmanager
def _settings(spark: SparkSession, settings: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override session configs. A query copies them on start, so that is sufficient."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
