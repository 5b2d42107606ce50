"""Persistent progress log for a streaming job, with exactly one row per micro-batch.

Spark reports a micro-batch only after committing it, so a crash in between would lose its row.
The job therefore computes its own metrics from the rows it already processes and writes them as
part of the batch. A listener then adds the metrics that only Spark has. Both are stored as small
JSON files named by batch ID, which any tool can read while the job runs.
"""

from __future__ import annotations

import json
import logging
import threading
import time
from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from lulltrack.functions.clock import SECOND_MS
from lulltrack.operators.sessions import alias_columns
from lulltrack.sources.files import HadoopFileSystem
from lulltrack.sources.stored_table import BatchId

# Metrics computed by the job: its clock and the latest arrival time (if known for the batch), input
# and skipped rows, sessions opened and expired, rows upserted, sessions still open after the batch,
# and elapsed time.
BATCH_METRICS_SCHEMA = (
    "clock_ms BIGINT, last_arrival_ms BIGINT, input_rows BIGINT, skipped_rows BIGINT, "
    "sessions_opened BIGINT, sessions_expired BIGINT, upserted_rows BIGINT, open_sessions BIGINT, "
    "elapsed_ms BIGINT"
)

# Metrics reported by Spark: query name, trigger time and duration, rows read from the sources, and
# state store size in rows and bytes.
QUERY_PROGRESS_SCHEMA = (
    "name STRING, fired_at TIMESTAMP, trigger_ms BIGINT, source_rows BIGINT, state_rows BIGINT, "
    "state_bytes BIGINT"
)

_BATCHES_PER_FOLDER = 10_000
_REPORT_WAIT_S = 60

_logger = logging.getLogger(__name__)


class BatchMetricsCollector:
    """Times a micro-batch and collects row metrics through an ``Observation``, avoiding a rescan."""

    def __init__(self) -> None:
        self._began = time.monotonic()
        self._observation = Observation()
        self._recount: DataFrame | None = None

    def observe(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        self._recount = df.agg(*alias_columns(aggregates))
        return df.observe(self._observation, *alias_columns(aggregates))

    def figures(self) -> dict[str, int | None]:
        """Return the metrics from the first action on the observed DataFrame.

        Metrics arrive through the listener bus, which can drop events under load. To avoid blocking
        forever, this recomputes them after a timeout.
        """
        results: list[dict] = []
        thread = threading.Thread(
            target=lambda: results.append(self._observation.get), daemon=True
        )
        thread.start()
        thread.join(_REPORT_WAIT_S)
        return results[0] if results else self._recount.first().asDict()

    def elapsed_ms(self) -> int:
        return round((time.monotonic() - self._began) * SECOND_MS)


class ProgressLog:
    """Reads and writes per-batch metrics in the directory ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path.rstrip("/")
        self._files = HadoopFileSystem(spark, path)
        self._listener: _ProgressListener | None = None

    def read(self) -> DataFrame:
        """Return one row per ``query_id`` and ``batch_id``, joining the job's and Spark's metrics.

        Spark's metrics are null until it reports the batch, and stay null if it crashes first.
        """
        if self._listener:
            self._listener.await_reports()
        return self._read("counted", BATCH_METRICS_SCHEMA).join(
            self._read("reported", QUERY_PROGRESS_SCHEMA),
            ["query_id", "batch_id"],
            "left",
        )

    def record(self, batch: BatchId, **metrics: int | None) -> None:
        """Write a micro-batch's metrics, unless a previous attempt already wrote them."""
        self._publish("counted", batch, metrics)
        _logger.info("batch %d: %s", batch.number, json.dumps(metrics))

    def recorded(self, batch: BatchId) -> dict[str, int | None] | None:
        file = self._file("counted", batch)
        return (
            json.loads(self._files.read_text(file))
            if self._files.exists(file)
            else None
        )

    def watch(self, start_query: Callable[[], StreamingQuery]) -> StreamingQuery:
        """Start a query and record its progress events from the first batch until it terminates."""
        if self._listener:
            self._listener.await_reports()
        listener = _ProgressListener(self._spark, self._report)
        query, self._listener = listener.follow(start_query), listener
        return query

    def _report(self, progress: StreamingQueryProgress) -> None:
        metrics = {
            "name": progress.name,
            "fired_at": progress.timestamp,
            "trigger_ms": progress.batchDuration,
            "source_rows": progress.numInputRows,
            "state_rows": sum(state.numRowsTotal for state in progress.stateOperators),
            "state_bytes": sum(
                state.memoryUsedBytes for state in progress.stateOperators
            ),
        }
        self._publish("reported", BatchId(str(progress.id), progress.batchId), metrics)

    def _publish(self, subfolder: str, batch: BatchId, metrics: dict) -> None:
        file = self._file(subfolder, batch)
        if not self._files.exists(file):
            row = {"query_id": batch.writer, "batch_id": batch.number, **metrics}
            self._files.publish_text(file, json.dumps(row))

    def _file(self, subfolder: str, batch: BatchId) -> str:
        folder = f"{self._path}/{subfolder}/{batch.writer}-{batch.number // _BATCHES_PER_FOLDER}"
        return f"{folder}/{batch.number}.json"

    def _read(self, subfolder: str, metrics_schema: str) -> DataFrame:
        schema = f"query_id STRING, batch_id BIGINT, {metrics_schema}"
        folder = f"{self._path}/{subfolder}"
        if not self._files.exists(folder):
            return self._spark.createDataFrame([], schema)
        return (
            self._spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .json(folder)
        )


class _ProgressListener(StreamingQueryListener):
    """Forwards the progress events of one query run and unregisters itself when that run ends."""

    def __init__(
        self, spark: SparkSession, on_progress: Callable[[StreamingQueryProgress], None]
    ) -> None:
        self._streams = spark.streams
        self._report = on_progress
        self._query: Future[StreamingQuery | None] = Future()
        self._ended = threading.Event()

    def follow(self, start_query: Callable[[], StreamingQuery]) -> StreamingQuery:
        self._streams.addListener(self)
        query = None
        try:
            query = start_query()
            return query
        finally:
            self._query.set_result(query)
            if query is None:
                self._streams.removeListener(self)

    def await_reports(self) -> None:
        """Wait for a stopped query's remaining progress events, which arrive asynchronously."""
        if not self._query.result().isActive:
            self._ended.wait(_REPORT_WAIT_S)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Do nothing; the run ID comes from the query that ``follow`` starts."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if self._is_own(str(event.progress.runId)):
            self._report(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if self._is_own(str(event.runId)):
            self._streams.removeListener(self)
            self._ended.set()

    def _is_own(self, run_id: str) -> bool:
        query = self._query.result()
        return query is not None and query.runId == run_id
