"""Persists a stream of timestamped lines so they can be replayed with their original timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lulltrack.sources.growing import TAILED_LINE_SCHEMA, tail_lines
from lulltrack.streaming.runner import LIVE, RunOptions, start_query


class LineSpool:
    """Tails files and appends each line exactly once to the Parquet table ``<path>/lines``.

    That table can be read with ``stream_parquet_lines`` as input to the arrival-clock job.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def start(
        self, folder: str, options: RunOptions = LIVE, **source_options: str | int
    ) -> StreamingQuery:
        """Tail ``folder`` from the last checkpoint, passing ``source_options`` to ``tail_lines``."""
        lines = tail_lines(self._spark, folder, **source_options)
        writer = lines.writeStream.format("parquet").option(
            "path", f"{self._path}/lines"
        )
        return start_query(
            self._spark, writer, "spool", f"{self._path}/checkpoint", options
        )

    def read(self) -> DataFrame:
        return self._spark.read.schema(TAILED_LINE_SCHEMA).parquet(
            f"{self._path}/lines"
        )
