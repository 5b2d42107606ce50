"""Streaming sources of ``line, arrived_at``: text lines with their arrival timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lulltrack.defaults import BATCH_BYTES
from lulltrack.functions.text import strip_trailing_newline

LINE_SCHEMA = "line STRING, arrived_at TIMESTAMP"

# monotonically_increasing_id() starts each partition at a multiple of this value.
_ROWS_PER_PARTITION = 2**33


def stream_parquet_lines(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from Parquet files that already contain arrival timestamps.

    Each micro-batch reads the oldest files that fit in ``batch_bytes``, and at least one file.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    return reader.schema(LINE_SCHEMA).parquet(folder)


def stream_text_file_lines(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from fully written UTF-8 text files, using the micro-batch timestamp.

    Each micro-batch reads the oldest files that fit in ``batch_bytes``, and at least one file.
    A leading U+FEFF is treated as the file's byte order mark and dropped. In contrast,
    ``tail_lines`` preserves it and timestamps lines as they are read.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    return reader.text(folder).select(
        F.col("value").alias("line"), F.current_timestamp().alias("arrived_at")
    )


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket, timestamping each on arrival.

    A single process receives them and cannot replay them after a failure. Use files in production.
    """
    socket_df = (
        spark.readStream.format("socket")
        .options(host=host, port=port, includeTimestamp=True)
        .load()
    )
    return socket_df.withColumnsRenamed({"value": "line", "timestamp": "arrived_at"})


def write_text_files(blocks_df: DataFrame, folder: str) -> None:
    """Write each block's ``payload`` to text files, preserving its lines exactly.

    Every file starts with a byte order mark (BOM), so readers never mistake a payload's leading
    U+FEFF for one.
    """
    # This coalesce merges no partitions. It stops Spark from assigning IDs to the rows of a local
    # relation before partitioning them.
    payloads_df = blocks_df.filter(F.col("payload") != "").coalesce(2**31 - 1)
    is_first_row = F.monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    bom = F.when(is_first_row, "\N{BYTE ORDER MARK}").otherwise("")
    text_df = payloads_df.select(F.concat(bom, strip_trailing_newline("payload")))
    # Use CRLF: a bare LF would combine with a payload's trailing CR and drop an empty line.
    text_df.write.mode("append").options(lineSep="\r\n", maxRecordsPerFile=0).text(
        folder
    )
