"""Replay a stored table into a streaming job in arrival order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lulltrack.sources.files import HadoopFileSystem
from lulltrack.sources.growing import (
    to_absolute_path,
    open_filesystem,
    list_visible_files,
)
from lulltrack.sources.workspace import new_scratch_folder

MAX_REPLAY_BATCHES = 1_000

# With unsorted input, each task writes one file per batch. Above this count, a shuffle is cheaper.
_REPLAY_BATCHES_PER_TASK = 8

_APPEND_BUFFER_BYTES = 2**20


def replay_in_batches(
    df: DataFrame,
    order_col: Column,
    rows_per_delivery: int = 2_000_000_000,
    at_least: int = 2,
) -> Iterator[DataFrame]:
    """Replay ``df`` through a file stream in consecutive ranges of the integer ``order_col``.

    The stream is yielded once after each batch is added. Run the job until it has caught up, then
    stop it before advancing the iterator: a file stream does not guarantee the order of pending
    files, so this is what keeps the batches in order on every file system. The table is copied
    once. Rows with a null ``order_col`` go in the first batch.
    """
    boundaries = _compute_range_boundaries(df, order_col, rows_per_delivery, at_least)
    return replay_by_value(
        df,
        _range_index(order_col, boundaries),
        many=len(boundaries) >= _REPLAY_BATCHES_PER_TASK,
    )


def replay_by_value(
    df: DataFrame,
    batch_col: Column,
    required_values: Iterable[int] = (),
    many: bool = True,
) -> Iterator[DataFrame]:
    """Like ``replay_in_batches``, with one batch per value of the non-null integer ``batch_col``.

    The stream is also yielded for each of ``required_values``, even if it has no rows, and is
    always yielded at least once.
    """
    spark = df.sparkSession
    staged_paths = _stage_partitions(df, batch_col, many)
    input_dir = new_scratch_folder(spark, "inbox")
    stream_df = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )
    fs = HadoopFileSystem(spark, input_dir)
    for value in sorted({*staged_paths, *required_values}) or [None]:
        if value in staged_paths:
            fs.move(staged_paths[value], f"{input_dir}/{value}")
        yield stream_df


def iter_partitions_by(
    df: DataFrame, partition_col: Column
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each value of the non-null integer ``partition_col`` and its rows, in ascending order.

    The table is copied once, so reading one partition never scans the others.
    """
    for value, folder in sorted(
        _stage_partitions(df, partition_col, many=True).items()
    ):
        yield value, df.sparkSession.read.schema(df.schema).parquet(folder)


def split_into_ranges(
    df: DataFrame, order_col: Column, num_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into up to ``num_ranges`` similarly sized, consecutive ``order_col`` ranges."""
    boundaries = _compute_range_boundaries(df, order_col, math.inf, num_ranges)
    return [
        range_df
        for _, range_df in iter_partitions_by(df, _range_index(order_col, boundaries))
    ]


def append_text(
    blocks_df: DataFrame, folder: str, file_col: Column, order_cols: Sequence[str]
) -> None:
    """Simulate a producer by appending each block's non-null ``payload`` to a file in ``folder``.

    ``file_col`` names the target file. A file allows only one writer at a time, so all its blocks
    stream through one task. A retried task skips the bytes that were already written.
    """
    folder = to_absolute_path(folder)
    initial_sizes = {
        name: entry.size
        for name, entry in list_visible_files(open_filesystem(folder)).items()
    }

    def append_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = open_filesystem(folder)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for name, file_rows in groupby(rows, itemgetter(0)):
            bytes_to_skip = (fs.get_file_info(name).size or 0) - initial_sizes.get(
                name, 0
            )
            with fs.open_append_stream(name, None, _APPEND_BUFFER_BYTES) as stream:
                for _, payload in file_rows:
                    stream.write(payload[max(0, bytes_to_skip) :])
                    bytes_to_skip -= len(payload)
            yield pa.record_batch({"file": [name]})

    payloads_df = blocks_df.select(
        file_col.alias("file"), *order_cols, F.col("payload").cast("binary")
    )
    sorted_df = payloads_df.repartition("file").sortWithinPartitions(
        "file", *order_cols
    )
    sorted_df.select("file", "payload").mapInArrow(
        append_partition, "file STRING"
    ).count()


def _stage_partitions(
    df: DataFrame, partition_col: Column, many: bool
) -> dict[int, str]:
    """Write ``df`` partitioned by ``partition_col`` and return the folder for each value."""
    folder = f"{new_scratch_folder(df.sparkSession, 'replay')}/waiting"
    staged_df = df.withColumn("delivery", partition_col)
    if many:
        staged_df = staged_df.hint("rebalance", "delivery")
    staged_df.write.partitionBy("delivery").parquet(folder)
    partition_dirs = [
        name
        for name in HadoopFileSystem(df.sparkSession, folder).names(folder)
        if "=" in name
    ]
    return {int(name.partition("=")[2]): f"{folder}/{name}" for name in partition_dirs}


def _range_index(order_col: Column, boundaries: list[int]) -> Column:
    index_col = F.when(order_col.isNull(), 0)
    for index, boundary in enumerate(boundaries):
        index_col = index_col.when(order_col <= boundary, index)
    return index_col.otherwise(len(boundaries))


def _compute_range_boundaries(
    df: DataFrame, order_col: Column, rows_per_delivery: float, at_least: int
) -> list[int]:
    """Return the ``order_col`` values that split ``df`` into ranges of roughly equal size."""
    probabilities = ", ".join(
        f"{n / MAX_REPLAY_BATCHES}D" for n in range(1, MAX_REPLAY_BATCHES + 1)
    )
    quantiles_col = F.percentile_approx(
        order_col, F.expr(f"array({probabilities})"), MAX_REPLAY_BATCHES
    )
    row_count, quantiles = df.agg(F.count("*"), quantiles_col.alias("marks")).first()
    if not quantiles:
        return []
    num_ranges = min(
        max(math.ceil(row_count / rows_per_delivery), at_least), MAX_REPLAY_BATCHES
    )
    return sorted(
        {
            quantiles[MAX_REPLAY_BATCHES * index // num_ranges - 1]
            for index in range(1, num_ranges)
        }
    )
