"""Distributed processing utilities shared by multiple operators."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lulltrack.functions.shipping import register_pickle_by_value
from lulltrack.sources.files import HadoopFileSystem
from lulltrack.sources.workspace import new_scratch_folder, get_shared_folder

register_pickle_by_value(__name__)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NUM_SALTS = 256

_INTERMEDIATE_PATHS: ContextVar[list[str]] = ContextVar("written_on_the_way")

# Maps each session with active writes to (write count, original shuffle cleanup setting).
_ACTIVE_WRITES: dict[SparkSession, tuple[int, str]] = {}
_ACTIVE_WRITES_LOCK = threading.Lock()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back so that it survives executor loss.

    This also gives downstream joins accurate size statistics. Upstream shuffle files are freed
    immediately, so a pipeline needs disk space only for its largest step, not for all steps.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, name)
    _INTERMEDIATE_PATHS.get([]).append(path)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(f"{path}/rows", compression="zstd")
    return spark.read.schema(df.schema).parquet(f"{path}/rows")


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame.

    Use instead of ``materialize`` for caller-supplied columns, whose types Parquet may not support.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize_with_cleanup(compute: Callable[[], DataFrame], name: str) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it wrote."""
    intermediate_paths: list[str] = []
    token = _INTERMEDIATE_PATHS.set(intermediate_paths)
    try:
        df = compute()
    finally:
        _INTERMEDIATE_PATHS.reset(token)
    result_df = materialize(df, name)
    for path in intermediate_paths:
        HadoopFileSystem(df.sparkSession, path).remove(path)
    return result_df


def run_steps(
    df: DataFrame, steps: Mapping[str, Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply named steps in order, materializing each result and then deleting the previous one."""
    if not steps:
        return df
    *previous_steps, (name, last_step) = steps.items()
    return materialize_with_cleanup(
        lambda: last_step(run_steps(df, dict(previous_steps))), name
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over preceding rows with the same key.

    To handle skewed keys, rows are range-partitioned. Each partition is summed independently and
    offset by the key's total in earlier partitions. Null is treated as a regular key.
    """
    # Range bounds are sampled, so materialize the partition IDs before they are read twice.
    partitioned_df = materialize(
        df.repartitionByRange(key_col, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    )
    totals_df = partitioned_df.groupBy(key_col, "_range").agg(
        F.sum(value_col).alias("_total")
    )
    offset = F.sum("_total").over(
        Window.partitionBy(key_col).orderBy("_range")
    ) - F.col("_total")
    offsets_df = totals_df.select(
        F.struct(key_col, "_range").alias("_part"), offset.alias("_start")
    )
    window = (
        Window.partitionBy("_part")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn("_part", F.struct(key_col, "_range"))
        .withColumn(output_col, F.sum(value_col).over(window) - F.col(value_col))
        .join(offsets_df, "_part")
        .withColumn(output_col, F.col(output_col) + F.col("_start"))
        .drop("_range", "_part", "_start")
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key_col: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key_col`` to about ``target_rows`` rows, never splitting a group."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) <= target_rows:
            continue
        table = pa.Table.from_batches(buffer)
        keys = table[key_col].to_numpy()
        start = 0
        while start + target_rows < len(keys) and keys[start + target_rows] != keys[-1]:
            stop = int(np.searchsorted(keys, keys[start + target_rows], "right"))
            yield table.slice(start, stop - start)
            start = stop
        buffer = table.slice(start).to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows in batches of about ``target_bytes`` bytes."""
    buffer: list[pa.RecordBatch] = []
    remaining_bytes = target_bytes
    for batch in batches:
        slice_rows = max(1, len(batch) * target_bytes // (8 * max(1, batch.nbytes)))
        for start in range(0, len(batch), slice_rows):
            buffer.append(batch.slice(start, slice_rows))
            remaining_bytes -= buffer[-1].nbytes
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per ``join_key``, salting to handle skew in ``df``.

    The salt is derived from ``spread_by``, and each lookup row is replicated only for the salts
    that occur with its key. ``df`` is read twice.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALTS)))
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], "left").drop("_salt")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    The setting is session-wide, so the last concurrent write to finish restores the original value.
    """
    with _ACTIVE_WRITES_LOCK:
        write_count, original_value = _ACTIVE_WRITES.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _ACTIVE_WRITES[spark] = write_count + 1, original_value
    try:
        yield
    finally:
        with _ACTIVE_WRITES_LOCK:
            write_count, original_value = _ACTIVE_WRITES.pop(spark)
            if write_count > 1:
                _ACTIVE_WRITES[spark] = write_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
