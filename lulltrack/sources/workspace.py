"""Cache intermediate DataFrames, or materialize them to storage that survives executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lulltrack.sources.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_ROWS_PER_TASK = 100_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A local session without one is given a temporary folder. A cluster must name its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lulltrack-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder for intermediate data that is deleted when Spark shuts down."""
    folder = new_folder_path(spark, purpose)
    fs = HadoopFileSystem(spark, folder)
    fs.make_folder(folder)
    fs.remove_at_exit(folder)
    return folder


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    This truncates its lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a join broadcasts the data if it is small and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = f"{new_scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def held(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Eagerly cache a DataFrame for a ``with`` block, and yield it with its row count.

    Lineage is preserved, so partitions lost with an executor are recomputed. A cached DataFrame
    keeps all its shuffle partitions however small it is, so it is coalesced based on its row
    count. Otherwise each small write would produce one file per shuffle partition.
    """
    with summarized(rows) as (cached_df, stats):
        yield cached_df, stats["count"]


@contextmanager
def summarized(
    rows: DataFrame, **aggregates: Column
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Like ``held``, but yield a dict of ``count`` and ``aggregates``, computed while caching."""
    rows.persist()
    try:
        agg_cols = [column.alias(name) for name, column in aggregates.items()]
        (stats,) = rows.agg(F.count("*").alias("count"), *agg_cols).collect()
        yield rows.coalesce(
            max(1, math.ceil(stats["count"] / _ROWS_PER_TASK))
        ), stats.asDict()
    finally:
        rows.unpersist()
