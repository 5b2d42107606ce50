"""Upsert rows into a table by key. Null keys never match, as in SQL MERGE."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lulltrack.sources.workspace import materialize


def upsert(
    target: DataFrame, updates: DataFrame, key: Sequence[str] = ("id",)
) -> DataFrame:
    """Replace the rows of ``target`` that match an update and insert the remaining updates."""
    unmatched_target = target.join(updates.select(*key), list(key), "left_anti")
    return unmatched_target.unionByName(updates).select(*target.columns)


def get_latest_per_key(
    df: DataFrame, order_col: str, key: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key.

    Equivalent to upserting the rows in ascending order into an empty table. Rows with the same key
    and ``order_col`` must be exact duplicates. All rows with a null key are kept.
    """
    has_key = reduce(and_, [F.col(name).isNotNull() for name in key])
    aggregates = [
        F.max_by(name, order_col).alias(name) for name in df.columns if name not in key
    ]
    latest = df.filter(has_key).groupBy(*key).agg(*aggregates)
    return df.filter(~has_key).unionByName(latest)


def find_duplicate_keys(df: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """Return the non-null keys that appear in multiple rows and therefore cannot be merged."""
    counts = df.select(*key).dropna().groupBy(*key).count()
    return counts.filter(F.col("count") > 1).drop("count")


def label_outcomes(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Add ``outcome`` to each update: 'updated' if ``target`` has its id, else 'inserted'."""
    existing_ids = target.select("id", F.lit("updated").alias("outcome"))
    return updates.join(existing_ids, "id", "left").fillna({"outcome": "inserted"})


def validate_updates(staged: DataFrame) -> DataFrame:
    """Deduplicate staged session rows and add a rejection ``reason``, null for valid rows."""
    duration = F.col("duration_ms")
    count = F.col("num_events")
    rejection_reason = F.when(
        duration.isNull() | count.isNull() | F.col("expired").isNull(), "missing_value"
    ).when((duration < 0) | (count < 0), "negative_value")
    validated = staged.distinct().withColumn("reason", rejection_reason)

    # Materialize first: Spark cannot split a hot id's skewed partition when the join reads
    # directly from an aggregation.
    conflicts = materialize(
        find_duplicate_keys(validated.filter(F.col("reason").isNull())), "conflicts"
    )
    conflicts = conflicts.withColumn("conflict", F.lit("conflicting_rows"))
    return (
        validated.join(conflicts, "id", "left")
        .withColumn("reason", F.coalesce("reason", "conflict"))
        .drop("conflict")
    )
