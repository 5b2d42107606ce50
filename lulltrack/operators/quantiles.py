"""Exact integer percentiles, computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BAND_BITS = 16


def exact_percentiles(
    histogram: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return nearest-rank percentiles for each group, in columns named ``p<percentile>``.

    ``histogram`` has one row per group and value, with its ``count``. Null is treated as its own
    group. Values are first counted in bands of 65,536, and only the bands that contain a
    requested rank are sorted.
    """

    def reaches_percentile(cumulative_count: Column, percentile: int) -> Column:
        return cumulative_count * 100 >= F.col("total") * percentile

    # Wrap the group column in a struct to make the join null-safe.
    band = F.shiftright(value_col, _BAND_BITS).alias("band")
    banded = histogram.select(
        F.struct(group_col).alias("group"), band, value_col, "count"
    )
    group_window = Window.partitionBy("group")
    cumulative_size = F.sum("size").over(group_window.orderBy("band"))
    band_counts = (
        banded.groupBy("group", "band")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "below": cumulative_size - F.col("size"),
                "total": F.sum("size").over(group_window),
            }
        )
    )
    count_below = F.col("below")
    band_size = F.col("size")
    contains_rank = reduce(
        or_,
        [
            reaches_percentile(count_below + band_size, p)
            & ~reaches_percentile(count_below, p)
            for p in percentiles
        ],
    )

    band_window = Window.partitionBy("group", "band").orderBy(value_col)
    ranked = banded.join(
        band_counts.filter(contains_rank), ["group", "band"]
    ).withColumn("rank", count_below + F.sum("count").over(band_window))
    return ranked.groupBy(F.col(f"group.{group_col}").alias(group_col)).agg(
        *[
            F.min(F.when(reaches_percentile(F.col("rank"), p), F.col(value_col))).alias(
                f"p{p}"
            )
            for p in percentiles
        ]
    )
