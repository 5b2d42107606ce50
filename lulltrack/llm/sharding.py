"""Sharding by vector bin packing, balancing bytes, tokens and row counts simultaneously.

Groups are assigned largest first, each to the shard whose residual capacity has the highest dot
product with the group's demand. This heuristic is sequential, so groups are hash-partitioned into
*lanes* that are packed in parallel. The few groups that are large relative to a shard are assigned
first, and each lane then fills its own share of the remaining capacity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lulltrack.functions.shipping import register_pickle_by_value
from lulltrack.llm.documents import (
    document_keys,
    alias_columns,
    repartition_if_small,
    text_bytes,
    word_count,
)
from lulltrack.llm.repeats import join_with_duplicate_index
from lulltrack.llm.steps import with_exclusive_prefix_sum, materialize

register_pickle_by_value(__name__)

# Weights for imbalance in bytes, tokens and rows. All three are balanced where possible; otherwise
# (e.g. when one group holds a very large number of empty texts) bytes take priority.
PRIORITIES = (256.0, 16.0, 1.0)
GROUPS_PER_LANE = 20_000
# Per-row storage overhead, excluding the text.
ROW_OVERHEAD_BYTES = 8

_SIZE_METRICS = ("bytes", "tokens", "rows")
# A group is large if any metric exceeds this fraction of a shard, so there are at most 96 large
# groups per shard.
_LARGE_GROUP_FRACTION = 1 / 32
_MIN_GROUPS_PER_SHARD_AND_LANE = 100


def stored_size() -> Column:
    """Return the row size in bytes: the UTF-8 text length plus ``ROW_OVERHEAD_BYTES``."""
    return F.length(text_bytes()).cast("bigint") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | None = None,
    tokens: Column | None = None,
    order: Column | None = None,
    priorities: tuple[float, float, float] = PRIORITIES,
    groups_per_lane: int = GROUPS_PER_LANE,
) -> DataFrame:
    """Add a zero-based ``shard`` ID and ``slot``, a contiguous zero-based index within the shard.

    Rows with the same ``group`` (by default the text, treating null as empty) go to the same shard,
    even if they exceed its capacity. ``tokens`` defaults to the word count. Slots are sorted by
    ``order``, and are shuffled on ties or when it is omitted. Every duplicate row counts toward the
    shard size and gets its own slot. Some shards stay empty if there are fewer groups than shards.
    The result is independent of input order and partitioning.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    group = F.xxhash64(text_bytes() if group is None else group)
    tokens = word_count() if tokens is None else F.zeroifnull(tokens).cast("bigint")
    order = F.lit(0) if order is None else order
    join_keys = document_keys(group, order)
    grouping_cols = join_keys | {"group": group, "order": order}
    metrics = {"bytes": stored_size(), "tokens": tokens, "rows": F.lit(1)}
    sum_exprs = [F.sum(name).alias(name) for name in _SIZE_METRICS]
    sizes_df = (
        repartition_if_small(docs)
        .select(*alias_columns(grouping_cols | metrics))
        .groupBy(*grouping_cols)
        .agg(*sum_exprs)
    )
    sizes_df = materialize(sizes_df, "measures")
    groups_df = materialize(sizes_df.groupBy("group").agg(*sum_exprs), "groups")

    group_shards_df = _place_groups(
        groups_df, num_shards, np.array(priorities), groups_per_lane
    )
    doc_shards_df = materialize(
        sizes_df.join(group_shards_df, "group").drop("group", "bytes", "tokens"),
        "placed-rows",
    )
    slots_df = with_exclusive_prefix_sum(
        doc_shards_df, "shard", ["order", "tag", "doc"], "rows", "slot"
    )
    joined_df, result_col = join_with_duplicate_index(
        docs, join_keys, slots_df.drop("order")
    )
    result = F.col(result_col)
    output_cols = {"shard": result["shard"], "slot": result["slot"] + result["repeat"]}
    return joined_df.withColumns(output_cols).drop(result_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order gives slot order.

    The path must not already exist. Large shards are written by multiple tasks.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def place_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Assign each row of ``demands`` to a bin, given bin ``capacity``. Ties go to the first bin."""
    capacity = capacity.copy()
    weighted_demands = demands * weights
    bins = np.empty(len(demands), np.int32)
    for item in np.argsort(-weighted_demands.sum(axis=1), kind="stable").tolist():
        bins[item] = best_bin = (capacity @ weighted_demands[item]).argmax()
        capacity[best_bin] -= demands[item]
    return bins


def _place_groups(
    groups_df: DataFrame, num_shards: int, weights: np.ndarray, groups_per_lane: int
) -> DataFrame:
    num_groups, *totals = groups_df.agg(
        F.count("*"), *[F.sum(name) for name in _SIZE_METRICS]
    ).first()
    # Normalize demands to fractions of a shard, capped at 1. Overflow beyond a full shard is
    # unavoidable, so it must not prevent that shard from filling up on the other metrics.
    groups_df = groups_df.withColumns(
        {
            name: F.least(F.col(name) * (num_shards / (total or 1)), F.lit(1.0))
            for name, total in zip(_SIZE_METRICS, totals)
        }
    )
    is_large = F.greatest(*_SIZE_METRICS) > _LARGE_GROUP_FRACTION
    capacity = np.ones((num_shards, len(_SIZE_METRICS)))
    large_df = materialize(
        _pack_groups(groups_df.filter(is_large), 1, capacity, None, weights),
        "large-groups",
    )
    for shard, *load in large_df.groupBy("shard").sum(*_SIZE_METRICS).collect():
        capacity[shard] -= load

    small_df = groups_df.filter(~is_large)
    total_demand = np.array(
        [total or 1.0 for total in small_df.groupBy().sum(*_SIZE_METRICS).first()]
    )
    lane_size = max(groups_per_lane, _MIN_GROUPS_PER_SHARD_AND_LANE * num_shards)
    small_df = _pack_groups(
        small_df,
        max(1, math.ceil(num_groups / lane_size)),
        capacity,
        total_demand,
        weights,
    )
    return materialize(small_df.union(large_df).select("group", "shard"), "placement")


def _pack_groups(
    groups_df: DataFrame,
    num_lanes: int,
    capacity: np.ndarray,
    total_demand: np.ndarray | None,
    weights: np.ndarray,
) -> DataFrame:
    """Assign groups to shards, dividing ``capacity`` among lanes by share of ``total_demand``."""

    def pack_lane(key: tuple[pa.Scalar, ...], lane_table: pa.Table) -> pa.Table:
        lane_table = lane_table.select(["group", *_SIZE_METRICS]).sort_by("group")
        demands = np.column_stack(
            [lane_table[name].to_numpy() for name in _SIZE_METRICS]
        )
        lane_capacity = (
            capacity
            if total_demand is None
            else capacity * demands.sum(axis=0) / total_demand
        )
        # Vary tie-breaking by lane, or every lane would assign its largest group to the same shard.
        shard_order = (
            np.random.default_rng(key[0].as_py())
            .permutation(len(capacity))
            .astype(np.int32)
        )
        bins = place_by_dot_product(demands, lane_capacity[shard_order], weights)
        return lane_table.append_column("shard", pa.array(shard_order[bins]))

    return (
        groups_df.withColumn("lane", F.pmod("group", F.lit(num_lanes)))
        .groupBy("lane")
        .applyInArrow(
            pack_lane,
            "group BIGINT, bytes DOUBLE, tokens DOUBLE, rows DOUBLE, shard INT",
        )
    )
