"""Group co-occurring keys into connected components, regardless of graph diameter."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lulltrack.defaults import IDLE_TIMEOUT_MS
from lulltrack.functions.shipping import register_pickle_by_value
from lulltrack.operators.sessions import (
    span_merge_aggregates,
    assign_session_numbers,
    aggregate_to_cells,
    aggregate_sessions,
)
from lulltrack.sources.workspace import materialize

register_pickle_by_value(__name__)

# Once contraction leaves at most this many edges, a single task resolves them with union-find.
LINKS_PER_TASK = 500_000


def find_common_keys(events: DataFrame, max_feeds: int) -> DataFrame:
    """Return keys seen on more than ``max_feeds`` feeds, which would merge unrelated groups."""
    feed_counts = events.groupBy("id").agg(F.count_distinct("feed_id").alias("feeds"))
    return feed_counts.where(F.col("feeds") > max_feeds).select("id")


def key_groups(
    events: DataFrame,
    link_column: str,
    ignored_keys: DataFrame | None = None,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Label each key not in ``ignored_keys`` with its group's size and minimum key (``group_id``).

    Keys are linked if their events share a value of ``link_column``. Each key gets an edge to the
    minimum key with that value, which gives the same components as linking all pairs.
    """
    memberships = events.select(link_column, "id").distinct()
    if ignored_keys is not None:
        memberships = memberships.join(
            materialize(ignored_keys, "ignored-keys"), "id", "left_anti"
        )
    edges = memberships.select(
        F.col("id").alias("a"),
        F.min("id").over(Window.partitionBy(link_column)).alias("b"),
    )
    edges = materialize(edges.distinct(), "links")
    roots = connected_components(edges, links_per_task)
    labelled_keys = (
        edges.select(F.col("a").alias("id")).distinct().join(roots, "id", "left")
    )
    labelled_keys = materialize(
        labelled_keys.select("id", F.coalesce("root", "id").alias("root")), "roots"
    )
    groups = labelled_keys.groupBy("root").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_keys")
    )
    return labelled_keys.join(materialize(groups, "groups"), "root").drop("root")


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the component ``root`` of each key that ``edges`` (``a``, ``b``) connect to another.

    Each iteration labels every key with the minimum-hash key among itself and its neighbours, then
    contracts the edges to those labels. This removes a constant fraction of the keys for any graph
    shape, so the iteration count is logarithmic in graph size and independent of diameter. A
    high-degree key costs one aggregation, and its neighbours are never collected in one place.
    """
    edges = edges.where(F.col("a") != F.col("b"))
    label_history = []
    for seed in count():
        labels = materialize(_find_min_neighbours(edges, seed), "names")
        label_history.append(labels)
        edges = materialize(_relabel_links(edges, labels), "links")
        if edges.count() <= links_per_task:
            break

    roots = edges.repartition(1).mapInPandas(
        _resolve_components_locally, "id STRING, root STRING"
    )
    for labels in reversed(label_history):
        label_roots = materialize(roots, "roots").toDF("name", "root")
        roots = labels.join(label_roots, "name", "left").select(
            "id", F.coalesce("root", "name").alias("root")
        )
    return roots


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_priority(key_column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), key_column).alias("draw"),
            F.col(key_column).alias("key"),
        )

    min_endpoint = F.least(hash_priority("a"), hash_priority("b")).alias("least")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("id"), min_endpoint)
    return endpoints.groupBy("id").agg(F.min("least")["key"].alias("name"))


def _relabel_links(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled_edges = edges.join(labels.toDF("a", "new_a"), "a").join(
        labels.toDF("b", "new_b"), "b"
    )
    canonical_edges = relabelled_edges.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    )
    return canonical_edges.where(F.col("a") != F.col("b")).distinct()


def _resolve_components_locally(
    chunks: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    edge_arrays = [chunk[["a", "b"]].to_numpy() for chunk in chunks]
    if not edge_arrays:
        return
    keys, endpoint_indices = np.unique(
        np.concatenate(edge_arrays).ravel(), return_inverse=True
    )
    parent = list(range(len(keys)))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in endpoint_indices.reshape(-1, 2).tolist():
        parent[find_root(a)] = find_root(b)
    yield pd.DataFrame(
        {"id": keys, "root": keys[[find_root(node) for node in range(len(keys))]]}
    )


def sessionize_groups(
    events: DataFrame, groups: DataFrame, gap_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Sessionize events by group, with ``group_id`` as ``id``. Keys without a group are dropped."""
    cells = (
        aggregate_to_cells(events, gap_ms)
        .join(groups, "id")
        .groupBy(F.col("group_id").alias("id"), "cell")
        .agg(*span_merge_aggregates(), F.max("group_keys").alias("group_keys"))
    )
    numbered_cells = assign_session_numbers(cells, F.col("end_ms") + gap_ms)
    return aggregate_sessions(numbered_cells, group_keys=F.max("group_keys"))
