"""Connected components over 64-bit node ids, using graph contraction until no edges remain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lulltrack.llm.steps import materialize


def find_component_roots(edges_df: DataFrame, seed: int = 0) -> DataFrame:
    """Map each ``node`` in a materialized edge list (``a``, ``b``) to its component's ``root``.

    Each node is labeled with the lowest-hash node among itself and its neighbors. This eliminates
    a fraction of the labels for any graph topology, and the contracted graph is solved recursively,
    to a depth logarithmic in the size of the largest component. Every step is an aggregation or a
    join, so no component is ever collected into a single task.
    """
    a_has_lower_hash = F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b")
    candidate_root = (
        F.when(a_has_lower_hash, F.col("a")).otherwise(F.col("b")).alias("root")
    )
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), candidate_root
    )
    min_hash_root = F.min_by("root", F.xxhash64(F.lit(seed), "root")).alias("root")
    labels_df = materialize(endpoints_df.groupBy("node").agg(min_hash_root), "names")

    relabeled_df = edges_df.join(labels_df.toDF("a", "one"), "a").join(
        labels_df.toDF("b", "other"), "b"
    )
    contracted_df = relabeled_df.filter("one != other").select(
        F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
    )
    contracted_df = materialize(contracted_df.distinct(), "links")
    if contracted_df.isEmpty():
        return labels_df
    resolved_df = labels_df.join(
        find_component_roots(contracted_df, seed + 1).toDF("root", "final"),
        "root",
        "left",
    )
    return materialize(
        resolved_df.select("node", F.coalesce("final", "root").alias("root")), "roots"
    )
