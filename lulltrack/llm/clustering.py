"""K-means clustering of embeddings, using integer arithmetic for deterministic results.

Each iteration builds a vantage-point tree over the centroids and broadcasts it. Each task assigns
its vectors by searching the tree and emits one partial sum per cluster, so vectors are never
shuffled and skewed cluster sizes do not affect the cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lulltrack.functions.shipping import broadcast_by_value, register_pickle_by_value
from lulltrack.llm.documents import expand_struct
from lulltrack.llm.vantage_tree import VantageTree

register_pickle_by_value(__name__)

# Maximum total components across all centroids. This caps the broadcast at 128 MB.
MAX_DIMENSIONS = 2**24
# Maximum L2 norm for which squared distances between vectors and centroids fit in a bigint.
MAX_NORM = 1.5e9


def quantize(embeddings: DataFrame, dimensions: int, scale: float) -> DataFrame:
    """Quantize each ``embedding`` with floor(scale * x), returning ``vec_id`` and ``vector``.

    Embeddings are dropped if they are null, do not have ``dimensions`` components, or contain a
    null or non-finite value. Duplicate rows and null ids are kept, and other columns are not read.
    A vector whose norm exceeds ``MAX_NORM`` fails the job, because its distances could overflow.
    """

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(
                pc.equal(batch["embedding"].value_lengths(), dimensions)
            )
            values = _to_matrix(batch["embedding"], dimensions).astype(np.float64)
            is_finite = np.isfinite(values).all(axis=1)
            scaled = np.floor(values[is_finite] * scale)
            if (np.linalg.norm(scaled, axis=1) > MAX_NORM).any():
                raise OverflowError(
                    f"a vector is longer than {MAX_NORM:g}; lower the scale"
                )
            offsets = np.arange(len(scaled) + 1, dtype=np.int32) * dimensions
            vectors = pa.ListArray.from_arrays(offsets, scaled.astype(np.int32).ravel())
            yield pa.record_batch(
                {"vec_id": batch["vec_id"].filter(is_finite), "vector": vectors}
            )

    input_df = embeddings.select(F.col("vec_id").cast("bigint"), "embedding")
    return input_df.mapInArrow(quantize_batches, "vec_id BIGINT, vector ARRAY<INT>")


def fit_centroids(
    vectors: DataFrame, clusters: int, rounds: int, seed: int = 1
) -> np.ndarray:
    """Run k-means on the materialized output of ``quantize`` and return one centroid per row.

    Centroids are initialized to the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, in that
    order. Ties are broken by vector, and null ids sort last. Each of up to ``rounds`` iterations
    sets every centroid to the floored mean of its vectors; empty clusters keep their centroid.
    The number of centroids is capped at the number of vectors, so empty input yields none.
    """
    dimensions = next((len(row.vector) for row in vectors.select("vector").take(1)), 0)
    if clusters < 1 or clusters * dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"the centroids must have from 1 to {MAX_DIMENSIONS} components in all"
        )
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_vectors = (
        vectors.orderBy(sample_key.asc_nulls_last(), "vector").limit(clusters).toArrow()
    )
    if not initial_vectors.num_rows:
        return np.empty((0, 0), np.int64)
    centroids = _to_matrix(
        initial_vectors["vector"].combine_chunks(), dimensions
    ).astype(np.int64)
    for _ in range(rounds):
        prev_centroids = centroids
        centroids = _update_centroids(vectors, centroids)
        if np.array_equal(prev_centroids, centroids):
            break
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest ``cluster`` and the squared ``distance`` to it for each ``vector``.

    Ties go to the lowest cluster index. Existing columns with these names are overwritten, and all
    other columns pass through.
    """
    tree = _broadcast_tree(vectors, centroids)
    dimensions = centroids.shape[1]

    def find_nearest(vector_array: pa.Array) -> pa.Array:
        nearest = tree.value.nearest(_to_matrix(vector_array, dimensions))
        fields = [nearest.numbers.astype(np.int32), nearest.distances]
        return pa.StructArray.from_arrays(fields, ["cluster", "distance"])

    nearest_udf = F.arrow_udf(
        find_nearest, "STRUCT<cluster: INT, distance: BIGINT>"
    ).asNondeterministic()
    return expand_struct(vectors, nearest_udf("vector"))


def describe_clusters(assignments_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return one row per ``cluster`` with its ``centroid``, ``n_vectors`` and ``inertia``.

    Inertia is the sum of squared distances to the centroid, or null if that overflows a bigint.
    """
    centroid_table = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "centroid": pa.array(list(centroids), pa.list_(pa.int64())),
        }
    )
    totals_df = assignments_df.groupBy("cluster").agg(
        F.count("*").alias("n_vectors"), F.try_sum("distance").alias("inertia")
    )
    summary_df = assignments_df.sparkSession.createDataFrame(centroid_table).join(
        totals_df, "cluster", "left"
    )
    inertia = F.when(F.isnull("n_vectors"), 0).otherwise(F.col("inertia"))
    return summary_df.withColumns(
        {"n_vectors": F.zeroifnull("n_vectors"), "inertia": inertia}
    )


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    tree = _broadcast_tree(vectors, centroids)
    clusters, dimensions = centroids.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last column holds each cluster's vector count.
        sums = np.zeros((clusters, dimensions + 1), np.int64)
        for batch in batches:
            values = _to_matrix(batch["vector"], dimensions).astype(np.int64)
            labels = tree.value.nearest(values).numbers
            order = np.argsort(labels)
            cluster_ids, starts, counts = np.unique(
                labels[order], return_index=True, return_counts=True
            )
            sums[cluster_ids] += np.column_stack(
                [np.add.reduceat(values[order], starts), counts]
            )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": sums.ravel()[nonzero_indices]}
        )

    partial_sums_df = vectors.select("vector").mapInArrow(
        sum_partition, "cell BIGINT, total BIGINT"
    )
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    tree.destroy()
    sums = np.zeros((clusters, dimensions + 1), np.int64)
    sums.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)


def _broadcast_tree(
    vectors: DataFrame, centroids: np.ndarray
) -> Broadcast[VantageTree]:
    if centroids.size > MAX_DIMENSIONS:
        raise ValueError(
            f"the centroids have more than {MAX_DIMENSIONS} components in all"
        )
    return broadcast_by_value(vectors.sparkSession, VantageTree.of(centroids))


def _to_matrix(list_array: pa.Array, dimensions: int) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows. Null components become NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), dimensions)
    )
