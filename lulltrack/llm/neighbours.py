"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

All vectors and queries are ranked along several Hilbert curves by range partitioning. A query's
candidates are the vectors within a window of ranks around it on any curve; they are scored exactly
and merged. The required window size depends on the data, so it is estimated: a bounded sample of
queries is answered by brute force, and the smallest window that reaches the target recall is used.
Data with low intrinsic dimensionality gets narrow windows, and unstructured data gets wide ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lulltrack.functions.shipping import register_pickle_by_value
from lulltrack.llm.hilbert import HilbertCurves
from lulltrack.llm.steps import ragged_range, with_exclusive_prefix_sum, materialize

register_pickle_by_value(__name__)

NUM_NEIGHBOURS = 20
NUM_CURVES = 8
TARGET_RECALL = 0.97
SAMPLE_VECTORS = 2_000
SAMPLE_QUERIES = 256
# A task scores at most about this many queries against this many consecutive vectors of a curve.
TILE_ROWS = 16_384

_QUERY_BATCH_SIZE = 64
_HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    curves: int = NUM_CURVES,
    recall: float = TARGET_RECALL,
    window: int | None = None,
    sample_vectors: int = SAMPLE_VECTORS,
    sample_queries: int = SAMPLE_QUERIES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. The
    score is the exact inner product in double precision. Ranks start at 1, ties go to the smaller
    id, and a query never matches its own id. Each query gets ``k`` rows, or all vectors if there
    are fewer.

    A row is dropped if its id is null or its vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are padded
    with zeros.

    The grids are fitted on at most ``sample_vectors`` vectors, and every vector is indexed. If
    ``window``, the number of ranks searched on each side, is not given, it is estimated from at
    most ``sample_queries`` queries. The ``window`` output column reports the value used.
    """
    spark = vectors.sparkSession
    vectors = materialize(_filter_valid_vectors(vectors), "vectors")
    queries = materialize(_filter_valid_vectors(queries), "queries")
    stats_exprs = [F.count("*"), F.max(F.size("vector")), F.max("norm")]
    vector_count, width, max_norm = vectors.agg(*stats_exprs).first()
    query_count, query_width, _ = queries.agg(*stats_exprs).first()
    if not vector_count or not query_count:
        schema = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE, window BIGINT"
        return spark.createDataFrame([], schema)
    width = max(width, query_width)

    vector_sample = _to_matrix(
        _sample_by_hash(vectors, vector_count, sample_vectors)["vector"], width
    )
    compute_keys = partial(
        _compute_curve_keys,
        curves=HilbertCurves.fit(vector_sample, max_norm, curves),
        width=width,
    )
    combined = vectors.withColumn("stored", F.lit(1)).union(
        queries.withColumn("stored", F.lit(0))
    )
    keys = materialize(
        combined.mapInArrow(
            compute_keys, "curve INT, key BIGINT, stored INT, id BIGINT"
        ),
        "keys",
    )
    # A query sorts before the vectors that have the same key, which are ordered by ascending id.
    ranks = with_exclusive_prefix_sum(
        keys, "curve", ["key", "stored", "id"], "stored", "place"
    )
    ranks = materialize(ranks.drop("key"), "ranks")
    if window is None:
        query_sample = _sample_by_hash(queries, query_count, sample_queries)
        window = _estimate_window_size(vectors, query_sample, ranks, k, width, recall)
    window = max(window, k + 1)

    position = F.col("place")
    is_indexed = F.col("stored") == 1
    candidates = ranks.filter(is_indexed).withColumn(
        "cell", F.floor(position / tile_rows)
    )
    cells_in_window = F.sequence(
        F.floor(F.greatest(position - window, F.lit(0)) / tile_rows),
        F.floor(F.least(position + window, F.lit(vector_count - 1)) / tile_rows),
    )
    probes = ranks.filter(~is_indexed).withColumn("cell", F.explode(cells_in_window))
    tile_counts = probes.groupBy("curve", "cell").agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    tile_counts = materialize(tile_counts, "tiles")

    def assign_tiles(
        positions: DataFrame, embeddings: DataFrame, tile: Column
    ) -> DataFrame:
        tiled = positions.join(tile_counts, ["curve", "cell"]).withColumn("tile", tile)
        columns = ["curve", "cell", "tile", "place", "id", "vector"]
        # Both sides derive from ranks, so re-alias the columns to keep the cogroup unambiguous.
        return tiled.join(embeddings, "id").select(*columns).toDF(*columns)

    def search_tile(tile_probes: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _top_k_in_windows(tile_probes, tile_candidates, k, width, window)

    tile_keys = ["curve", "cell", "tile"]
    probes = assign_tiles(probes, queries, F.pmod(F.xxhash64("id"), F.col("tiles")))
    candidates = assign_tiles(
        candidates, vectors, F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    hits = (
        probes.groupBy(*tile_keys)
        .cogroup(candidates.groupBy(*tile_keys))
        .applyInArrow(search_tile, _HITS_SCHEMA)
    )
    return _merge_top_k(hits, k).withColumn("window", F.lit(window).cast("bigint"))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("vector")
    squared_norm = F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        df.select(
            F.col("vec_id").cast("bigint").alias("id"),
            F.col("embedding").alias("vector"),
        )
        .withColumn("norm", F.sqrt(squared_norm))
        # A null component makes the norm null, and Spark orders NaN above infinity.
        .filter(
            F.isnotnull("id") & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
        )
        .groupBy("id")
        .agg(F.max(F.struct("vector", "norm")).alias("greatest"))
        .select("id", "greatest.*")
    )


def _sample_by_hash(df: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Deterministically sample at most ``sample_size`` of ``row_count`` rows by hashing the id."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(row_count))
    sampled = (
        df.filter(bucket < 2 * sample_size + 50)
        .orderBy(bucket, "id")
        .limit(sample_size)
    )
    return sampled.select("id", "vector").toArrow()


def _estimate_window_size(
    vectors: DataFrame,
    query_sample: pa.Table,
    ranks: DataFrame,
    k: int,
    width: int,
    recall: float,
) -> int:
    """Return the smallest window that reaches the target ``recall`` on the sampled queries."""
    query_sample = query_sample.append_column(
        "place", pa.array(np.zeros(len(query_sample), np.int64))
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = pa.table(batch).append_column(
                "place", pa.array(np.zeros(len(batch), np.int64))
            )
            yield from _top_k_in_windows(
                query_sample, candidates, k, width, 0
            ).to_batches()

    ground_truth = materialize(
        _merge_top_k(vectors.mapInArrow(search_brute_force, _HITS_SCHEMA), k),
        "true-neighbours",
    )
    query_ranks = ranks.filter("stored = 0").selectExpr(
        "curve", "id AS query_id", "place AS start"
    )
    vector_ranks = ranks.filter("stored = 1").selectExpr(
        "curve", "id AS vec_id", "place"
    )
    rank_gaps = (
        ground_truth.join(query_ranks, "query_id")
        .join(vector_ranks, ["curve", "vec_id"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(F.col("place") - F.col("start"))).alias("gap"))
    )
    return int(
        np.quantile(
            [row.gap for row in rank_gaps.collect()] or [0], recall, method="higher"
        )
    )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct hits per query. Spark also applies the limit pre-shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros(len(vectors) * width)
    matrix[ragged_range(np.arange(len(vectors)) * width, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix.reshape(len(vectors), width)


def _compute_curve_keys(
    batches: Iterator[pa.RecordBatch], curves: HilbertCurves, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_indexed in (0, 1):
            rows = batch.filter(batch["stored"].to_numpy() == is_indexed)
            if len(rows):
                keys = curves.keys(
                    _to_matrix(rows["vector"], width), are_queries=not is_indexed
                )
                for curve, curve_keys in enumerate(keys):
                    yield pa.record_batch(
                        [
                            np.full(len(curve_keys), curve, np.int32),
                            curve_keys,
                            rows["stored"],
                            rows["id"],
                        ],
                        ["curve", "key", "stored", "id"],
                    )


def _top_k_in_windows(
    probes: pa.Table, candidates: pa.Table, k: int, width: int, window: int
) -> pa.Table:
    """Return each probe's top ``k`` among the candidates at most ``window`` positions away."""
    sort_keys = [("place", "ascending"), ("id", "ascending")]
    probes = probes.sort_by(sort_keys)
    candidates = candidates.sort_by(sort_keys)
    queries = _to_matrix(probes["vector"], width)
    vectors = _to_matrix(candidates["vector"], width)
    query_ids = probes["id"].to_numpy()
    vec_ids = candidates["id"].to_numpy()
    positions = candidates["place"].to_numpy()
    window_starts = np.searchsorted(
        positions, probes["place"].to_numpy() - window, "left"
    )
    window_stops = np.searchsorted(
        positions, probes["place"].to_numpy() + window, "right"
    )
    # Rounding in a matrix product depends on a vector's position, so use it only to shortlist.
    tolerance = (
        1e-12
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(vectors, axis=1).max(initial=0)
    )
    # A vector that follows more than k duplicates of itself in the window cannot be in the top k.
    indices = np.arange(len(vec_ids))
    is_run_start = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))[
        : len(vec_ids)
    ]
    is_excess_duplicate = indices - np.maximum.accumulate(indices * is_run_start) > k

    results = [(query_ids[:0], vec_ids[:0], np.zeros(0))]
    for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch_idx = np.arange(
            batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(queries))
        )
        candidate_idx = np.arange(
            window_starts[batch_idx[0]], window_stops[batch_idx[-1]]
        )
        if not len(candidate_idx):
            continue
        mask = (candidate_idx >= window_starts[batch_idx, None]) & (
            candidate_idx < window_stops[batch_idx, None]
        )
        mask &= vec_ids[candidate_idx] != query_ids[batch_idx, None]
        mask &= ~is_excess_duplicate[candidate_idx] | (
            candidate_idx <= window_starts[batch_idx, None] + k
        )
        approx_scores = np.where(
            mask,
            queries[batch_idx] @ vectors[candidate_idx[0] : candidate_idx[-1] + 1].T,
            -np.inf,
        )
        kth = max(0, len(candidate_idx) - k)
        threshold = (
            np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance[batch_idx]
        )
        query_idx, vec_idx = np.nonzero(mask & (approx_scores >= threshold[:, None]))
        query_idx = batch_idx[query_idx]
        vec_idx = candidate_idx[vec_idx]

        scores = np.zeros(len(query_idx))
        for dim in range(width):
            scores += queries[query_idx, dim] * vectors[vec_idx, dim]
        order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append(
            (query_ids[query_idx[top_k]], vec_ids[vec_idx[top_k]], scores[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
