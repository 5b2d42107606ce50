from __future__ import annotations

import hashlib
import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lulltrack.llm import jobs, jobs_sql
from lulltrack.llm.clustering import (
    assign_clusters,
    describe_clusters,
    fit_centroids,
    quantize,
)
from lulltrack.llm.vantage_tree import VantageTree
from tests.support import to_multiset, make_df, get_physical_plan

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def reference_nearest_centroid(
    vector: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    distance, index = min(
        (sum((a - b) ** 2 for a, b in zip(vector, centroid)), index)
        for index, centroid in enumerate(centroids)
    )
    return index, distance


def reference_centroids(
    rows: list[tuple], num_clusters: int, rounds: int
) -> list[list[int]]:
    def sampling_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:num_clusters]]
    for _ in range(rounds):
        clusters = [[] for _ in centroids]
        for _, vector in rows:
            clusters[reference_nearest_centroid(vector, centroids)[0]].append(vector)
        centroids = [
            (
                [sum(coords) // len(members) for coords in zip(*members)]
                if members
                else centroid
            )
            for members, centroid in zip(clusters, centroids)
        ]
    return centroids


@settings(deadline=None)
@given(
    st.integers(0, 999),
    st.integers(1, 60),
    st.integers(1, 4),
    st.sampled_from([1, 10**8 + 1]),
)
def test_vantage_tree_matches_brute_force_with_ties(seed, num_points, dimensions, step):
    rng = np.random.default_rng(seed)
    points, vectors = (
        rng.integers(-3, 4, (n, dimensions)) * step for n in (num_points, 50)
    )
    vectors += rng.integers(0, 2, vectors.shape)
    result = VantageTree.of(points, leaf_points=2).nearest(vectors)
    expected = [
        reference_nearest_centroid(vector, points.tolist())
        for vector in vectors.tolist()
    ]
    assert list(zip(result.numbers.tolist(), result.distances.tolist())) == expected


def test_vantage_tree_prunes_search_for_well_separated_points():
    rng = np.random.default_rng(0)
    points = rng.integers(-1_000, 1_000, (1_024, 6))
    vectors = np.repeat(points, 5, axis=0) + rng.integers(-9, 10, (5_120, 6))
    result = VantageTree.of(points).nearest(vectors)
    assert (result.numbers == np.repeat(np.arange(1_024), 5)).all()
    assert result.measured.mean() < 64


@pytest.mark.parametrize("clusters", [7, 500])
def test_clusters_match_reference_kmeans(spark, clusters):
    values = np.random.default_rng(1).normal(0, 0.7, (200, 3)).tolist()
    valid_rows = [*enumerate(values), *[(n, [0.0, -0.0, 0.0]) for n in range(200, 300)]]
    valid_rows += [(None, values[0]), (5, values[5]), (6, [9.0, -1e-9, 2.5e7])]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 4,
        [1.0, None, 1.0],
        [math.nan, 0, 0],
        [0, -math.inf, 0],
    ]
    embeddings = make_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 900)], EMBEDDING_SCHEMA
    ).repartition(5)
    vectors = quantize(
        embeddings.withColumn("vector", F.lit("other")), dimensions=3, scale=2
    )
    rows = [
        (vec_id, [math.floor(2 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert to_multiset(vectors) == to_multiset(rows)

    centroids = fit_centroids(vectors, clusters, rounds=3)
    assert centroids.tolist() == reference_centroids(rows, clusters, rounds=3)
    extra_columns = {"cluster": F.lit("old"), "_fields": F.lit("kept")}
    assigned = assign_clusters(vectors.withColumns(extra_columns), centroids)
    nearest = [
        reference_nearest_centroid(vector, centroids.tolist()) for _, vector in rows
    ]
    assert to_multiset(
        assigned.select("vec_id", "cluster", "distance", "_fields")
    ) == to_multiset(
        (vec_id, *assignment, "kept") for (vec_id, _), assignment in zip(rows, nearest)
    )
    cluster_distances = [
        [d for cluster, d in nearest if cluster == n] for n in range(len(centroids))
    ]
    assert to_multiset(describe_clusters(assigned, centroids)) == to_multiset(
        (n, centroids[n].tolist(), len(distances), sum(distances))
        for n, distances in enumerate(cluster_distances)
    )


def test_assign_clusters_does_not_shuffle(spark):
    vectors = make_df(spark, [(1, [1, 2])], "vec_id BIGINT, vector ARRAY<INT>")
    assert "Exchange" not in get_physical_plan(
        assign_clusters(vectors, np.array([[0, 0]]))
    )


def test_quantize_raises_when_vector_norm_is_too_large(spark):
    with pytest.raises(Exception, match="lower the scale"):
        quantize(
            make_df(spark, [(1, [1e30])], EMBEDDING_SCHEMA), dimensions=1, scale=64
        ).collect()


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [1.0])]])
def test_job_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    make_df(spark, rows, EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert jobs.embedding_clusters(spark, str(tmp_path)).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(jobs_sql.EMBEDDING_CLUSTERS).to_arrow_table()
    actual = jobs.embedding_clusters(spark, sample_dir).toArrow()
    assert actual.schema.names == expected.schema.names and to_multiset(
        actual
    ) == to_multiset(expected)
    assert actual.schema.types == expected.schema.types
