from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from lulltrack.llm import jobs
from lulltrack.llm.hilbert import hilbert_index
from lulltrack.llm.neighbours import find_nearest_neighbours
from tests.support import to_multiset, make_df

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def reference_neighbours(vectors, stride, k):
    """Return exact top-k neighbours for every ``stride``-th vector, using row indices as ids."""
    rows = []
    for query_id in range(0, len(vectors), stride):
        scores = (vectors.astype(float) * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_k = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        rows += [
            (query_id, rank, n, float(scores[n])) for rank, n in enumerate(top_k, 1)
        ]
    return rows


def search_neighbours(spark, vectors, stride, k, **options):
    df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    return find_nearest_neighbours(
        df, df.filter(f"vec_id % {stride} = 0"), k, **options
    ).collect()


def compute_recall(actual, exact):
    scores = {(query_id, n): score for query_id, _, n, score in exact}
    hits = [row for row in actual if (row.query_id, row.vec_id) in scores]
    assert len(actual) == len(exact) and all(
        row.score == scores[row[0], row[2]] for row in hits
    )
    return len(hits) / len(exact)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_reach_target_recall_with_small_window(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 32))[np.arange(8_000) // 40]
    vectors = (vectors + rng.normal(0, 0.1, vectors.shape)).astype(np.float32)
    actual = search_neighbours(spark, vectors, 7, 10, tile_rows=500)
    assert (
        compute_recall(actual, reference_neighbours(vectors, 7, 10)) >= 0.9
        and actual[0].window < 200
    )


def test_recall_holds_with_duplicates_and_unequal_norms_regardless_of_tile_size(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(900, 8)) * rng.uniform(0.2, 3, (900, 1))).astype(
        np.float32
    )
    vectors[::3] = 3 * vectors[0]
    actual = search_neighbours(spark, vectors, 4, 5, tile_rows=64)
    assert compute_recall(actual, reference_neighbours(vectors, 4, 5)) >= 0.9
    assert sorted(actual) == sorted(search_neighbours(spark, vectors, 4, 5))


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [0.5]),
    ]
    rows += [(4, [3.0]), (3, [1.0, 1.0]), (2, [-1.0, 0.0, 7.0])]
    df = make_df(
        spark,
        [(*row, "x", "y") for row in rows],
        f"{VECTOR_SCHEMA}, id STRING, norm STRING",
    )
    actual = find_nearest_neighbours(df, df.filter("vec_id = 1 OR vec_id >= 10")).drop(
        "window"
    )
    assert to_multiset(actual) == to_multiset(
        [(1, 1, 3, 3.0), (1, 2, 4, 3.0), (1, 3, 2, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    df = make_df(spark, rows, VECTOR_SCHEMA)
    assert find_nearest_neighbours(df, df).collect() == []


def test_job_reaches_target_recall_on_sample_data(spark, sample_dir):
    rows = jobs.read(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    exact = reference_neighbours(
        np.array([row.embedding for row in rows], np.float32), 20, 20
    )
    assert (
        compute_recall(jobs.embedding_neighbours(spark, sample_dir).collect(), exact)
        >= 0.9
    )
