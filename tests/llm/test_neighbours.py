"""Test Hilbert curve nearest-neighbour search against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from tests.llm.support import stored, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.hilbert import hilbert_keys
from tillroll.llm.neighbours import (
    CurveSearchConfig,
    tune_search_params,
    nearest_neighbours,
)

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [idx for idx in np.lexsort([ids, -scores]) if ids[idx] != query_id][:k]
        rows += [
            (query_id, rank, ids[idx], scores[idx]) for rank, idx in enumerate(top_k, 1)
        ]
    return rows


def recall(actual, expected):
    """Return the fraction of true neighbours retrieved with exactly the expected score."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    actual_set, expected_set = (
        {(query_id, *rest) for query_id, _, *rest in rows}
        for rows in (actual, expected)
    )
    return len(actual_set & expected_set) / len(expected)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_recall_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in stored(sample_dir, "embeddings")
    }
    expected = brute_force_neighbours(
        vectors, sorted(n for n in vectors if n % 20 == 0), 20
    )
    assert (
        recall(
            collect_sorted_rows(queries.embedding_neighbours(spark, sample_dir)),
            expected,
        )
        >= 0.9
    )


def test_recall_beyond_tuning_queries_with_varied_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=3000)]
    points = (points + 0.3 * rng.normal(size=points.shape)) * rng.uniform(
        0.5, 2, (3000, 1)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
    config = CurveSearchConfig(
        curves=6, trial_queries=60, block_rows=500, block_queries=64
    )
    actual = collect_sorted_rows(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 10 = 0"), 10, config)
    )
    assert (
        recall(actual, brute_force_neighbours(vectors, range(0, 3000, 10), 10)) >= 0.9
    )


def test_narrow_windows_find_close_neighbours(spark):
    rng = np.random.default_rng(1)
    points = np.tile(rng.normal(size=(400, 32)), (5, 1)) + 0.1 * rng.normal(
        size=(2000, 32)
    )
    vectors = dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id < 99"),
        4,
        CurveSearchConfig(curves=8, window=8),
    )
    assert (
        recall(
            collect_sorted_rows(neighbours_df),
            brute_force_neighbours(vectors, range(99), 4),
        )
        >= 0.95
    )


def test_handles_invalid_vectors_and_ties(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [0.1, 0.7],
        2: [0.1, 0.7],
        3: [-5.0, 0.0],
        4: [0.0, 1e-30],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (1, valid_vectors[1]),
        (None, [9.0, 9.0]),
    ]
    rows = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "id", "rank", "score", "curve"
    )
    assert collect_sorted_rows(
        nearest_neighbours(rows, rows, 20)
    ) == brute_force_neighbours(valid_vectors, valid_vectors, 20)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_when_no_neighbours_exist(spark, rows):
    rows = spark.createDataFrame(rows, SCHEMA)
    neighbours_df = nearest_neighbours(rows, rows, 3)
    assert neighbours_df.isEmpty() and neighbours_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_tuning_adds_curves_only_when_they_reduce_cost():
    required_windows = np.full((100, 16), 50_000)
    config = CurveSearchConfig()
    assert tune_search_params(required_windows, 0.05, config) == (4, 50_000)
    required_windows[:50, 2], required_windows[50:96, 8], required_windows[:, 15] = (
        30,
        40,
        35,
    )
    assert tune_search_params(required_windows, 0.05, config) == (9, 40)
    assert tune_search_params(required_windows[:0], 0.05, config) == (4, 0)
