import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import neighbours
from tallyhouse.llm.hilbert import hilbert_keys
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tests.support import create_df, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()
    )


@pytest.mark.parametrize("free_dimensions, widest_window", [(32, 0.5), (4, 0.02)])
def test_recall_against_brute_force(spark, monkeypatch, free_dimensions, widest_window):
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((6000, free_dimensions)) @ rng.standard_normal(
        (free_dimensions, 32)
    )
    original_search = neighbours._search_windows
    window_radii = []
    monkeypatch.setattr(
        neighbours,
        "_search_windows",
        lambda *args: window_radii.append(args[1]) or original_search(*args),
    )
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    actual = collect_tuples(
        find_nearest_neighbours(vectors_df, F.col("vec_id") % 10 == 0, block_rows=32)
    )

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {
        (query, neighbour)
        for query in range(0, 6000, 10)
        for neighbour in np.argsort(-unit_vectors @ unit_vectors[query])[1:6]
    }
    assert len(actual) == len(expected)
    assert len(
        expected & {(query, neighbour) for query, _, neighbour, _ in actual}
    ) >= 0.9 * len(expected)
    assert all(
        abs(score - unit_vectors[query] @ unit_vectors[neighbour]) < 1e-14
        for query, _, neighbour, score in actual
    )
    assert 2 * window_radii[0] <= widest_window * len(matrix)


def test_handles_ties_invalid_vectors_and_too_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [2.0]),
        (1, [0.0, -1e-300]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = create_df(
        spark,
        VECTOR_SCHEMA,
        rows + [(50 * n, vector) for n, vector in enumerate(invalid_vectors, start=1)],
    )
    neighbours_df = find_nearest_neighbours(vectors_df, F.col("vec_id") % 50 == 0)
    assert sorted(collect_tuples(neighbours_df)) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 0.0),
    ]


def test_duplicate_vectors_get_exact_neighbours_without_widening_search_window(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    matrix = rng.standard_normal((6000, 4)) @ rng.standard_normal((4, 32))
    matrix[::3], matrix[[11, 20]] = matrix[0], matrix[10]
    original_search = neighbours._search_windows
    window_radii = []
    monkeypatch.setattr(
        neighbours,
        "_search_windows",
        lambda *args: window_radii.append(args[1]) or original_search(*args),
    )
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    actual = {}
    for query, _, neighbour, _ in sorted(
        collect_tuples(
            find_nearest_neighbours(
                vectors_df, F.col("vec_id") % 10 == 0, block_rows=32
            )
        )
    ):
        actual.setdefault(query, []).append(neighbour)

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rankings = {
        query: np.argsort(
            -(unit_vectors * unit_vectors[query]).sum(axis=1), kind="stable"
        )
        for query in range(0, 6000, 10)
    }
    expected = {
        query: ranking[ranking != query][:5].tolist()
        for query, ranking in rankings.items()
    }
    assert 2 * window_radii[0] <= 0.02 * len(matrix)
    assert actual.keys() == expected.keys() and all(
        len(neighbour_ids) == 5 for neighbour_ids in actual.values()
    )
    assert all(actual[query] == expected[query] for query in range(0, 6000, 30))
    assert (actual[10][:2], actual[20][:2]) == ([11, 20], [10, 11])
    assert sum(
        len({*actual[query]} & {*expected[query]}) for query in expected
    ) >= 0.9 * 5 * len(expected)


def test_duplicate_neighbours_are_ranked_by_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        *((n, [3.0, 4.0 if n % 2 else -4.0]) for n in range(2, 20)),
    ]
    neighbours_df = find_nearest_neighbours(
        create_df(spark, VECTOR_SCHEMA, rows), F.col("vec_id") == 0
    )
    assert [
        (rank, neighbour)
        for _, rank, neighbour, _ in sorted(collect_tuples(neighbours_df))
    ] == [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6)]
