"""Test exact and approximate vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from splitbook.definitions import get_definition_sql
from splitbook.llm import vectors as vector_blocks
from splitbook.llm.bitmaps import (
    BitSlicedAccumulator,
    at_least,
    pack_bitmaps,
    find_set_bits,
)
from splitbook.llm.exact_search import (
    build_bit_sliced_index,
    exact_top_k,
    select_top_k_rows,
)
from splitbook.llm.neighbours import (
    build_collision_index,
    measure_recall,
    nearest_by_collisions,
)
from splitbook.llm.queries import exact_top_matches, nearest_neighbours
from splitbook.sources.tables import read_table
from tests.llm.corpus import make_df
from tests.support import assert_tables_equal, data_folder, run_sql

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan]),
    (-4, [-math.inf]),
    (None, [9.0]),
]


def exact(df, queries, k, **options):
    return sorted(
        exact_top_k(build_bit_sliced_index(df, **options), queries, k).collect()
    )


def approximate(df, queries, k, **options):
    return sorted(
        nearest_by_collisions(
            build_collision_index(df, **options), queries, k
        ).collect()
    )


def brute_force_neighbors(rows, query_stride, k, scale=None):
    ids = np.array([row[0] for row in rows])
    dim = max(len(row[1]) for row in rows)
    matrix = np.array([[*vector, *[0.0] * (dim - len(vector))] for _, vector in rows])
    matrix = np.floor(matrix * scale).astype(np.int64) if scale else matrix
    results = []
    for query_id, query in zip(
        ids[ids % query_stride == 0], matrix[ids % query_stride == 0]
    ):
        scores = np.cumsum(matrix * query, axis=1)[:, -1]
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        results += [
            (query_id, rank, ids[row], scores[row])
            for rank, row in enumerate(top_k, start=1)
        ]
    return sorted(results)


def recall(actual, expected):
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    ground_truth = {(query, row, score) for query, _, row, score in expected}
    return sum(
        (query, row, score) in ground_truth for query, _, row, score in actual
    ) / len(ground_truth)


def make_vector_rows(matrix):
    return list(enumerate(matrix.tolist()))


@settings(deadline=None)
@given(
    st.integers(0, 2**32), st.integers(1, 130), st.integers(0, 12), st.integers(1, 20)
)
def test_bit_sliced_sums_comparisons_and_selection(seed, rows, terms, k):
    rng = np.random.default_rng(seed)
    eligible, expected_sums = rng.random((1, rows)) < 0.9, np.zeros((1, rows), int)
    accumulator = BitSlicedAccumulator(pack_bitmaps(eligible).shape)
    for level in rng.integers(0, 4, terms).tolist():
        flags = rng.random((1, rows)) < 0.5
        accumulator.add(pack_bitmaps(flags), level)
        expected_sums += flags * 2**level
    slices = accumulator.slices()
    assert (
        find_set_bits(at_least(slices, k))[1].tolist()
        == np.flatnonzero(expected_sums >= k).tolist()
    )
    expected_top_k = sorted(
        np.flatnonzero(eligible), key=lambda row: -expected_sums[0, row]
    )[:k]
    assert sorted(select_top_k_rows(slices, pack_bitmaps(eligible), k)[1]) == sorted(
        expected_top_k
    )


@pytest.mark.parametrize("spread", [0.004, 0.3, 100_000])
def test_exact_search_handles_ties_and_large_values(spark, spread):
    rows = make_vector_rows(np.random.default_rng(1).normal(0, spread, (700, 6)))
    df = make_df(spark, rows, VECTOR_SCHEMA)
    actual = exact(df, df.filter("vec_id % 7 = 0"), 5, block_rows=200)
    assert actual == brute_force_neighbors(rows, 7, 5, scale=256)


def test_exact_search_matches_brute_force_with_many_row_and_query_bands(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_blocks, "_BAND_COMPONENTS", 500)
    monkeypatch.setattr(vector_blocks, "_MIN_BANDS", 2)
    rows = make_vector_rows(np.random.default_rng(2).normal(size=(400, 4)))
    df = make_df(spark, rows, VECTOR_SCHEMA)
    assert exact(df, df, 3, block_rows=30) == brute_force_neighbors(
        rows, 1, 3, scale=256
    )


def test_score_overflow_raises_instead_of_wrapping(spark):
    df = make_df(spark, [(0, [1e9]), (1, [1e9])], VECTOR_SCHEMA)
    with pytest.raises(PythonException, match="smaller scale"):
        exact(df, df, 1)
    assert exact(df, df, 1, scale=1) == [(0, 1, 1, 10**18), (1, 1, 0, 10**18)]
    mixed_magnitude_df = make_df(spark, [(0, [1e12]), (1, [-1.0])], VECTOR_SCHEMA)
    assert {row.score for row in exact(mixed_magnitude_df, mixed_magnitude_df, 1)} == {
        -(256**2) * 10**12
    }


@pytest.mark.parametrize("shape", ["sphere", "any length", "clusters", "flat"])
def test_approximate_search_recall(spark, shape):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(4000, 2 if shape == "flat" else 48))
    if shape == "clusters":
        matrix = matrix / 20 + rng.normal(size=(25, 48))[rng.integers(25, size=4000)]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    if shape == "any length":
        matrix *= rng.lognormal(0, 1, (4000, 1))
    rows = make_vector_rows(matrix)
    df = make_df(spark, rows, VECTOR_SCHEMA)
    actual = approximate(df, df.filter("vec_id % 20 = 0"), 10, block_rows=2500)
    assert recall(actual, brute_force_neighbors(rows, 20, 10)) >= 0.95


def test_measured_recall_reflects_missed_neighbours_at_low_assurance(spark):
    matrix = np.random.default_rng(5).normal(size=(2000, 48))
    rows = make_vector_rows(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    df = make_df(spark, rows, VECTOR_SCHEMA)
    index = build_collision_index(df)
    queries = df.filter("vec_id % 20 = 0")
    neighbours_df = nearest_by_collisions(index, queries, 10, assurance=0.2)
    expected = recall(
        sorted(neighbours_df.collect()), brute_force_neighbors(rows, 20, 10)
    )
    assert measure_recall(index, queries, neighbours_df, 10) == expected < 1


@pytest.mark.parametrize(("search", "scale"), [(exact, 256), (approximate, None)])
def test_ties_between_duplicate_vectors_are_broken_by_id(spark, search, scale):
    matrix = np.random.default_rng(4).normal(size=(900, 16))
    matrix[::3] = 2 * matrix[0]
    df = make_df(spark, make_vector_rows(matrix), VECTOR_SCHEMA)
    actual = search(df, df.filter("vec_id % 30 = 0"), 4, block_rows=250)
    assert actual == brute_force_neighbors(make_vector_rows(matrix), 30, 4, scale)


@pytest.mark.parametrize(("search", "scale"), [(exact, 256), (approximate, None)])
def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark, search, scale):
    valid_rows = list(
        enumerate([[1.0, 0.5], [-1.0, -0.5], [0.25], [0.0, 0.0, 2.0], [1.0, 0.5]])
    )
    zero_rows = [(5, [0.0, 0.0]), (6, [])]
    duplicate_rows = [valid_rows[0], (2, [0.125])]
    df = make_df(
        spark, valid_rows + zero_rows + duplicate_rows + INVALID_VECTORS, VECTOR_SCHEMA
    )
    df = df.selectExpr("*", "1 as id", "2 as vector", "3 as block", "4 as score")
    expected = brute_force_neighbors(
        valid_rows + zero_rows if scale else valid_rows, 1, 20, scale
    )
    assert search(df, df, 20) == search(df, df, 20, block_rows=2) == expected
    assert search(df.limit(0), df, 3) == search(df, df.limit(0), 3) == []


def test_exact_search_matches_reference_sql_on_provided_dataset(spark):
    data_dir = data_folder("sf0.1")
    expected = run_sql(get_definition_sql("exact_top_matches"), data_dir)
    assert_tables_equal(exact_top_matches(spark, data_dir), expected)


def test_recall_on_provided_dataset(spark):
    data_dir = data_folder("sf0.1")
    rows = (
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    actual = sorted(nearest_neighbours(spark, data_dir).collect())
    assert recall(actual, brute_force_neighbors(rows, 20, 20)) >= 0.95
