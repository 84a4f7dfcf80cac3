"""Test the permutation index against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from termloom.llm import neighbours
from termloom.llm.jobs import similar_vectors
from termloom.llm.neighbours import (
    InvertedFiles,
    build_index,
    nearest_neighbours,
    tune_shortlist_size,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EMBEDDINGS_SCHEMA, make_documents_df, make_invalid_vectors


def find_neighbours_brute_force(rows: list[tuple], query_ids: list[int]) -> list[tuple]:
    vectors = {vec_id: vector for vec_id, vector, *_ in rows}
    expected = []
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector, *_ in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(candidates[:10], 1)
        ]
    return expected


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[:3:2] for row in actual} & {row[:3:2] for row in expected}) / len(
        expected
    )


def make_embedding_rows(vectors: np.ndarray) -> list[tuple]:
    return [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(vectors.astype(np.float32).tolist())
    ]


def test_inverted_files_compute_footrule_distance_over_all_pivots():
    rng = np.random.default_rng(1)
    permutations = np.array([rng.permutation(30)[:5] for _ in range(50)])
    query = rng.permutation(30)[:9]
    index = InvertedFiles(
        np.arange(50), rng.normal(size=(50, 3)), permutations, n_pivots=30
    )

    def get_rank(perm: np.ndarray, pivot: int) -> int:
        return perm.tolist().index(pivot) if pivot in perm else len(query)

    expected = [
        sum(abs(get_rank(perm, n) - get_rank(query, n)) for n in range(30))
        for perm in permutations[index.ids]
    ]
    assert index.footrule(query).tolist() == expected


@pytest.mark.parametrize("n_clusters, most_measured", [(0, 0.15), (60, 0.05)])
def test_small_shortlist_reaches_90_percent_recall(spark, n_clusters, most_measured):
    rng = np.random.default_rng(2)
    centres = (
        3 * rng.normal(size=(n_clusters, 48))[rng.integers(n_clusters, size=6000)]
        if n_clusters
        else 0
    )
    rows = make_embedding_rows(centres + rng.normal(size=(6000, 48)))
    embeddings_df = make_documents_df(spark, rows, EMBEDDINGS_SCHEMA)
    index = build_index(embeddings_df)
    shortlist_size = tune_shortlist_size(index, recall=0.95)
    actual = collect_sorted_rows(
        nearest_neighbours(
            index, embeddings_df.filter("vec_id % 100 = 0"), shortlist=shortlist_size
        )
    )
    assert (
        compute_recall(
            actual, find_neighbours_brute_force(rows, list(range(0, 6000, 100)))
        )
        >= 0.9
    )
    assert (
        index.entries.count() == 6000
        and shortlist_size * index.n_segments < most_measured * 6000
    )


def test_duplicate_vectors_break_ties_by_id_without_losing_neighbours_in_any_block(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SEGMENT_BYTES", 40_000)
    vectors = np.random.default_rng(3).integers(1, 9, size=(600, 4))
    vectors[::3] = 4
    rows = make_embedding_rows(vectors)
    embeddings_df = make_documents_df(spark, rows, EMBEDDINGS_SCHEMA)
    result_df = nearest_neighbours(
        build_index(embeddings_df), embeddings_df.filter("vec_id < 90"), shortlist=25
    )
    assert collect_sorted_rows(result_df) == [
        (*row[:3], pytest.approx(row[3]))
        for row in find_neighbours_brute_force(rows, list(range(90)))
    ]


def test_ignores_invalid_rows_and_returns_all_neighbours_for_small_input(spark):
    valid_rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [1.0, 3.0], None),
        (3, [5.0, 3.0], 0),
    ]
    invalid_vectors = [[0.0, -0.0], *make_invalid_vectors(2)]
    invalid_rows = [
        (None, [1.0, 1.0], 0),
        *((10 + n, vector, 0) for n, vector in enumerate(invalid_vectors)),
    ]
    embeddings_df = make_documents_df(
        spark, valid_rows + invalid_rows, EMBEDDINGS_SCHEMA
    )
    assert collect_sorted_rows(
        nearest_neighbours(build_index(embeddings_df), embeddings_df)
    ) == [
        *[(1, 1, 2, 3.0), (1, 2, 3, 5.0)],
        *[(2, 1, 1, 3.0), (2, 2, 1, 3.0), (2, 3, 3, 4.0)],
        *[(3, 1, 2, 4.0), (3, 2, 1, 5.0), (3, 3, 1, 5.0)],
    ]
    for rows in ([], valid_rows[:1]):
        small_df = make_documents_df(spark, rows, EMBEDDINGS_SCHEMA)
        assert nearest_neighbours(build_index(small_df), small_df).collect() == []


@pytest.mark.parametrize(
    "component, xs",
    [("float", [2.0**127, -(2.0**127)]), ("double", [1.0, 1 + 2.0**-40])],
)
def test_preserves_vector_precision_and_computes_distances_as_doubles(
    spark, component, xs
):
    embeddings_df = make_documents_df(
        spark,
        [(n, [x, 1.0]) for n, x in enumerate(xs)],
        f"vec_id long, embedding array<{component}>",
    )
    index = build_index(embeddings_df)
    distance = abs(xs[0] - xs[1])
    assert ("vector", f"array<{component}>") in index.entries.dtypes
    assert collect_sorted_rows(
        nearest_neighbours(index, embeddings_df, shortlist=2)
    ) == [(0, 1, 1, distance), (1, 1, 0, distance)]


def test_similar_vectors_job_finds_neighbours_with_exact_distances_on_sample(
    spark, sample
):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{sample}/embeddings.parquet"), "vec_id", "embedding"
    )
    result_df = similar_vectors(spark, sample)
    vectors = dict(rows)
    actual = collect_sorted_rows(result_df)
    expected = find_neighbours_brute_force(rows, [n for n in vectors if n % 100 == 0])
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
    assert all(
        score == pytest.approx(math.dist(vectors[query_id], vectors[vec_id]), 1e-14)
        for query_id, _, vec_id, score in actual
    )
