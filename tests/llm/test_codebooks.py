"""Test product quantization against a pure-Python implementation of Lloyd's algorithm."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from termloom.llm import codebooks as codebooks_module
from termloom.llm.codebooks import (
    decode_vectors,
    emigrants,
    encode_vectors,
    reassign_subvectors,
    partition_subvectors,
    train_codebooks,
)
from termloom.llm.jobs import vector_codes
from termloom.llm.vectors import finite_vectors
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EMBEDDINGS_SCHEMA, make_documents_df, make_invalid_vectors


def run_reference_lloyd(
    rows: list[tuple], n_parts: int = 8, n_entries: int = 16, n_rounds: int = 6
) -> tuple[list, str]:
    """Return (vec_id, code, error) for each row in input order, and the SHA-256 digest of the codebooks."""

    def find_nearest_centroid(codebook: list, subvector: list) -> tuple[int, int]:
        return min(
            (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    subvector_dim = len(rows[0][1]) // n_parts
    flat_codebooks = []
    assignments = []
    for start in range(0, n_parts * subvector_dim, subvector_dim):
        subvectors = [
            [math.floor(4096 * x) for x in row[1][start : start + subvector_dim]]
            for row in rows
        ]
        codebook = subvectors[:n_entries]
        for _ in range(n_rounds):
            clusters = [[] for _ in codebook]
            for subvector in subvectors:
                clusters[find_nearest_centroid(codebook, subvector)[1]].append(
                    subvector
                )
            codebook = [
                [sum(xs) // len(cluster) for xs in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, codebook)
            ]
        flat_codebooks += sum(codebook, [])
        assignments.append(
            [find_nearest_centroid(codebook, subvector) for subvector in subvectors]
        )
    encoded_rows = [
        (
            row[0],
            bytes(index for _, index in matches).hex(),
            sum(distance for distance, _ in matches),
        )
        for row, *matches in zip(rows, *assignments)
    ]
    return (
        encoded_rows,
        hashlib.sha256(",".join(map(str, flat_codebooks)).encode()).hexdigest(),
    )


def encode_with_spark(table, **train_params) -> tuple[list, str]:
    codebooks = train_codebooks(table, **train_params)
    return (
        collect_sorted_rows(
            encode_vectors(table, codebooks),
            "row.vec_id",
            lower(F.hex("code")),
            "error",
        ),
        codebooks.sha256(),
    )


def generate_embedding_rows(n_rows: int, dim: int) -> list[tuple]:
    vectors = (
        np.random.default_rng(n_rows).normal(size=(n_rows, dim)).astype(np.float32)
    )
    return [
        (vec_id, vector, vec_id % 3 or None)
        for vec_id, vector in enumerate(vectors.tolist())
    ]


def assert_job_matches_reference_lloyd(spark, folder, rows: list[tuple]) -> None:
    (encoded_rows, digest), error_by_label = run_reference_lloyd(rows), Counter()
    for (_, _, label), (_, _, error) in zip(rows, encoded_rows):
        error_by_label[label] += error
    expected = [
        (*encoded_row, error_by_label[row[2]], digest)
        for row, encoded_row in zip(rows, encoded_rows)
    ]
    assert collect_sorted_rows(vector_codes(spark, str(folder))) == expected


def test_job_matches_reference_on_sample_data(spark, sample):
    assert_job_matches_reference_lloyd(
        spark,
        sample,
        collect_sorted_rows(spark.read.parquet(f"{sample}/embeddings.parquet")),
    )


def test_job_handles_ties_empty_clusters_duplicates_null_labels_and_invalid_vectors(
    spark, tmp_path
):
    rows = [
        (vec_id, vector if vec_id % 3 else [-0.3] * 16, label)
        for vec_id, vector, label in generate_embedding_rows(90, 16)
    ]
    rows = sorted(rows + rows[:4], key=lambda row: row[0])
    invalid_rows = [
        (-1 - n, vector, 1) for n, vector in enumerate(make_invalid_vectors(16))
    ]
    make_documents_df(
        spark, rows[::-1] + invalid_rows, EMBEDDINGS_SCHEMA
    ).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_job_matches_reference_lloyd(spark, tmp_path, rows)


def test_salting_and_checkpointing_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(codebooks_module, "OWNER_BYTES", 300)
    monkeypatch.setattr(codebooks_module, "ROUNDS_PER_CHECKPOINT", 2)
    rows = generate_embedding_rows(200, 4)
    train_params = {"n_parts": 2, "n_entries": 20, "n_rounds": 3}
    assert encode_with_spark(
        make_documents_df(spark, rows, EMBEDDINGS_SCHEMA), **train_params
    ) == run_reference_lloyd(rows, **train_params)


def test_encoding_is_exact_for_very_large_components(spark):
    rows = [
        (0, [2.0**100, 1.0], 0),
        (1, [-(2.0**100), 1.0], 0),
        (2, [2.0**100, 3.0], 0),
        (3, [-(2.0**99), 0.0], 0),
    ]
    train_params = {"n_parts": 1, "n_entries": 2, "n_rounds": 2}
    encoded_rows, digest = run_reference_lloyd(rows, **train_params)
    expected = [
        (vec_id, code, error if error < 2**63 else None)
        for vec_id, code, error in encoded_rows
    ]
    assert encode_with_spark(
        make_documents_df(spark, rows, EMBEDDINGS_SCHEMA), **train_params
    ) == (expected, digest)


def test_reassignment_preserves_partitioning_and_shuffles_only_reassigned_subvectors(
    spark,
):
    table = make_documents_df(spark, generate_embedding_rows(400, 4), EMBEDDINGS_SCHEMA)
    round1_codebooks, round2_codebooks = (
        train_codebooks(table, n_parts=2, n_entries=4, n_rounds=n_rounds)
        for n_rounds in (1, 2)
    )
    subvectors_rdd = partition_subvectors(
        finite_vectors(table), round1_codebooks, n_salts=3, n_rows=400
    )

    def get_placements(partitions: list[list]) -> set[tuple]:
        groups = (
            (partition_id, key, subvectors)
            for partition_id, partition in enumerate(partitions)
            for key, subvectors in partition
        )
        return {
            (partition_id, key, *subvector)
            for partition_id, key, subvectors in groups
            for subvector in subvectors.tolist()
        }

    before = subvectors_rdd.glom().collect()
    after = reassign_subvectors(subvectors_rdd, round2_codebooks).glom().collect()
    n_shuffled = sum(
        len(subvectors)
        for _, subvectors in emigrants(round2_codebooks, sum(before, []))
    )
    assert len(before) == len(after) and len(get_placements(after)) == 800
    assert 0 < n_shuffled == len(get_placements(after) - get_placements(before)) < 200


def test_vectors_round_trip_with_one_centroid_per_row(spark):
    table = make_documents_df(
        spark,
        [(None, *row[1:]) for row in generate_embedding_rows(5, 8)],
        EMBEDDINGS_SCHEMA,
    )
    codebooks = train_codebooks(table, n_rounds=1)
    encoded_df = encode_vectors(table, codebooks)
    decoded_rows = collect_sorted_rows(
        encoded_df, "row.embedding", decode_vectors(col("code"), codebooks), "error"
    )
    assert encoded_df.select("row.*").dtypes == table.dtypes and len(decoded_rows) == 5
    assert all(
        decoded == pytest.approx(vector, abs=1 / 4096) and error == 0
        for vector, decoded, error in decoded_rows
    )


def test_empty_input_produces_no_codes(spark):
    assert encode_with_spark(make_documents_df(spark, [], EMBEDDINGS_SCHEMA))[0] == []
