"""Approximate nearest neighbour search with a permutation index.

Nearby vectors rank a set of reference points (*pivots*) in nearly the same order. Each vector is represented by its
nearest pivots, sorted by distance, and is added to each pivot's posting list with that pivot's rank. A query reads the
posting lists of its own nearest pivots to get its Spearman footrule distance to every row. Exact distances are computed
only for a shortlist of the best candidates.

The index is hash-partitioned by id and vector into segments, each with its own inverted files, so popular pivots,
clusters and duplicate vectors do not cause skew. Queries are grouped into blocks, and a task holds one segment and one
block. Vectors are stored and shuffled in their input precision, and all arithmetic uses double precision.

Amato, Gennaro and Savino, "MI-File: using inverted files for scalable approximate similarity search", 2014.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from termloom.llm.arrays import lengths_to_offsets, to_list_array, concat_ranges
from termloom.llm.corpus import materialize_and_cleanup
from termloom.llm.vectors import most_common_length, finite_vectors, to_matrix

# Size limits in bytes for the pivots, which are sent to every task, and for a segment or query block.
PIVOT_BYTES, SEGMENT_BYTES = 16 << 20, 48 << 20

_DISTANCES_PER_BATCH = 1 << 21
_NEIGHBOUR_SCHEMA = (
    "query_id long, query_hash long, vec_id long, score double, place long"
)


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots and a materialized ``entries`` table of (vec_id, vector, permutation, segment) per indexed row."""

    pivots: np.ndarray
    entries: DataFrame
    n_segments: int
    search_pivots: int


class InvertedFiles:
    """Inverted index for one segment: its distinct vectors and a posting list of (vector, rank) for each pivot."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        permutations: np.ndarray,
        n_pivots: int,
    ):
        vector_bytes = (
            np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
        )
        _, unique_indices, inverse, self.n_copies = np.unique(
            vector_bytes, True, True, True
        )
        self.vectors = vectors[unique_indices]
        self.ids = ids[np.lexsort((ids, inverse))]
        self.sorted_ids = np.sort(ids)
        self.first_copies = lengths_to_offsets(self.n_copies)
        self.prefix = permutations.shape[1]

        pivot_ids = permutations[unique_indices].ravel()
        members, positions = np.divmod(
            np.argsort(pivot_ids, kind="stable"), self.prefix
        )
        self.members = members.astype(np.int32)
        self.positions = positions.astype(np.int32)
        self.bounds = lengths_to_offsets(np.bincount(pivot_ids, minlength=n_pivots))

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each vector's Spearman footrule distance to a query: the sum of absolute pivot rank differences.

        A pivot missing from a permutation is ranked at the end of the query's permutation, which is the longer one.
        Disjoint permutations are therefore a fixed distance apart, and each shared pivot reduces that distance.
        """
        end = len(permutation)
        starts = self.bounds[permutation]
        lengths = self.bounds[permutation + 1] - self.bounds[permutation]
        postings = concat_ranges(starts, lengths)
        reductions = end - np.maximum(
            self.positions[postings], np.repeat(np.arange(end), lengths)
        )
        max_distance = sum(range(end + 1)) + sum(range(end - self.prefix + 1, end + 1))
        return max_distance - 2 * np.bincount(
            self.members[postings], reductions, len(self.vectors)
        ).astype(np.int64)

    def nearest(
        self,
        query_id: int,
        vector: np.ndarray,
        permutation: np.ndarray,
        k: int,
        shortlist: int,
    ) -> tuple:
        """Return (ids, distances, shortlist ranks) for the k nearest shortlisted rows, excluding ``query_id``."""
        n_vectors = len(self.vectors)
        sort_keys = self.footrule(permutation) * n_vectors + np.arange(n_vectors)
        candidates = (
            np.sort(np.partition(sort_keys, min(shortlist, n_vectors) - 1)[:shortlist])
            % n_vectors
        )
        distances = np.sqrt(np.square(self.vectors[candidates] - vector).sum(axis=1))

        n_self_matches = np.searchsorted(
            self.sorted_ids, query_id, "right"
        ) - np.searchsorted(self.sorted_ids, query_id)
        id_counts = np.minimum(self.n_copies[candidates], k + n_self_matches)
        ids = self.ids[concat_ranges(self.first_copies[candidates], id_counts)]
        ranks = np.repeat(np.arange(len(candidates)), id_counts)
        ids, ranks = ids[ids != query_id], ranks[ids != query_id]
        top_k = np.lexsort((ids, distances[ranks]))[:k]
        return ids[top_k], distances[ranks[top_k]], ranks[top_k]


def build_index(
    embeddings: DataFrame,
    n_pivots: int | None = None,
    index_pivots: int = 64,
    search_pivots: int = 128,
) -> PermutationIndex:
    """Index each row under its ``index_pivots`` nearest pivots. Each query reads ``search_pivots`` posting lists.

    ``n_pivots`` pivots are sampled from the rows (by default 16 times the square root of the row count, and at least
    2048), with their total size capped at ``PIVOT_BYTES``. More pivots give shorter posting lists.

    Rows are skipped if their id is null, or if their vector is null, all zeros, has a null or non-finite component or
    differs from the most common length. Duplicate rows are kept. Other columns are ignored, and the input may be empty.
    """
    if not 1 <= index_pivots <= search_pivots:
        raise ValueError(
            "A row needs at least one pivot, and a query at least as many as a row"
        )
    valid_vectors = _filter_valid_vectors(embeddings)
    dim, n_rows = most_common_length(valid_vectors)
    rows = valid_vectors.filter(F.size("vector") == dim)
    n_pivots = min(
        n_pivots or max(2048, 16 * math.isqrt(n_rows)), PIVOT_BYTES // (8 * dim or 1)
    )
    sample = _sample(rows, n_rows, n_pivots, "pivots").toArrow()
    pivots = (
        np.unique(_to_float64_matrix(sample["vector"]), axis=0)
        if len(sample)
        else np.zeros((1, dim))
    )

    n_segments = max(
        1, math.isqrt(n_rows) // 16, _segment_count(n_rows, dim, index_pivots)
    )
    entries = _with_permutation(rows, pivots, index_pivots).withColumn(
        "segment", _hash_bucket(n_segments, "segment")
    )
    return PermutationIndex(
        pivots, materialize_and_cleanup(entries), n_segments, search_pivots
    )


def nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    shortlist: int | None = None,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the k nearest rows found for each query, or all if there are fewer.

    The score is the exact Euclidean distance, and ties go to the smaller id. Rows with the query's id are excluded.
    ``shortlist`` is the number of distinct vectors reranked per segment; by default ``tune_shortlist_size`` chooses it.
    Queries use the embeddings schema. Those that would be invalid for indexing return no rows; duplicates are dropped.
    """
    shortlist = max(k + 1, shortlist or tune_shortlist_size(index, k))
    return _search(index, _filter_valid_vectors(queries), k, shortlist).select(
        "query_id", "rank", "vec_id", "score"
    )


def tune_shortlist_size(
    index: PermutationIndex, k: int = 10, recall: float = 0.98, n_trials: int = 128
) -> int:
    """Return the smallest shortlist size that reaches the target ``recall`` of the true k nearest neighbours.

    Recall is estimated by a brute-force search of the whole index for a sample of ``n_trials`` indexed rows.
    """
    n_rows = index.entries.count()
    sample_queries = _sample(
        index.entries.select("vec_id", "vector"), n_rows, n_trials, "trials"
    )
    ranks = (
        materialize_and_cleanup(
            _search(index, sample_queries, k, shortlist=n_rows + 1).select("place")
        )
        .toArrow()["place"]
        .to_numpy()
    )
    return int(np.quantile(ranks, recall, method="higher")) + 1 if len(ranks) else k


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    is_float32 = ("embedding", "array<float>") in embeddings.dtypes
    vectors = finite_vectors(embeddings, "float" if is_float32 else "double")
    return vectors.filter(
        col("vec_id").isNotNull() & exists("vector", lambda x: x != 0)
    )


def _to_float64_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_matrix(vectors).astype(np.float64, copy=False)


def _hash_bucket(n_buckets: int, salt: str) -> Column:
    return pmod(
        xxhash64("vec_id", col("vector").cast("array<double>"), lit(salt)),
        lit(max(n_buckets, 1)),
    )


def _sample(rows: DataFrame, n_rows: int, size: int, salt: str) -> DataFrame:
    """Sample approximately ``size`` rows, never more, using a hash so that the result is deterministic."""
    bucket = _hash_bucket(n_rows, salt)
    return rows.filter(bucket < size).orderBy(bucket, "vec_id", "vector").limit(size)


def _segment_count(n_rows: int, dim: int, n_pivots: int) -> int:
    return math.ceil(n_rows * 8 * (dim + n_pivots) / SEGMENT_BYTES)


def _with_permutation(rows: DataFrame, pivots: np.ndarray, n_nearest: int) -> DataFrame:
    n_nearest = min(n_nearest, len(pivots))
    dtype, return_type = (
        (np.int16, "array<smallint>")
        if len(pivots) <= 1 << 15
        else (np.int32, "array<int>")
    )

    def rank_nearest_pivots(vectors: np.ndarray) -> np.ndarray:
        distance_scores = np.square(pivots).sum(axis=1) / 2 - vectors @ pivots.T
        nearest = np.argpartition(distance_scores, n_nearest - 1, axis=1)[:, :n_nearest]
        order = np.lexsort(
            (nearest, np.take_along_axis(distance_scores, nearest, axis=1))
        )
        return np.take_along_axis(nearest, order, axis=1).astype(dtype)

    def compute_permutations(column: pa.Array) -> pa.Array:
        chunks = np.array_split(
            _to_float64_matrix(column),
            math.ceil(len(column) * len(pivots) / _DISTANCES_PER_BATCH),
        )
        pivot_ids = np.concatenate(
            [rank_nearest_pivots(chunk) for chunk in chunks]
        ).ravel()
        return to_list_array(pivot_ids, np.arange(len(column) + 1) * n_nearest)

    return rows.withColumn(
        "permutation", arrow_udf(compute_permutations, return_type)("vector")
    )


def _search(
    index: PermutationIndex, queries: DataFrame, k: int, shortlist: int
) -> DataFrame:
    n_pivots, dim = index.pivots.shape
    queries = queries.filter(F.size("vector") == dim).distinct()
    queries = materialize_and_cleanup(
        _with_permutation(queries, index.pivots, index.search_pivots)
    )
    n_blocks = max(1, _segment_count(queries.count(), dim, index.search_pivots))

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1).cast("long")))

    query_groups = queries.withColumns(
        {"query_hash": xxhash64("vector"), "block": _hash_bucket(n_blocks, "block")}
    )
    query_groups = query_groups.withColumn(
        "segment", explode_range(index.n_segments)
    ).groupBy("segment", "block")
    index_groups = index.entries.withColumn("block", explode_range(n_blocks)).groupBy(
        "segment", "block"
    )
    candidates = index_groups.cogroup(query_groups).applyInArrow(
        _make_segment_searcher(n_pivots, k, shortlist), _NEIGHBOUR_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy("score", "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _make_segment_searcher(
    n_pivots: int, k: int, shortlist: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def to_arrays(rows: pa.Table) -> tuple[np.ndarray, ...]:
        return (
            rows["vec_id"].to_numpy(),
            _to_float64_matrix(rows["vector"]),
            to_matrix(rows["permutation"]).astype(np.int32),
        )

    def search_segment(segment: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(segment) or not len(queries):
            return pa.table({})
        inverted_files = InvertedFiles(*to_arrays(segment), n_pivots)
        ids, scores, ranks = zip(
            *[
                inverted_files.nearest(*query, k, shortlist)
                for query in zip(*to_arrays(queries))
            ]
        )
        query_keys = queries.select(["vec_id", "query_hash"]).take(
            np.repeat(np.arange(len(queries)), list(map(len, ids)))
        )
        columns = [*query_keys.columns, *map(np.concatenate, (ids, scores, ranks))]
        return pa.table(columns, ["query_id", "query_hash", "vec_id", "score", "place"])

    return search_segment
