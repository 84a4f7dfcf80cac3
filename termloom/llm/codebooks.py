"""Product quantization: compress vectors to one byte per subvector, using k-means codebooks trained on all rows.

Subvectors are grouped by a (position, centroid, salt) key, and each group stays in its partition. Updating the
centroids (Lloyd's algorithm) therefore transfers only partial sums. Only subvectors whose nearest centroid changed
are then shuffled, and there are fewer in each iteration. Salting prevents skew when a centroid has many subvectors.

The groups are an RDD, because only an RDD partitioner guarantees that reassigned subvectors merge with the others
without reshuffling those. All arithmetic uses integers, so results are independent of row order and cluster size.

Jegou, Douze and Schmid, "Product quantization for nearest neighbor search", 2011.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, lit, size, struct

from termloom.llm.arrays import to_list_array, run_starts, to_struct_array
from termloom.llm.vectors import (
    most_common_length,
    finite_vectors,
    is_finite,
    to_matrix,
)
from termloom.session import new_scratch_path

# Maximum size of a subvector group in bytes, even if every vector is assigned to the same centroid.
OWNER_BYTES = 32 << 20

# Checkpoint interval in iterations, which bounds recomputation after an executor is lost.
ROUNDS_PER_CHECKPOINT = 8

_ROWS_PER_BATCH = 8192

# A (position, centroid, salt) key and a matrix with one subvector per row.
SubvectorGroup = tuple[tuple[int, int, int], np.ndarray]


@dataclass(frozen=True)
class Codebooks:
    """Centroids indexed as ``entries[position, centroid_id]``, with each component x stored as floor(scale * x)."""

    entries: np.ndarray
    scale: int

    def parts_of(self, vectors: np.ndarray) -> np.ndarray:
        """Split vectors into scaled subvectors, indexed by position and then by vector."""
        return _split_subvectors(vectors, len(self.entries), self.scale)

    def nearest(self, position: int, parts: np.ndarray) -> np.ndarray:
        """Return the index of each subvector's nearest centroid, breaking ties by lowest index."""
        centroids = self.entries[position]
        return np.argmin(
            np.square(centroids).sum(axis=1) - 2 * (parts @ centroids.T), axis=1
        )

    def sha256(self) -> str:
        """Return the SHA-256 digest of all components, serialized in order as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


def train_codebooks(
    embeddings: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    n_rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Split the vectors into ``n_parts`` equal-length subvectors and train a codebook for each position.

    Centroids are initialized from the rows with the smallest ids, with null ids last and ties broken by vector. Each
    iteration assigns every subvector to its nearest centroid, then updates each non-empty cluster's centroid to its
    mean, rounded down. With fewer than ``n_entries`` rows there is one centroid per row, so empty input yields none.

    Rows are skipped if their vector is null, has a null or non-finite component, cannot be split evenly or does not
    have the most common length. Duplicate rows each count, and other columns are ignored.
    """
    if n_parts < 1 or not 1 <= n_entries <= 256:
        raise ValueError(
            "A code needs at least one part, and from 1 to 256 entries for each"
        )
    valid_df = finite_vectors(embeddings).filter(size("vector") % n_parts == 0)
    dim, n_rows = most_common_length(valid_df)
    if not n_rows:
        return Codebooks(np.zeros((n_parts, 0, 0), np.int64), scale)
    train_df = valid_df.filter(size("vector") == dim)
    seed_rows = (
        train_df.orderBy(asc_nulls_last("vec_id"), "vector").limit(n_entries).toArrow()
    )
    codebooks = Codebooks(
        _split_subvectors(to_matrix(seed_rows["vector"]), n_parts, scale), scale
    )

    sc = train_df.sparkSession.sparkContext
    prev_groups = None
    n_salts = max(
        sc.defaultParallelism, math.ceil(n_rows * 8 * dim / n_parts / OWNER_BYTES)
    )
    for iteration in range(1, n_rounds + 1):
        groups = (
            partition_subvectors(train_df, codebooks, n_salts, n_rows)
            if prev_groups is None
            else reassign_subvectors(prev_groups, codebooks)
        )
        groups.persist(StorageLevel.MEMORY_AND_DISK)
        if iteration % ROUNDS_PER_CHECKPOINT == 0:
            if not sc.getCheckpointDir():
                sc.setCheckpointDir(
                    new_scratch_path(train_df.sparkSession, "checkpoints")
                )
            groups.checkpoint()
        codebooks = _update_centroids(codebooks, groups)
        if prev_groups is not None:
            prev_groups.unpersist()
        prev_groups = groups
    if prev_groups is not None:
        prev_groups.unpersist()
    return codebooks


def encode_vectors(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return (row, code, error) for each row whose vector is finite and matches the codebooks' dimension.

    ``row`` holds all input columns. ``code`` has one byte per subvector, the index of its nearest centroid. ``error``
    is the sum of squared distances to those centroids, or null if it overflows 64 bits. No shuffle is required.
    """
    n_parts, n_entries, subvector_dim = codebooks.entries.shape

    def encode(column: pa.Array) -> pa.Array:
        subvectors = codebooks.parts_of(to_matrix(column))
        codes = np.stack(
            [
                codebooks.nearest(position, batch)
                for position, batch in enumerate(subvectors)
            ]
        )
        errors = np.square(
            subvectors - codebooks.entries[np.arange(n_parts)[:, None], codes]
        ).sum(axis=(0, 2))
        return to_struct_array(
            code=pa.array(map(bytes, codes.T.astype(np.uint8)), pa.binary()),
            error=pa.array(
                [error if error < 2**63 else None for error in errors.tolist()],
                pa.int64(),
            ),
        )

    is_encodable = (
        is_finite("embedding")
        & (size("embedding") == n_parts * subvector_dim)
        & lit(n_entries > 0)
    )
    encoded = arrow_udf(encode, "code binary, error long")(
        col("embedding").cast("array<double>")
    )
    return (
        embeddings.filter(is_encodable)
        .select(struct("*").alias("row"), encoded.alias("coded"))
        .select("row", "coded.*")
    )


def decode_vectors(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct the approximate vector from a code produced by ``encode_vectors``."""
    n_parts, _, subvector_dim = codebooks.entries.shape

    def decode(column: pa.Array) -> pa.Array:
        codes = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
            -1, n_parts
        )
        components = (
            codebooks.entries[np.arange(n_parts), codes].astype(np.float64)
            / codebooks.scale
        )
        return to_list_array(
            components.ravel(), np.arange(len(codes) + 1) * n_parts * subvector_dim
        )

    return arrow_udf(decode, "array<double>")(code)


def partition_subvectors(
    df: DataFrame, codebooks: Codebooks, n_salts: int, n_rows: int
) -> RDD:
    """Partition (vec_id, vector) rows into initial subvector groups. Each task reads one salt to limit its fan-out."""

    def assign_subvectors(salt: int, rows: Iterable[Row]) -> Iterator[SubvectorGroup]:
        for batch in batched(rows, _ROWS_PER_BATCH):
            for position, subvectors in enumerate(
                codebooks.parts_of(np.array([row.vector for row in batch]))
            ):
                yield from _group_by_centroid(
                    position, salt, subvectors, codebooks.nearest(position, subvectors)
                )

    n_partitions = max(
        n_salts, math.ceil(n_rows * 8 * codebooks.entries[:, 0].size / OWNER_BYTES)
    )
    assigned = df.repartition(n_salts, "vec_id", "vector").rdd.mapPartitionsWithIndex(
        assign_subvectors
    )
    return assigned.partitionBy(n_partitions).mapPartitions(
        _merge_groups, preservesPartitioning=True
    )


def emigrants(
    codebooks: Codebooks, holdings: Iterable[SubvectorGroup]
) -> Iterator[SubvectorGroup]:
    """Yield the subvectors whose nearest centroid has changed, keyed by their new group."""
    for (position, centroid_id, salt), subvectors in holdings:
        nearest = codebooks.nearest(position, subvectors)
        yield from _group_by_centroid(
            position,
            salt,
            subvectors[nearest != centroid_id],
            nearest[nearest != centroid_id],
        )


def reassign_subvectors(groups: RDD, codebooks: Codebooks) -> RDD:
    """Regroup subvectors under new codebooks. Only reassigned ones are shuffled, as the union is partitioner-aware."""

    def filter_unchanged(
        holdings: Iterable[SubvectorGroup],
    ) -> Iterator[SubvectorGroup]:
        for (position, centroid_id, salt), subvectors in holdings:
            yield (position, centroid_id, salt), subvectors[
                codebooks.nearest(position, subvectors) == centroid_id
            ]

    reassigned = groups.mapPartitions(partial(emigrants, codebooks)).partitionBy(
        groups.getNumPartitions()
    )
    unchanged = groups.mapPartitions(filter_unchanged, preservesPartitioning=True)
    return unchanged.union(reassigned).mapPartitions(
        _merge_groups, preservesPartitioning=True
    )


def _group_by_centroid(
    position: int, salt: int, parts: np.ndarray, entries: np.ndarray
) -> Iterator[SubvectorGroup]:
    order = np.argsort(entries, kind="stable")
    starts = run_starts(entries[order])
    for centroid_id, subvectors in zip(
        entries[order[starts]].tolist(), np.split(parts[order], starts[1:])
    ):
        yield (position, centroid_id, salt), subvectors


def _merge_groups(holdings: Iterable[SubvectorGroup]) -> Iterator[SubvectorGroup]:
    chunks_by_key = defaultdict(list)
    for key, subvectors in holdings:
        chunks_by_key[key].append(subvectors)
    return ((key, np.concatenate(chunks)) for key, chunks in chunks_by_key.items())


def _update_centroids(codebooks: Codebooks, groups: RDD) -> Codebooks:
    """Update each centroid to the mean of its subvectors. The last column of the totals holds their count."""
    n_parts, n_entries, subvector_dim = codebooks.entries.shape

    def sum_partition(holdings: Iterable[SubvectorGroup]) -> Iterator[np.ndarray]:
        totals = np.zeros((n_parts, n_entries, subvector_dim + 1), object)
        for (position, centroid_id, _), subvectors in holdings:
            totals[position, centroid_id] += np.array(
                [*subvectors.sum(axis=0).tolist(), len(subvectors)], object
            )
        yield totals

    depth = math.ceil(math.log(groups.getNumPartitions() + 1, 256))
    sums, counts = np.split(
        groups.mapPartitions(sum_partition).treeReduce(np.add, depth),
        [subvector_dim],
        axis=2,
    )
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return Codebooks(
        _to_overflow_safe_ints(means, n_parts * subvector_dim), codebooks.scale
    )


def _split_subvectors(vectors: np.ndarray, n_parts: int, scale: int) -> np.ndarray:
    components = _to_overflow_safe_ints(np.floor(vectors * scale), vectors.shape[1])
    return components.reshape(len(vectors), n_parts, -1).swapaxes(0, 1)


def _to_overflow_safe_ints(values: np.ndarray, dim: int) -> np.ndarray:
    """Cast to int64 if distances between vectors of dimension ``dim`` cannot overflow, otherwise to Python ints."""
    if np.abs(values).max() < math.isqrt(2**60 // dim):
        return values.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(values)
