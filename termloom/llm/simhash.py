"""Near-duplicate detection with SimHash and multi-index hashing.

Two fingerprints within a small Hamming distance are even closer in at least one of their segments. Each segment is
therefore indexed in its own table, each value probes a small Hamming ball, and only the resulting candidates are
compared in full. The search is exact. Cost stays bounded on skewed data: identical fingerprints are deduplicated,
oversized buckets are split into blocks, and matches between blocks are emitted as a spanning forest instead of pairs.

Charikar, "Similarity estimation techniques from rounding algorithms", 2002.
Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from termloom.llm.arrays import flatten_list_array, chunk_by_size, concat_ranges
from termloom.llm.corpus import (
    KEY_COLUMNS,
    map_texts,
    pack_rows,
    row_key,
    materialize_and_cleanup,
    text_bytes,
)
from termloom.llm.texts import Texts
from termloom.operators.graphs import connected_components
from termloom.operators.skew import lookup_join

HASH_SEED = 42
BLOCK_SIZE = 512

_BUCKET_COLUMNS = ["segment", "value"]
_COMPARISONS_PER_BATCH = 1 << 20

# Assumed cost of one probe (a shuffled row), measured in comparisons within a task.
_PROBE_COST = 50


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of a binary text column by strict bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than a shingle is one shingle.
    """

    def hash_text(data: bytes) -> int:
        words = data.lower().split()
        shingles = zip(
            *[words[offset:] for offset in range(min(shingle_words, len(words)))]
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), signed=True)

    def hash_block(texts: Texts) -> pa.Array:
        return pa.array(map(hash_text, texts), pa.int64())

    return map_texts(hash_block, "long", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_segments: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's doc_id, fingerprint (a long) and component_id, the smallest doc_id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``n_segments`` and ``block_size`` affect
    only performance, never the result; by default the segment count is chosen from the number of documents.

    Text that is null or has no words gets fingerprint 0 and is matched like any other. Duplicate rows are preserved.
    Null ids are ignored when choosing component_id, so it is null only if all ids in the group are null. Other columns
    are ignored, and empty input returns no rows.
    """
    members = _with_groups(docs, shingle_words, max_distance, n_segments, block_size)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(members, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_segments: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one full row per group from ``find_near_duplicate_groups``, choosing the smallest doc_id."""
    members = _with_groups(docs, shingle_words, max_distance, n_segments, block_size)
    key_counts = members.groupBy(
        "group", isnull("doc_id").alias("is_unnamed"), *KEY_COLUMNS
    ).count()
    canonical_keys = materialize_and_cleanup(
        key_counts.groupBy("group")
        .agg(F.min(struct("is_unnamed", *KEY_COLUMNS, "count")).alias("min"))
        .select("min.*")
    )
    unique_keys, duplicate_keys = (
        canonical_keys.filter(condition).select(KEY_COLUMNS)
        for condition in ("count = 1", "count > 1")
    )
    deduplicated = lookup_join(
        pack_rows(docs), unique_keys, KEY_COLUMNS, "left_semi"
    ).select("row")
    if not duplicate_keys.isEmpty():
        row_number = F.row_number().over(Window.partitionBy(KEY_COLUMNS).orderBy("id"))
        duplicate_rows = lookup_join(
            pack_rows(docs), duplicate_keys, KEY_COLUMNS, "left_semi"
        ).withColumn("repeat_no", row_number)
        deduplicated = deduplicated.union(
            duplicate_rows.filter("repeat_no = 1").select("row")
        )
    return deduplicated.select("row.*")


def optimal_segment_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the segment count that minimizes the estimated cost for ``n_fingerprints`` random fingerprints.

    Wider segments need more probes per fingerprint but produce fewer false positives, which grow quadratically with
    corpus size. The narrowest segments considered still use a probe radius of one bit; with narrower ones, near
    duplicates would concentrate in the same buckets.
    """

    def estimate_cost(n_segments: int) -> float:
        return sum(
            math.comb(width, n_flips) * (_PROBE_COST + n_fingerprints / 2**width)
            for width, radius in _segment_shapes(max_distance, n_segments)
            for n_flips in range(radius + 1)
        )

    return min(range(2, max(2, max_distance // 2 + 1) + 1), key=estimate_cost)


def _with_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    n_segments: int | None,
    block_size: int,
) -> DataFrame:
    members = materialize_and_cleanup(
        docs.select(
            "doc_id",
            *row_key(),
            fingerprint(text_bytes(), shingle_words).alias("fingerprint"),
        )
    )
    if n_segments is None:
        n_segments = optimal_segment_count(members.count(), max_distance)
    components = fingerprint_components(members, max_distance, n_segments, block_size)
    return lookup_join(members, components, ["fingerprint"], "left").withColumn(
        "group", coalesce("component", "fingerprint")
    )


def fingerprint_components(
    df: DataFrame, max_distance: int, n_segments: int, block_size: int
) -> DataFrame:
    """Return (fingerprint, component) for each distinct ``fingerprint`` value within ``max_distance`` of another."""
    if not 2 <= n_segments <= 64 or max_distance < 0:
        raise ValueError(
            "A fingerprint has 2 to 64 segments, and a distance is not negative"
        )
    segments = _segments(max_distance, n_segments)
    blocks = materialize_and_cleanup(
        _table_blocks(df.select("fingerprint").distinct(), segments, block_size)
    )

    # Probe from the lower value only, so each pair of values is joined once. The bits shared by all members of a block
    # give a lower bound on its distance to another block, which is used to prune candidates.
    flip_masks = array(*[lit(masks).cast("array<long>") for _, _, masks in segments])
    probes = (
        blocks.select("*", explode(flip_masks[col("segment")]).alias("flips"))
        .filter("value ^ flips > value OR flips = 0")
        .selectExpr("segment", "value ^ flips AS value", "flips", "block AS near")
    )
    candidates = (
        lookup_join(probes, blocks.withColumnRenamed("block", "far"), _BUCKET_COLUMNS)
        .filter(
            "flips != 0 OR near.number < far.number OR (near.number = far.number AND size(far.members) > 1)"
        )
        .filter(
            expr("bit_count(near.in_all & ~far.in_any | far.in_all & ~near.in_any)")
            <= max_distance
        )
        .select(col("near.members").alias("near"), col("far.members").alias("far"))
    )
    edges = candidates.mapInArrow(
        lambda batches: _verify_candidate_edges(batches, max_distance),
        "one long, other long",
    )
    components = connected_components(
        edges.select(lit(0).alias("corpus"), "*"), ["corpus"]
    )
    return components.select(col("node").alias("fingerprint"), "component")


def _segment_shapes(max_distance: int, n_segments: int) -> list[tuple[int, int]]:
    """Return (width, probe radius) for each segment that needs an index table.

    By the pigeonhole principle, fingerprints within ``max_distance`` are within the radius in at least one segment.
    """
    segment_ids = range(min(n_segments, max_distance + 1))
    return [
        (
            len(range(segment_id, 64, n_segments)),
            (max_distance - segment_id) // n_segments,
        )
        for segment_id in segment_ids
    ]


def _segments(max_distance: int, n_segments: int) -> list[tuple[int, int, list[int]]]:
    """Return (first bit, width, XOR masks to probe) for each segment that needs an index table."""
    segments, first_bit = [], 0
    for width, radius in _segment_shapes(max_distance, n_segments):
        flip_masks = [
            sum(1 << bit for bit in bits)
            for n in range(radius + 1)
            for bits in combinations(range(width), n)
        ]
        segments.append((first_bit, width, flip_masks))
        first_bit += width
    return segments


def _table_blocks(
    fingerprints: DataFrame, segments: list[tuple[int, int, list[int]]], block_size: int
) -> DataFrame:
    """Build the index as (segment, value, block), salting large buckets into blocks of up to about ``block_size``."""
    values = [
        shiftrightunsigned("fingerprint", first_bit).bitwiseAND((1 << width) - 1)
        for first_bit, width, _ in segments
    ]
    entries = fingerprints.select(
        "fingerprint", posexplode(array(*values)).alias(*_BUCKET_COLUMNS)
    )
    skewed_buckets = (
        entries.groupBy(_BUCKET_COLUMNS)
        .agg(ceil(count("*") / block_size).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    return (
        lookup_join(entries, skewed_buckets, _BUCKET_COLUMNS, "left")
        .groupBy(
            *_BUCKET_COLUMNS,
            zeroifnull(pmod(xxhash64("fingerprint"), "n_blocks")).alias("number"),
        )
        .agg(
            collect_list("fingerprint").alias("members"),
            bit_and("fingerprint").alias("in_all"),
            bit_or("fingerprint").alias("in_any"),
        )
        .select(
            *_BUCKET_COLUMNS,
            struct("number", "members", "in_all", "in_any").alias("block"),
        )
    )


def _verify_candidate_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (left, left_bounds), (right, right_bounds) = flatten_list_array(
            batch["near"]
        ), flatten_list_array(batch["far"])
        left = left.to_numpy()
        right = right.to_numpy()
        n_left = np.diff(left_bounds)
        n_right = np.diff(right_bounds)
        for rows in chunk_by_size(n_left * n_right, _COMPARISONS_PER_BATCH):
            n_candidates = np.repeat(n_right[rows], n_left[rows])
            src = np.repeat(
                left[left_bounds[rows.start] : left_bounds[rows.stop]], n_candidates
            )
            dst = right[
                concat_ranges(np.repeat(right_bounds[rows], n_left[rows]), n_candidates)
            ]
            is_match = (
                np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
            ) & (src != dst)
            yield pa.record_batch(
                _spanning_stars(src[is_match], dst[is_match]), ["one", "other"]
            )


def _spanning_stars(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Reduce the edges to a star forest with the same connected components and one edge per non-root node."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return [nodes[roots[leaves]], nodes[leaves]]
