"""Detect benchmark contamination in documents using size-partitioned MinHash with exact verification.

A short item has near-zero Jaccard similarity with a long document that contains it, so plain MinHash would miss it.
Items are therefore partitioned by shingle count, in powers of two, and for each partition a document is split into
windows no longer than that partition's items. If a fraction ``t`` of an item occurs in the document, contiguously or
not, each hash function gives the item and some window the same MinHash value with probability at least ``t / 2``.
This determines the number of hash functions needed for a target false negative rate, regardless of document length.

Zhu, Nargesian, Pu and Miller, "LSH Ensemble: Internet-scale domain search", 2016.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    collect_set,
    explode,
    inline,
    monotonically_increasing_id,
    regexp_replace,
)

from termloom.llm.arrays import (
    lengths_to_offsets,
    flatten_list_array,
    to_list_array,
    concat_ranges,
    run_starts,
    mix64,
    to_struct_array,
    segment_sums,
)
from termloom.llm.corpus import (
    KEY_COLUMNS,
    map_texts,
    pack_rows,
    row_key,
    materialize_and_cleanup,
    text_bytes,
)
from termloom.llm.texts import NO_PUNCTUATION_TABLE, Texts, Words
from termloom.operators.skew import with_membership_flag, lookup_join

# Broadcast threshold for shingles and signatures, in bytes. Larger benchmarks fall back to a join.
MAX_INDEX_BYTES = 32 << 20

_SHINGLES_PER_BATCH = 1 << 15
_MAX_SIZE_PARTITION = 12

# Chinese and Japanese characters and their punctuation, which are written without spaces.
_CJK_CHAR_PATTERN = r"[\u3000-\u9fff\uff00-\uffef]"


@dataclass(frozen=True)
class ContainmentConfig:
    """Search settings. A document contains an item if it has at least ``threshold`` of the item's distinct shingles.

    Shingles are ``shingle_words`` words long; a shorter item forms a single shingle. Tokenization ignores ASCII case
    and ASCII punctuation, and treats each Chinese or Japanese character as a word. The false negative probability per
    pair is below ``miss_rate``, and there are no false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"Not a usable containment search: {self}")

    def hashes(self, shingles: np.ndarray) -> np.ndarray:
        """Return a matrix of hashes with one row per shingle and one column per hash function."""
        n_hashes = math.ceil(math.log(self.miss_rate) / math.log1p(-self.threshold / 2))
        multipliers = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        return shingles.astype(np.uint32)[:, None] * multipliers


class ItemIndex:
    """Index of benchmark items: their shingles, and a MinHash lookup table per shingle width and size partition."""

    def __init__(self, items: pa.Table, search: ContainmentConfig):
        self.search = search
        self.ids = items["item_id"].combine_chunks()
        widths = items["width"].to_numpy()
        shingles, self.bounds = flatten_list_array(items["shingles"].combine_chunks())
        self.shingles, self.sizes = shingles.to_numpy().view(np.uint64), np.diff(
            self.bounds
        )
        signatures = (
            items["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .view(np.uint32)
            .reshape(len(items), -1)
        )
        item_partitions = np.minimum(
            np.log2(self.sizes).astype(np.uint64), _MAX_SIZE_PARTITION
        )
        self.partitions = {
            width: set(item_partitions[widths == width].tolist())
            for width in set(widths.tolist())
        }
        keys = _table_keys(
            item_partitions[:, None], np.arange(signatures.shape[1]), signatures
        ).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = (order // signatures.shape[1]).astype(np.int32)
        # Almost none of a document's MinHash values are in the index. This prefilter rejects them in one lookup.
        self.filter = np.zeros(1 << min(24, (64 * len(keys)).bit_length()), bool)
        self.filter[signatures & (len(self.filter) - 1)] = True

    def hits(self, texts: Texts) -> pa.Array:
        """Return the benchmark items contained in each text."""
        words = texts.words(NO_PUNCTUATION_TABLE)
        ranges_by_text: list[set[tuple[int, int]]] = [set() for _ in range(len(texts))]
        shingles_by_width = []
        for width, partitions in self.partitions.items():
            starts, shingles = words.shingles(width)
            text_indices = words.owners()[starts]
            shingles_by_width.append(_split_shingles_by_text(words, starts, shingles))
            for offset in range(0, len(shingles), _SHINGLES_PER_BATCH):
                batch = slice(offset, offset + _SHINGLES_PER_BATCH)
                for text_index, first_entry, n_entries in self._probe(
                    shingles[batch], text_indices[batch], partitions
                ):
                    ranges_by_text[text_index].add((first_entry, n_entries))
        hits = [
            self._verify(entry_ranges, shingles)
            for entry_ranges, *shingles in zip(ranges_by_text, *shingles_by_width)
        ]
        item_indices, n_shared = np.concatenate(hits, axis=1)
        matches = to_struct_array(
            item_id=self.ids.take(item_indices),
            n_shared=n_shared,
            n_shingles=self.sizes[item_indices],
        )
        return to_list_array(
            matches, lengths_to_offsets([text_hits.shape[1] for text_hits in hits])
        )

    def _probe(
        self, shingles: np.ndarray, text_indices: np.ndarray, partitions: set[int]
    ) -> list[tuple[int, int, int]]:
        """Return (text index, first entry, entry count) for each window MinHash found in its partition's table."""
        minhashes = self.search.hashes(shingles)
        matches = []
        for partition in range(max(partitions) + 1):
            if partition:
                minhashes, text_indices = _merge_adjacent_signatures(
                    minhashes, text_indices
                )
            if partition in partitions:
                windows, hash_indices = np.nonzero(
                    self.filter.take(minhashes & (len(self.filter) - 1))
                )
                keys = _table_keys(
                    np.uint64(partition), hash_indices, minhashes[windows, hash_indices]
                )
                starts = np.searchsorted(self.keys, keys)
                ends = np.searchsorted(self.keys, keys, "right")
                matches += np.stack(
                    [text_indices[windows], starts, ends - starts], axis=1
                )[ends > starts].tolist()
        return matches

    def _verify(
        self, entry_ranges: set[tuple[int, int]], shingles: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Verify a text's candidates exactly. Return two rows: matching item indices and shared shingle counts."""
        if not entry_ranges:
            return np.empty((2, 0), np.int64)
        candidates = np.unique(
            self.items[concat_ranges(*np.array(list(entry_ranges)).T)]
        )
        sizes = self.sizes[candidates]
        candidate_shingles = self.shingles[
            concat_ranges(self.bounds[candidates], sizes)
        ]
        n_shared = segment_sums(
            np.isin(candidate_shingles, np.concatenate(shingles)),
            lengths_to_offsets(sizes),
        )
        return np.stack([candidates, n_shared])[
            :, n_shared / sizes >= self.search.threshold
        ]


def _table_keys(
    partitions: np.ndarray, hash_indices: np.ndarray, minhashes: np.ndarray
) -> np.ndarray:
    return partitions << 56 | hash_indices.astype(np.uint64) << 32 | minhashes


def _merge_adjacent_signatures(
    minhashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent signatures pairwise to double the window size. A text's last window may remain unpaired."""
    starts = run_starts(text_indices)
    lengths = np.diff(starts, append=len(text_indices))
    n_pairs = (lengths + 1) // 2
    left = np.repeat(starts, n_pairs) + 2 * concat_ranges(
        np.zeros_like(starts), n_pairs
    )
    right = np.minimum(left + 1, np.repeat(starts + lengths - 1, n_pairs))
    return (
        np.minimum(minhashes.take(left, axis=0), minhashes.take(right, axis=0)),
        text_indices[left],
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentConfig = ContainmentConfig(),
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return (doc_id, item_id, n_shared, n_shingles, containment) for each benchmark item found in each document.

    ``benchmark`` holds (item_id, text) rows. An index of up to ``index_bytes`` is broadcast, so the corpus is scanned
    once without a shuffle. A larger benchmark is joined with the corpus, which gives the same result.

    Texts that are null or have no words never match, on either side. Null ids, duplicate ids and duplicate rows are
    preserved on both sides, other columns are ignored, and empty input yields no rows.
    """
    containment = (col("n_shared") / col("n_shingles")).alias("containment")
    return (
        _search(docs, benchmark, search, index_bytes)
        .drop(*KEY_COLUMNS)
        .select("*", containment)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentConfig = ContainmentConfig(),
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    contaminated_keys = materialize_and_cleanup(
        _search(docs, benchmark, search, index_bytes).select(KEY_COLUMNS).distinct()
    )
    return lookup_join(
        pack_rows(docs), contaminated_keys, KEY_COLUMNS, "left_anti"
    ).select("row.*")


def _search(
    docs: DataFrame, benchmark: DataFrame, search: ContainmentConfig, index_bytes: int
) -> DataFrame:
    sketch = map_texts(
        partial(_sketch, search),
        "width long, shingles array<long>, signature array<int>",
        _space_cjk_chars(),
    )
    sketches_df = benchmark.select("item_id", sketch.alias("sketch")).select(
        "item_id", "sketch.*"
    )
    items = materialize_and_cleanup(
        sketches_df.filter("width > 0").withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    item_bytes = (
        items.agg(F.sum(8 * F.size("shingles") + 12 * F.size("signature"))).first()[0]
        or 0
    )
    docs = docs.select("doc_id", *row_key(), _space_cjk_chars().alias("text"))
    return (_search_by_broadcast if 0 < item_bytes <= index_bytes else _search_by_join)(
        docs, items, search
    )


def _space_cjk_chars() -> Column:
    return regexp_replace(text_bytes().cast("string"), _CJK_CHAR_PATTERN, " $0 ").cast(
        "binary"
    )


def _search_by_broadcast(
    docs: DataFrame, items: DataFrame, search: ContainmentConfig
) -> DataFrame:
    id_type = items.schema["item_id"].dataType.simpleString()
    hits_type = f"array<struct<item_id: {id_type}, n_shared: long, n_shingles: long>>"
    # Spark broadcasts a large closure automatically and, unlike with a broadcast variable, ships its class too.
    hits = map_texts(ItemIndex(items.toArrow(), search).hits, hits_type, col("text"))
    return docs.withColumn("hits", hits).select("doc_id", *KEY_COLUMNS, inline("hits"))


def _search_by_join(
    docs: DataFrame, items: DataFrame, search: ContainmentConfig
) -> DataFrame:
    """Join on the shingles that produce each item's MinHash values, since a matching window must contain one."""

    def select_minhash_shingles(column: pa.Array) -> pa.Array:
        shingle_sets = (shingles.values.to_numpy() for shingles in column)
        return pa.array(
            [
                np.unique(shingles[search.hashes(shingles).argmin(axis=0)])
                for shingles in shingle_sets
            ],
            pa.list_(pa.int64()),
        )

    def extract_distinct_shingles(texts: Texts) -> pa.Array:
        words = texts.words(NO_PUNCTUATION_TABLE)
        shingles_by_width = [
            _split_shingles_by_text(words, *words.shingles(width)) for width in widths
        ]
        return pa.array(
            [
                np.unique(np.concatenate(shingles)).view(np.int64)
                for shingles in zip(*shingles_by_width)
            ],
            pa.list_(pa.int64()),
        )

    widths = items.agg(collect_set("width")).first()[0] or [search.shingle_words]
    minhash_shingles = items.select(
        "row_no",
        arrow_udf(select_minhash_shingles, "array<long>")("shingles").alias("chosen"),
    )
    minhash_shingles = materialize_and_cleanup(
        minhash_shingles.select("row_no", explode("chosen").alias("shingle"))
    )
    doc_shingles = map_texts(extract_distinct_shingles, "array<long>", col("text"))
    probes = docs.withColumn("own", doc_shingles).select(
        *KEY_COLUMNS, explode("own").alias("shingle")
    )
    probes = with_membership_flag(
        probes,
        materialize_and_cleanup(minhash_shingles.select("shingle").distinct()),
        "is_minimum",
    ).filter("is_minimum")
    candidates = materialize_and_cleanup(
        lookup_join(probes, minhash_shingles, ["shingle"])
        .select(*KEY_COLUMNS, "row_no")
        .distinct()
    )

    pairs = lookup_join(
        docs, lookup_join(candidates, items, ["row_no"]), KEY_COLUMNS
    ).withColumn("own", doc_shingles)
    sizes = {
        "n_shared": F.size(array_intersect("own", "shingles")),
        "n_shingles": F.size("shingles"),
    }
    overlap_df = pairs.select(
        "doc_id",
        *KEY_COLUMNS,
        "item_id",
        *[size.cast("long").alias(name) for name, size in sizes.items()],
    )
    return overlap_df.filter(col("n_shared") / col("n_shingles") >= search.threshold)


def _split_shingles_by_text(
    words: Words, starts: np.ndarray, shingles: np.ndarray
) -> list[np.ndarray]:
    return np.split(shingles, np.searchsorted(starts, words.bounds[1:-1]))


def _sketch(search: ContainmentConfig, texts: Texts) -> pa.Array:
    """Compute each item's shingle width in words, distinct shingles and MinHash signature."""
    words = texts.words(NO_PUNCTUATION_TABLE)
    widths = np.minimum(words.counts, search.shingle_words)
    shingles_by_width = {
        width: _split_shingles_by_text(words, *words.shingles(max(width, 1)))
        for width in set(widths.tolist())
    }
    shingle_sets = [
        np.unique(shingles_by_width[width][item_index])
        for item_index, width in enumerate(widths.tolist())
    ]
    signatures = [
        search.hashes(shingles).min(axis=0, initial=np.iinfo(np.uint32).max)
        for shingles in shingle_sets
    ]
    return to_struct_array(
        width=widths,
        shingles=pa.array(
            [shingles.view(np.int64) for shingles in shingle_sets], pa.list_(pa.int64())
        ),
        signature=pa.array(
            [signature.view(np.int32) for signature in signatures], pa.list_(pa.int32())
        ),
    )
