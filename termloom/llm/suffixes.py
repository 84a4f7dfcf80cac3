"""Exact substring deduplication using a sparse suffix array built by a distributed merge sort.

Sorting every suffix would shuffle hundreds of times the corpus size. Instead, each window of ``min_bytes`` is
*anchored* at its minimizer, the short n-gram with the lowest hash. The minimizer depends only on the window's content,
so equal windows have their anchors at the same offset, and adjacent windows usually share an anchor. Only anchored
suffixes are sorted, each with the surrounding bytes that its windows cover. No duplicate is missed, and every match
is verified against the actual bytes.

1. Sample the corpus to choose range splitters and find n-grams that are too frequent to use as anchors.
2. Sort and deduplicate suffixes within each task, then emit front-coded runs.
3. Merge the runs of each range in one task. With more ranges than ``fan_out``, the merge uses multiple levels
   so that runs stay long regardless of corpus size.
4. Find duplicate windows from the longest common prefixes (LCP) of adjacent suffixes with the same leading n-gram.
"""

import math
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress, count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from termloom.llm.arrays import is_repeated, run_starts, window_minimizers
from termloom.llm.corpus import (
    KEY_COLUMNS,
    iter_keyed_blocks,
    keyed_texts,
    let,
    materialize_and_cleanup,
    text_bytes,
    total_bytes,
)
from termloom.llm.relays import FAN_OUT, group_sizes, select_relay_task
from termloom.llm.spans import remove_spans
from termloom.llm.suffix_runs import (
    POSITION_DTYPE,
    Run,
    Suffix,
    decode_run,
    encode_run,
    merge_runs,
    lcp_array,
)
from termloom.llm.texts import Texts

# Number of suffixes a task sorts or merges at a time.
SUFFIXES_PER_RANGE = 150_000

# Limits on the sampled data sent to tasks. They affect load balancing, never the result.
MAX_SPLITTERS = 4095
MAX_FREQUENT_GRAMS = 500_000

_MIN_SAMPLE = 200_000
_FREQUENT_IN_SAMPLE = 8
_SAMPLES_PER_SPLITTER = 64
_WINDOWS_AT_ONCE = 1 << 16
_SUFFIXES_AT_ONCE = 1 << 14
_SPAN_DTYPE = np.dtype(
    [("id", "<i8"), ("check", "<i4"), ("start", "<i4"), ("end", "<i4")]
)
_MESSAGE_ARROW_SCHEMA = pa.schema(
    [("task", pa.int32()), ("run", pa.list_(pa.binary())), ("spans", pa.binary())]
)
_MESSAGE_SCHEMA = "task int, run array<binary>, spans binary"


@dataclass(frozen=True)
class _PartitionPlan:
    """Partitioning settings shared by all tasks. Each splitter interval is hash-partitioned into ``lanes`` ranges."""

    min_bytes: int
    gram_bytes: int
    range_suffixes: int
    frequent: np.ndarray
    splitters: list[bytes]
    lanes: int

    @property
    def n_ranges(self) -> int:
        return (len(self.splitters) + 1) * self.lanes


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    suffixes_per_range: int = SUFFIXES_PER_RANGE,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the input.

    All occurrences are removed, even if they overlap or are in the same document. Matches never cross documents.
    Returns doc_id, n_bytes, spans (maximal removed ranges as start and end byte offsets) and kept, which is binary
    because a span boundary may split a character. ``suffixes_per_range`` and ``fan_out`` never affect the result.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Each row is a separate document,
    so duplicate rows match each other, and null or duplicate ids pass through. Other columns are ignored.
    Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte")
    texts = keyed_texts(docs)
    plan = _plan_partitions(texts, min_bytes, suffixes_per_range)
    first_group_size, *merge_group_sizes = group_sizes(plan.n_ranges, fan_out)

    def repartition_by_task(df: DataFrame) -> DataFrame:
        return df.repartitionById(plan.n_ranges, col("task"))

    # Local deduplication depends on row order, so sort to keep task retries deterministic.
    messages = texts.sortWithinPartitions(KEY_COLUMNS).mapInArrow(
        partial(_sort_locally, plan, first_group_size), _MESSAGE_SCHEMA
    )
    for group_size in merge_group_sizes:
        messages = repartition_by_task(messages).mapInArrow(
            partial(_merge_and_forward, plan, group_size), _MESSAGE_SCHEMA
        )
    spans = repartition_by_task(messages).mapInArrow(
        partial(_merge_and_compare, plan), "id long, check int, start int, end int"
    )
    return remove_spans(
        docs.select("doc_id", "text"), materialize_and_cleanup(spans)
    ).select(
        "row.doc_id",
        octet_length(text_bytes("row.text")).cast("long").alias("n_bytes"),
        "spans",
        "kept",
    )


def _plan_partitions(
    texts: DataFrame, min_bytes: int, suffixes_per_range: int
) -> _PartitionPlan:
    """Plan partitions from evenly spaced n-grams, sampling enough to detect a hot key that would fill half a range."""
    gram_bytes = 1 << max(0, (min_bytes // 4).bit_length() - 1)
    corpus_bytes = total_bytes(texts)
    bytes_per_anchor = (min_bytes - gram_bytes + 2) / 2
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_ranges = max(
        shuffle_partitions,
        math.ceil(corpus_bytes / bytes_per_anchor / suffixes_per_range),
    )
    step = max(
        1,
        int(
            corpus_bytes
            / max(_MIN_SAMPLE, 2 * _FREQUENT_IN_SAMPLE * bytes_per_anchor * n_ranges)
        ),
    )

    first_pos = pmod(xxhash64(*KEY_COLUMNS), lit(step)) + 1
    last_pos = length("text") - gram_bytes + 1
    positions = sequence(first_pos, last_pos, lit(step))
    grams = let(
        col("text"),
        lambda text: transform(positions, lambda pos: substring(text, pos, gram_bytes)),
    )
    counts = materialize_and_cleanup(
        texts.filter(first_pos <= last_pos)
        .select(explode(grams).alias("gram"))
        .groupBy("gram")
        .count()
    )
    frequent_grams = (
        counts.filter(col("count") >= _FREQUENT_IN_SAMPLE)
        .orderBy(desc("count"))
        .head(MAX_FREQUENT_GRAMS)
    )
    frequent_hashes = _gram_hashes(
        b"".join(row.gram for row in frequent_grams), gram_bytes
    )[::gram_bytes].copy()

    n_intervals = min(n_ranges, MAX_SPLITTERS + 1)
    sample_modulus = max(1, counts.count() // (_SAMPLES_PER_SPLITTER * n_intervals))
    sample = sorted(
        bytes(row.gram)
        for row in counts.filter(xxhash64("gram") % sample_modulus == 0).collect()
    )
    splitters = sorted(
        {
            sample[len(sample) * i // n_intervals]
            for i in range(1, n_intervals)
            if sample
        }
    )
    ranges_per_interval = math.ceil(n_ranges / (len(splitters) + 1))
    return _PartitionPlan(
        min_bytes,
        gram_bytes,
        suffixes_per_range,
        frequent_hashes,
        splitters,
        ranges_per_interval,
    )


def _gram_hashes(data: bytes, gram_bytes: int) -> np.ndarray:
    """Compute a 32-bit hash of the n-gram at each offset by repeated doubling. ``gram_bytes`` must be a power of two."""
    hashes = np.frombuffer(data, np.uint8).astype(np.uint32)
    width = 1
    while width < gram_bytes:
        hashes = hashes[:-width] * np.uint32(0x9E3779B1) + hashes[width:]
        hashes ^= hashes >> 15
        width *= 2
    return hashes * np.uint32(0x85EBCA6B)


def _anchored_suffixes(
    plan: _PartitionPlan, blocks: Iterable[tuple[np.ndarray, np.ndarray, Texts]]
) -> Iterator[Suffix]:
    """Yield the suffix at each anchor, truncated to its windows. Frequent n-grams are anchors only as a fallback."""
    penalties = np.zeros(
        1 << min(22, (32 * len(plan.frequent)).bit_length()), np.uint32
    )
    slot_mask = len(penalties) - 1
    penalties[plan.frequent & slot_mask] = 1 << 31
    for ids, checksums, texts in blocks:
        data = texts.data
        for base in range(0, len(data) - plan.min_bytes + 1, _WINDOWS_AT_ONCE):
            hashes = _gram_hashes(
                data[base : base + _WINDOWS_AT_ONCE + plan.min_bytes - 1],
                plan.gram_bytes,
            )
            priorities = hashes >> 1 | penalties.take(hashes & slot_mask)
            minimizers = window_minimizers(
                priorities, plan.min_bytes - plan.gram_bytes + 1
            )
            first_windows = run_starts(minimizers)
            anchors = base + minimizers[first_windows].astype(np.int64)
            text_indices = np.searchsorted(texts.bounds, anchors, "right") - 1
            last_windows = np.append(first_windows[1:], len(minimizers)) - 1
            starts = np.maximum(base + first_windows, texts.bounds[text_indices])
            ends = np.minimum(
                base + last_windows + plan.min_bytes, texts.bounds[text_indices + 1]
            )
            positions = np.rec.fromarrays(
                [
                    ids[text_indices],
                    checksums[text_indices],
                    anchors - texts.bounds[text_indices],
                ],
                dtype=POSITION_DTYPE,
            )
            has_full_window = ends - starts >= plan.min_bytes
            columns = (
                starts,
                anchors,
                ends,
                np.frombuffer(positions, f"V{POSITION_DTYPE.itemsize}"),
            )
            for start, anchor, end, position in zip(
                *[column[has_full_window].tolist() for column in columns]
            ):
                yield data[anchor:end], data[start:anchor], position


def _sort_locally(
    plan: _PartitionPlan, group_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort suffixes, emit spans for duplicates, and shuffle one copy of each to limit skew from common passages."""
    suffix_iter = _anchored_suffixes(plan, iter_keyed_blocks(batches))
    while suffixes := sorted(islice(suffix_iter, plan.range_suffixes)):
        is_duplicate = np.array(
            [False]
            + [
                prev[0] == curr[0] and prev[1] == curr[1]
                for prev, curr in pairwise(suffixes)
            ]
        )
        duplicates = list(
            compress(suffixes, (is_duplicate | np.roll(is_duplicate, -1)).tolist())
        )
        spans = _build_spans(
            duplicates,
            [len(context) for _, context, _ in duplicates],
            [len(text) for text, _, _ in duplicates],
        )
        sender_id = zlib.crc32(suffixes[0][2])
        yield pa.record_batch(
            [[sender_id % plan.n_ranges], [None], [spans.tobytes()]],
            schema=_MESSAGE_ARROW_SCHEMA,
        )
        yield from _send_runs(
            plan, group_size, sender_id, compress(suffixes, (~is_duplicate).tolist())
        )
        del suffixes, duplicates


def _send_runs(
    plan: _PartitionPlan, group_size: int, sender_id: int, suffixes: Iterable[Suffix]
) -> Iterator[pa.RecordBatch]:
    """Partition sorted suffixes into one run per group of ranges and route each run to a task in that group."""
    runs: dict[int, list[Suffix]] = defaultdict(list)
    splitters = plan.splitters
    ranges_per_interval = plan.lanes
    gram_bytes = plan.gram_bytes
    for suffix in suffixes:
        gram = suffix[0][:gram_bytes]
        runs[
            (
                bisect_left(splitters, gram) * ranges_per_interval
                + zlib.crc32(gram) % ranges_per_interval
            )
            // group_size
        ].append(suffix)
    for group_id, run in runs.items():
        task = select_relay_task(group_id, group_size, plan.n_ranges, sender_id)
        yield pa.record_batch(
            [[task], [encode_run(run)], [None]], schema=_MESSAGE_ARROW_SCHEMA
        )


def _receive_runs(batches: Iterator[pa.RecordBatch]) -> tuple[Run, pa.Table]:
    """Return a task's merged runs and the span messages produced by local deduplication."""
    messages = pa.concat_tables(
        [
            _MESSAGE_ARROW_SCHEMA.empty_table(),
            *(pa.table(batch).cast(_MESSAGE_ARROW_SCHEMA) for batch in batches),
        ]
    )
    runs = [decode_run(parts.as_py()) for parts in messages["run"].drop_null()]
    return merge_runs(runs), messages.filter(messages["spans"].is_valid())


def _merge_and_forward(
    plan: _PartitionPlan, group_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merged, span_messages = _receive_runs(batches)
    yield from span_messages.to_batches()
    yield from _send_runs(
        plan,
        group_size,
        TaskContext.get().partitionId(),
        (suffix for _, suffix in merged),
    )


def _merge_and_compare(
    plan: _PartitionPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merged, span_messages = _receive_runs(batches)
    upstream_spans = (
        np.frombuffer(spans.as_py(), _SPAN_DTYPE) for spans in span_messages["spans"]
    )
    new_spans = (
        _repeated_windows(plan, *groups)
        for groups in _gram_groups(merged, plan.gram_bytes)
    )
    for spans in chain(upstream_spans, new_spans):
        yield pa.record_batch(
            [spans[name].copy() for name in _SPAN_DTYPE.names], _SPAN_DTYPE.names
        )


def _gram_groups(
    merged: Run, gram_bytes: int
) -> Iterator[tuple[tuple[int, ...], tuple[Suffix, ...]]]:
    """Group suffixes by leading n-gram and yield (LCPs, suffixes) batches of complete groups, skipping singletons."""
    buffer, group_head = [], None
    for entry in merged:
        if entry[0] < gram_bytes:
            group_head = entry
            if len(buffer) >= _SUFFIXES_AT_ONCE:
                yield tuple(zip(*buffer))
                buffer = []
        else:
            buffer += [group_head, entry] if group_head else [entry]
            group_head = None
    if buffer:
        yield tuple(zip(*buffer))


def _repeated_windows(
    plan: _PartitionPlan, lcps: Sequence[int], suffixes: Sequence[Suffix]
) -> np.ndarray:
    """Return the span covered by each suffix's duplicate windows, which is contiguous as they all contain its anchor.

    Windows starting ``left_len`` bytes before two anchors are equal if the left contexts match for ``left_len`` bytes
    and the suffixes match for the rest of the window. Matching suffixes are already adjacent in merge order.
    Sorting each group by reversed left context makes matching contexts adjacent too.
    """
    right_lcps = np.array(lcps, np.int32)
    is_group_start = right_lcps < plan.gram_bytes
    reversed_contexts = sorted(
        zip(
            np.cumsum(is_group_start).tolist(),
            (context[::-1] for _, context, _ in suffixes),
            count(),
        )
    )
    left_lcps = np.where(
        is_group_start, -1, lcp_array([context for _, context, _ in reversed_contexts])
    ).astype(np.int32)
    rank = np.argsort([index for _, _, index in reversed_contexts])
    max_right_match = np.maximum(right_lcps, np.append(right_lcps[1:], 0))
    max_left_match = np.maximum(left_lcps, np.append(left_lcps[1:], -1))[rank]

    n_before, n_after = np.zeros((2, len(suffixes)), np.int32)
    for left_len in range(plan.min_bytes - plan.gram_bytes + 1):
        right_len = plan.min_bytes - left_len
        candidates = np.flatnonzero(
            (max_left_match >= left_len) & (max_right_match >= right_len)
        )
        if len(candidates):
            window_keys = (
                np.cumsum(right_lcps < right_len)[candidates] * len(suffixes)
                + np.cumsum(left_lcps < left_len)[rank[candidates]]
            )
            duplicates = candidates[is_repeated(window_keys)]
            n_before[duplicates], n_after[duplicates] = left_len, np.maximum(
                n_after[duplicates], right_len
            )
    return _build_spans(suffixes, n_before, n_after)[n_after > 0]


def _build_spans(
    suffixes: Sequence[Suffix], n_before: Sequence[int], n_after: Sequence[int]
) -> np.ndarray:
    positions = np.frombuffer(
        b"".join([position for _, _, position in suffixes]), POSITION_DTYPE
    )
    anchors = positions["offset"]
    return np.rec.fromarrays(
        [positions["id"], positions["check"], anchors - n_before, anchors + n_after],
        dtype=_SPAN_DTYPE,
    )
