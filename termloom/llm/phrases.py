"""Frequent phrase mining with Toivonen's algorithm, and collocation ranking.

Mining a sample of the documents at a lowered threshold produces candidate phrases (``proposals``). Their *negative
border* is the set of non-candidates whose prefix (all but the last word) and suffix (all but the first) are both
candidates. A full pass counts both sets exactly. If no border phrase is frequent, no phrase beyond the border can be.
Otherwise the frequent border phrases become candidates and another pass counts the new border phrases, repeating until
none is frequent.

Neither set is materialized. Their union is the phrases whose prefix and suffix are candidates, which each task checks
against a bounded-size Bloom filter. A false positive only adds a candidate, so it affects cost but never the result.

Toivonen, "Sampling large databases for association rules", 1996.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from termloom.llm.arrays import GOLDEN, to_list_array, stable_argsort, run_starts, mix64
from termloom.llm.bloom import BloomFilter
from termloom.llm.corpus import (
    map_texts,
    materialize_and_cleanup,
    text_bytes,
    total_bytes,
)
from termloom.llm.texts import Texts, Words, make_translation_table, iter_text_blocks
from termloom.operators.skew import lookup_join, number_rows

# Characters that end a clause. Phrases never span clauses.
CLAUSE_DELIMITERS = ".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"

_TRANSLATION_TABLE = make_translation_table(CLAUSE_DELIMITERS + " \t", fold_case=True)
_IS_CLAUSE_DELIMITER = bytes(chr(byte) in CLAUSE_DELIMITERS for byte in range(256))
_BYTES_AT_ONCE = 1536 << 10
_BYTES_PER_TASK = 12 << 20
_PHRASE_COLUMNS = ["lang", "phrase"]

# Most border phrases occur once and are smaller than the per-row overhead. To reduce shuffle size, phrases with the
# same count in a text block are packed into one newline-delimited row until the final aggregation.
_TALLIES = "task_no int, lang string, count long, lines binary"
_PHRASES_PER_ROW = 4096


@dataclass(frozen=True)
class MiningConfig:
    """Settings for frequent phrase mining.

    A phrase is frequent if it has at most ``max_words`` words and occurs at least ``min_count`` times in one language.

    Candidates are mined from a ``sample_share`` fraction of the documents, with a threshold of
    ``min_count * sample_share * lowering``. ``sample_share`` and ``lowering`` affect only performance.
    """

    max_words: int = 3
    min_count: int = 10
    sample_share: float = 0.25
    lowering: float = 0.8

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1 or not 0 <= self.sample_share <= 1:
            raise ValueError(f"Not a usable search for phrases: {self}")


def mining_passes(
    docs: DataFrame, config: MiningConfig = MiningConfig()
) -> Iterator[DataFrame]:
    """Yield the frequent phrases found by each of at most ``max_words`` full passes. See ``frequent_phrases``."""
    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang")
    text = make_valid_utf8(text_bytes().cast("string")).cast("binary").alias("text")
    sample_score = pmod(xxhash64("doc_id", text_bytes()), lit(1 << 20)) / (1 << 20)
    n_bytes = total_bytes(docs)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism

    def run_pass(
        fraction: float, max_words: int, min_count: int, *filters: BloomFilter | None
    ) -> DataFrame:
        texts = (docs.filter(sample_score < fraction) if fraction < 1 else docs).select(
            language, text
        )
        n_tasks = max(n_cores, math.ceil(fraction * n_bytes / _BYTES_PER_TASK))
        phrase_counts = (
            texts.withColumn("language_key", _language_key())
            .mapInArrow(partial(_count_phrases, n_tasks, max_words, *filters), _TALLIES)
            .repartitionById(n_tasks, "task_no")
            .withColumn("phrase", explode(split(col("lines").cast("string"), "\n")))
            .groupBy("task_no", *_PHRASE_COLUMNS)
            .agg(F.sum("count").alias("count"))
        )
        return materialize_and_cleanup(
            phrase_counts.filter(col("count") >= min_count).drop("task_no")
        )

    def get_subphrase_keys(phrases: DataFrame) -> DataFrame:
        subphrases = phrases.filter(
            (col("phrase") != "") & (size(_phrase_words()) < config.max_words)
        )
        return subphrases.select(
            map_texts(
                _phrase_keys, "long", text_bytes("phrase"), _language_key()
            ).alias("key")
        )

    # The sample skips maximum-length phrases: they are never a prefix or suffix of another phrase, and the full pass
    # counts them whether they are candidates or on the border.
    sample_min_count = max(
        1, math.floor(config.min_count * config.sample_share * config.lowering)
    )
    sample_phrases = run_pass(
        config.sample_share, config.max_words - 1, sample_min_count, None, None
    )
    proposals = BloomFilter.empty(n_bytes // 512).adding(
        get_subphrase_keys(sample_phrases)
    )
    previous_proposals = None
    while previous_proposals is None or not np.array_equal(
        proposals.cells, previous_proposals.cells
    ):
        frequent_df = run_pass(
            1, config.max_words, config.min_count, proposals, previous_proposals
        )
        yield frequent_df
        proposals, previous_proposals = (
            proposals.adding(get_subphrase_keys(frequent_df)),
            proposals,
        )


def frequent_phrases(
    docs: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (lang, phrase, count) for every frequent phrase. The empty phrase holds its language's total word count.

    Texts are split into clauses on ``CLAUSE_DELIMITERS``, then into words on spaces and tabs, and ASCII letters are
    lowercased. A phrase is a space-joined sequence of consecutive words in a clause. Overlapping occurrences all count.

    Null text is treated as empty and a null lang as ``UNKNOWN_LANGUAGE``. Long texts are not truncated, duplicate rows
    are counted separately, ids may be null, other columns are ignored, and empty input returns no rows. Invalid UTF-8
    bytes are treated as the replacement character.
    """
    return reduce(DataFrame.union, mining_passes(docs, config))


def collocations(
    frequent_df: DataFrame, n_best: int = 2000, subsumption_percent: int = 50
) -> DataFrame:
    """Return each language's top multi-word ``frequent_phrases`` as (lang, rank, phrase, a, l, r, n, score).

    ``a`` is the phrase count and ``n`` the language's total word count. Each two-way split scores a * a / (l * r) in
    integer millionths, where ``l`` and ``r`` are the counts of its left and right parts. The lowest-scoring split is
    used, taking the leftmost on ties. A phrase is dropped if a longer phrase containing it has at least
    ``subsumption_percent`` percent of its count. Ranking ties are broken by count, then by text.
    """
    counts = frequent_df.select(*_PHRASE_COLUMNS, "count")
    phrase_count = col("a")
    phrases = frequent_df.select(
        *_PHRASE_COLUMNS, col("count").alias("a"), _phrase_words().alias("words")
    ).filter(size("words") > 1)
    n_words = size("words")

    def slice_phrase(start: Column, length: Column) -> Column:
        return array_join(F.slice("words", start, length), " ")

    subphrases = (
        phrases.filter(n_words > 2)
        .withColumn("length", explode(sequence(lit(2), n_words - 1)))
        .withColumn("first", explode(sequence(lit(1), n_words - col("length") + 1)))
        .groupBy("lang", slice_phrase(col("first"), col("length")).alias("phrase"))
        .agg(F.max(phrase_count).alias("around"))
    )
    is_subsumed = 100 * _to_decimal("around") >= subsumption_percent * _to_decimal("a")
    splits = (
        phrases.join(subphrases, _PHRASE_COLUMNS, "left")
        .filter(~is_subsumed.eqNullSafe(True))
        .withColumnRenamed("phrase", "whole")
        .withColumn("k", explode(sequence(lit(1), n_words - 1)))
    )
    for count_column, subphrase in {
        "l": slice_phrase(lit(1), col("k")),
        "r": slice_phrase(col("k") + 1, n_words),
    }.items():
        splits = lookup_join(
            splits.withColumn("phrase", subphrase),
            counts.withColumnRenamed("count", count_column),
            _PHRASE_COLUMNS,
        )
    min_split = F.min(
        struct(split_score("a", "l", "r").alias("score"), "k", "l", "r")
    ).alias("cut")
    scored = (
        splits.groupBy("lang", col("whole").alias("phrase"), phrase_count)
        .agg(min_split)
        .select(*_PHRASE_COLUMNS, phrase_count, "cut.*")
    )

    with_sort_keys = materialize_and_cleanup(scored).withColumns(
        {"by_score": -col("score"), "by_count": -phrase_count}
    )
    top_phrases = number_rows(
        with_sort_keys, ["lang"], ["by_score", "by_count", "phrase"], "rank"
    ).filter(col("rank") <= n_best)
    totals = counts.filter(col("phrase") == "").select("lang", col("count").alias("n"))
    columns = ["lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"]
    return lookup_join(top_phrases, totals, ["lang"]).select(columns)


def split_score(whole: str, left: str, right: str) -> Column:
    """Compute floor(1000000 * whole * whole / (left * right)) over count columns, exact even beyond 64-bit products."""
    return call_function(
        "div",
        1_000_000 * _to_decimal(whole) * _to_decimal(whole),
        _to_decimal(left) * _to_decimal(right),
    )


def _to_decimal(column: str) -> Column:
    return col(column).cast("decimal(19, 0)")


def _phrase_words() -> Column:
    return split("phrase", " ")


def _language_key() -> Column:
    return xxhash64("lang")


def _extend_keys(keys: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each phrase's hash key by one word. The key of the empty phrase is its language key."""
    return keys * GOLDEN + word_hashes


def _phrase_keys(phrases: Texts, language_keys: pa.Array) -> pa.Array:
    words = phrases.words(_TRANSLATION_TABLE)
    keys = language_keys.to_numpy().astype(np.uint64)
    for offset in range(words.counts.max()):
        active_rows = np.flatnonzero(words.counts > offset)
        keys[active_rows] = _extend_keys(
            keys[active_rows], words.hashes[words.bounds[active_rows] + offset]
        )
    return pa.array(mix64(keys).view(np.int64))


def _count_phrases(
    n_tasks: int,
    max_words: int,
    proposals: BloomFilter | None,
    before: BloomFilter | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per text block for phrases whose prefix and suffix are both in ``proposals``.

    Phrases already covered by ``before``, the previous pass's filter, are skipped. With no filters, all are counted.
    """
    for batch in batches:
        for rows, texts in iter_text_blocks(batch["text"], _BYTES_AT_ONCE):
            words, languages = (
                texts.words(_TRANSLATION_TABLE),
                batch["lang"][rows].dictionary_encode(),
            )
            language_ids = np.repeat(languages.indices.to_numpy(), words.counts)
            keys = np.repeat(
                batch["language_key"][rows].to_numpy().astype(np.uint64), words.counts
            )
            occurrences = {
                n: positions
                for n, positions in _find_occurrences(
                    texts, words, keys, max_words, proposals, before
                )
                if len(positions)
            }
            vocabulary, word_ids = _dictionary_encode_words(texts, words, occurrences)
            for n_words, starts in occurrences.items():
                offsets = range(n_words)
                starts, counts = _unique_with_counts(
                    starts, [language_ids, *(word_ids[offset:] for offset in offsets)]
                )
                phrase_keys = reduce(
                    _extend_keys,
                    (words.hashes[starts + offset] for offset in offsets),
                    keys[starts],
                )
                partition_ids = (mix64(phrase_keys) % n_tasks).view(np.int64)
                order, bounds = _group_into_rows(
                    partition_ids * (counts.max() + 1) + counts, language_ids[starts]
                )

                word_columns = [
                    vocabulary.take(word_ids[starts[order] + offset])
                    for offset in offsets
                ]
                phrases = (
                    pc.binary_join_element_wise(*word_columns, b" ")
                    if word_columns
                    else pa.repeat(b"", len(starts))
                )
                first_indices = order[bounds[:-1]]
                yield pa.record_batch(
                    {
                        "task_no": partition_ids[first_indices].astype(np.int32),
                        "lang": languages.dictionary.take(
                            language_ids[starts[first_indices]]
                        ),
                        "count": counts[first_indices],
                        "lines": pc.binary_join(to_list_array(phrases, bounds), b"\n"),
                    }
                )


def _unique_with_counts(
    positions: np.ndarray, columns: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Group ``positions`` by their values in integer ``columns``; return a position and count per group, in key order."""
    composite_keys = np.zeros(len(positions), np.int64)
    for column in columns:
        radix = int(column.max()) + 1
        if (int(composite_keys.max()) + 1) * radix >= 2**63:
            composite_keys = np.unique_inverse(composite_keys).inverse_indices
        composite_keys = composite_keys * radix + column[positions]
    order = stable_argsort(composite_keys)
    starts = run_starts(composite_keys[order])
    return positions[order[starts]], np.diff(starts, append=len(positions))


def _group_into_rows(
    group_keys: np.ndarray, language_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and bounds that pack phrases into rows, each with a single group key and language.

    The phrases are expected to be sorted by language.
    """
    order = stable_argsort(group_keys)
    split_points = [
        run_starts(group_keys[order]),
        run_starts(language_ids[order]),
        np.arange(0, len(order), _PHRASES_PER_ROW),
    ]
    return order, np.append(reduce(np.union1d, split_points), len(order))


def _find_occurrences(
    texts: Texts,
    words: Words,
    keys: np.ndarray,
    max_words: int,
    proposals: BloomFilter | None,
    before: BloomFilter | None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each phrase length with the starting word indices of the occurrences to count."""
    is_clause_start = np.zeros(len(keys) + 1, bool)
    clause_ends = np.flatnonzero(
        np.frombuffer(texts.data.translate(_IS_CLAUSE_DELIMITER), bool)
    )
    is_clause_start[np.searchsorted(words.starts, clause_ends)] = is_clause_start[
        words.bounds
    ] = True
    within_clause = np.ones(len(keys), bool)
    if before is None:
        yield from ((n_words, np.arange(len(keys))) for n_words in (0, 1))
    for n_words in range(2, min(max_words, len(keys)) + 1):
        keys = _extend_keys(keys[: len(within_clause)], words.hashes[n_words - 2 :])
        should_count = within_clause = (
            within_clause[:-1] & ~is_clause_start[n_words - 1 : -1]
        )
        subphrase_keys = mix64(keys)
        for bloom_filter, expected in ((proposals, True), (before, False)):
            if bloom_filter is not None:
                is_candidate = bloom_filter.hold(subphrase_keys)
                should_count = should_count & (
                    (is_candidate[:-1] & is_candidate[1:]) == expected
                )
        yield n_words, np.flatnonzero(should_count)


def _dictionary_encode_words(
    texts: Texts, words: Words, occurrences: dict[int, np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary and word ids for the words covered by the results of ``_find_occurrences``.

    Slicing the text buffer at word boundaries alternates words and gaps, so every second slice is a word.
    """
    is_covered = np.zeros(len(words.starts), bool)
    word_ids = np.zeros(len(words.starts), np.int32)
    for n_words, starts in occurrences.items():
        for offset in range(n_words):
            is_covered[offset:][starts] = True
    byte_offsets = np.append(
        np.stack([words.starts[is_covered], words.ends[is_covered]], axis=1),
        len(texts.data),
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets.astype(np.int32)),
        pa.py_buffer(texts.data.translate(_TRANSLATION_TABLE)),
    ]
    slices = pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)
    encoded = slices.take(np.arange(0, len(slices), 2)).dictionary_encode()
    word_ids[is_covered] = encoded.indices.to_numpy()
    return encoded.dictionary, word_ids
