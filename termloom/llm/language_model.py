"""An interpolated modified Kneser-Ney language model for document-level perplexity scoring.

Training makes two passes over the corpus. The first counts words and assigns ids, with lower ids for frequent words.
The second counts the highest-order n-grams; each order's tasks then emit continuation counts and context statistics
for the next lower order. Nothing is pruned. Each order is stored as a sorted hash array that scoring tasks memory-map.

A trigram model is about as large as its training text. If one machine can memory-map all of it, scoring needs no
shuffle. Otherwise, blocks of texts shuffle their keys to tasks that each map one shard range. The scores are the same.
Counting and distributed lookups run in ``waves``, limiting disk usage to the model plus just over one corpus copy.

Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended to each text.

Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998.
Heafield, Pouzyrevsky, Clark and Koehn, "Scalable modified Kneser-Ney language model estimation", 2013.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from termloom.llm.arrays import (
    lengths_to_offsets,
    unique_with_inverse,
    to_list_array,
    downcast_unsigned,
    concat_ranges,
    to_struct_array,
    segment_sums,
)
from termloom.llm.corpus import map_texts, text_bytes, total_bytes
from termloom.llm.counting import (
    MESSAGE_SCHEMA,
    Reduction,
    Tally,
    collect_totals,
    hash_rows,
    reduce_counts,
    run_reductions,
    build_count_messages,
    build_totals_message,
)
from termloom.llm.hash_arrays import CountTable, ShardedHashTable
from termloom.llm.lookups import (
    REQUEST_SCHEMA,
    LookupResults,
    run_lookups,
    build_lookup_requests,
)
from termloom.llm.texts import (
    BLOCK_BYTES,
    CASE_INSENSITIVE_TABLE,
    Texts,
    iter_text_blocks,
)
from termloom.llm.waves import (
    iter_waves,
    materialize_waves,
    temporary_table,
    wave_count,
)
from termloom.session import new_scratch_path
from termloom.sinks.filesystem import Folder

# Bytes of text per n-gram shard and per counting batch. A task needs 30 times this much memory.
SHARD_BYTES = 8 << 20

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

# Discounts used when an order has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_END_HASH = 0
_START_ID, _FIRST_WORD_ID = 1, 2
_SUMMARY_FILE = "model.json"
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Storage location and summary statistics of a language model.

    Each order below the highest stores five counts per n-gram: its continuation count, the number of distinct words
    that follow it once, twice and three or more times, and the total count of that last group. For each order,
    ``spectra`` holds the total count and the counts of counts: how many n-grams have count 1, 2, 3, 4 and 5 or more.
    """

    folder: str
    order: int
    n_shards: int
    shard_bytes: int
    check_bits: int = 32
    n_tokens: int = 0
    n_types: int = 0
    spectra: Sequence[Sequence[int]] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a previously trained model from ``folder``."""
        model_dir = Folder(spark, folder)
        return cls(
            **{
                **json.loads(model_dir.read_text(_SUMMARY_FILE)),
                "folder": model_dir.uri,
            }
        )

    def vocabulary(self) -> ShardedHashTable:
        """Return the table that maps a token's hash to its count and id."""
        return ShardedHashTable(
            f"{self.folder}/vocabulary", math.ceil(self.n_shards / 8), 2
        )

    def grams(self, n: int) -> ShardedHashTable:
        """Return the table that maps the hash of ``n`` token ids to that n-gram's counts."""
        n_shards = self.n_shards if n > 1 else math.ceil(self.n_shards / 4)
        return ShardedHashTable(
            f"{self.folder}/order-{n}",
            n_shards,
            1 if n == self.order else 5,
            self.check_bits,
        )

    def tables(self) -> list[ShardedHashTable]:
        """Return the vocabulary table followed by the n-gram tables, from order 1 up."""
        return [self.vocabulary(), *map(self.grams, range(1, self.order + 1))]

    def discounts(self, n: int) -> Sequence[float]:
        """Return the Kneser-Ney discounts for n-grams with count 1, 2, and 3 or more."""
        _, *t, _ = self.spectra[n - 1]
        if not all(t):
            return FALLBACK_DISCOUNTS
        ratio = t[0] / (t[0] + 2 * t[1])
        estimates = [k - (k + 1) * ratio * t[k] / t[k - 1] for k in (1, 2, 3)]
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = SHARD_BYTES,
    check_bits: int = 32,
) -> LanguageModel:
    """Count all n-grams of the column ``text`` into a new ``folder``, by default one under ``spark.checkpoint.dir``.

    A null or empty text is just an end mark, and repeated rows count each time. No rows give a model in which
    every token is the one unknown token.

    With 32 ``check_bits`` about one lookup in 300 million gets another n-gram's counts. With 64, which take four more
    bytes for each n-gram, only equal 64-bit hashes are confused.
    """
    if check_bits not in (32, 64):
        raise ValueError(f"An n-gram keeps 32 or 64 bits of its key, not {check_bits}")
    spark = docs.sparkSession
    model_dir = Folder(spark, folder or new_scratch_path(spark, "language-model"))
    if order < 1 or model_dir.exists(_SUMMARY_FILE):
        raise ValueError(
            f"A model needs an order of 1 or more, and a folder that holds none yet: {model_dir.uri}"
        )
    n_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes(docs) / shard_bytes),
    )
    model = LanguageModel(model_dir.uri, order, n_shards, shard_bytes, check_bits)
    texts = docs.select(text_bytes().alias("text"))

    word_counts = texts.mapInArrow(partial(_count_words, model), MESSAGE_SCHEMA)
    word_counts = reduce_counts(
        word_counts,
        model.vocabulary().n_shards,
        (1, 1),
        partial(_write_vocabulary_shard, model),
    )
    n_tokens, n_types = collect_totals(word_counts)["words"]

    ngram_counts = texts.mapInArrow(partial(_count_ngrams, model), MESSAGE_SCHEMA)
    write_shard = partial(_write_ngram_shard, model)
    tables = {n: model.grams(n) for n in range(order, 0, -1)}
    reductions = [
        Reduction(table.n_shards, (n, table.n_columns), write_shard)
        for n, table in tables.items()
    ]
    totals = collect_totals(run_reductions(ngram_counts, reductions))

    spectra = [totals[f"order {n}"] for n in range(1, order + 1)]
    model = replace(model, n_tokens=n_tokens, n_types=n_types, spectra=spectra)
    model_dir.write_text(_SUMMARY_FILE, json.dumps(asdict(model)))
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known (seen in training), base_score, score and perplexity for each row.

    Both scores are log10 probabilities of the whole text: ``score`` under the model, and ``base_score`` under a
    unigram baseline with additive smoothing. Out-of-vocabulary words are treated as one extra vocabulary entry.

    A null or empty text is scored as a single end token. Rows are scored independently, so null or duplicate ids pass
    through. Other columns are ignored, and empty input returns no rows.
    """
    tables = model.tables()
    if all(table.n_ranges == 1 for table in tables):
        block_bytes = max(BLOCK_BYTES, model.shard_bytes // 4)
        scores = map_texts(
            partial(_score_block, model, tables),
            _SCORE_SCHEMA,
            text_bytes(),
            block_bytes=block_bytes,
        )
        scored = docs.select("doc_id", scores.alias("scores")).select(
            "doc_id", "scores.*"
        )
    else:
        scored = _score_by_lookups(
            docs.select("doc_id", text_bytes().alias("text")), model
        )
    return scored.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _score_by_lookups(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score materialized blocks of texts using two rounds of distributed lookups: word ids, then n-gram counts."""
    spark = docs.sparkSession
    tables = model.tables()
    id_type = docs.dtypes[0][1]

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows, _ in iter_text_blocks(batch["text"], model.shard_bytes // 2)
        )
        for block_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            doc_ids, texts = (
                to_list_array(column, [0, len(chunk)]) for column in chunk.columns
            )
            yield pa.record_batch(
                {"block": [block_id], "doc_ids": doc_ids, "texts": texts}
            )

    def build_word_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, texts in (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["texts"])
        ):
            yield from build_lookup_requests(
                block_id,
                0,
                tables[0],
                hash_rows([_hash_tokens(Texts.of(texts.values))[0]]),
            ).to_batches()

    def build_ngram_requests(block: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, lengths = _hash_tokens(Texts.of(block["texts"][0].values))
        ids, _ = _pad_with_start_tokens(
            LookupResults(responses, 0, tables[0]).find_words(hashes)[1],
            lengths,
            model.order,
        )
        orders = range(1, model.order + 1)
        return pa.concat_tables(
            build_lookup_requests(
                block["block"][0].as_py(), n, tables[n], _ngram_keys(ids, n)
            )
            for n in orders
        )

    def score_from_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        lookup_results = [
            LookupResults(responses, table_no, table)
            for table_no, table in enumerate(tables)
        ]
        scores = pa.Table.from_struct_array(
            _score_block(model, lookup_results, Texts.of(block["texts"][0].values))
        )
        return scores.add_column(0, "doc_id", block["doc_ids"][0].values)

    def score_waves(waves: Iterator[DataFrame], n_tasks: int) -> Iterator[DataFrame]:
        for wave in waves:
            by_block = wave.groupBy("block")
            requests = wave.select("block", "texts").mapInArrow(
                build_word_requests, REQUEST_SCHEMA
            )
            with temporary_table(
                spark, [run_lookups(requests, tables, n_tasks)]
            ) as word_responses:
                requests = by_block.cogroup(
                    word_responses.groupBy("block")
                ).applyInArrow(build_ngram_requests, REQUEST_SCHEMA)
                with temporary_table(
                    spark, [run_lookups(requests, tables, n_tasks)]
                ) as ngram_responses:
                    cogrouped = by_block.cogroup(
                        word_responses.union(ngram_responses).groupBy("block")
                    )
                    yield cogrouped.applyInArrow(
                        score_from_responses, f"doc_id {id_type}, {_SCORE_SCHEMA}"
                    )

    blocks = docs.mapInArrow(
        pack_blocks, f"block long, doc_ids array<{id_type}>, texts array<binary>"
    )
    n_blocks = math.ceil(2 * total_bytes(docs) / model.shard_bytes)
    n_waves = wave_count(spark, n_blocks)
    waves = iter_waves(spark, [blocks], xxhash64("block"), n_waves)
    return materialize_waves(
        spark, score_waves(waves, max(1, n_blocks // n_waves // 2))
    )


def _hash_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the token count of each text, including end tokens."""
    words = texts.words(CASE_INSENSITIVE_TABLE)
    return np.insert(words.hashes, words.bounds[1:], _END_HASH), words.counts + 1


def _token_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of ``_hash_tokens`` for about ``target_bytes`` of text at a time."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for _, texts in iter_text_blocks(batch["text"]):
            buffer.append(_hash_tokens(texts))
            buffered_bytes += len(texts.data) + len(texts)
            if buffered_bytes >= target_bytes:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, buffered_bytes = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _pad_with_start_tokens(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text. Return the padded ids and the original tokens' positions."""
    offsets = lengths_to_offsets(lengths + order - 1)
    token_positions = concat_ranges(offsets[:-1] + order - 1, lengths)
    ids = downcast_unsigned(ids)
    padded = np.full(offsets[-1], _START_ID, ids.dtype)
    padded[token_positions] = ids
    return padded, token_positions


def _count_words(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for hashes, _ in _token_batches(batches, model.shard_bytes):
        unique_hashes, inverse = unique_with_inverse(hashes)
        yield build_count_messages(
            Tally([unique_hashes], [np.bincount(inverse)]), model.vocabulary().n_shards
        )


def _write_vocabulary_shard(
    model: LanguageModel, shard: int, keys: np.ndarray, words: Tally
) -> Iterator[pa.RecordBatch]:
    """Assign word ids by frequency rank and write the vocabulary shard.

    Each shard is a random subset of the vocabulary, so interleaving per-shard ranks approximates a global rank.
    """
    vocabulary = model.vocabulary()
    counts = words.counts[0]
    ids = np.empty(len(keys), np.uint64)
    ids[np.argsort(counts, kind="stable")[::-1]] = (
        _FIRST_WORD_ID + shard + vocabulary.n_shards * np.arange(len(keys))
    )
    vocabulary.write_shard(shard, keys, [counts, downcast_unsigned(ids)])
    yield build_totals_message(shard, "words", [counts.sum(), len(keys)])


def _count_ngrams(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = model.vocabulary()
    for hashes, lengths in _token_batches(batches, model.shard_bytes):
        ids, token_positions = _pad_with_start_tokens(
            vocabulary.find_words(hashes)[1], lengths, model.order
        )
        ngrams = [ids[token_positions - lag] for lag in reversed(range(model.order))]
        yield build_count_messages(
            Tally(ngrams, [np.ones(len(token_positions), np.uint8)]),
            model.grams(model.order).n_shards,
        )


def _write_ngram_shard(
    model: LanguageModel, shard: int, keys: np.ndarray, grams: Tally
) -> Iterator[pa.RecordBatch]:
    """Write a shard, then emit a continuation count for each n-gram's suffix and context statistics for its prefix.

    Nothing can precede a start token, so a suffix that begins with one keeps its raw count.
    """
    n, counts = len(grams.ids), grams.counts[0]
    model.grams(n).write_shard(shard, keys, grams.counts)
    yield build_totals_message(
        shard,
        f"order {n}",
        [counts.sum(), *np.bincount(np.minimum(counts, 5), minlength=6)[1:]],
    )
    if n > 1:
        zeros = np.zeros(len(keys), np.uint8)
        continuations = np.where(grams.ids[1] == _START_ID, counts, counts > 0)
        context_stats = [counts == 1, counts == 2, counts > 2, counts * (counts > 2)]
        lower_order = Tally(
            [
                np.concatenate(id_columns)
                for id_columns in zip(grams.ids[1:], grams.ids)
            ],
            [
                np.concatenate([continuations, zeros]),
                *(np.concatenate([zeros, stat]) for stat in context_stats),
            ],
        )
        yield build_count_messages(lower_order, model.grams(n - 1).n_shards)


def _ngram_keys(ids: np.ndarray, n: int) -> np.ndarray:
    return hash_rows([ids[shift : len(ids) - n + 1 + shift] for shift in range(n)])


def _score_block(
    model: LanguageModel, tables: Sequence[CountTable], texts: Texts
) -> pa.Array:
    (vocabulary, *tables), (hashes, lengths) = tables, _hash_tokens(texts)
    counts, ids = vocabulary.find_words(hashes)
    base_probabilities = (counts + BASE_SMOOTHING) / (
        model.n_tokens + BASE_SMOOTHING * (model.n_types + 1)
    )
    offsets = lengths_to_offsets(lengths)
    return to_struct_array(
        n_tokens=lengths,
        n_known=segment_sums(counts > 0, offsets),
        base_score=segment_sums(np.log10(base_probabilities), offsets),
        score=segment_sums(
            np.log10(
                _probabilities(
                    model, tables, *_pad_with_start_tokens(ids, lengths, model.order)
                )
            ),
            offsets,
        ),
    )


def _probabilities(
    model: LanguageModel,
    tables: Sequence[CountTable],
    ids: np.ndarray,
    token_positions: np.ndarray,
) -> np.ndarray:
    """Compute token probabilities by interpolating from the uniform distribution up to the highest order.

    The n-gram ending at the previous token is the context for the next order.
    """
    total, n1, n2, *higher_counts = model.spectra[0]
    n3_plus = sum(higher_counts)
    probabilities = np.full(len(token_positions), 1 / (model.n_types + 1))
    for n, table in enumerate(tables, 1):
        stats = table.find(_ngram_keys(ids, n)) if n > 1 else table.find_words(ids)
        count = stats[0].take(token_positions - n + 1)
        discounts = np.array([0, *model.discounts(n)])
        backoff_mass = (
            discounts[1] * n1
            + discounts[2] * n2
            + discounts[3] * n3_plus
            + (total == 0)
        )
        probabilities = (
            count - discounts.take(count, mode="clip") + backoff_mass * probabilities
        ) / np.maximum(total, 1)
        if n < model.order:
            n1, n2, n3_plus, n3_plus_total = stats[1:].take(token_positions - n, axis=1)
            total = n1 + 2 * n2 + n3_plus_total
    return probabilities
