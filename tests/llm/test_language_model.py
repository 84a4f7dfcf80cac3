"""Test the language model against a dictionary-based Kneser-Ney reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from termloom.llm import counting, hash_arrays
from termloom.llm.hash_arrays import ShardedHashTable
from termloom.llm.jobs import perplexity_scores
from termloom.llm.language_model import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    score_texts,
    train_language_model,
)
from termloom.llm.lookups import KEYS_PER_ROW, build_lookup_requests
from termloom.llm.relays import group_sizes
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    split_words,
)

# Words never contain spaces, so these sentinels cannot collide with real tokens.
START, END = " start", " end"


def tokenize(text: str | None) -> list[str]:
    return [*split_words(lower_ascii(text)), END]


class ReferenceKneserNey:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            t, lower_order_counts = Counter(counts.values()), Counter()
            can_estimate = all(t[k] for k in (1, 2, 3, 4))
            estimates = (
                [
                    k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                    for k in (1, 2, 3)
                ]
                if can_estimate
                else [0]
            )
            self.discounts[n] = [
                0,
                *(estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (START,) else 1
            counts = lower_order_counts

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + tokenize(text)
        return list(zip(*[tokens[shift:] for shift in range(self.order)]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        followers = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        backoff_prob = self.probability(ngram[1:])
        if not followers:
            return backoff_prob
        count = followers.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(n, 3)] for n in followers.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            followers.values()
        )

    def score(self, text: str | None) -> float:
        return sum(
            n * math.log10(self.probability(ngram))
            for ngram, n in Counter(self.grams(text)).items()
        )


def generate_markov_text(rng: random.Random, n_words: int) -> str:
    """Generate text in which each word depends on the previous word."""
    word = 0
    return " ".join(
        f"w{(word := (word % 7 + int(rng.paretovariate(0.6))) % 900)}"
        for _ in range(n_words)
    )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(rng, rng.randrange(80)) for _ in range(150)),
    ]
    texts = [
        *train_texts[:30],
        *(generate_markov_text(rng, 60) for _ in range(20)),
        "never seen before",
        "w1 w2 " * 400_000,
    ]
    model = train_language_model(
        make_documents_df(spark, train_texts), order, shard_bytes=2000
    )
    reference = ReferenceKneserNey(train_texts, order)
    assert model.discounts(order) != FALLBACK_DISCOUNTS
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_texts(make_documents_df(spark, texts), model), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(list(map(reference.score, texts)), rel=1e-9)

    context = reference.grams(train_texts[-1])[3][:-1]
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.followers[()], "unknown"]
    ) == pytest.approx(1)


def test_multi_stage_shuffle_preserves_counts(spark, monkeypatch):
    monkeypatch.setattr(counting, "FAN_OUT", 3)
    rng = random.Random(21)
    texts = [generate_markov_text(rng, 50) for _ in range(100)]
    model = train_language_model(make_documents_df(spark, texts), 2, shard_bytes=1300)
    reference = ReferenceKneserNey(texts, 2)
    assert len(group_sizes(model.n_shards, 3)) >= 3
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_texts(make_documents_df(spark, texts), model), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(list(map(reference.score, texts)), rel=1e-9)


def test_saved_model_gives_held_out_text_lower_perplexity_than_shuffled_text(
    spark, tmp_path
):
    rng = random.Random(15)
    train_df = make_documents_df(
        spark, [generate_markov_text(rng, 200) for _ in range(100)]
    )
    train_language_model(train_df, folder=str(tmp_path))
    words = generate_markov_text(rng, 2000).split()
    docs_df = make_documents_df(
        spark,
        [
            (None, " ".join(words)),
            (None, " ".join(words)),
            (1, " ".join(rng.sample(words, 2000))),
        ],
    )
    original, duplicate, shuffled = collect_sorted_rows(
        score_texts(docs_df, LanguageModel.load(spark, str(tmp_path)))
    )
    assert original == duplicate and original[-1] < 0.6 * shuffled[-1]
    with pytest.raises(ValueError, match="holds none yet"):
        train_language_model(train_df, folder=str(tmp_path))


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert collect_sorted_rows(
        score_texts(make_documents_df(spark, ["a b"]), model)
    ) == [(0, 3, 0, 0.0, 0.0, 1.0)]
    assert score_texts(make_documents_df(spark, []), model).collect() == []


def test_perplexity_job_counts_only_training_folds(spark, sample):
    docs = collect_sorted_rows(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
    )
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in docs
    }
    counts = Counter(
        token
        for doc_id, text in docs
        if not held_out[doc_id]
        for token in tokenize(text)
    )
    total = counts.total()
    for (doc_id, text), row in zip(
        docs, collect_sorted_rows(perplexity_scores(spark, sample)), strict=True
    ):
        token_counts = [counts[token] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert row[:6] == (
            doc_id,
            held_out[doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            pytest.approx(unigram_score),
        )


def test_shards_on_unmounted_storage_are_memory_mapped_from_local_copy(
    tmp_path, monkeypatch
):
    keys = np.unique(np.random.default_rng(16).integers(0, 2**64, 5000, np.uint64))
    table = ShardedHashTable(f"file:{tmp_path}/table", 1, 1, check_bits=32)
    table.write_shard(0, keys[::2], [np.arange(1, 2501, dtype=np.uint16)])
    monkeypatch.setattr(hash_arrays, "local_path", lambda uri: None)
    monkeypatch.setattr(
        hash_arrays.SparkFiles, "getRootDirectory", lambda: str(tmp_path / "executor")
    )
    assert table.find(keys).tolist() == [
        [count for n in range(1, 2501) for count in (n, 0)]
    ]
    assert len(list((tmp_path / "executor").iterdir())) == 1


@pytest.mark.parametrize("is_mounted", [True, False])
def test_open_memory_maps_stay_bounded_with_thousands_of_shards(
    tmp_path, monkeypatch, is_mounted
):
    keys = np.unique(np.random.default_rng(22).integers(0, 2**64, 20_000, np.uint64))
    table = ShardedHashTable(f"file:{tmp_path}/table", 2000, 1)
    counts = np.arange(1, len(keys) + 1, dtype=np.uint16)
    for shard in range(table.n_shards):
        table.write_shard(
            shard, keys[keys % 2000 == shard], [counts[keys % 2000 == shard]]
        )
    if not is_mounted:
        monkeypatch.setattr(hash_arrays, "local_path", lambda uri: None)
        monkeypatch.setattr(
            hash_arrays.SparkFiles, "getRootDirectory", lambda: str(tmp_path)
        )
    assert table.find(keys).tolist() == [counts.tolist()]
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]
    if (proc_maps := Path("/proc/self/maps")).exists():
        assert proc_maps.read_text().count(f"{tmp_path}/") == hash_arrays.MAX_OPEN_MAPS


def test_lookup_requests_deduplicate_keys_and_limit_keys_per_row():
    keys = np.arange(50_000, dtype=np.uint64)
    table = ShardedHashTable("unread", 600, 1)
    requests = build_lookup_requests(7, 0, table, np.tile(keys, 2)).to_pylist()
    rows = [
        (row["range_no"], np.frombuffer(row["keys"], np.uint64)) for row in requests
    ]
    assert all(
        len(row_keys) <= KEYS_PER_ROW and set(table.range_of(row_keys)) == {range_no}
        for range_no, row_keys in rows
    )
    assert sorted(key for _, row_keys in rows for key in row_keys) == keys.tolist()


def test_lookup_scoring_for_large_models_matches_memory_mapped_scoring(
    spark, monkeypatch
):
    rng = random.Random(23)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(rng, rng.randrange(80)) for _ in range(100)),
    ]
    model = train_language_model(
        make_documents_df(spark, train_texts), shard_bytes=2000, check_bits=64
    )
    rows = [
        *train_texts[:40],
        "never seen before",
        generate_markov_text(rng, 50_000),
        (None, "w1 w2"),
        (None, "w1 w2"),
    ]
    mmap_scores = collect_sorted_rows(
        score_texts(make_documents_df(spark, rows), model)
    )

    monkeypatch.setattr(hash_arrays, "MAX_OPEN_MAPS", 2)
    assert model.grams(3).n_ranges >= 3
    assert (
        collect_sorted_rows(score_texts(make_documents_df(spark, rows), model))
        == mmap_scores
    )
    assert score_texts(make_documents_df(spark, []), model).collect() == []
