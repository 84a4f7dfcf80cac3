"""Test phrase mining against brute-force n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from termloom.llm import bloom
from termloom.llm.jobs import top_collocations
from termloom.llm.phrases import (
    MiningConfig,
    collocations,
    split_score,
    frequent_phrases,
    mining_passes,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, lower_ascii

TEXTS_SCHEMA = "doc_id long, text string, lang string"


def count_ngrams(rows: list[tuple], max_words: int = 3) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            spans = (
                (start, start + n)
                for start in range(len(words))
                for n in range(max_words + 1)
                if start + n <= len(words)
            )
            counts["und" if lang is None else lang].update(
                tuple(words[start:end]) for start, end in spans
            )
    return counts


def rank_top_phrases(counts: dict[str, Counter], n_best: int = 2000) -> list[tuple]:
    rows = []
    for lang, freqs in sorted(counts.items()):
        candidates, scored = {
            words for words, count in freqs.items() if len(words) > 1 and count >= 10
        }, []
        subphrase_pairs = (
            (words, words[i:j])
            for words in candidates
            for j in range(len(words) + 1)
            for i in range(j)
        )
        for words in candidates - {
            sub
            for phrase, sub in subphrase_pairs
            if sub != phrase and 100 * freqs[phrase] >= 50 * freqs[sub]
        }:
            count, splits = freqs[words], [
                (k, freqs[words[:k]], freqs[words[k:]]) for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (1_000_000 * count * count // (split[1] * split[2]), *split)
                for split in splits
            )
            scored.append((" ".join(words), count, left, right, freqs[()], score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(scored[:n_best], 1)]
    return rows


@pytest.fixture(scope="module")
def babble() -> list[tuple]:
    rng = random.Random(4)
    vocab = [
        *"The the of A é É 日本 🙂 ｚ New York x\x00".split(" "),
        *(f"w{n}" for n in range(40)),
    ]
    weights = [1 / rank for rank in range(1, len(vocab) + 1)]
    separators = [" "] * 30 + ["\t", "  ", *".,;:!?\n\v\f\r"]
    word_lists = (rng.choices(vocab, weights, k=300) for _ in range(90))
    texts = [
        "".join(word + rng.choice(separators) for word in doc_words).rstrip()
        for doc_words in word_lists
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *["only here at last"] * 10,
        *["just too rare"] * 9,
        "no " * 400_000,
    ]
    return [
        (n % 95 or None, text, ["en", None, "und", ""][n % 4] if n < 90 else "en")
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "mining, filter_bytes, n_passes",
    [
        (MiningConfig(sample_share=1), 1 << 20, 1),
        (MiningConfig(max_words=4, sample_share=0), 1 << 20, 4),
        (MiningConfig(), 8, 1),
    ],
)
def test_expands_negative_border_until_every_frequent_phrase_is_counted_once(
    spark, babble, monkeypatch, mining, filter_bytes, n_passes
):
    monkeypatch.setattr(bloom, "FILTER_BYTES", filter_bytes)
    passes = [
        collect_sorted_rows(pass_df)
        for pass_df in mining_passes(
            make_documents_df(spark, babble, TEXTS_SCHEMA), mining
        )
    ]
    counts = count_ngrams(babble, mining.max_words)
    expected = [
        (lang, " ".join(words), count)
        for lang, freqs in counts.items()
        for words, count in freqs.items()
        if count >= 10
    ]
    assert sorted(sum(passes, [])) == sorted(expected) and len(passes) == n_passes


def test_scoring_subphrase_pruning_and_tie_breaking_match_reference(spark, babble):
    frequent_df = frequent_phrases(
        make_documents_df(spark, babble, TEXTS_SCHEMA), MiningConfig(max_words=4)
    )
    expected = rank_top_phrases(count_ngrams(babble, max_words=4), n_best=150)
    assert collect_sorted_rows(collocations(frequent_df, n_best=150)) == expected
    assert [row[2] for row in expected if "here" in row[2] or "rare" in row[2]] == [
        "only here at last"
    ]


def test_long_phrases_do_not_collide_with_large_vocabulary(spark):
    rng = random.Random(5)
    suffix = " ".join(f"s{n}" for n in range(6))
    rows = [
        (n, " ".join(f"w{rng.randrange(50_000)}" for _ in range(2000)), "en")
        for n in range(10)
    ]
    rows += [(n, f"{'ab'[n % 2]} {suffix}", "en") for n in range(10, 31)]
    expected = [
        ("en", " ".join(words), count)
        for words, count in count_ngrams(rows, 7)["en"].items()
        if count >= 10
    ]
    frequent_df = frequent_phrases(
        make_documents_df(spark, rows, TEXTS_SCHEMA).coalesce(1),
        MiningConfig(max_words=7, sample_share=1),
    )
    assert (
        collect_sorted_rows(frequent_df) == sorted(expected)
        and ("en", f"a {suffix}", 11) in expected
    )


def test_invalid_utf8_bytes_count_as_replacement_character(spark):
    # The invalid bytes are synthetic test data.
    rows = [(n, b"caf%c au lait" % (0xF8 + n % 2), "fr") for n in range(10)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text binary, lang string")
    assert collect_sorted_rows(
        collocations(frequent_phrases(docs_df)), "phrase", "a"
    ) == [("caf\ufffd au lait", 10)]


def test_split_score_is_exact_when_products_exceed_64_bits(spark):
    counts = [
        (10**14, 10**14, 10**14 + 1),
        (10**14 + 1,) * 3,
        (3 * 10**12, 7 * 10**13, 9 * 10**14),
    ]
    scored_df = spark.createDataFrame(counts, "a long, l long, r long").withColumn(
        "score", split_score("a", "l", "r")
    )
    assert all(
        score == 1_000_000 * count * count // (left * right)
        for count, left, right, score in scored_df.collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " . ", "en")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert (
        collocations(
            frequent_phrases(make_documents_df(spark, rows, TEXTS_SCHEMA))
        ).collect()
        == []
    )


def test_top_collocations_job_matches_reference_on_sample(spark, sample):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text", "lang"
    )
    result_df = top_collocations(spark, sample)
    assert collect_sorted_rows(result_df) == rank_top_phrases(count_ngrams(rows))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "bigint",
        "string",
        *["bigint"] * 5,
    ]
