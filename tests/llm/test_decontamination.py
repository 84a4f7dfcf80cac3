"""Test the containment search against a brute-force comparison of all pairs."""

import random
import re
import string
from functools import cache

import pytest

from termloom.llm.decontamination import drop_contaminated, find_contamination
from termloom.llm.jobs import benchmark_leaks
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    generate_prose,
    generate_words,
    split_words,
)

ITEMS_SCHEMA = "item_id long, text string"
PAIR_COLUMNS = ["doc_id", "item_id", "n_shared", "n_shingles"]


def find_contaminated_pairs_brute_force(
    docs: list[tuple], items: list[tuple]
) -> list[tuple]:
    @cache
    def tokenize(text: str | None) -> list[str]:
        spaced_text = re.sub(
            "[\u3000-\u9fff\uff00-\uffef]", r" \g<0> ", lower_ascii(text)
        )
        return split_words(
            spaced_text.translate(dict.fromkeys(map(ord, string.punctuation), " "))
        )

    @cache
    def get_shingles(text: str | None, width: int) -> set:
        return set(zip(*[tokenize(text)[offset:] for offset in range(width)]))

    item_widths = [
        (item_id, text, min(5, len(tokenize(text)))) for item_id, text in items
    ]
    item_shingles = [
        (item_id, get_shingles(text, width), width)
        for item_id, text, width in item_widths
        if width
    ]
    pairs = (
        (doc_id, item_id, len(get_shingles(text, width) & shingles), len(shingles))
        for doc_id, text in docs
        for item_id, shingles, width in item_shingles
    )
    return sorted(pair for pair in pairs if 5 * pair[2] >= 4 * pair[3])


@pytest.mark.parametrize("index_bytes", [1 << 20, 12_000])
def test_finds_exact_edited_and_split_items_of_varying_length(spark, index_bytes):
    rng = random.Random(8)
    items = [
        generate_words(rng, size) for size in (5, 6, 9, 14, 20, 36, 68, 150, 600) * 3
    ]
    texts = list(EDGE_CASE_TEXTS)
    for item in items * 6:
        words = [word if rng.random() > 0.03 else "edited" for word in item]
        split_index = rng.randrange(len(words))
        parts = (
            [words]
            if rng.random() < 0.5
            else [
                words[split_index:],
                generate_words(rng, 900),
                words[: split_index + 4],
            ]
        )
        texts.append(
            " ".join(
                sum(
                    [
                        generate_words(rng, rng.randrange(500)),
                        *parts,
                        generate_words(rng, 50),
                    ],
                    [],
                )
            )
        )
    texts.append(
        f"{generate_prose(rng, 32_760)} {', '.join(items[4]).upper()} {generate_prose(rng, 100_000)}"
    )
    items = [" ".join(item) for item in items] + EDGE_CASE_TEXTS
    expected = find_contaminated_pairs_brute_force(
        list(enumerate(texts)), list(enumerate(items))
    )
    matches = find_contamination(
        make_documents_df(spark, texts),
        make_documents_df(spark, items, ITEMS_SCHEMA),
        index_bytes=index_bytes,
    )
    assert collect_sorted_rows(matches, *PAIR_COLUMNS) == expected
    assert 90 < len(expected) < 160 and expected[-1][:2] == (len(texts) - 1, 4)


@pytest.mark.parametrize("index_bytes", [1 << 20, 0])
def test_finds_items_shorter_than_a_shingle_or_without_spaces(spark, index_bytes):
    items = [
        "Who wrote Moby Dick?",
        "Define entropy, please",
        "Name it",
        "Photosynthesis",
        "日本の首都はどこですか？",
    ]
    texts = [
        "Quiz: who wrote 'Moby Dick'? Name it.",
        "Who wrote Moby? Rename it.",
        "photosynthesis",
    ]
    texts += ["問題：日本の首都はどこですか？東京。"]
    texts.append("Now define\nentropy please and go on")
    matches = find_contamination(
        make_documents_df(spark, texts),
        make_documents_df(spark, items, ITEMS_SCHEMA),
        index_bytes=index_bytes,
    )
    expected = find_contaminated_pairs_brute_force(
        list(enumerate(texts)), list(enumerate(items))
    )
    assert collect_sorted_rows(matches, *PAIR_COLUMNS) == expected
    assert [pair[:2] for pair in expected] == [(0, 0), (0, 2), (2, 3), (3, 4), (4, 1)]


def test_threshold_is_inclusive_and_only_contaminated_rows_are_dropped(spark):
    item = generate_words(random.Random(9), 14)
    at_threshold = " ".join(item[:12])
    below_threshold = " ".join(item[:11])
    docs = make_documents_df(
        spark,
        [
            (1, at_threshold),
            (1, below_threshold),
            (1, below_threshold),
            (None, at_threshold),
            (None, None),
        ],
    )
    benchmark = make_documents_df(spark, [(None, " ".join(item))] * 2, ITEMS_SCHEMA)
    assert (
        collect_sorted_rows(
            find_contamination(docs, benchmark), "doc_id", "containment"
        )
        == [(None, 0.8)] * 2 + [(1, 0.8)] * 2
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.dtypes == docs.dtypes
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == [
        (None, None),
        (1, below_threshold),
        (1, below_threshold),
    ]


def test_empty_inputs_produce_no_matches(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, ["a b c d e"]),
            make_documents_df(spark, [], ITEMS_SCHEMA),
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_documents_df(spark, []),
            make_documents_df(spark, ["a b c d e"], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_job_matches_brute_force_on_sample_data(spark, sample):
    docs = collect_sorted_rows(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
    )
    expected = find_contaminated_pairs_brute_force(
        docs, collect_sorted_rows(spark.read.parquet(f"{sample}/benchmark.parquet"))
    )
    assert (
        expected
        and collect_sorted_rows(benchmark_leaks(spark, sample), *PAIR_COLUMNS)
        == expected
    )
