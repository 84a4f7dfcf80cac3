"""Test anchor chaining, alignment and passage deduplication."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm import hidden_passages, meetings, passages, seeds
from termloom.llm.chaining import GAP_COST, Passage, align_chain, chain_scores
from termloom.llm.jobs import repeated_passages
from termloom.llm.passages import drop_repeated_passages, find_repeated_passages
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    generate_prose,
    generate_words,
    split_words,
)


def get_word_shingles(text: str | None) -> set[tuple]:
    words = split_words(lower_ascii(text))
    return set(zip(*[words[shift:] for shift in range(50)]))


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 400), st.integers(0, 400), st.integers(1, 12)),
        max_size=30,
    ).map(sorted)
)
def test_fenwick_tree_chain_scores_match_brute_force(anchors):
    expected = []
    for pos, source_pos, length in anchors:
        gaps = (
            (score, pos - x - n, source_pos - y - n)
            for score, (x, y, n) in zip(expected, anchors)
        )
        gains = [
            score - GAP_COST * (dx + dy) for score, dx, dy in gaps if min(dx, dy) >= 0
        ]
        expected.append(length + max([0, *gains]))
    assert [score for score, _ in chain_scores(anchors)] == pytest.approx(expected)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=10), st.lists(st.integers(0, 2), max_size=10)
)
def test_gap_cost_equals_edit_distance(gap, source_gap):
    head = list(range(10, 40))
    tail = list(range(40, 70))
    chain = [(0, 0, 30), (30 + len(gap), 30 + len(source_gap), 30)]
    assert list(
        align_chain(head + gap + tail, head + source_gap + tail, chain, 0.2, 100)
    ) == [Passage(0, 60 + len(gap), edit_distance(gap, source_gap))]


def test_removes_only_exact_and_near_duplicate_passages(spark):
    rng = random.Random(12)
    passage = generate_words(rng, 240)
    unique = [generate_words(rng, 60) for _ in range(9)]
    edited = [
        word if n % 13 else "changed"
        for n, word in enumerate(passage, 1)
        if n % 60 != 45
    ]
    edited[100:100] = ["put", "in"]
    cases = [
        (unique[0] + passage, unique[0] + passage),
        (
            unique[1] + [word.upper() for word in passage[20:70]] + unique[2],
            unique[1] + unique[2],
        ),
        (unique[3] + passage[20:69], unique[3] + passage[20:69]),
        (unique[4] + edited + unique[5], unique[4] + unique[5]),
        (passage[:80] + unique[6] + passage[140:] + ["end"], unique[6] + ["end"]),
        (
            passage[150:] + unique[7] + passage[:70] + passage[:70] + ["end"],
            unique[7] + ["end"],
        ),
        (unique[8] + unique[8], unique[8] + unique[8]),
    ]
    results = sorted(
        find_repeated_passages(
            make_documents_df(spark, [" ".join(text) for text, _ in cases])
        ).collect()
    )
    assert [row.text.split() for row in results] == [expected for _, expected in cases]
    assert [[span.source_id for span in row.spans] for row in results] == [
        [],
        [0],
        [],
        [0],
        [0, 0],
        [0, 0],
        [],
    ]


def replace_every_nth_word(words: list[str], step: int) -> list[str]:
    return [
        word if n % step or n > len(words) - 4 else f"not-{word}"
        for n, word in enumerate(words, 1)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edited = list(words)
    for pos in sorted(rng.sample(range(4, len(words) - 4), n_edits), reverse=True):
        edited[pos : pos + 1] = rng.choice(
            [[], [f"not-{words[pos]}"], [f"and-{words[pos]}", words[pos]]]
        )
    return edited


def test_removes_short_near_duplicates_within_edit_distance_threshold(spark):
    rng = random.Random(15)
    sources = [generate_words(rng, rng.randint(50, 100)) for _ in range(400)]
    copies = [
        replace_every_nth_word(words, 5 + n % 6)
        for n, words in enumerate(sources[:200])
    ]
    copies += [
        apply_random_edits(rng, words, len(words) // rng.randint(5, 8))
        for words in sources[200:]
    ]
    similar_indices = [
        n
        for n, copy in enumerate(copies)
        if len(copy) >= max(50, 5 * edit_distance(copy, sources[n]))
    ]
    results = sorted(
        find_repeated_passages(
            make_documents_df(spark, [" ".join(words) for words in sources + copies])
        ).collect()
    )
    n_removed = sum(results[400 + n].text == "" for n in similar_indices)
    assert n_removed == len(similar_indices) > 350
    assert not any(row.spans for row in results[:400])


def min_substring_edit_distance(words: list[str], texts: list[list[str]]) -> int:
    """Return the minimum edit distance from ``words`` to any substring of ``texts``, using the full alignment matrix."""
    corpus = np.array(
        [hash(word) for text in texts for word in (*text, *[None] * (len(words) // 2))]
    )
    columns = np.arange(len(corpus) + 1)
    row = np.zeros(len(corpus) + 1, int)
    for n, word in enumerate(words, 1):
        row = np.append(n, np.minimum(row[1:] + 1, row[:-1] + (corpus != hash(word))))
        row = np.minimum.accumulate(row - columns) + columns
    return row.min()


def test_removes_block_edited_duplicates_found_by_all_pairs_alignment(
    spark, monkeypatch
):
    monkeypatch.setattr(seeds, "BLOCK_BYTES", 20_000)
    rng, texts, ids_by_edit_type = (
        random.Random(18),
        [],
        {"deleted": [], "inserted": [], "replaced": []},
    )
    for edit_type in [*ids_by_edit_type] * 50:
        source = generate_words(rng, rng.randint(60, 200), vocabulary=300)
        size = rng.randint(8, 36)
        pos = rng.randint(4, len(source) - size - 4)
        block = generate_words(rng, size, vocabulary=300)
        texts += [
            source,
            source[:pos]
            + block * (edit_type != "deleted")
            + source[pos + size * (edit_type != "inserted") :],
        ]
        ids_by_edit_type[edit_type].append(len(texts) - 1)
    results = sorted(
        find_repeated_passages(
            make_documents_df(spark, [" ".join(words) for words in texts])
        ).collect()
    )
    for doc_ids in ids_by_edit_type.values():
        similar_ids = [
            n
            for n in doc_ids
            if len(texts[n])
            >= max(50, 5 * min_substring_edit_distance(texts[n], texts[:n]))
        ]
        assert sum(bool(results[n].spans) for n in similar_ids) >= 0.95 * len(
            similar_ids
        )
        # Substring alignment may treat a short prefix or suffix as substitutions, so require full removal only for end-to-end matches.
        full_match_ids = [
            n
            for n in similar_ids
            if len(texts[n]) >= 5 * edit_distance(texts[n], texts[n - 1])
        ]
        assert (
            sum(results[n].text == "" for n in full_match_ids)
            == len(full_match_ids)
            > 20
        )
    for doc_id, spans, _ in results:
        for span in spans:
            removed = " ".join(texts[doc_id])[span.start : span.end].split()
            assert doc_id % 2 and len(removed) >= 50
            assert doc_id in ids_by_edit_type["deleted"] or len(
                removed
            ) >= 5 * min_substring_edit_distance(removed, [texts[span.source_id]])


def generate_texts_from_sentence_pool(
    rng: random.Random, n_texts: int, n_sentences: int
) -> list[list[str]]:
    pool = [generate_words(rng, 10) for _ in range(n_sentences)]
    return [sum(rng.sample(pool, 10), []) for _ in range(n_texts)]


def test_candidate_pairs_scale_roughly_linearly_for_texts_with_shared_sentences(
    spark, monkeypatch
):
    n_pairs = []

    def count_pairs_and_align(segments_df, candidates_df, match_config):
        n_pairs[-1] += candidates_df.select("start", "source_start").distinct().count()
        return meetings.align_meetings(segments_df, candidates_df, match_config)

    for module in (passages, hidden_passages):
        monkeypatch.setattr(module, "align_meetings", count_pairs_and_align)
    for n_texts in (200, 400):
        n_pairs.append(0)
        find_repeated_passages(
            make_documents_df(
                spark,
                list(
                    map(
                        " ".join,
                        generate_texts_from_sentence_pool(
                            random.Random(19), n_texts, 200
                        ),
                    )
                ),
            )
        )
    assert n_pairs[1] < 2.5 * n_pairs[0] < 2.5 * 200 * 12


def test_finds_near_duplicates_when_every_sentence_pair_occurred_earlier(spark):
    texts = generate_texts_from_sentence_pool(random.Random(20), 150, n_sentences=25)
    texts += [replace_every_nth_word(words[20:80], 12) for words in texts[-10:]]
    results = sorted(
        find_repeated_passages(
            make_documents_df(spark, list(map(" ".join, texts)))
        ).collect()
    )
    assert all(len(row.text.split()) <= 10 for row in results[-10:])


def test_deduplicates_shingles_across_documents_when_fragments_occurred_earlier(spark):
    rng = random.Random(13)
    pool = (
        generate_words(rng, 700)
        + ["no"] * 70
        + generate_words(rng, 100, vocabulary=2)
        + ["yes", "sir"] * 200
    )
    fragments = [pool[start : start + 30] for start in range(0, 400, 5)]
    random_slices = [
        [pool[rng.randrange(len(pool)) :][: rng.randrange(20, 90)] for _ in range(3)]
        for _ in range(80)
    ]
    texts = [
        " ".join(words)
        for words in [
            *fragments,
            *(sum(parts, []) for parts in random_slices),
            pool,
            pool,
        ]
    ]
    retained_shingles = Counter()
    for doc_id, spans, _ in find_repeated_passages(
        make_documents_df(spark, texts)
    ).collect():
        boundaries = [0, *(offset for span in spans for offset in span[:2]), None]
        retained_shingles.update(
            set().union(
                *(
                    get_word_shingles(texts[doc_id][a:b])
                    for a, b in zip(boundaries[::2], boundaries[1::2])
                )
            )
        )
        assert all(
            span.source_id < doc_id
            and len(texts[doc_id][span[0] : span[1]].split()) >= 50
            for span in spans
        )
    assert max(retained_shingles.values()) == 1


def test_removes_near_duplicates_when_source_fragments_occurred_earlier(spark):
    rng = random.Random(16)
    passage = generate_words(rng, 200)
    unique = generate_words(rng, 60)
    fragments = [passage[start : start + 30] for start in range(0, 171, 5)]
    # These contain most of the passage's seeds, but never enough of them in order to match.
    distractors = [
        sum(fragments[::-7], []) + generate_words(rng, 60) + sum(fragments[-4::-7], [])
        for _ in range(40)
    ]
    copies = [
        replace_every_nth_word(passage, 40),
        unique + replace_every_nth_word(passage[52:112], 5),
    ]
    texts = [" ".join(words) for words in [*fragments, *distractors, passage, *copies]]
    *_, source, full_copy, partial_copy = sorted(
        find_repeated_passages(make_documents_df(spark, texts)).collect()
    )
    assert [row.text.split() for row in (source, full_copy, partial_copy)] == [
        passage,
        [],
        unique,
    ]
    assert [span.source_id for span in full_copy.spans + partial_copy.spans] == [
        source.doc_id
    ] * 2


@pytest.mark.parametrize("periodic", [False, True])
def test_partially_removed_shingle_remains_source_for_later_duplicate(spark, periodic):
    passage = generate_words(random.Random(17), 70)
    passage[20:50] = ["yes", "sir"] * 15 if periodic else passage[20:50]
    texts = [
        " ".join(words) for words in (passage[:60], passage[45:], passage, passage[15:])
    ]
    *_, source, copy = sorted(
        find_repeated_passages(make_documents_df(spark, texts)).collect()
    )
    assert source.text.split() == passage[60:]
    assert (copy.text, [span.source_id for span in copy.spans]) == ("", [source.doc_id])


def test_drops_full_duplicates_and_preserves_edge_case_rows(spark):
    rng = random.Random(14)
    long_text = generate_prose(rng, 200_000)
    repeated_text = generate_prose(rng, 60)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, repeated_text),
        (11, repeated_text),
        (None, generate_prose(rng, 60)),
    ]
    docs_df = make_documents_df(
        spark,
        [*unchanged_rows, (20, f" {long_text}\n"), (21, f"Ünï {repeated_text}\nçödé")],
    )
    deduped_df = drop_repeated_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(collect_sorted_rows(deduped_df, "doc_id", "text")) == Counter(
        [*unchanged_rows, (21, "Ünï çödé")]
    )
    assert drop_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_repeated_passages_job_flags_all_repeats_and_removes_only_text_matching_sources(
    spark, sample
):
    texts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
        )
    )
    seen = set()
    for row in sorted(repeated_passages(spark, sample).collect()):
        shingle_hashes = set(map(hash, get_word_shingles(texts[row.doc_id])))
        assert row.has_repeats or not shingle_hashes & seen
        seen |= shingle_hashes
        removed = Counter(split_words(lower_ascii(texts[row.doc_id]))) - Counter(
            split_words(lower_ascii(row.text))
        )
        source_words = {
            word
            for source_id in row.source_doc_ids
            for word in split_words(lower_ascii(texts[source_id]))
        }
        assert (
            removed.total() >= 50 if row.has_repeats else row.text == texts[row.doc_id]
        )
        assert (
            sum(count for word, count in removed.items() if word in source_words)
            >= 0.8 * removed.total()
        )
