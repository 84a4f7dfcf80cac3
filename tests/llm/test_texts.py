"""Tests for the array helpers shared by all operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm.arrays import stable_argsort, window_minimizers
from termloom.llm.texts import (
    NO_PUNCTUATION_TABLE,
    CASE_INSENSITIVE_TABLE,
    Texts,
    iter_text_blocks,
)

small_alphabet_texts = st.lists(
    st.text("aAb\x00é \n", max_size=40).map(str.encode), min_size=1, max_size=6
)


@settings(deadline=None)
@given(small_alphabet_texts)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    block = Texts.of(pa.array(texts, pa.binary()))
    words = block.words(CASE_INSENSITIVE_TABLE)
    expected = [word for text in texts for word in text.lower().split()]
    assert [
        block.data[start:end].lower() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_shingles_do_not_cross_text_boundaries():
    start_indices, hashes = (
        Texts.of(pa.array([b"a, b! c", b"d", b"A-B"]))
        .words(NO_PUNCTUATION_TABLE)
        .shingles(2)
    )
    assert start_indices.tolist() == [0, 1, 4]
    assert hashes[0] == hashes[2] != hashes[1]


def test_blocks_respect_size_limit_without_splitting_texts():
    blocks = iter_text_blocks(
        pa.array([b"abc", b"de", b"", b"too long", b"f"]), block_bytes=5
    )
    assert [list(texts) for _, texts in blocks] == [
        [b"abc", b"de", b""],
        [b"too long"],
        [b"f"],
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 2**63, 2**63 + 1, 2**64 - 2, 2**64 - 1])))
def test_stable_argsort_matches_builtin_sort(values):
    assert stable_argsort(np.array(values, np.uint64)).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 4), max_size=30), st.integers(1, 12))
def test_window_minimizers_select_leftmost_minimum(values, width):
    expected = [
        min(range(i, i + width), key=values.__getitem__)
        for i in range(len(values) - width + 1)
    ]
    assert window_minimizers(np.array(values, np.uint32), width).tolist() == expected
