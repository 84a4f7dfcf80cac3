"""Tests that compare token counts with the output of reference tokenizers."""

import os
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from termloom.llm.jobs import TOKENIZER_FILE, token_counts
from termloom.llm.token_counts import UnigramCounter, count_tokens
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def make_unigram_model(scores: dict[str, int]) -> bytes:
    """Serialize a SentencePiece model protobuf with the given piece scores and no byte fallback."""

    def encode_field(tag: int, payload: bytes) -> bytes:
        return bytes([tag, len(payload)]) + payload

    unknown_piece = encode_field(0x0A, encode_field(0x0A, b"<unk>") + b"\x18\x02")
    pieces = (
        encode_field(
            0x0A, encode_field(0x0A, piece.encode()) + struct.pack("<Bf", 0x15, s)
        )
        for piece, s in scores.items()
    )
    return (
        unknown_piece
        + b"".join(pieces)
        + encode_field(0x1A, encode_field(0x0A, b"identity"))
    )


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def expected_count(model_path):
    processor = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    pieces = [
        (processor.id_to_piece(i), processor.get_score(i))
        for i in range(processor.get_piece_size())
    ]
    tokenizer = Unigram(pieces, processor.unk_id(), byte_fallback=True)
    return lambda text: len(tokenizer.tokenize(processor.normalize(text or "")))


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4),
        st.integers(-4, -1),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.text("aabbé x", max_size=25), max_size=10),
)
def test_counts_match_sentencepiece_for_ties_and_unknown_characters(scores, texts):
    model = make_unigram_model(scores)
    counter = UnigramCounter(model)
    tokenizer = SentencePieceProcessor(model_proto=model)
    assert [counter.count(text) for text in texts] == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"▁": -1, "a": -1, "bc": -1, "▁ab": -2, "c": -1}
    assert UnigramCounter(make_unigram_model(scores)).count("abc") == 3


def test_counts_edge_case_rows_without_truncation(spark, model_path, expected_count):
    texts = [
        *EDGE_CASE_TEXTS,
        "  a   b ",
        "x" * 30_000,
        generate_prose(random.Random(7), 30_000),
    ]
    rows = [*enumerate(texts), (None, "a"), (3, "one")]
    counts_df = count_tokens(make_documents_df(spark, rows), model_path)
    assert sorted(map(tuple, counts_df.collect()), key=str) == sorted(
        (
            (doc_id, len((text or "").encode()), expected_count(text))
            for doc_id, text in rows
        ),
        key=str,
    )
    assert count_tokens(make_documents_df(spark, []), model_path).collect() == []


def test_job_matches_unigram_tokenizer_on_sample_data(spark, sample, expected_count):
    docs = collect_sorted_rows(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_rows(token_counts(spark, sample), "doc_id", "n_tokens") == [
        (doc_id, expected_count(text)) for doc_id, text in docs
    ]
