"""Test suffix-array deduplication against brute-force sliding-window counts."""

import hashlib
import os.path
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm import suffix_runs
from termloom.llm.jobs import repeated_bytes
from termloom.llm.suffix_runs import decode_run, encode_run, merge_runs
from termloom.llm.suffixes import remove_repeated_bytes
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def deduplicate_substrings_brute_force(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and the retained bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[pos : pos + min_bytes])
        for data in encoded
        for pos in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - min_bytes + 1):
            if counts[hash(data[pos : pos + min_bytes])] > 1:
                duplicate_mask[pos : pos + min_bytes] = b"\x01" * min_bytes
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"\x01+", duplicate_mask)],
                retained_bytes,
            )
        )
    return results


def make_sorted_runs(groups: list[list[bytes]]) -> list:
    return [
        decode_run(
            encode_run([(text, text[::-1], bytes(16)) for text in sorted(group)])
        )
        for group in groups
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("\x00ab", max_size=6).map(str.encode), min_size=1, max_size=8),
        max_size=9,
    )
)
def test_merging_front_coded_runs_yields_sorted_entries_with_lcp_lengths(groups):
    texts = sorted(sum(groups, []))
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)
    ]
    assert list(merge_runs(make_sorted_runs(groups))) == [
        (n, (text, text[::-1], bytes(16))) for n, text in zip(lcp_lengths, texts)
    ]


def test_merge_skips_known_common_prefixes(monkeypatch):
    original_compare = suffix_runs.compare_from
    offsets = []
    monkeypatch.setattr(
        suffix_runs,
        "compare_from",
        lambda offset, *pair: offsets.append(offset) or original_compare(offset, *pair),
    )
    rng = random.Random(10)
    assert (
        len(
            list(
                merge_runs(
                    make_sorted_runs(
                        [
                            [b"x" * 100 + rng.randbytes(3) for _ in range(50)]
                            for _ in range(8)
                        ]
                    )
                )
            )
        )
        == 400
    )
    assert len(offsets) > 400 and sum(offset < 100 for offset in offsets) == 7


@pytest.mark.parametrize(
    "min_bytes, range_suffixes, fan_out",
    [(200, 150_000, 256), (40, 400, 3), (3, 9000, 256)],
)
def test_deduplication_matches_brute_force_on_spliced_and_periodic_texts(
    spark, min_bytes, range_suffixes, fan_out
):
    rng = random.Random(min_bytes)
    pool = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé\x00", k=12 * min_bytes))

    def generate_fragment() -> str:
        start = rng.randrange(len(pool))
        length = rng.randrange(min_bytes // 2, 2 * min_bytes)
        return rng.choice(
            [pool[start : start + length]] * 3
            + [(pool[start : start + 3] * length)[:length]]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(
                generate_fragment() + generate_prose(rng, 2)
                for _ in range(rng.randrange(5))
            )
            for _ in range(250)
        ),
    ]
    result_df = remove_repeated_bytes(
        make_documents_df(spark, texts), min_bytes, range_suffixes, fan_out
    )
    assert [
        (row.spans, row.kept) for row in sorted(result_df.collect())
    ] == deduplicate_substrings_brute_force(texts, min_bytes)


def test_handles_min_length_document_boundaries_and_edge_case_rows(spark):
    rng = random.Random(11)
    text_a, text_b, text_c, long_text = (
        rng.randbytes(n).hex() for n in (100, 100, 100, 700_000)
    )
    rows = [
        (1, f"<{text_a}>"),
        (2, text_a),
        (3, f"({text_b[:199]})"),
        (4, text_b[:199]),
        (5, text_b[199:]),
        (6, text_b),
    ]
    rows += [
        (7, "a" * 200),
        (8, "b" * 201),
        (9, text_c),
        (9, text_c),
        (9, "else"),
        (None, text_a),
        (10, long_text + long_text[:300]),
    ]
    result_df = remove_repeated_bytes(make_documents_df(spark, rows))
    expected_texts = [
        "<>",
        "",
        *(text for _, text in rows[2:7]),
        "",
        "",
        "",
        "else",
        "",
        long_text[300:],
    ]
    assert Counter(collect_sorted_rows(result_df, "doc_id", "kept")) == Counter(
        (n, text.encode()) for (n, _), text in zip(rows, expected_texts)
    )
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []


def test_repeated_bytes_job_matches_brute_force_on_sample(spark, sample):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
        )
    )
    assert collect_sorted_rows(repeated_bytes(spark, sample)) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, text, (spans, retained_bytes) in zip(
            doc_ids, texts, deduplicate_substrings_brute_force(texts, 200)
        )
    ]
