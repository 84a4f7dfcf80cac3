"""Sorted suffix runs: front coding for the shuffle and a k-way merge using longest common prefixes (LCP).

Bingmann, Sanders and Schimek, "Communication-efficient string sorting", 2020.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# A suffix is (leading bytes, left context, corpus position packed as one POSITION_DTYPE record).
Suffix = tuple[bytes, bytes, bytes]
POSITION_DTYPE = np.dtype([("id", "<i8"), ("check", "<i4"), ("offset", "<i4")])

# Pairs of (LCP length with the previous suffix, suffix), sorted by suffix.
Run = Iterator[tuple[int, Suffix]]


def lcp_array(strings: Sequence[bytes]) -> np.ndarray:
    """Return the LCP length in bytes of each string with its predecessor, or 0 for the first string."""
    lengths = np.fromiter(map(len, strings), np.int32, len(strings))
    byte_matrix = (
        np.array(strings, f"S{lengths.max() + 1}")
        .view(np.uint8)
        .reshape(len(strings), -1)
    )
    mismatches = byte_matrix[1:] != byte_matrix[:-1]
    mismatches[np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])] = True
    return np.concatenate([[0], mismatches.argmax(axis=1)])


def encode_run(suffixes: Sequence[Suffix]) -> list[bytes]:
    """Front-code and compress sorted suffixes, omitting the prefix each shares with its predecessor."""
    texts, left_contexts, positions = zip(*suffixes)
    lcps = lcp_array(texts).tolist()
    lengths = np.array(
        [lcps, list(map(len, left_contexts)), list(map(len, texts))], "<i4"
    )
    content = b"".join(
        [context + text[lcp:] for context, text, lcp in zip(left_contexts, texts, lcps)]
    )
    return [
        zstandard.compress(part)
        for part in (lengths.tobytes(), content, b"".join(positions))
    ]


def decode_run(parts: Sequence[bytes]) -> Run:
    """Decode a front-coded run into (LCP length, suffix) pairs."""
    lengths, content, positions = map(zstandard.decompress, parts)
    text, end, offset = b"", 0, 0
    for lcp, context_len, text_len in zip(
        *np.frombuffer(lengths, "<i4").reshape(3, -1).tolist()
    ):
        start, context_end = end, end + context_len
        end = context_end + text_len - lcp
        text = text[:lcp] + content[context_end:end]
        yield lcp, (
            text,
            content[start:context_end],
            positions[offset : (offset := offset + POSITION_DTYPE.itemsize)],
        )


def compare_from(known: int, one: bytes, other: bytes) -> tuple[int, bool]:
    """Return the LCP length and whether ``other`` sorts first, given that the first ``known`` bytes match."""
    one, other = one[known:], other[known:]
    if one[:1] == other[:1]:
        length = min(len(one), len(other))
        diff_bits = int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])
        known += length - (diff_bits.bit_length() + 7) // 8
    return known, other < one


def merge_runs(runs: Sequence[Run]) -> Run:
    """Merge sorted runs with an LCP-aware loser tree, skipping bytes already known to be equal.

    Each node stores the loser of its comparison and its LCP with the winner. After the overall winner is emitted,
    its successor is compared with the losers on its path, whose LCPs are all relative to the emitted suffix.
    The longer LCP wins without a byte comparison. Only ties compare bytes, starting after the common prefix.
    An exhausted run has an LCP of -1, so it loses every comparison.
    """
    n_runs = len(runs)
    sentinel = (-1, (b"", b"", b""))
    if not n_runs:
        return
    heads: list[Suffix] = [sentinel[1]] * n_runs
    losers, loser_lcps = [-1] * n_runs, [0] * n_runs

    def advance(run: int) -> tuple[int, int]:
        """Read a run's next suffix and propagate the winner up to the root or the first empty node."""
        lcp, heads[run] = next(runs[run], sentinel)
        node = (n_runs + run) >> 1
        while node:
            stored_run = losers[node]
            stored_lcp = loser_lcps[node]
            if stored_run < 0:
                losers[node], loser_lcps[node] = run, lcp
                break
            if stored_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    stored_run,
                    stored_lcp,
                )
            elif stored_lcp == lcp >= 0:
                loser_lcps[node], stored_wins = compare_from(
                    lcp, heads[run][0], heads[stored_run][0]
                )
                if stored_wins:
                    losers[node], run = run, stored_run
            node >>= 1
        return run, lcp

    for run_index in range(n_runs):
        winner, lcp = advance(run_index)
    while lcp >= 0:
        yield lcp, heads[winner]
        winner, lcp = advance(winner)
