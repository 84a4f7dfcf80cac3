"""Find passages shared by two texts using collinear chaining of seed matches, followed by alignment.

Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison", 2005.
Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic programming", 1999.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from termloom.llm.arrays import concat_ranges
from termloom.llm.matching import MatchConfig, grams

# An exact match, measured in words: (start in the text, start in the source, length).
Anchor = tuple[int, int, int]

# Gap penalty per word between two anchors, in either text. Each word in an anchor scores 1.
GAP_COST = 1 / 32

# Maximum number of occurrences in one source that a seed is paired with; see ``find_anchors``.
_MAX_SEED_OCCURRENCES = 8


class Passage(NamedTuple):
    """A word range [``first``, ``end``) in a text that matches the source with ``edits`` word-level edits."""

    first: int
    end: int
    edits: int


def find_shared_passages(
    words: np.ndarray, source: np.ndarray, shift: int, config: MatchConfig
) -> set[Passage]:
    """Find passages of a text that also occur in the source, where they are expected about ``shift`` words later."""
    anchors, is_repetitive = find_anchors(words, source, shift, config.seed_words)
    passages = (
        set(_find_exact_passages(words, source, config.min_words))
        if is_repetitive
        else set()
    )
    # The best overall chain may jump between two copies of a passage, so also chain each diagonal band separately.
    bands = np.split(
        anchors,
        np.flatnonzero(
            np.diff(anchors[:, 1] - anchors[:, 0]) >= config.min_source_words
        )
        + 1,
    )
    for group in [anchors, *bands] if len(bands) > 1 else bands:
        if group[:, 2].sum() - len(group) * (config.seed_words - 1) < config.min_seeds:
            continue
        for chain in extract_chains(
            sorted(map(tuple, group.tolist())), config.seed_words - 1
        ):
            if chain[-1][0] + chain[-1][2] - chain[0][0] >= config.min_words:
                passages.update(
                    align_chain(
                        words, source, chain, config.tolerance, config.min_words
                    )
                )
    return {
        passage
        for passage in passages
        if passage.end - passage.first >= config.min_words
    }


def find_anchors(
    words: np.ndarray, source: np.ndarray, shift: int, seed_words: int
) -> tuple[np.ndarray, bool]:
    """Return runs of shared seeds, sorted by diagonal, and whether any seed exceeds the source occurrence limit.

    In repetitive text such as "no no no no", every seed would pair with every other. Frequent seeds are therefore
    paired only with occurrences nearest their expected position. Window matching finds exact matches elsewhere.
    """
    seeds = grams(words, seed_words)
    source_seeds = grams(source, seed_words)
    seed_index = np.sort(
        source_seeds << 32 | np.arange(len(source_seeds), dtype=np.uint64)
    )
    keys = seeds << 32
    lows = np.searchsorted(seed_index, keys)
    highs = np.searchsorted(seed_index, keys + np.uint64(len(source)))
    frequent = np.flatnonzero(highs - lows > _MAX_SEED_OCCURRENCES)
    if len(frequent):
        centers = np.searchsorted(
            seed_index,
            keys[frequent]
            + np.clip(frequent + shift, 0, len(source)).astype(np.uint64),
        )
        lows[frequent] = np.clip(
            centers - _MAX_SEED_OCCURRENCES // 2,
            lows[frequent],
            highs[frequent] - _MAX_SEED_OCCURRENCES,
        )
    counts = np.minimum(highs - lows, _MAX_SEED_OCCURRENCES)
    pos = np.repeat(np.arange(len(seeds)), counts)
    source_pos = seed_index[concat_ranges(lows, counts)].astype(np.uint32)

    matches = np.sort(
        ((source_pos - pos) * len(words) + pos)[seeds[pos] == source_seeds[source_pos]]
    )
    starts = np.flatnonzero(np.diff(matches, prepend=matches[:1]) != 1)
    diagonals, pos = np.divmod(matches[starts], len(words))
    return (
        np.stack(
            [
                pos,
                pos + diagonals,
                np.diff(starts, append=len(matches)) + seed_words - 1,
            ],
            1,
        ),
        len(frequent) > 0,
    )


def chain_scores(
    anchors: Sequence[Anchor], overlap: int = 0
) -> list[tuple[float, int]]:
    """Return (score, predecessor index or -1) for the best chain ending at each anchor. Anchors must be in text order.

    The gap penalty is linear, so it decomposes into one term per anchor. A sweep over the text inserts each
    completed anchor into a Fenwick tree, keyed by its end in the source, with its term added to its score. The best
    predecessor is then a single prefix-maximum query. Consecutive anchors may overlap by up to ``overlap`` words.
    """
    source_ends = sorted(
        {source_pos + length - overlap for _, source_pos, length in anchors}
    )
    end_events = sorted(
        (
            (pos + length - overlap, index)
            for index, (pos, _, length) in enumerate(anchors)
        ),
        reverse=True,
    )
    sentinel = (-math.inf, -1)
    tree = [sentinel] * (len(source_ends) + 1)
    scores = []
    for pos, source_pos, length in anchors:
        while end_events[-1][0] <= pos:
            end, index = end_events.pop()
            source_end = anchors[index][1] + anchors[index][2] - overlap
            entry = scores[index][0] + GAP_COST * (end + source_end), index
            node = bisect_left(source_ends, source_end) + 1
            while node < len(tree) and entry > tree[node]:
                tree[node] = entry
                node += node & -node
        best = sentinel
        node = bisect_right(source_ends, source_pos)
        while node:
            best = max(best, tree[node])
            node &= node - 1
        gain = best[0] - GAP_COST * (pos + source_pos)
        scores.append((length + gain, best[1]) if gain > 0 else (length, -1))
    return scores


def extract_chains(anchors: Sequence[Anchor], overlap: int) -> Iterator[list[Anchor]]:
    """Split anchors into chains, highest score first. Each anchor belongs to exactly one chain."""
    scores = chain_scores(anchors, overlap)
    unused = set(range(len(anchors)))
    for index in sorted(unused, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(anchors[index])
            index = scores[index][1]
        if chain:
            yield chain[::-1]


def align_chain(
    words: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    tolerance: float,
    gap_limit: int,
) -> Iterator[Passage]:
    """Yield the maximal passages along a chain that have at most ``tolerance`` edits per word.

    A gap between anchors costs its edit distance and may consume the passage's entire edit budget. A gap of at
    least ``gap_limit`` words in either text ends the passage.
    """
    gap_edits = []
    for (pos, source_pos, length), (next_pos, next_source_pos, _) in pairwise(chain):
        length = min(length, next_pos - pos, next_source_pos - source_pos)
        gap = words[pos + length : next_pos]
        source_gap = source[source_pos + length : next_source_pos]
        gap_edits.append(
            edit_distance(gap, source_gap)
            if max(len(gap), len(source_gap)) < gap_limit
            else math.inf
        )
    breaks = [
        0,
        *(index for index, edits in enumerate(gap_edits, 1) if edits == math.inf),
        len(chain),
    ]
    for start, stop in pairwise(breaks):
        runs = [(pos, pos + length) for pos, _, length in chain[start:stop]]
        cumulative_edits = [0, *accumulate(gap_edits[start : stop - 1])]
        for first, last in find_similar_regions(runs, cumulative_edits, tolerance):
            yield Passage(
                runs[first][0],
                runs[last][1],
                cumulative_edits[last] - cumulative_edits[first],
            )


def find_similar_regions(
    runs: Sequence[tuple[int, int]], cumulative_edits: Sequence[int], tolerance: float
) -> Iterator[tuple[int, int]]:
    """Yield the first and last run index of each maximal region with at most ``tolerance`` edits per word.

    ``runs`` are ordered (start, end) ranges of matching words; ``cumulative_edits`` counts the edits before each run.
    """
    excess_edits = [
        edits - tolerance * end for (_, end), edits in zip(runs, cumulative_edits)
    ]
    suffix_minima = list(accumulate(reversed(excess_edits), min))[::-1]
    prev_last = -1
    for first, ((start, _), edits) in enumerate(zip(runs, cumulative_edits)):
        last = bisect_right(suffix_minima, edits - tolerance * start) - 1
        if last > prev_last:
            yield first, last
            prev_last = last


def edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    """Compute the Levenshtein distance with Myers' bit-vector algorithm, one DP matrix column at a time."""
    position_masks = defaultdict(int)
    for pos, word in enumerate(left):
        position_masks[word] |= 1 << pos
    full_mask = (1 << len(left)) - 1
    v_plus, v_minus = full_mask, 0
    for word in right:
        match_mask = position_masks[word] | v_minus
        diag_zero = (match_mask & v_plus) + v_plus ^ v_plus | match_mask
        h_plus = (v_minus | ~(diag_zero | v_plus)) << 1 | 1
        h_minus = (v_plus & diag_zero) << 1
        v_plus = (h_minus | ~(diag_zero | h_plus)) & full_mask
        v_minus = h_plus & diag_zero & full_mask
    return len(right) + v_plus.bit_count() - v_minus.bit_count()


def _find_exact_passages(
    words: np.ndarray, source: np.ndarray, width: int
) -> Iterator[Passage]:
    """Find runs of consecutive ``width``-word windows that each occur verbatim in the source."""
    edges = np.flatnonzero(
        np.diff(np.pad(np.isin(grams(words, width), grams(source, width)), 1))
    ).tolist()
    return (
        Passage(start, stop + width - 1, 0)
        for start, stop in zip(edges[::2], edges[1::2])
    )
