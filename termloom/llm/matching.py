"""Matching criteria for repeated passages, and filters for candidate ranges.

A *seed* is a short word n-gram. An edit invalidates only the seeds that overlap it, so a passage shares many seeds with
its source. Candidate ranges can therefore be found from a text's repeated seeds alone, without reading any other text.
"""

import math
from dataclasses import dataclass

import numpy as np

from termloom.llm.arrays import GOLDEN, lengths_to_offsets, mix64

# Edit costs use integer thousandths so that a passage exactly at the similarity threshold still matches.
_EDIT_COST = 1000


def grams(words: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each n-gram of ``width`` word hashes."""
    hashes, covered = words.astype(np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = (
            hashes[:-step] * np.uint64(pow(int(GOLDEN), covered, 1 << 64))
            + hashes[step:]
        )
        covered += step
    return mix64(hashes)


@dataclass(frozen=True)
class MatchConfig:
    """Passage thresholds: at least ``min_words`` words and at most ``1 - min_similarity`` word edits per word.

    Edits may be scattered or contiguous. A passage starts and ends with a seed of ``seed_words`` unchanged words, so
    surrounding text cannot pad a shorter match. If two such seeds are separated by ``min_words`` words in either text,
    the gap counts as a separate passage, and the text before and after it is evaluated independently.

    Words are split on ASCII whitespace, and comparison is case-insensitive for A to Z.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 4

    def __post_init__(self) -> None:
        if not 2 <= self.seed_words <= self.min_words // 3 or self.min_similarity > 1:
            raise ValueError(
                f"A passage must hold three seeds and have a similarity up to 1: {self}"
            )
        if self.min_seeds < 1:
            raise ValueError(
                f"Seeds must be short enough to fit between the edits of a passage: {self}"
            )

    @property
    def min_seeds(self) -> int:
        """Minimum number of seeds a passage shares with its source, as an edit invalidates at most ``seed_words``."""
        return (
            round(self.min_words * (1 - self.seed_words * self.tolerance))
            - self.seed_words
            + 1
        )

    @property
    def min_source_words(self) -> int:
        """Minimum length of a passage's source, in words."""
        return self.min_words - int(self.tolerance * self.min_words)

    @property
    def max_step(self) -> int:
        """Maximum distance between the starts of consecutive seeds in a passage."""
        return self.min_words + self.seed_words - 1

    @property
    def tolerance(self) -> float:
        """Allowed edits per word, plus an epsilon so that a passage exactly at the threshold still matches."""
        return 1 - self.min_similarity + 1e-9

    @property
    def core_distances(self) -> range:
        """Possible distances between the starts of the first and last seeds of a *core* (a short sub-passage).

        Every passage contains a core: split it into pieces that each end at the first seed that makes them long enough,
        and merge the remainder into the last piece. If every piece exceeded the edit budget, so would the passage.
        """
        min_distance = self.min_words - self.seed_words
        return range(min_distance, 2 * min_distance + self.max_step)

    @property
    def source_distances(self) -> range:
        """Possible distances between the starts of a core's first and last seeds in the source."""
        min_distance, max_distance = self.in_source(
            self.core_distances[0], self.core_distances[-1]
        )
        return range(min_distance, max_distance + 1)

    @property
    def credit(self) -> int:
        """Maximum increase in net edit cost (see ``debts``) from the first seed of a passage to the last."""
        return self._allowance * self.seed_words

    @property
    def _allowance(self) -> int:
        return math.ceil(round(_EDIT_COST * (1 - self.min_similarity), 6))

    def in_source[T](self, min_distance: T, max_distance: T) -> tuple[T, T]:
        """Map bounds on the distance between a passage's first and last seeds from the copy to the source."""
        max_shrink, max_growth = (
            (distance + self.seed_words) * self._allowance // _EDIT_COST
            for distance in (min_distance, max_distance)
        )
        return min_distance - max_shrink, max_distance + max_growth

    def debts(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return cumulative edit cost minus allowance per seed: a lower bound, and with all non-seed words as edits."""
        steps = np.diff(positions)
        edits = self._fewest_edits(steps), np.maximum(
            steps > 1, steps - self.seed_words
        )
        return self._debts(steps, edits[0], steps), self._debts(steps, edits[1], steps)

    def possible_passages(self, positions: np.ndarray) -> list[slice]:
        """Return the slices of the sorted seed start ``positions`` that could form passages."""
        steps = np.diff(positions)
        return self._within_budget(
            positions,
            self._debts(steps, self._fewest_edits(steps), steps),
            self.min_words,
        )

    def possible_sources(self, positions: np.ndarray) -> list[slice]:
        """Return the slices that could form sources. The copy may add as many words between seeds as its edits allow."""
        steps = np.diff(positions)
        edits = self._fewest_edits(steps)
        return self._within_budget(
            positions,
            self._debts(steps, edits, self.seed_words * edits + 1),
            self.min_source_words,
        )

    def _fewest_edits(self, steps: np.ndarray) -> np.ndarray:
        return (steps + self.seed_words - 2) // self.seed_words

    def _debts(
        self, steps: np.ndarray, edits: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Return the cumulative cost of ``edits`` minus the allowance for the ``n_words`` from each seed to the next."""
        prohibitive_cost = _EDIT_COST * (len(steps) + 1)
        return lengths_to_offsets(
            np.where(
                steps > self.max_step,
                prohibitive_cost,
                _EDIT_COST * edits - self._allowance * n_words,
            )
        )

    def _within_budget(
        self, positions: np.ndarray, net_costs: np.ndarray, min_words: int
    ) -> list[slice]:
        """Find the ranges that meet the minimum length and the edit budget, and merge those that overlap."""
        if len(positions) < self.min_seeds:
            return []
        suffix_min = np.minimum.accumulate(net_costs[::-1])[::-1]
        last_seeds = np.searchsorted(suffix_min, net_costs + self.credit, "right") - 1
        n_words = positions[last_seeds] + self.seed_words - positions
        n_seeds = last_seeds + 1 - np.arange(len(positions))
        first_seeds = np.flatnonzero(
            (n_words >= min_words) & (n_seeds >= self.min_seeds)
        )
        is_break = np.ones(len(first_seeds) + 1, bool)
        is_break[1:-1] = first_seeds[1:] > last_seeds[first_seeds[:-1]]
        return list(
            map(
                slice,
                first_seeds[is_break[:-1]].tolist(),
                (last_seeds[first_seeds[is_break[1:]]] + 1).tolist(),
            )
        )
