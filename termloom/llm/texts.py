"""Represent blocks of text as flat byte and word arrays for vectorized processing without Python loops."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termloom.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    mix64,
)

BLOCK_BYTES = 1 << 20


def make_translation_table(separators: str, fold_case: bool) -> bytes:
    """Build a byte translation table that maps word separators to spaces and optionally lowercases ASCII letters."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if fold_case else table


# Translation tables for the three word tokenization modes.
CASE_SENSITIVE_TABLE = make_translation_table(string.whitespace, fold_case=False)
CASE_INSENSITIVE_TABLE = make_translation_table(string.whitespace, fold_case=True)
NO_PUNCTUATION_TABLE = make_translation_table(
    string.whitespace + string.punctuation, fold_case=True
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word hashes and byte offsets for a block. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each ``width``-word shingle. Shingles never cross texts."""
        start_indices = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )
        rolling_hashes = self.hashes
        for shift in range(1, width):
            rolling_hashes = rolling_hashes[:-1] * GOLDEN + self.hashes[shift:]
        return start_indices, mix64(rolling_hashes[start_indices])


@dataclass(frozen=True)
class Texts:
    """Texts concatenated into one UTF-8 buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a block from a binary Arrow column, which must not contain nulls."""
        texts = column.to_pylist()
        return cls(b"".join(texts), lengths_to_offsets([len(text) for text in texts]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        bounds = self.bounds.tolist()
        return (self.data[start:end] for start, end in zip(bounds, bounds[1:]))

    def words(self, translation_table: bytes, prefix_bytes: int | None = None) -> Words:
        """Split texts into words and compute a 64-bit hash of each word, or of its first ``prefix_bytes`` if set."""
        size = len(self.data)
        padded = self.data.translate(translation_table) + b" " * 8
        in_word = np.frombuffer(padded, np.uint8, size + 1) != ord(" ")
        continues_word = np.zeros(size + 1, bool)
        continues_word[1:] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word)
        ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
        hashes = _hash_slices(
            padded, starts, np.minimum(ends - starts, prefix_bytes or size)
        )
        return Words(hashes, starts, ends, np.searchsorted(starts, self.bounds))


def _hash_slices(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash slices of a buffer in eight-byte chunks. Most words fit in the first chunk."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN
    )
    long_indices = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_indices] - 1) // 8
    slice_indices = np.repeat(long_indices, n_extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(long_indices), n_extra_chunks)
    extra_chunks = (
        uint64_view[starts[slice_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[slice_indices] - offsets, 8)]
    )
    hashes[long_indices] += np.add.reduceat(
        mix64(mix64(extra_chunks) + offsets.astype(np.uint64)),
        lengths_to_offsets(n_extra_chunks)[:-1],
    )
    return mix64(hashes)


def iter_text_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield (row slice, texts) blocks of whole texts. Only a single-text block may exceed ``block_bytes``."""
    for row_slice in chunk_by_size(pc.binary_length(column).to_numpy(), block_bytes):
        yield row_slice, Texts.of(column[row_slice])
