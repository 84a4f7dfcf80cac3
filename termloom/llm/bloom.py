"""A size-capped Bloom filter that fits in task memory regardless of the number of keys."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
)

# Default maximum filter size in bytes.
FILTER_BYTES = 8 << 20

# A key's three lowest 6-bit groups each select a bit within a 64-bit cell; the remaining bits select the cell.
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12), 18


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter for 64-bit hashes. It has no false negatives; the false positive rate rises as it fills."""

    cells: np.ndarray

    @classmethod
    def empty(cls, n_cells: int, max_bytes: int | None = None) -> "BloomFilter":
        """Create an empty filter of about ``n_cells`` cells, capped at ``max_bytes`` (default ``FILTER_BYTES``).

        With one cell per key, the false positive rate is about 1 in 3,000.
        """
        return cls(
            np.zeros(min(n_cells + 64, (max_bytes or FILTER_BYTES) // 8), np.uint64)
        )

    def hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned keys that the filter might contain."""
        cells = self.cells[((keys >> _CELL_SHIFT) % len(self.cells)).view(np.int64)]
        return (
            reduce(
                np.bitwise_and, (cells >> (keys >> shift & 63) for shift in _BIT_SHIFTS)
            )
            & 1
            == 1
        )

    def adding(self, keys: DataFrame) -> "BloomFilter":
        """Return a new filter with the ``key`` column added. Collects at most one row per cell to the driver."""
        bit_indices = (
            shiftright("key", shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), bit_index)
            for bit_index in bit_indices
        )
        cell_index = (shiftrightunsigned("key", _CELL_SHIFT) % len(self.cells)).cast(
            "int"
        )
        cell_indices, masks = (
            keys.groupBy(cell_index)
            .agg(bit_or(reduce(Column.bitwiseOR, bits)))
            .toArrow()
            .columns
        )
        cells = self.cells.copy()
        cells[cell_indices.to_numpy()] |= masks.to_numpy().view(np.uint64)
        return BloomFilter(cells)
