"""NumPy and Arrow helpers used inside Spark tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd constants of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment defined by ``offsets``, which must cover all of ``values``. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return stable sort indices for unsigned values. Sorting packed (high bits, index) is faster than ``argsort``."""
    index_bits = len(values).bit_length()
    dropped_bits = max(0, int(values.max(initial=0)).bit_length() + index_bits - 64)
    packed = values.astype(np.uint64) >> dropped_bits << index_bits | np.arange(
        len(values), dtype=np.uint64
    )
    packed.sort()
    order = (packed & np.uint64((1 << index_bits) - 1)).view(np.int64)
    return order[np.argsort(values[order], kind="stable")] if dropped_bits else order


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and inverse indices, using hash-based dictionary encoding."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the unsigned values that occur more than once."""
    order = stable_argsort(values)
    sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask


def window_minimizers(priorities: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum 32-bit priority in each sliding window of size ``width``, leftmost on ties."""
    minima = (priorities.astype(np.uint64) << 32) | np.arange(
        len(priorities), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment defined by ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like ``to_list_array``, but pack each segment as bytes, which Spark transfers much faster than list elements."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def flatten_list_array(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
