"""Count tables on shared storage, written as sharded, sorted hash arrays and read through memory mapping.

Workers on the same machine share one copy of the pages they access, and no process loads an entire table. For
tables that are too large to map in full, see ``lookups``.
"""

import hashlib
import os
import shutil
import tempfile
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles

from termloom.llm.arrays import unique_with_inverse, downcast_unsigned, run_starts
from termloom.llm.counting import hash_rows
from termloom.sinks.task_files import create_file, local_path, open_file

# Maximum number of shards per table that a worker keeps memory-mapped.
MAX_OPEN_MAPS = 256


class CountTable(ABC):
    """A lookup table that maps 64-bit keys to rows of counts."""

    @abstractmethod
    def find(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's counts, returning one row per count column. Missing keys yield zeros."""

    def find_words(self, ids: np.ndarray) -> np.ndarray:
        """Look up a column of mostly repeated ids, deduplicating and hashing them before calling ``find``."""
        unique_ids, inverse = unique_with_inverse(ids)
        return self.find(hash_rows([unique_ids])).take(inverse, axis=1)


@dataclass
class ShardedHashTable(CountTable):
    """A table in ``folder`` that maps 64-bit keys to rows of ``n_columns`` counts, sharded by ``key % n_shards``.

    A key's top bits select a bucket of about a dozen entries through a directory, so entries store only the next
    ``check_bits`` bits as a fingerprint. With 32 bits, about one lookup in 300 million is a false positive; with 64,
    none is. Nearly all rows of counts are duplicates, so they are dictionary-encoded within each shard.
    """

    folder: str
    n_shards: int
    n_columns: int
    check_bits: int = 64
    _mapped: dict[int, list[np.ndarray]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __getstate__(self) -> dict:
        return {**vars(self), "_mapped": {}}

    @property
    def n_ranges(self) -> int:
        """The number of shard ranges, each small enough for a worker to keep memory-mapped."""
        return -(-self.n_shards // MAX_OPEN_MAPS)

    def range_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of the shard range that contains each key."""
        return (keys % self.n_shards // MAX_OPEN_MAPS).view(np.int64)

    def write_shard(
        self, shard: int, keys: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write sorted, distinct keys and their counts. Idempotent: a retried task writes the same file."""
        bucket_bits = max(1, len(keys).bit_length() - 4)
        directory = np.searchsorted(
            keys >> (64 - bucket_bits),
            np.arange((1 << bucket_bits) + 1, dtype=np.uint64),
        )
        distinct_rows, codes = unique_with_inverse(hash_rows(columns))
        unique_indices = np.zeros(len(distinct_rows), np.int64)
        unique_indices[codes] = np.arange(len(keys))
        # Append a sentinel entry with zero counts, which lookups of missing keys resolve to.
        arrays = [
            downcast_unsigned(directory),
            np.pad(self._checks(keys, bucket_bits), (0, 1)),
            downcast_unsigned(np.append(codes, len(unique_indices))),
            *(np.pad(column[unique_indices], (0, 1)) for column in columns),
        ]
        list_arrays = [
            pa.ListArray.from_arrays([0, len(array)], array) for array in arrays
        ]
        batch = pa.record_batch(
            list_arrays, ["directory", "checks", "codes", *["counts"] * len(columns)]
        )
        with create_file(self._location(shard)) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write(batch)

    def find(self, keys: np.ndarray) -> np.ndarray:
        shards = downcast_unsigned(keys % self.n_shards)
        order = np.argsort(shards, kind="stable")
        keys, shards = keys[order], shards[order]
        starts = run_starts(shards).tolist()
        counts = np.empty((self.n_columns, len(keys)), np.int64)
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            directory, fingerprints, codes, *columns = self._arrays(int(shards[start]))
            row_indices = codes.take(
                self._search(directory, fingerprints, keys[start:end])
            ).astype(np.intp)
            counts[:, start:end] = [column.take(row_indices) for column in columns]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return counts.take(inverse_order, axis=1)

    def _search(
        self, directory: np.ndarray, fingerprints: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized binary search within each key's bucket."""
        bucket_bits = (len(directory) - 1).bit_length() - 1
        buckets = (keys >> (64 - bucket_bits)).view(np.int64)
        targets = self._checks(keys, bucket_bits)
        low = directory.take(buckets).astype(np.intp)
        high = directory.take(buckets + 1).astype(np.intp) - 1
        is_empty = high < low
        for shift in reversed(range(int((high - low).max()).bit_length())):
            probe = np.minimum(low + (1 << shift), high)
            low += (probe - low) * (fingerprints.take(probe) <= targets)
        return np.where(
            is_empty | (fingerprints.take(low) != targets), len(fingerprints) - 1, low
        )

    def _checks(self, keys: np.ndarray, bucket_bits: int) -> np.ndarray:
        return (keys << bucket_bits >> (64 - self.check_bits)).astype(
            f"u{self.check_bits // 8}"
        )

    def _location(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:06}.arrow"

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self._mapped:
            if len(self._mapped) >= MAX_OPEN_MAPS:
                del self._mapped[next(iter(self._mapped))]
            with _local_path(
                self._location(shard), keep=self.n_ranges == 1
            ) as path, pa.memory_map(path) as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            self._mapped[shard] = [column.values.to_numpy() for column in batch.columns]
        return self._mapped[shard]


@contextmanager
def _local_path(uri: str, keep: bool) -> Iterator[str]:
    """Yield a local path for a file, copying it to the executor's SparkFiles directory if its storage is not mounted.

    With ``keep``, the copy is cached for all workers on the executor. Otherwise it uses disk space only while mapped.
    """
    if path := local_path(uri):
        yield path
    elif keep:
        cache_path = os.path.abspath(
            os.path.join(
                SparkFiles.getRootDirectory(), hashlib.sha256(uri.encode()).hexdigest()
            )
        )
        if not os.path.exists(cache_path):
            with open_file(uri) as source, create_file(f"file:{cache_path}") as target:
                shutil.copyfileobj(source, target)
        yield cache_path
    else:
        with open_file(uri) as source, tempfile.NamedTemporaryFile(
            dir=SparkFiles.getRootDirectory()
        ) as target:
            shutil.copyfileobj(source, target)
            target.flush()
            yield target.name
