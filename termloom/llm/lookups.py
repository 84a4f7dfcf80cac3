"""Distributed key lookups in hash arrays that are too large to memory-map on one machine.

Each *block* of work requests its distinct keys. Requests are shuffled to tasks that each map one shard range, and the
responses are shuffled back to the block. No worker maps more than one range, and a hot key costs one entry per block.
Responses omit the keys, since the block can reconstruct the request order.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, pmod, xxhash64

from termloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    unique_with_inverse,
    downcast_unsigned,
    run_starts,
)
from termloom.llm.hash_arrays import CountTable, ShardedHashTable

REQUEST_SCHEMA = "block long, table_no long, range_no long, first long, keys binary"

# Spark buffers thousands of rows at a time, so each row must be small.
KEYS_PER_ROW = 256

_ROWS_PER_BATCH = 1024


def _capped_run_offsets(values: np.ndarray, max_length: int) -> np.ndarray:
    """Return the offsets of runs of equal values, split so that no run exceeds ``max_length``."""
    return np.append(
        np.union1d(run_starts(values), np.arange(0, len(values), max_length)),
        len(values),
    )


def _request_order(table: ShardedHashTable, keys: np.ndarray) -> np.ndarray:
    return np.argsort(downcast_unsigned(table.range_of(keys)), kind="stable")


def build_lookup_requests(
    block_id: int, table_no: int, table: ShardedHashTable, keys: np.ndarray
) -> pa.Table:
    """Build ``REQUEST_SCHEMA`` rows for a block's distinct keys. Each row targets a single shard range of ``table``."""
    keys, _ = unique_with_inverse(keys)
    keys = keys[_request_order(table, keys)]
    range_nos = table.range_of(keys)
    offsets = _capped_run_offsets(range_nos, KEYS_PER_ROW)
    starts = offsets[:-1]
    id_columns = {
        "block": np.full(len(starts), block_id),
        "table_no": np.full(len(starts), table_no),
    }
    return pa.table(
        {
            **id_columns,
            "range_no": range_nos[starts],
            "first": starts,
            "keys": to_binary_array(keys, offsets),
        }
    )


def run_lookups(
    requests: DataFrame, tables: Sequence[ShardedHashTable], n_tasks: int
) -> DataFrame:
    """Return (block, table_no, first, counts) for each request row, with counts downcast to the narrowest type.

    Requests for one shard range are salted across several tasks to keep about ``n_tasks`` busy.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_start, row_end in pairwise(
                _capped_run_offsets(batch["table_no"].to_numpy(), _ROWS_PER_BATCH)
            ):
                chunk = batch[row_start:row_end]
                keys = np.frombuffer(b"".join(chunk["keys"].to_pylist()), np.uint64)
                counts = tables[chunk["table_no"][0].as_py()].find(keys)
                offsets = lengths_to_offsets(
                    pc.binary_length(chunk["keys"]).to_numpy() // 8
                ).tolist()
                blobs = pa.array(
                    [
                        downcast_unsigned(counts[:, start:stop]).tobytes()
                        for start, stop in pairwise(offsets)
                    ]
                )
                yield chunk.select(["block", "table_no", "first"]).append_column(
                    "counts", blobs
                )

    # Spread each table's ranges across all tasks to avoid skew, since one table may receive nearly all requests.
    n_ranges = get(
        lit([table.n_ranges for table in tables]), col("table_no").cast("int")
    )
    salt = pmod(xxhash64("block", "first"), lit(n_tasks))
    partition_id = ((col("range_no") * n_tasks + salt) / n_ranges).cast("int")
    partitioned = requests.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        "table_no", "range_no"
    )
    return partitioned.mapInArrow(
        look_up, "block long, table_no long, first long, counts binary"
    )


class LookupResults(CountTable):
    """One table's lookup responses for a block.

    Can be used in place of the table if given the same keys, in the same order, as ``build_lookup_requests``.
    """

    def __init__(self, responses: pa.Table, table_no: int, table: ShardedHashTable):
        self._rows = responses.filter(
            pc.equal(responses["table_no"], table_no)
        ).sort_by("first")
        self._table = table

    def find(self, keys: np.ndarray) -> np.ndarray:
        (keys, inverse), n_columns = unique_with_inverse(keys), self._table.n_columns
        counts = np.empty((n_columns, len(keys)), np.int64)
        offsets = [*self._rows["first"].to_pylist(), len(keys)]
        for (start, end), blob in zip(
            pairwise(offsets), self._rows["counts"].to_pylist()
        ):
            itemsize = len(blob) // (n_columns * (end - start))
            counts[:, start:end] = np.frombuffer(blob, f"u{itemsize}").reshape(
                n_columns, end - start
            )
        request_positions = np.empty(len(keys), np.intp)
        request_positions[_request_order(self._table, keys)] = np.arange(len(keys))
        return counts.take(request_positions.take(inverse), axis=1)
