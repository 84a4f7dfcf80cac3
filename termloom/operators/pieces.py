"""Run sequential algorithms, such as first fit or union-find, on chunks of bounded size.

A *scope* is an independent subproblem, such as a school. Nearly every scope fits in one chunk and is solved
in a single pass. A larger one is split into chunks (the ``piece`` column) that are solved in parallel, over
as many passes as needed; no task holds more than one chunk in memory.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64, zeroifnull

from termloom.operators.batches import map_records
from termloom.operators.skew import lookup_join
from termloom.session import materialize

# Approximate maximum number of rows per chunk.
MAX_CHUNK_ROWS = 100_000


def find_oversized_scopes(
    rows: DataFrame, scope: Sequence[str], max_chunk_rows: int
) -> DataFrame:
    """Return the scopes that do not fit in one chunk, with the required chunk count as ``n_pieces``."""
    chunk_counts = rows.groupBy(*scope).agg(
        ceil(count("*") / max_chunk_rows).alias("n_pieces")
    )
    return materialize(chunk_counts.filter(col("n_pieces") > 1))


def assign_chunks(
    rows: DataFrame, oversized_scopes: DataFrame, scope: Sequence[str], *hash_cols: str
) -> DataFrame:
    """Hash each scope's rows into chunks numbered from 0. Rows with equal ``hash_cols`` values share a chunk."""
    chunk_id = zeroifnull(pmod(xxhash64(*hash_cols), "n_pieces"))
    return (
        lookup_join(rows, oversized_scopes, scope, "left")
        .withColumn("piece", chunk_id)
        .drop("n_pieces")
    )


def solve_pieces(
    rows: DataFrame,
    scope: Sequence[str],
    solve: Callable[[list[Any]], Iterable[tuple]],
    columns: str,
) -> DataFrame:
    """Call ``solve`` on each chunk's rows as named tuples; it must yield tuples matching the ``columns`` schema.

    The scope columns come first in the result. Chunks are numerous and mostly tiny, so each task streams through
    its sorted partition to avoid the overhead of one JVM-to-Python call per chunk.
    """
    chunk_key = [*scope, "piece"]
    ordered = rows.select(
        *chunk_key, *[name for name in rows.columns if name not in chunk_key]
    )
    scope_fields = [f"{name} {dtype}" for name, dtype in ordered.dtypes[: len(scope)]]

    def solve_partition(records: Iterator[Any]) -> Iterator[tuple]:
        for key_values, chunk_records in groupby(
            records, lambda record: record[: len(chunk_key)]
        ):
            for result in solve(list(chunk_records)):
                yield *key_values[:-1], *result

    ordered = ordered.repartition(*chunk_key).sortWithinPartitions(*chunk_key)
    return map_records(ordered, solve_partition, ", ".join([*scope_fields, columns]))
