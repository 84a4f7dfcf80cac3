"""The one bridge to Python in tasks, for file formats and sequential rules that expressions cannot state."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _column_to_list(column: pa.Array) -> list:
    """Going through NumPy is many times faster, but would turn null numbers into NaN and lists into arrays."""
    is_plain = pa.types.is_string(column.type) or (
        pa.types.is_primitive(column.type) and not column.null_count
    )
    return (
        column.to_numpy(zero_copy_only=False).tolist()
        if is_plain
        else column.to_pylist()
    )


def map_records(
    rows: DataFrame,
    convert: Callable[[Iterator[Any]], Iterable[tuple]],
    columns: str,
    batch_rows: int = 5_000,
) -> DataFrame:
    """Stream each partition through ``convert``, which takes named tuples and yields tuples of the columns.

    Rows travel in Arrow batches both ways. Lower ``batch_rows`` where the resulting rows are large.
    """
    names = rows.columns
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record = namedtuple("Record", names)
        records = (
            row
            for batch in batches
            for row in map(record, *map(_column_to_list, batch.columns))
        )
        for chunk in batched(convert(records), batch_rows):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return rows.mapInArrow(run, schema)
