"""Input validation and conversion helpers for the vector operators.

Embeddings are rows with an integer ``vec_id`` and a numeric ``embedding`` array. Other columns are ignored.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, size


def is_finite(vector_col: str) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite elements."""
    return forall(vector_col, lambda element: F.abs(element) < math.inf).eqNullSafe(
        True
    )


def finite_vectors(embeddings: DataFrame, element_type: str = "double") -> DataFrame:
    """Return the rows that pass ``is_finite`` as (vec_id, vector), with elements cast to ``element_type``."""
    columns = col("vec_id").cast("long"), col("embedding").cast(
        f"array<{element_type}>"
    ).alias("vector")
    return embeddings.filter(is_finite("embedding")).select(*columns)


def most_common_length(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common non-zero vector length and its count, or (0, 0) if none. Ties go to the longest."""
    length_counts = (
        vectors.groupBy(size("vector").alias("length")).count().filter("length > 0")
    )
    return tuple(length_counts.orderBy(desc("count"), desc("length")).first() or (0, 0))


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), -1)
