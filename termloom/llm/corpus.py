"""Shared helpers for keying documents, processing their text in batches and materializing intermediate results.

Documents are rows with a ``doc_id`` and a ``text``. Null text is treated as empty. Other columns are never read, so
they may have any name; operators that return documents pass them through unchanged.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from termloom.llm.texts import BLOCK_BYTES, Texts, iter_text_blocks
from termloom.session import materialize, task_count

# Join key for matching results back to their source rows; see ``row_key``.
KEY_COLUMNS = ["id", "check"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would copy a text for every element."""
    return transform(F.array(value), body)[0]


def row_key() -> list[Column]:
    """Return a non-null key that distinguishes different texts even if their ids are duplicated or missing.

    Null or non-integer ids fall back to a hash of the id and text.
    """
    doc_id, text = col("doc_id"), text_bytes()
    return [
        coalesce(doc_id.try_cast("long"), xxhash64(doc_id, text)).alias("id"),
        F.hash(text).alias("check"),
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return documents as (id, check, text), with the text as bytes."""
    return docs.select(*row_key(), text_bytes().alias("text"))


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return documents as (id, check, row). Nesting columns in ``row`` avoids name collisions with internal columns."""
    return docs.select(*row_key(), struct("*").alias("row"))


def unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Unpack ``row`` and replace its text. Null text stays null, and a numeric ``n_chars`` column is recomputed."""
    text = when(col("row.text").isNotNull(), text.cast("string"))
    row = col("row").withField("text", text)
    row_schema = packed_df.schema["row"].dataType
    if "n_chars" in row_schema.names and isinstance(
        row_schema["n_chars"].dataType, NumericType
    ):
        row = row.withField(
            "n_chars", length(text).try_cast(row_schema["n_chars"].dataType)
        )
    return packed_df.select(row.alias("row")).select("row.*")


def total_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return docs.agg(F.sum(octet_length(text_bytes()))).first()[0] or 0


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Larger inputs are not shuffled."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(n_cores)
        if task_count(docs) == n_cores and len(docs.inputFiles()) < n_cores
        else docs
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, since the files are not needed once the output is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and clean up its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column,
    block_bytes: int = BLOCK_BYTES
) -> Column:
    """Apply ``func(texts, *extra_cols)`` to size-bounded blocks in an Arrow UDF. It must return one value per row."""

    def apply(column: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(column, block_bytes)
        return pa.concat_arrays(
            [
                func(texts, *[array[rows] for array in extra_arrays])
                for rows, texts in blocks
            ]
        )

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(text, *extra_cols)


def iter_keyed_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, Texts]]:
    """Yield size-bounded (ids, checksums, texts) blocks from a task's ``keyed_texts`` batches."""
    for batch in batches:
        ids = batch["id"].to_numpy()
        checksums = batch["check"].to_numpy()
        for rows, texts in iter_text_blocks(batch["text"]):
            yield ids[rows], checksums[rows], texts
