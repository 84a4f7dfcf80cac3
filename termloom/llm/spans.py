"""Remove byte ranges from documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    length,
    sort_array,
    struct,
    substring,
    zip_with,
)

from termloom.llm.corpus import KEY_COLUMNS, let, pack_rows, text_bytes
from termloom.operators.skew import lookup_join


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove byte spans (id, check, start, end) from documents and return (row, spans, kept) for each document."""
    return with_remainder(with_spans(docs, spans))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Join zero-based, end-exclusive spans (id, check, start, end) to their documents and return (row, spans).

    Adjacent or overlapping spans are merged, taking the minimum of each additional column.
    """
    extra_columns = [
        name for name in spans.columns if name not in (*KEY_COLUMNS, "start", "end")
    ]
    span_window = Window.partitionBy(KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.distinct()
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("span_no", count_if("opens").over(span_window))
        .groupBy(*KEY_COLUMNS, "span_no")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *[F.min(name).alias(name) for name in extra_columns]
        )
        .groupBy(KEY_COLUMNS)
        .agg(
            sort_array(collect_list(struct("start", "end", *extra_columns))).alias(
                "spans"
            )
        )
    )
    return lookup_join(pack_rows(docs), merged, KEY_COLUMNS, "left").select(
        "row", coalesce("spans", array()).alias("spans")
    )


def with_remainder(df: DataFrame) -> DataFrame:
    """Add a ``kept`` column to (row, spans) containing the text's UTF-8 bytes outside all spans."""

    def concat_kept_bytes(data: Column) -> Column:
        starts = array_prepend(col("spans.end"), 0)
        ends = array_append(col("spans.start"), length(data))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(segments, "").cast("binary")

    return df.withColumn("kept", let(text_bytes("row.text"), concat_kept_bytes))
