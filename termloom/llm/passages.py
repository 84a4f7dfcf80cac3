"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Every word n-gram is a *seed*. Each is joined to its first occurrence in the corpus, so the number of matches grows
   linearly rather than quadratically with the copies of a passage. Only regions with a high density of repeated seeds
   are processed further (``seeds``).
2. Each region is paired with the source regions that those matches point to. Their shared seeds are chained, and the
   chains are aligned into passages (``meetings``, ``chaining``).
3. This can miss a duplicate whose seeds all first occur in documents that contain only fragments of it. Text that is
   still unmatched is therefore searched again using longer keys (``hidden_passages``).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, lit, octet_length, size, when

from termloom.llm.arrays import flatten_list_array, to_list_array, to_struct_array
from termloom.llm.corpus import (
    KEY_COLUMNS,
    keyed_texts,
    map_texts,
    text_bytes,
    unpack_with_text,
)
from termloom.llm.hidden_passages import with_hidden_passages
from termloom.llm.matching import MatchConfig
from termloom.llm.meetings import align_meetings, candidates_from_links
from termloom.llm.seeds import find_repeated_regions
from termloom.llm.spans import with_remainder, with_spans
from termloom.llm.texts import CASE_INSENSITIVE_TABLE, Texts


def find_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return doc_id, spans (passages also found under a smaller doc_id) and text (with those removed) for each row.

    A span has start and end byte offsets, including trailing whitespace, and the source_id of a document that contains
    the passage. Passages are matched against the original input, and repeats within a single document are kept.

    Null text stays null. Rows with the same id and text are treated as one document and share a result. Different texts
    with the same id are ordered by hash, and a null id falls back to a hash of the text. Other columns are ignored, and
    empty input returns no rows.
    """
    rows = _remove_passages(docs.select("doc_id", "text"), matching)
    text = when(col("row.text").isNotNull(), col("kept").cast("string"))
    return rows.select("row.doc_id", "spans", text.alias("text"))


def drop_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Deduplicate text as in ``find_repeated_passages``, keeping all columns. Drop rows whose text is fully removed."""
    rows = _remove_passages(docs, matching)
    is_fully_removed = exists(
        "spans", lambda span: span.end - span.start == octet_length("row.text")
    )
    return unpack_with_text(rows.filter(~is_fully_removed), col("kept"))


def _remove_passages(docs: DataFrame, matching: MatchConfig) -> DataFrame:
    regions = find_repeated_regions(keyed_texts(docs), matching)
    passages = with_hidden_passages(
        regions,
        align_meetings(regions, candidates_from_links(regions), matching),
        matching,
    )
    offset = col("start") - col("text_start")
    start = offset + col("first")
    end = offset + col("end")
    word_spans = passages.select(
        *KEY_COLUMNS, start.alias("start"), end.alias("end"), "source_id"
    )
    text = when(size("spans") > 0, text_bytes("row.text")).otherwise(lit(b""))
    byte_spans = map_texts(
        _to_byte_spans,
        "array<struct<start: int, end: int, source_id: long>>",
        text,
        col("spans"),
    )
    return with_remainder(with_spans(docs, word_spans).withColumn("spans", byte_spans))


def _to_byte_spans(texts: Texts, spans: pa.ListArray) -> pa.Array:
    """Convert word spans to byte spans that extend to the next word or, at either end of a text, to its boundary."""
    words, (flat_spans, bounds) = texts.words(
        CASE_INSENSITIVE_TABLE
    ), flatten_list_array(spans)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))

    def to_byte_offsets(word_indices: np.ndarray) -> np.ndarray:
        word_starts = words.starts.take(
            words.bounds[text_indices] + word_indices, mode="clip"
        )
        offsets = np.select(
            [word_indices == 0, word_indices == words.counts[text_indices]],
            texts.bounds[[text_indices, text_indices + 1]],
            word_starts,
        )
        return (offsets - texts.bounds[text_indices]).astype(np.int32)

    starts, ends, source_ids = flat_spans.flatten()
    byte_spans = to_struct_array(
        start=to_byte_offsets(starts.to_numpy()),
        end=to_byte_offsets(ends.to_numpy()),
        source_id=source_ids,
    )
    return to_list_array(byte_spans, bounds)
