"""Quality filtering: remove non-prose lines, then reject documents that lost too many words.

Filtering lines first preserves a good article surrounded by boilerplate such as a menu and a cookie notice.
Document-level rules alone would either drop the article or keep it with the boilerplate.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from termloom.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    is_repeated,
    to_struct_array,
    segment_sums,
)
from termloom.llm.corpus import map_texts, text_bytes, unpack_with_text
from termloom.llm.texts import CASE_SENSITIVE_TABLE, Texts, Words

SYMBOLS = b"#*$%&|<>"

# Sentence-ending punctuation, and the closing quotes and brackets that may follow it.
SENTENCE_ENDS = ".!?…。！？؟।"
CLOSING_PUNCTUATION = "\"')]”’»」"

# Separators between menu or breadcrumb entries.
MENU_SEPARATORS = ("|", " > ", " » ", " › ", " · ", " • ", " :: ")

# Lowercase phrases that identify site navigation, boilerplate and legal notices.
NAVIGATION_PHRASES = (
    "skip to content",
    "back to top",
    "read more",
    "next page",
    "previous page",
    "click here",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "licensed under",
    "spdx-license-identifier",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
)

# Line rules, in evaluation order.
LINE_RULES = ("navigation", "boilerplate", "punctuation")

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPORT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        "base_failed boolean, kept boolean",
        *(f"n_{rule}_lines long" for rule in LINE_RULES),
        "lost_share double, clean_text binary",
    ]
)
_SENTENCE_END_PATTERN = re.compile(
    f"[{SENTENCE_ENDS}:][{re.escape(CLOSING_PUNCTUATION)}]*$"
)
_SENTENCE_BREAK_PATTERN = re.compile(
    f"[{SENTENCE_ENDS}][{re.escape(CLOSING_PUNCTUATION)}]*\\s"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document-level and line-level quality rules.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them are in repeated trigrams. It is also rejected if removed lines contain over ``max_lost_share`` of its words.

    A line is *navigation* if separators split it into entries averaging at most ``max_menu_words`` words, or if it
    consists only of a phrase like "back to top". It is *boilerplate* if it duplicates an earlier line, or has at most
    ``max_notice_words`` words and contains a ``boilerplate`` phrase. It fails the *punctuation* rule if it has more
    than ``max_marks_per_word`` symbols or double exclamation marks per word, or if it lacks terminal punctuation and
    is not a paragraph (at least ``min_paragraph_words`` words, including a complete sentence).
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.5
    max_menu_words: int = 4
    max_notice_words: int = 40
    max_marks_per_word: float = 0.5
    min_paragraph_words: int = 15
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics, cleaned text and a pass/fail result for each document, without a shuffle.

    Returns doc_id; n_words, word_chars (code points in words), n_symbols, n_dup_lines (non-blank lines that duplicate
    an earlier line) and n_repeat_words, all measured on the original text; base_failed and kept; the number of lines
    removed by each rule; lost_share; and clean_text. Words are split on ASCII whitespace. Blank lines are preserved.

    Null or empty text has all counts 0 and is rejected. Rows are evaluated independently and without truncation, so
    null or duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """
    report = docs.select("doc_id", _report_column(rules).alias("report")).select(
        "doc_id", "report.*"
    )
    return report.withColumn("clean_text", col("clean_text").cast("string"))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their original columns and cleaned text."""
    assessed = docs.select(
        struct("*").alias("row"), _report_column(rules).alias("report")
    )
    return unpack_with_text(assessed.filter("report.kept"), col("report.clean_text"))


def _report_column(rules: QualityRules) -> Column:
    return map_texts(
        lambda texts: _assess_block(texts, rules), _REPORT_SCHEMA, text_bytes()
    )


def _assess_block(texts: Texts, rules: QualityRules) -> pa.Array:
    words = texts.words(CASE_SENSITIVE_TABLE)
    data = np.frombuffer(texts.data, np.uint8)
    n_words = words.counts
    n_repeat_words = _count_repeated_words(words)
    n_continuation_bytes = np.diff(
        np.searchsorted(np.flatnonzero(data >> 6 == 2), texts.bounds)
    )
    symbol_offsets = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])

    lines_by_text = [text.split(b"\n") for text in texts]
    line_bounds = lengths_to_offsets([len(lines) for lines in lines_by_text])
    line_starts = np.sort(
        np.concatenate([texts.bounds, np.flatnonzero(data == ord("\n")) + 1])
    )
    words_per_line, symbols_per_line = (
        np.diff(np.searchsorted(offsets, line_starts))
        for offsets in (words.starts, symbol_offsets)
    )
    is_duplicate = np.concatenate(
        [_flag_duplicate_lines(lines) for lines in lines_by_text]
    ) & (words_per_line > 0)
    all_lines = (line for lines in lines_by_text for line in lines)
    line_features = zip(
        all_lines,
        words_per_line.tolist(),
        symbols_per_line.tolist(),
        is_duplicate.tolist(),
    )
    failed_rules = np.array(
        [_first_failed_line_rule(rules, *features) for features in line_features]
    )

    lost_share = segment_sums(
        words_per_line * (failed_rules != ""), line_bounds
    ) / np.maximum(n_words, 1)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    keep_flags = iter((failed_rules == "").tolist())
    return to_struct_array(
        n_words=n_words,
        word_chars=segment_sums(words.ends - words.starts, words.bounds)
        - n_continuation_bytes,
        n_symbols=segment_sums(symbols_per_line, line_bounds),
        n_dup_lines=segment_sums(is_duplicate, line_bounds),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (n_words > 0) & (lost_share <= rules.max_lost_share),
        **{
            f"n_{rule}_lines": segment_sums(failed_rules == rule, line_bounds)
            for rule in LINE_RULES
        },
        lost_share=lost_share,
        clean_text=pa.array(
            [
                b"\n".join([line for line in lines if next(keep_flags)])
                for lines in lines_by_text
            ],
            pa.binary(),
        ),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    starts, hashes = words.shingles(3)
    repeated_starts = starts[
        is_repeated(hashes + words.owners()[starts].astype(np.uint64) * GOLDEN)
    ]
    is_covered = np.zeros(len(words.hashes), bool)
    is_covered[repeated_starts] = is_covered[repeated_starts + 1] = is_covered[
        repeated_starts + 2
    ] = True
    return segment_sums(is_covered, words.bounds)


def _flag_duplicate_lines(lines: list[bytes]) -> list[bool]:
    first_seen: dict[bytes, int] = {}
    return [
        first_seen.setdefault(line, line_no) != line_no
        for line_no, line in enumerate(lines)
    ]


def _first_failed_line_rule(
    rules: QualityRules,
    raw_line: bytes,
    n_words: int,
    n_symbols: int,
    is_duplicate: bool,
) -> str:
    """Return the name of the first rule the line fails, or an empty string if it passes them all."""
    if not n_words:
        return ""
    line = raw_line.decode(errors="replace").strip()
    n_entries = 1 + sum(map(line.count, MENU_SEPARATORS))
    notice_text = line.lower() if n_words <= rules.max_notice_words else ""
    if (
        n_entries > 1 and n_words < n_entries * (rules.max_menu_words + 1)
    ) or notice_text.strip(".…") in NAVIGATION_PHRASES:
        return "navigation"
    if is_duplicate or (
        notice_text and any(phrase in notice_text for phrase in rules.boilerplate)
    ):
        return "boilerplate"
    is_paragraph = (
        n_words >= rules.min_paragraph_words and _SENTENCE_BREAK_PATTERN.search(line)
    )
    has_excess_symbols = (
        n_symbols + line.count("!!") > rules.max_marks_per_word * n_words
    )
    if has_excess_symbols or not (is_paragraph or _SENTENCE_END_PATTERN.search(line)):
        return "punctuation"
    return ""
