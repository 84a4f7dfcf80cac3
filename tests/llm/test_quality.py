"""Test quality filtering, which cleans lines before filtering documents. The low-quality lines are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from termloom.llm.jobs import quality_report
from termloom.llm.quality import (
    BOILERPLATE_PHRASES,
    NAVIGATION_PHRASES,
    assess_quality,
    filter_by_quality,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    generate_words,
    split_words,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + shift
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for shift in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_reference(spark):
    rng = random.Random(2)
    noise = [
        "".join(rng.choices("aA#é|  \n\r", k=rng.randrange(600))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        generate_prose(rng, 49),
        generate_prose(rng, 50),
        "x\n",
        "\n",
        generate_prose(rng, 300_000),
    ]
    report_df = assess_quality(make_documents_df(spark, texts))
    assert collect_sorted_rows(report_df, "doc_id", *BASE_METRIC_COLUMNS) == [
        (n, *compute_reference_metrics(text)) for n, text in enumerate(texts)
    ]


def is_prose(line: str, previous_lines: list[str]) -> bool:
    n_words = len(split_words(line))
    stripped = line.strip()
    entries = re.split(r"\|| > | · ", stripped)
    is_navigation = (
        len(entries) > 1 and n_words / len(entries) < 5
    ) or stripped.lower().strip(".") in NAVIGATION_PHRASES
    is_boilerplate = n_words <= 40 and any(
        phrase in stripped.lower() for phrase in BOILERPLATE_PHRASES
    )
    is_symbol_heavy = 2 * len(re.findall(r"[#*$%&|<>]|!!", line)) > n_words
    has_terminal_punctuation = stripped.rstrip('")').endswith((".", "!", "?", ":"))
    is_paragraph = n_words >= 15 and any(
        word.rstrip('")').endswith((".", "!", "?")) for word in stripped.split()[:-1]
    )
    return not (
        is_navigation or is_boilerplate or is_symbol_heavy or line in previous_lines
    ) and (has_terminal_punctuation or is_paragraph)


def run_reference_cleaning(text: str) -> tuple[bool, str]:
    lines = text.split("\n")
    clean_text = "\n".join(
        line
        for n, line in enumerate(lines)
        if not split_words(line) or is_prose(line, lines[:n])
    )
    return (
        not compute_reference_metrics(text)[-1]
        and 2 * len(split_words(clean_text)) >= len(split_words(text)),
        clean_text,
    )


def test_filter_decisions_and_cleaned_texts_match_reference(spark):
    rng = random.Random(5)
    extra_tokens = [
        "|",
        ">",
        "·",
        "$$$",
        "wow!!",
        "so.",
        'said."',
        "Privacy Policy",
        "Read more",
        "(why?)",
        "thus:",
        "\t",
    ]

    def generate_line() -> str:
        words = generate_words(
            rng, rng.choice([0, 1, 4, 13, 14, 15, 38, 40])
        ) + rng.choices(extra_tokens, k=rng.randrange(4))
        return " ".join(rng.sample(words, len(words))) + rng.choice(
            ["", ".", ".", ".\r"]
        )

    texts = [
        "\n".join(
            rng.choices([generate_line() for _ in range(12)], k=rng.randint(1, 9))
        )
        for _ in range(500)
    ]
    expected = [(n, *run_reference_cleaning(text)) for n, text in enumerate(texts)]
    assert 100 < sum(is_kept for _, is_kept, _ in expected) < 400
    assert (
        collect_sorted_rows(
            assess_quality(make_documents_df(spark, texts)),
            "doc_id",
            "kept",
            "clean_text",
        )
        == expected
    )


def test_removes_low_quality_lines_and_preserves_article_text(spark):
    rng = random.Random(3)
    first = generate_prose(rng, 40)
    second = generate_prose(rng, 12)
    truncated = generate_prose(rng, 20) + " and then it just"
    low_quality_lines = [
        "Home | News | Contact us.",
        "Back to top",
        "We use cookies here.",
        "a heading",
        "WIN!! NOW!! $$$ big!!",
    ]
    text = "\n".join(
        [
            *low_quality_lines[:2],
            first,
            "",
            second,
            second,
            *low_quality_lines[2:],
            truncated,
        ]
    )
    (row,) = assess_quality(make_documents_df(spark, [text])).collect()
    assert row.kept and row.clean_text == "\n".join([first, "", second, truncated])
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 2, 2)


def test_drops_document_when_cleaning_removes_more_than_half_its_words(spark):
    rng = random.Random(4)
    valid_line = generate_prose(rng, 30)
    rows = [
        (1, f"{valid_line}\n{generate_prose(rng, 30)[:-1]}"),
        (2, f"{valid_line}\n{generate_prose(rng, 31)[:-1]}"),
        (3, None),
        (4, ""),
    ]
    docs_df = make_documents_df(spark, [*rows, rows[0], (None, rows[0][1])]).withColumn(
        "n_chars", lit(0)
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "n_chars", "report") == [
        (n, valid_line, len(valid_line), "extra") for n in (None, 1, 1)
    ]
    assert filter_by_quality(make_documents_df(spark, [])).collect() == []


def test_filter_decisions_match_sample_labels(spark, sample):
    report_pdf = (
        quality_report(spark, sample)
        .join(spark.read.parquet(f"{sample}/labels.parquet"), "doc_id")
        .toPandas()
    )
    assert not report_pdf[report_pdf.base_failed].kept.any()
    base_passed_pdf = report_pdf[~report_pdf.base_failed]
    assert (base_passed_pdf.kept == (base_passed_pdf.quality == 1)).mean() >= 0.99
