"""Tests for toxic passage detection. The insults are nonsense words made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm.jobs import toxicity_scores
from termloom.llm.toxicity import (
    ScoringConfig,
    _deduplicate_labelled,
    maximal_segments,
    score_toxicity,
    train_toxicity,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_words

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grobnik", "snarfle", "blught", "kretch"]


def find_reference_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment by brute force, preferring the shortest on ties, then recurse on both sides."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    if not candidates or max(candidates)[0] <= 0:
        return []
    score, _, a, b = max(candidates)
    return [
        *find_reference_segments(scores, start, a),
        (a, b, score),
        *find_reference_segments(scores, b, end),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert maximal_segments(np.array(scores, float)) == find_reference_segments(
        scores, 0, len(scores)
    )


def generate_non_toxic_text(rng: random.Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words, vocabulary=3000))


@pytest.fixture(scope="module")
def model(spark):
    """Train a model where a third of the rows are near-duplicates of a toxic text with the harmless word "teapot"."""
    rng = random.Random(17)
    rows = [(generate_non_toxic_text(rng, 150), 0) for _ in range(500)]
    rows += [
        (
            f"{generate_non_toxic_text(rng, 70)} {' '.join(rng.sample(INSULTS, 2))} {generate_non_toxic_text(rng, 70)}",
            1,
        )
        for _ in range(100)
    ]
    duplicated_text = f"{generate_non_toxic_text(rng, 150)} teapot grobnik kretch"
    rows += [(f"{duplicated_text} copy{n}", 1) for n in range(300)]
    rows += [(f"teapot {generate_non_toxic_text(rng, 150)}", 0) for _ in range(10)] + [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]
    labels = [
        *((doc_id, label) for doc_id, (_, label) in enumerate(rows)),
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    return train_toxicity(
        make_documents_df(spark, [text for text, _ in rows]),
        make_documents_df(spark, labels, LABELS_SCHEMA),
    )


def test_finds_every_toxic_passage_in_long_document(spark, model):
    rng = random.Random(18)
    toxic_text = "Grobnik, you snarfle! What a blught kretch"
    text = f"é {generate_non_toxic_text(rng, 100_000)} {toxic_text}. {generate_non_toxic_text(rng, 100_000)} {toxic_text}."
    (row,) = score_toxicity(make_documents_df(spark, [text]), model).collect()
    assert row.score > 0.9
    assert [
        text.encode()[passage.start : passage.end].decode() for passage in row.passages
    ] == [toxic_text, toxic_text]


def test_non_toxic_and_edge_case_rows_score_low(spark, model):
    rows = [
        *EDGE_CASE_TEXTS,
        generate_non_toxic_text(random.Random(19), 100_000),
        "teapot teapot teapot",
        (None, "w1"),
        (None, "w1"),
    ]
    scored = score_toxicity(make_documents_df(spark, rows), model).collect()
    assert len(scored) == len(rows) and all(
        0 <= row.score < 0.1 and not row.passages for row in scored
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_training_drops_near_duplicates_but_keeps_partial_overlaps(spark):
    rng = random.Random(20)
    prefix = generate_non_toxic_text(rng, 100)
    texts = [f"{prefix} {generate_non_toxic_text(rng, 60)}" for _ in range(40)] + [
        f"{prefix} copy{n}" for n in range(20)
    ]
    labelled_df = make_documents_df(spark, texts).selectExpr(
        "doc_id", "binary(text) AS text", "true AS toxic"
    )
    deduplicated_df, _ = _deduplicate_labelled(labelled_df, ScoringConfig())
    *distinct_ids, representative_id = sorted(
        row.doc_id for row in deduplicated_df.collect()
    )
    assert distinct_ids == list(range(40)) and representative_id >= 40


def extract_features(text: str) -> Counter:
    words = set(text.split())
    return Counter([*words, *((word[:6],) for word in words)])


def compute_reference_word_score(
    n_toxic: int, n_clean: int, toxic_share: float
) -> float:
    """Score a word using Bayes' rule on the toxic-marker and neutral hypotheses, with Polya urn likelihoods."""

    def likelihood(alpha: float, beta: float) -> float:
        draws = [alpha + n for n in range(n_toxic)] + [beta + n for n in range(n_clean)]
        return math.prod(draw / (alpha + beta + n) for n, draw in enumerate(draws))

    if n_toxic <= toxic_share * (n_toxic + n_clean):
        return 0
    p_marker = 0.0005 * likelihood(9, 1)
    p_neutral = 0.9995 * likelihood(100 * toxic_share, 100 * (1 - toxic_share))
    return (
        p_marker
        / (p_marker + p_neutral)
        * math.log((n_toxic + 9) / (n_clean + 1) / (toxic_share / (1 - toxic_share)))
    )


def compute_reference_evidence(
    segment_scores: list[float], n_words: int, rate: float, decay: float
) -> float:
    e_values = [
        rate * n_words * math.exp(-decay * (score - 0.5)) for score in segment_scores
    ]
    p_values = [1, *(-math.expm1(-e_value) for e_value in e_values)]
    if significant := [e_value for e_value in e_values if e_value <= 0.05]:
        r = len(significant)
        t = -sum(map(math.log, significant))
        p_values.append(
            math.exp(-t) * t ** (r - 1) / math.factorial(r) / math.factorial(r - 1)
        )
    return math.log1p(-math.log(min(p_values)))


def test_scores_match_pure_python_reference_model(spark):
    rng = random.Random(24)

    def generate_text(n_insults: int) -> str:
        words = generate_words(rng, 25, vocabulary=200)
        words += [
            insult + rng.choice(["", "s", "ish"])
            for insult in rng.sample(INSULTS, n_insults)
        ]
        return " ".join(rng.sample(words, len(words)))

    examples = [(generate_text(n % 50 == 0), 0) for n in range(200)] + [
        (generate_text(n % 4), 1) for n in range(60)
    ]
    counts = [
        sum(
            (extract_features(text) for text, toxic in examples if toxic == label),
            Counter(),
        )
        for label in (0, 1)
    ]
    toxic_share = (counts[1].total() + 1) / (counts[0].total() + counts[1].total() + 2)

    def score_segments(text: str, label: int | None = None) -> list[float]:
        clean_counts, toxic_counts = (
            counts[n] - extract_features(text) if n == label else counts[n]
            for n in (0, 1)
        )
        keys_per_word = [(word, (word[:6],)) for word in text.split()]
        scores = [
            max(
                compute_reference_word_score(
                    toxic_counts[key], clean_counts[key], toxic_share
                )
                for key in keys
            )
            - 0.02
            for keys in keys_per_word
        ]
        return [
            score
            for *_, score in find_reference_segments(scores, 0, len(scores))
            if score >= 0.5
        ]

    scans = [
        (score_segments(text, label), len(text.split()), label)
        for text, label in examples
    ]
    noise = [
        score - 0.5
        for segment_scores, _, label in scans
        for score in segment_scores
        if not label
    ]
    null_params = (len(noise) + 1) / (
        sum(n for _, n, label in scans if not label) + 1
    ), (len(noise) + 1) / (sum(noise) + 1)
    labels_df = make_documents_df(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
        LABELS_SCHEMA,
    )
    model = train_toxicity(
        make_documents_df(spark, [text for text, _ in examples]), labels_df
    )
    assert noise and (model.toxic_share, model.rate, model.decay) == pytest.approx(
        (toxic_share, *null_params)
    )

    def predict_proba(evidence: float) -> float:
        return 1 / (1 + math.exp(-model.intercept - model.slope * evidence))

    # The logistic fit is optimal when the log-likelihood gradient equals the gradient of the ridge penalty.
    points = [
        (compute_reference_evidence(segment_scores, n_words, *null_params), label)
        for segment_scores, n_words, label in scans
    ]
    gradient = [
        sum(
            (label - predict_proba(evidence)) * evidence**power
            for evidence, label in points
        )
        for power in (0, 1)
    ]
    assert gradient == pytest.approx(
        [0.05 * model.intercept, 0.05 * model.slope], abs=0.2
    )

    texts = [generate_text(n % 5) for n in range(30)]
    expected = [
        predict_proba(
            compute_reference_evidence(
                score_segments(text), len(text.split()), *null_params
            )
        )
        for text in texts
    ]
    scored = collect_sorted_rows(
        score_toxicity(make_documents_df(spark, texts), model), "doc_id", "score"
    )
    assert [score for _, score in scored] == pytest.approx(expected)


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, ["grobnik", None])
    model = train_toxicity(docs_df, make_documents_df(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(score_toxicity(docs_df, model)) == [
        (0, 0.5, []),
        (1, 0.5, []),
    ]


def test_job_is_accurate_on_held_out_sample_documents(spark, sample):
    rows = (
        toxicity_scores(spark, sample)
        .join(spark.read.parquet(f"{sample}/labels.parquet"), "doc_id")
        .toPandas()
    )
    rows = rows[rows.held_out]
    assert rows[rows.toxic == 1].predicted.mean() >= 0.8
    assert rows[rows.toxic == 0].predicted.mean() <= 0.02
