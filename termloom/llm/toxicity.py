"""Toxicity scoring with maximal-scoring segments, so a long document cannot dilute a single abusive passage.

1. Score each word by its log-odds of coming from a toxic document, under a mixture of two Dirichlet priors: most
   words are equally frequent in both classes, and a few may be far more frequent in toxic text. Counts are also
   pooled by stem, and a word takes its stem's score if that is higher, which covers rare inflections. A small
   penalty is subtracted from every word's score.
2. Find all maximal-scoring segments in one linear scan.
3. In clean text, segments above a score are Poisson events whose rate decays exponentially with that score. Fit this
   extreme-value distribution on the clean training documents to get an E-value per passage and a p-value per document.
4. Calibrate the result to a probability with logistic regression. Both the distribution and the regression are
   fitted on leave-one-out scores, which exclude each document's own counts.

Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring subsequences", 1999.
Karlin and Altschul, "Applications and statistics for multiple high-scoring segments in molecular sequences", 1993.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    col,
    exp,
    explode,
    expm1,
    greatest,
    length,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from termloom.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    unique_with_inverse,
    run_starts,
    mix64,
    to_struct_array,
    segment_sums,
)
from termloom.llm.corpus import map_texts, materialize_and_cleanup, text_bytes
from termloom.llm.counting import (
    MESSAGE_SCHEMA,
    Tally,
    collect_totals,
    reduce_counts,
    build_count_messages,
    build_totals_message,
)
from termloom.llm.hash_arrays import ShardedHashTable
from termloom.llm.texts import NO_PUNCTUATION_TABLE, Texts, iter_text_blocks
from termloom.operators.skew import lookup_join
from termloom.session import new_scratch_path
from termloom.sinks.filesystem import Folder

# Label tables up to this many rows use a broadcast join; larger ones use a shuffle join.
MAX_BROADCAST_LABELS = 500_000

_SHARD_BYTES, _COUNTING_BYTES = 32 << 20, 2 << 20
_N_MARKS, _BAND_HASHES = 3, 4
_SEGMENT_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]
)
_SCAN_SCHEMA = (
    "n_words long, segments array<struct<start: int, end: int, score: double>>"
)


@dataclass(frozen=True)
class ScoringConfig:
    """Parameters for scoring words and segments.

    ``marker_share`` is the prior fraction of words that are toxicity markers, and ``marker_prior`` holds their toxic
    and clean document pseudo-counts. Other words are smoothed towards the corpus rate with ``neutral_strength``
    pseudo-counts. ``toll`` is the per-word penalty. Segments scoring below ``floor`` are dropped as noise, and those
    with an E-value up to ``max_e_value`` are significant.

    Training keeps about ``max_copies`` texts per near-duplicate group, so that duplication cannot make ordinary words
    look like markers. ``copy_similarity`` is the near-duplicate threshold on Jaccard similarity of five-word shingles.
    """

    marker_share: float = 0.0005
    marker_prior: tuple[float, float] = (9.0, 1.0)
    neutral_strength: float = 100.0
    stem_bytes: int = 6
    toll: float = 0.02
    floor: float = 0.5
    max_e_value: float = 0.05
    max_copies: int = 1
    copy_similarity: float = 0.8


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic and clean document frequencies per word, the toxic share of those counts, and calibration parameters.

    ``n`` clean words are expected to contain ``rate * n * exp(-decay * s)`` segments at least ``s`` above the floor.
    """

    scoring: ScoringConfig
    words: ShardedHashTable
    toxic_share: float
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0


def train_toxicity(
    docs: DataFrame, labels: DataFrame, scoring: ScoringConfig = ScoringConfig()
) -> ToxicityModel:
    """Train a model on the documents that have a (doc_id, toxic) row in ``labels``, using only text features.

    Rows with a null label or id are ignored, and conflicting labels resolve to toxic. With no toxic examples, the
    model finds no passages and gives all texts the same score, which is 0.5 if there are no examples at all.
    """
    spark = docs.sparkSession
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labelled = _labelled_texts(
        docs, labels_by_doc.agg(F.max(col("toxic").cast("int") > 0).alias("toxic"))
    )
    deduped_labels, n_bytes = _deduplicate_labelled(labelled, scoring)
    examples = _labelled_texts(docs, deduped_labels)

    words = ShardedHashTable(
        Folder(spark, new_scratch_path(spark, "toxicity")).uri,
        n_bytes // _SHARD_BYTES + 1,
        2,
    )
    counts = examples.mapInArrow(
        partial(_count_words, scoring, words.n_shards), MESSAGE_SCHEMA
    )
    n_toxic, n_clean = collect_totals(
        reduce_counts(
            counts, words.n_shards, (1, 2), partial(_write_word_counts, words)
        )
    )["words"]
    model = ToxicityModel(scoring, words, (n_toxic + 1) / (n_toxic + n_clean + 2))

    scan = map_texts(partial(_scan, model), _SCAN_SCHEMA, col("text"), col("toxic"))
    scans = materialize_and_cleanup(
        examples.select("toxic", scan.alias("scan")).select("toxic", "scan.*")
    )
    excess = aggregate(
        "segments", lit(0.0), lambda acc, segment: acc + segment.score - scoring.floor
    )
    clean_totals = (
        scans.filter(~col("toxic"))
        .agg(F.sum("n_words"), F.sum(size("segments")), F.sum(excess))
        .first()
    )
    # Add-one smoothing keeps the distribution defined when clean texts have no segments.
    n_words, n_segments, total_excess = ((value or 0) + 1 for value in clean_totals)
    model = replace(model, rate=n_segments / n_words, decay=n_segments / total_excess)

    histogram = (
        _with_evidence(scans, model)
        .groupBy(F.round("evidence", 2), "toxic")
        .count()
        .collect()
    )
    intercept, slope = _fit_logistic(
        *np.array(sorted(histogram), float).reshape(-1, 3).T
    )
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score (the probability that the text is toxic) and significant passages, without a shuffle.

    A passage has start and end byte offsets, a score and an e_value. Tokenization ignores ASCII case and
    punctuation. A null or empty text has no passages and gets the zero-evidence score. Each row is scored in full and
    independently, so null or duplicate ids pass through, other columns are ignored and empty input gives no rows.
    When overlapping segments tie on score, the shortest is reported.
    """
    scan = map_texts(partial(_scan, model), _SCAN_SCHEMA, text_bytes())
    scans = _with_evidence(
        docs.select("doc_id", scan.alias("scan")).select("doc_id", "scan.*"), model
    )
    probability = 1 / (1 + exp(-model.intercept - model.slope * col("evidence")))
    return scans.select("doc_id", probability.alias("score"), "passages")


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments of a sequence as (start, end, score), in linear time.

    Each new segment looks up the nearest earlier one that starts at a lower cumulative sum. If that one also ends at
    a lower sum, the two are merged along with everything between. Segments store a back pointer to that predecessor,
    so the search does not revisit segments it has already skipped.
    """
    cumulative = np.cumsum(scores)
    positive_indices = np.flatnonzero(scores > 0)
    start_sums = np.where(positive_indices > 0, cumulative[positive_indices - 1], 0)
    segments: list[tuple[int, int, float, float, int]] = []
    for index, start_sum, end_sum in zip(
        positive_indices.tolist(),
        start_sums.tolist(),
        cumulative[positive_indices].tolist(),
    ):
        start, prev = index, len(segments) - 1
        while True:
            while prev >= 0 and segments[prev][2] >= start_sum:
                prev = segments[prev][4]
            if prev < 0 or segments[prev][3] >= end_sum:
                break
            start, _, start_sum, _, back_pointer = segments[prev]
            del segments[prev:]
            prev = back_pointer
        segments.append((start, index + 1, start_sum, end_sum, prev))
    return [
        (start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in segments
    ]


def _labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    labels = materialize_and_cleanup(labels)
    labels = broadcast(labels) if labels.count() <= MAX_BROADCAST_LABELS else labels
    return docs.select("doc_id", text_bytes().alias("text")).join(labels, "doc_id")


def _deduplicate_labelled(
    labelled: DataFrame, scoring: ScoringConfig
) -> tuple[DataFrame, int]:
    """Drop near-duplicates of retained documents. Return the remaining labels and the total input text size in bytes.

    For each of its LSH keys, a text is compared with the first text that shares that key, its label and its salt.
    Texts are ordered by hash, so where duplicates are numerous the first text is likely to be one of them.
    """
    key = struct(xxhash64("text").alias("check"), "doc_id").alias("key")
    lsh_keys = map_texts(_lsh_keys, "array<long>", col("text")).alias("marks")
    signatures = materialize_and_cleanup(
        labelled.select(key, "toxic", length("text").alias("n_bytes"), lsh_keys)
    )
    salt = pmod(xxhash64("key.doc_id"), lit(scoring.max_copies))
    bucket_key = ["toxic", "lane", "pos", "col"]
    entries = signatures.select("key", "toxic", salt.alias("lane"), posexplode("marks"))
    pairs = lookup_join(
        entries,
        entries.groupBy(bucket_key).agg(F.min("key").alias("first")),
        bucket_key,
    )
    pairs = materialize_and_cleanup(
        pairs.filter(col("key") != col("first")).select("key", "first").distinct()
    )

    candidate_ids = pairs.select(
        explode(array("key.doc_id", "first.doc_id")).alias("doc_id")
    ).distinct()
    texts = materialize_and_cleanup(
        _labelled_texts(labelled, candidate_ids).select(key, "text").distinct()
    )
    pairs = lookup_join(
        lookup_join(pairs, texts, ["key"]), texts.toDF("first", "first_text"), ["first"]
    )
    similarity = map_texts(
        _jaccard_similarities, "double", col("text"), col("first_text")
    ).alias("similarity")
    duplicates = materialize_and_cleanup(
        pairs.select("key", "first", similarity).filter(
            col("similarity") >= scoring.copy_similarity
        )
    )
    duplicates_to_drop = lookup_join(
        duplicates, duplicates.select(col("key").alias("first")), ["first"], "left_anti"
    )
    deduped_labels = (
        signatures.join(duplicates_to_drop, "key", "left_anti")
        .select("key.doc_id", "toxic")
        .distinct()
    )
    return deduped_labels, signatures.agg(F.sum("n_bytes")).first()[0] or 0


def _shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the five-word shingle hashes and each text's offsets into them. A shorter text counts as one shingle."""
    words = texts.words(NO_PUNCTUATION_TABLE)
    counts = np.maximum(words.counts - 4, 0)
    text_hashes = segment_sums(words.hashes.view(np.int64), words.bounds).view(
        np.uint64
    )
    hashes = np.insert(
        words.shingles(5)[1],
        lengths_to_offsets(counts)[:-1][counts == 0],
        text_hashes[counts == 0],
    )
    return hashes, lengths_to_offsets(np.maximum(counts, 1))


def _lsh_keys(texts: Texts) -> pa.Array:
    """Return each text's LSH keys: single MinHashes and bands of them.

    The bands still pair up duplicates when a partially overlapping text sorts first in a single-MinHash bucket.
    """
    shingles, offsets = _shingles(texts)
    minhashes = [
        np.minimum.reduceat(mix64(shingles + seed), offsets[:-1])
        for seed in range(_N_MARKS * _BAND_HASHES)
    ]
    bands = np.reshape(minhashes, (_BAND_HASHES, _N_MARKS, -1)).view(np.int64)
    return pa.array(
        np.vstack([bands[0], bands.sum(axis=0), bands.sum(axis=(0, 1))]).T.tolist(),
        pa.list_(pa.int64()),
    )


def _jaccard_similarities(texts: Texts, others: pa.Array) -> pa.Array:
    """Return the row-wise Jaccard similarity between the shingle sets of ``texts`` and ``others``."""

    def iter_shingle_sets(block: Texts) -> Iterator[set[int]]:
        shingles, offsets = _shingles(block)
        return (
            set(text_shingles.tolist())
            for text_shingles in np.split(shingles, offsets[1:-1])
        )

    other_sets = (
        shingles
        for _, block in iter_text_blocks(others)
        for shingles in iter_shingle_sets(block)
    )
    return pa.array(
        [
            len(left & right) / len(left | right)
            for left, right in zip(iter_shingle_sets(texts), other_sets)
        ],
        pa.float64(),
    )


class _DocumentTerms:
    """The distinct words of each text in a block. A word counts once per document, however often it occurs.

    ``places`` maps each token to its (document, word) entry. ``features`` holds the word hashes of all entries,
    followed by their stem hashes.
    """

    def __init__(self, scoring: ScoringConfig, texts: Texts):
        self.words = words = texts.words(NO_PUNCTUATION_TABLE)
        doc_indices = words.owners()
        unique_keys, self.places = unique_with_inverse(
            words.hashes + doc_indices.astype(np.uint64) * GOLDEN
        )
        token_indices = np.zeros(len(unique_keys), np.int64)
        token_indices[self.places] = np.arange(len(doc_indices))
        stems = texts.words(NO_PUNCTUATION_TABLE, scoring.stem_bytes).hashes
        self.features = np.concatenate(
            [words.hashes[token_indices], ~stems[token_indices]]
        )
        self.owners = np.tile(doc_indices[token_indices], 2)

    def own_counts(self) -> np.ndarray:
        """Return, for each feature, its own document's contribution to the feature's count."""
        _, inverse = unique_with_inverse(
            self.features + self.owners.astype(np.uint64) * GOLDEN
        )
        return np.bincount(inverse)[inverse]


def _count_words(
    scoring: ScoringConfig, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        for rows, texts in iter_text_blocks(batch["text"], _COUNTING_BYTES):
            terms = _DocumentTerms(scoring, texts)
            (unique_features, inverse), is_toxic = (
                unique_with_inverse(terms.features),
                labels[rows][terms.owners],
            )
            counts = [
                np.bincount(inverse[mask], minlength=len(unique_features))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield build_count_messages(Tally([unique_features], counts), n_shards)


def _write_word_counts(
    words: ShardedHashTable, shard: int, keys: np.ndarray, tally: Tally
) -> Iterator[pa.RecordBatch]:
    words.write_shard(shard, keys, tally.counts)
    yield build_totals_message(
        shard, "words", [column.sum() for column in tally.counts]
    )


def _log_odds(model: ToxicityModel, n_toxic: int, n_clean: int) -> float:
    """Return a word's log-odds ratio against the corpus, weighted by the posterior probability that it is a marker."""

    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(prior_toxic: float, prior_clean: float) -> float:
        return log_beta(prior_toxic + n_toxic, prior_clean + n_clean) - log_beta(
            prior_toxic, prior_clean
        )

    scoring = model.scoring
    base_rate = model.toxic_share
    if n_toxic <= base_rate * (n_toxic + n_clean):
        return 0.0
    prior_toxic, prior_clean = scoring.marker_prior
    neutral_loglik = log_likelihood(
        scoring.neutral_strength * base_rate, scoring.neutral_strength * (1 - base_rate)
    )
    neutral_odds = math.exp(
        min(neutral_loglik - log_likelihood(prior_toxic, prior_clean), 100)
    ) * (1 / scoring.marker_share - 1)
    return math.log(
        (n_toxic + prior_toxic) / (n_clean + prior_clean) * (1 - base_rate) / base_rate
    ) / (1 + neutral_odds)


def _scan(
    model: ToxicityModel, texts: Texts, own_labels: pa.Array | None = None
) -> pa.Array:
    """Return each text's word count and segments at or above the floor. ``own_labels`` enables leave-one-out scores."""
    terms = _DocumentTerms(model.scoring, texts)
    n_toxic, n_clean = model.words.find_words(terms.features)
    if own_labels is not None:
        is_toxic = own_labels.to_numpy(zero_copy_only=False)[terms.owners]
        own_counts = terms.own_counts()
        n_toxic = n_toxic - own_counts * is_toxic
        n_clean = n_clean - own_counts * ~is_toxic
    packed_counts, inverse = unique_with_inverse(n_toxic << 32 | n_clean)
    log_odds = np.array(
        [
            _log_odds(model, *divmod(packed, 1 << 32))
            for packed in packed_counts.tolist()
        ]
    )
    words = terms.words
    scores = (
        log_odds[inverse].reshape(2, -1).max(axis=0)[terms.places] - model.scoring.toll
    )

    segments = []
    for byte_offset, word_start, word_end in zip(
        texts.bounds, words.bounds, words.bounds[1:]
    ):
        segments.append(
            [
                (
                    words.starts[word_start + start] - byte_offset,
                    words.ends[word_start + end - 1] - byte_offset,
                    score,
                )
                for start, end, score in maximal_segments(scores[word_start:word_end])
                if score >= model.scoring.floor
            ]
        )
    return to_struct_array(
        n_words=words.counts, segments=pa.array(segments, pa.list_(_SEGMENT_TYPE))
    )


def _with_evidence(scans: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the significant ``passages`` and ``evidence`` = log(1 - log p), where p is the p-value for clean text.

    ``r`` passages whose surprisals (negative log E-values) sum to ``t`` have p = exp(-t) * t^(r-1) / (r! (r-1)!).
    The best segment alone gives p = 1 - exp(-E), even if it is not significant. The smaller p-value is used.
    """

    def surprisal(score: Column) -> Column:
        return model.decay * (score - model.scoring.floor) - log(
            model.rate * col("n_words")
        )

    with_e_values = transform(
        "segments",
        lambda segment: segment.withField("e_value", exp(-surprisal(segment.score))),
    )
    passages = F.filter(
        with_e_values, lambda passage: passage.e_value <= model.scoring.max_e_value
    )
    total_surprisal = aggregate(
        "passages", lit(0.0), lambda acc, passage: acc + surprisal(passage.score)
    )
    log_factors = transform(
        "passages",
        lambda _, index: when(index > 0, log(index) + log1p(index)).otherwise(0.0),
    )
    combined_neg_log_p = (
        total_surprisal
        - (size("passages") - 1) * log(total_surprisal)
        + aggregate(log_factors, lit(0.0), lambda acc, x: acc + x)
    )
    max_surprisal = surprisal(array_max("segments.score"))
    best_neg_log_p = greatest(max_surprisal, -log(-expm1(-exp(-max_surprisal))))
    evidence = log1p(greatest(combined_neg_log_p, best_neg_log_p, lit(0.0)))
    return scans.withColumn("passages", passages).withColumn("evidence", evidence)


def _fit_logistic(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope with damped Newton steps. A small L2 penalty keeps them finite on separable data."""
    l2_penalty = 0.05
    features = np.stack([np.ones_like(evidence), evidence])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(coefs @ features / 2)
        gradient = features @ (weights * (labels - probs)) - l2_penalty * coefs
        hessian = (
            features * weights * probs * (1 - probs)
        ) @ features.T + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs += step / max(1.0, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])
