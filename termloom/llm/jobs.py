"""Jobs that run each corpus operator on a folder of tables with production settings."""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    try_sum,
)

from termloom.llm.codebooks import encode_vectors, train_codebooks
from termloom.llm.corpus import repartition_if_small, materialize_and_cleanup
from termloom.llm.decontamination import find_contamination
from termloom.llm.language_model import score_texts, train_language_model
from termloom.llm.mixing import plan_mix
from termloom.llm.neighbours import build_index, nearest_neighbours
from termloom.llm.passages import find_repeated_passages
from termloom.llm.phrases import collocations, frequent_phrases
from termloom.llm.quality import assess_quality
from termloom.llm.simhash import find_near_duplicate_groups
from termloom.llm.suffixes import remove_repeated_bytes
from termloom.llm.token_counts import count_tokens
from termloom.llm.toxicity import score_toxicity, train_toxicity
from termloom.llm.urls import ALLOW, BLOCK, BLOCKLIST_RULES, UrlRule, classify_urls
from termloom.operators.skew import lookup_join

# Source weights cycle through 3, 1 and 2. The budget is 150% of the total word count, with at most two epochs per source.
MIX_PARAMS = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}

SITE_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

_RULE_ROWS = ", ".join(
    f"({tier}, '{rule.verdict}', '{rule.host}', '{rule.path}')"
    for tier, rules in enumerate([SITE_RULES, BLOCKLIST_RULES])
    for rule in rules
)

# DuckDB SQL equivalent of url_verdicts that evaluates every rule against every page.
URL_VERDICTS_SQL = f"""
WITH rules (tier, verdict, host, path) AS (VALUES {_RULE_ROWS}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     '{ascii_uppercase}', '{ascii_lowercase}') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, CASE WHEN tier = 0 THEN r.host || r.path END AS rule,
       coalesce(r.verdict, 'allow') AS verdict, CASE WHEN tier = 1 THEN r.host || r.path END AS pattern
FROM urls u LEFT JOIN rules r ON ('.' || u.host) GLOB ('*.' || r.host) AND u.path GLOB (r.path || '*')
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY tier, length(r.host || r.path) DESC, r.verdict DESC, r.host || r.path
) = 1
"""

NEAR_DEDUP_PARAMS = {"shingle_words": 4, "max_distance": 4}

MIN_REPEAT_BYTES = 200

TOXICITY_THRESHOLD = 0.7

TOKENIZER_FILE = "piece_bpe_32k.model"

# Embeddings whose id is a multiple of this are used as nearest-neighbour queries.
QUERY_STEP = 100


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` from a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, folder, "documents"))


def _fold_id(n_folds: int) -> Column:
    """Assign a fold from the document id alone, so the split stays stable as the corpus grows."""
    return crc32(col("doc_id").cast("string")) % n_folds


def _total_span_bytes(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix so that each source meets its target."""
    return plan_mix(read_corpus_table(spark, folder, "documents"), **MIX_PARAMS)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest site rule matching its URL, falling back to the blocklist patterns."""
    return classify_urls(read_corpus_table(spark, folder, "pages"), SITE_RULES)


def perplexity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a trigram model on nine folds of the documents and score all ten, to distinguish prose from noise."""
    docs = _read_documents(spark, folder)
    held_out = _fold_id(10) == 0
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics, the lines removed by cleaning, and whether the document is kept."""
    return assess_quality(_read_documents(spark, folder)).drop("clean_text")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, folder), **NEAR_DEDUP_PARAMS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Count each document's tokens. By default, the tokenizer model is loaded from ``$TOKENIZER_DIR``."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(_read_documents(spark, folder), model_path)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List each document that contains a benchmark item, with the item and the amount of overlap."""
    return find_contamination(
        _read_documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, returning the remaining text and a summary of the removals."""
    return find_repeated_passages(_read_documents(spark, folder)).select(
        "doc_id",
        (size("spans") > 0).alias("has_repeats"),
        size("spans").cast("long").alias("n_spans"),
        _total_span_bytes("spans").alias("n_removed"),
        array_sort(array_distinct("spans.source_id")).alias("source_doc_ids"),
        "text",
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many bytes of each document are in long duplicate substrings, with a digest of the remaining bytes."""
    return remove_repeated_bytes(
        _read_documents(spark, folder), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_bytes("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity classifier on the labels from two of three folds, and score every document."""
    docs = _read_documents(spark, folder)
    held_out = _fold_id(3) == 1
    model = train_toxicity(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").cast("long").alias("n_passages"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours of every hundredth vector, excluding itself."""
    embeddings = repartition_if_small(read_corpus_table(spark, folder, "embeddings"))
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % QUERY_STEP == 0)
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize each embedding to eight bytes, and report the quantization error per vector and in total per label."""
    embeddings = read_corpus_table(spark, folder, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = train_codebooks(embeddings)
    # Wrap the label in an array to make the join key null-safe.
    label = array("row.label").alias("label")
    encoded = materialize_and_cleanup(
        encode_vectors(embeddings, codebooks).select(
            "row.vec_id", label, "code", "error"
        )
    )
    label_errors = encoded.groupBy("label").agg(try_sum("error").alias("label_error"))
    return lookup_join(encoded, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2000 collocations per language, ranked by association strength."""
    return collocations(frequent_phrases(_read_documents(spark, folder)))
