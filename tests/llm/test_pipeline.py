"""Test the pipeline with one synthetic case per stage, and with edge-case and empty input."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, length, lit

import corpus_pipeline
from termloom import Output
from termloom.llm.cli import main
from termloom.session import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose

SCHEMA = "doc_id long, text string, lang string, source string"

_rng = random.Random(20)
PASSAGE = generate_prose(_rng, 51)
ITEM = generate_prose(_rng, 20)
LONG = generate_prose(_rng, 60_000)
UNIQUE_TEXTS = [generate_prose(_rng, 120) for _ in range(7)]
TEXTS = {
    10: f"Home | News | Contact\n{UNIQUE_TEXTS[0]}",
    11: LONG,
    12: f"{LONG} Edited.",
    13: f"{UNIQUE_TEXTS[1]}\n{PASSAGE}",
    14: f"{PASSAGE}\n{UNIQUE_TEXTS[2]}",
    15: f"{UNIQUE_TEXTS[3]} {ITEM} {UNIQUE_TEXTS[4]}",
    16: "Buy now. " * 60,
    None: UNIQUE_TEXTS[5],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, [ITEM, None], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    make_documents_df(spark, [], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_removes_only_its_target_content(spark, folder):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *TEXTS.items(),
        (17, UNIQUE_TEXTS[6]),
        (17, UNIQUE_TEXTS[6]),
    ]
    docs_df = make_documents_df(
        spark,
        [(*row, None, "big" if row[0] in (11, 12) else None) for row in rows],
        SCHEMA,
    )
    docs_df = input_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    expected = Counter(rows)
    changes = [
        (
            [*enumerate(EDGE_CASE_TEXTS), (10, TEXTS[10]), (16, TEXTS[16])],
            [(10, UNIQUE_TEXTS[0])],
        ),
        ([(12, TEXTS[12]), (17, UNIQUE_TEXTS[6])], []),
        ([(14, TEXTS[14])], [(14, UNIQUE_TEXTS[2])]),
        ([(15, TEXTS[15])], []),
    ]
    for (name, stage), (removed, added) in zip(corpus_pipeline.STAGES, changes):
        docs_df, expected = materialize(
            stage(spark, docs_df, folder)
        ), expected - Counter(removed) + Counter(added)
        assert docs_df.dtypes == input_df.dtypes, name
        assert Counter(collect_sorted_rows(docs_df, "doc_id", "text")) == expected, name
        assert docs_df.filter("n_chars != length(text)").isEmpty(), name

    copy_counts = Counter(
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.source_mixing(spark, docs_df, folder), "doc_id"
        )
    )
    assert copy_counts.pop(11) in (1, 2)
    assert copy_counts == dict.fromkeys([None, 10, 13, 14, 17], 2)


def test_stages_accept_string_ids_and_preserve_columns_with_conflicting_names(
    spark, folder
):
    rows = [
        (doc_id, text, "en", "web")
        for doc_id, text in zip(["page-a", "page-b", "7"], UNIQUE_TEXTS)
    ]
    docs_df = make_documents_df(
        spark, rows, SCHEMA.replace("doc_id long", "doc_id string")
    )
    docs_df = input_df = docs_df.withColumns(
        {"n_chars": array(lit(1)), "copy_no": lit("mine")}
    )
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert collect_sorted_rows(
            docs_df.select(input_df.columns).distinct()
        ) == collect_sorted_rows(input_df), name
    assert docs_df.columns[-1] == "copy_no_2"


def test_pipeline_handles_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_cli_publishes_output_under_job_name(spark, sample, tmp_path):
    main(["url_verdicts", "--input", sample, "--output", str(tmp_path)])
    published_df = Output(spark, str(tmp_path)).read("url_verdicts")
    assert published_df.count() == spark.read.parquet(f"{sample}/pages.parquet").count()
