"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of input tables, and processes the full
output of the previous stage. Cheap filters run first to reduce the input to the expensive stages.

Every stage accepts arbitrary rows. The first stage drops null and empty texts; later stages treat them as duplicates
of each other, match no passages or benchmark items in them, and exclude them from the mix. The second stage removes
duplicate rows, and ties are broken by the smallest doc_id. Rows with a null id or source are processed normally. Long
texts are not truncated, all other columns pass through regardless of name, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termloom.llm.corpus import repartition_if_small
from termloom.llm.decontamination import drop_contaminated
from termloom.llm.jobs import MIX_PARAMS, NEAR_DEDUP_PARAMS, read_corpus_table
from termloom.llm.mixing import mix_sources
from termloom.llm.passages import drop_repeated_passages
from termloom.llm.quality import filter_by_quality
from termloom.llm.simhash import drop_near_duplicates
from termloom.llm.stages import REPORT_TABLE, run_stages
from termloom.session import build_session
from termloom.sinks.output import Output


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are too short, too repetitive or mostly non-prose."""
    return filter_by_quality(repartition_if_small(docs))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(repartition_if_small(docs), **NEAR_DEDUP_PARAMS)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty."""
    return drop_repeated_passages(repartition_if_small(docs))


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(
        repartition_if_small(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target; ``copy_no`` distinguishes copies of a document."""
    return mix_sources(docs, **MIX_PARAMS)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result as Parquet for the next stage to read.

    Publishes each stage's output under the stage name, plus a ``stage_report`` of how much each retained. ``resume``
    continues an interrupted run after the last stage it completed in ``output_dir``.
    """
    return run_stages(Output(spark, output_dir), STAGES, sf_dir, ["benchmark"], resume)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the stage report."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="the folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="the folder to publish to")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that the last run there finished",
    )
    args = parser.parse_args(argv)

    spark = build_session()
    run(spark, args.input, args.output, args.resume)
    output = Output(spark, args.output)
    last_stage = STAGES[-1][0]
    output.read(REPORT_TABLE).orderBy("stage_no").drop("stage_no", "input_stamp").show(
        truncate=False
    )
    print(f"{last_stage}:", *output.paths(last_stage))


if __name__ == "__main__":
    main()
