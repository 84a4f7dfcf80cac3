"""Run a corpus pipeline with per-stage checkpoints, so an interruption loses only the stage in progress."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    count,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from termloom.llm.corpus import releasing_shuffles, text_bytes
from termloom.llm.jobs import read_corpus_table
from termloom.sinks.output import Output
from termloom.sources.tables import InputError

REPORT_TABLE = "stage_report"

# A stage name and a function that takes (spark, docs, input directory) and returns documents.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    output: Output,
    stages: Sequence[Stage],
    input_dir: str,
    side_tables: Sequence[str] = (),
    resume: bool = False,
) -> DataFrame:
    """Run the stages in order on the ``documents`` table and publish each result under its stage name.

    Each stage reads the previous stage's Parquet output. ``stage_report`` has one row per completed stage of the
    latest run: stage_no, stage, n_docs_in, n_docs, n_bytes (size of the output text) and input_stamp.

    With ``resume``, completed stages are skipped. Resuming fails if they are not a prefix of ``stages``, or if the
    ``documents`` or ``side_tables`` files have changed since that run. Changes to a stage's code are not detected.
    """
    spark = output.spark
    stage_names = [name for name, _ in stages]
    if len({*stage_names, REPORT_TABLE}) <= len(stage_names):
        raise ValueError(
            f"Stages need distinct names other than {REPORT_TABLE}: {stage_names}"
        )
    fingerprint = _hash_file_metadata(
        spark, [f"{input_dir}/{table}.parquet" for table in ("documents", *side_tables)]
    )
    n_finished = (
        _count_finished_stages(output, stage_names, fingerprint)
        if resume and REPORT_TABLE in output
        else 0
    )
    docs = (
        output.read(stage_names[n_finished - 1])
        if n_finished
        else read_corpus_table(spark, input_dir, "documents")
    )

    for stage_no, (name, stage) in enumerate(stages[n_finished:], n_finished + 1):
        observation = Observation()
        n_docs_in = docs.count()
        n_bytes = zeroifnull(F.sum(octet_length(text_bytes()))).alias("n_bytes")
        stage_df = stage(spark, docs, input_dir).observe(
            observation, count("*").alias("n_docs"), n_bytes
        )
        with output.release() as release, releasing_shuffles(spark):
            docs = release.write(name, stage_df)
            metrics = {
                "stage_no": stage_no,
                "n_docs_in": n_docs_in,
                **observation.get,
                "input_stamp": fingerprint,
            }
            report_df = spark.range(1, numPartitions=1).select(
                lit(name).alias("stage"),
                *[lit(value).cast("long").alias(key) for key, value in metrics.items()],
            )
            (release.write if stage_no == 1 else release.append)(
                REPORT_TABLE, report_df
            )
    return docs


def _hash_file_metadata(spark: SparkSession, paths: list[str]) -> int:
    """Hash the path, size and modification time of every file under ``paths`` without reading its contents."""
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return (
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )


def _count_finished_stages(
    output: Output, stage_names: list[str], fingerprint: int
) -> int:
    report = output.read(REPORT_TABLE).orderBy("stage_no").collect()
    finished = [row.stage for row in report]
    if finished != stage_names[: len(finished)]:
        raise InputError(
            f"Cannot resume in {output.folder.uri}: that run began with {', '.join(finished)}"
        )
    if any(row.input_stamp != fingerprint for row in report):
        raise InputError(
            f"Cannot resume in {output.folder.uri}: the input files have changed since that run"
        )
    return len(finished)
