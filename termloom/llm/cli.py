"""Run a corpus job from the command line."""

import argparse
from collections.abc import Sequence

from termloom.llm import jobs
from termloom.session import build_session
from termloom.sinks.output import Output

JOBS = (
    jobs.url_verdicts,
    jobs.quality_report,
    jobs.perplexity_scores,
    jobs.toxicity_scores,
    jobs.near_copies,
    jobs.repeated_passages,
    jobs.repeated_bytes,
    jobs.benchmark_leaks,
    jobs.token_counts,
    jobs.source_mix,
    jobs.top_collocations,
    jobs.similar_vectors,
    jobs.vector_codes,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and publish its result as a table named after it."""
    parser = argparse.ArgumentParser(prog="termloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="the folder that holds NAME.parquet for each input table",
        )
        subparser.add_argument(
            "--output", required=True, help="the folder to publish to"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = build_session()
    with Output(spark, args.output).release() as release:
        release.write(args.name, args.job(spark, args.input))
    print(f"{args.name}:", *release.paths(args.name))
