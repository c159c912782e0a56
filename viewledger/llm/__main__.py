"""Run one corpus job and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from viewledger.llm import jobs
from viewledger.session import build_session

_JOBS = (
    jobs.quality_verdicts,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.license_scan,
    jobs.fingerprints,
    jobs.near_duplicates,
    jobs.source_mix,
    jobs.token_counts,
    jobs.encoding_digests,
    jobs.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("viewledger.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        command = commands.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        command.add_argument(
            "--tables", required=True, help="folder of documents and labels"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        command.set_defaults(job=job)
    options = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    if "output_dir" in inspect.signature(options.job).parameters:
        options.job(spark, options.tables, output_dir=options.output)
    else:
        options.job(spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
