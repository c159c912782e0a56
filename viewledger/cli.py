"""The command line: run a job, follow a stream, or query the store with SQL."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators.validation import InvalidInput
from viewledger.plans.catalog import JOBS
from viewledger.refresh import NoRunsLoadedError
from viewledger.session import build_session
from viewledger.sources.csv_files import csv_writer
from viewledger.sources.store import VideoStore
from viewledger.streaming.catalog import LIVE_TABLES, open_live_table

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code.

    Exit codes: 0 on success, 1 on failure, 3 for invalid input, 4 if a refresh rejected every run.
    """
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewledger").setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except InvalidInput as error:
        logger.error("nothing was written: %s", error)
        return 3
    except NoRunsLoadedError as error:
        logger.error("%s", error)
        error.report.show(options.show)
        return 4
    except Exception:
        logger.exception("%s failed", options.name)
        return 1
    return 0


def _run_job(spark: SparkSession, options: Namespace) -> None:
    job = JOBS[options.name]
    job_params = inspect.signature(job).parameters
    kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in job_params and value
    }
    _output_result(job(spark, **kwargs), options)


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    VideoStore(spark, options.store_dir, options.tables_dir).create_views()
    _output_result(spark.sql(options.statement), options)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    dirs = options.tables_dir, options.store_dir
    live_table = open_live_table(spark, options.table, *dirs, options.input_format)
    if options.every:
        live_table.start(processingTime=options.every).awaitTermination()
    else:
        live_table.catch_up()
    _output_result(live_table.read(), options)


def _output_result(result_df: DataFrame, options: Namespace) -> None:
    if options.output is None:
        result_df.show(options.show)
    elif options.format == "csv":
        csv_writer(result_df).csv(options.output)
    else:
        result_df.write.parquet(options.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("viewledger", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, needs_store: bool = False
    ) -> ArgumentParser:
        command = commands.add_parser(
            name, help=summary.splitlines()[0], description=summary
        )
        option = command.add_argument
        option(
            "--tables",
            dest="tables_dir",
            required=True,
            help="folder of the input tables",
        )
        store_help = (
            "folder of the store; without it, nothing that the job writes is kept"
        )
        option("--store", dest="store_dir", required=needs_store, help=store_help)
        option(
            "--output",
            help="new folder for the whole result, instead of showing its start",
        )
        option(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="format of --output",
        )
        option("--show", type=int, default=50, help="rows to show without --output")
        return command

    iso_time = datetime.fromisoformat
    now = datetime.now(UTC)
    for name, job in JOBS.items():
        command = add_command(name, inspect.getdoc(job))
        command.set_defaults(command=_run_job, must_load=True)
        job_params = inspect.signature(job).parameters
        if "as_of" in job_params:
            command.add_argument(
                "--as-of", type=iso_time, default=now, help="ISO time; default: now"
            )
        if "cutoff" in job_params:
            command.add_argument(
                "--cutoff", type=iso_time, help="end of the training period"
            )
        if "landing_dir" in job_params:
            command.add_argument(
                "--landing", dest="landing_dir", help="folder of JSON lines"
            )

    sql = add_command(
        "sql", "Query the snapshot, history, run log, report and published tables."
    )
    sql.add_argument("statement")
    sql.set_defaults(command=_run_sql)

    follow = add_command(
        "follow", "Bring a live table up to date with its inbox.", needs_store=True
    )
    follow.add_argument("table", choices=LIVE_TABLES)
    follow.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    follow.add_argument(
        "--input-format", choices=["parquet", "json"], default="parquet"
    )
    follow.set_defaults(command=_run_stream)
    return parser
