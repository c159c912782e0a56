"""Jobs that report on the collector's run time and API quota usage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators import quota, responses, runs
from viewledger.plans.defaults import AS_OF
from viewledger.schemas import COLLECTION_KEY, COUNTERS
from viewledger.sources.store import VideoStore, read_history, read_snapshot
from viewledger.sources.tables import read_responses, read_runs, read_table


def run_log(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Log each finished run in the history that is not yet logged, and return the full log."""
    log = VideoStore(spark, store_dir).run_log
    history = read_history(spark, tables_dir, store_dir)
    calls = _read_costed_calls(spark, tables_dir)
    readings = history.select(*COLLECTION_KEY, "video_id", *COUNTERS).distinct()
    log.append_new(runs.run_log_entries(read_runs(spark, tables_dir), readings, calls))
    return log.read()


def run_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute total and per-listed-video elapsed time for each run with landed responses."""
    return runs.run_throughput(
        read_runs(spark, tables_dir), read_responses(spark, tables_dir)
    )


def retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the stages with API failures, their outcomes and the calls wasted by retries."""
    return responses.retry_report(read_table(spark, tables_dir, "raw_responses"))


def call_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return deduplicated API calls with their cost in quota units."""
    return _read_costed_calls(spark, tables_dir).distinct()


def quota_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each run's share of the daily quota and its alert level."""
    return quota.quota_usage(_read_costed_calls(spark, tables_dir))


def daily_quota_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report daily quota usage per API key and when each alert threshold was reached."""
    return quota.daily_quota_by_key(_read_costed_calls(spark, tables_dir))


def refresh_plan(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Flag channels not collected for six months and estimate the quota needed to refresh them."""
    tracked = read_table(spark, tables_dir, "tracked_channels")
    videos = read_snapshot(spark, tables_dir, store_dir)
    return quota.refresh_plan(tracked, read_runs(spark, tables_dir), videos, as_of)


def _read_costed_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = read_table(spark, tables_dir, "api_calls")
    return quota.with_call_costs(calls, read_table(spark, tables_dir, "endpoint_costs"))
