"""Metrics, log entries and outcomes for collection runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.metrics import control_totals
from viewledger.functions.times import seconds_between
from viewledger.operators.listings import count_listed_ids
from viewledger.operators.quota import DAILY_QUOTA, quota_usage
from viewledger.schemas import COLLECTION_KEY, RUN_LOG, column_types


def finished_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that the collector finished, with their duration as `elapsed_s`."""
    elapsed = seconds_between("collected_at", "finished_at")
    return runs.where(F.col("finished_at").isNotNull()).withColumn("elapsed_s", elapsed)


def run_log_entries(
    runs: DataFrame, readings: DataFrame, call_costs: DataFrame
) -> DataFrame:
    """Build a log entry with totals, API usage and duration for each finished run with readings.

    `readings` must already be deduplicated.
    """
    totals = readings.groupBy(*COLLECTION_KEY).agg(
        F.count("*").alias("videos_collected"), *control_totals()
    )
    log_entries = _with_usage(
        finished_runs(runs).join(totals, list(COLLECTION_KEY)), call_costs
    )
    return log_entries.select(*column_types(RUN_LOG))


def run_throughput(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute seconds per listed id for each finished run with at least one landed response."""
    listed_count = F.coalesce("ids_listed", F.lit(0))
    return (
        finished_runs(runs)
        .join(responses.select("run_id").distinct(), "run_id")
        .join(count_listed_ids(responses), "run_id", "left")
        .select(
            "run_id",
            "channel_id",
            "collected_at",
            "elapsed_s",
            listed_count.alias("ids_listed"),
            _seconds_per_video(listed_count).alias("seconds_per_video"),
        )
    )


def classify_runs(
    runs: DataFrame,
    run_diagnostics: DataFrame,
    videos: DataFrame,
    call_costs: DataFrame,
) -> DataFrame:
    """Add each run's `outcome` ('loaded' or a skip reason) and all report and run log metrics.

    An unknown run has a null channel. Unfinished or empty runs are skipped because loading them
    would erase their channel's snapshot.
    """
    totals = videos.groupBy("run_id").agg(
        F.count("*").alias("videos_collected"), *control_totals()
    )
    outcome = (
        F.when(F.col("channel_id").isNull(), "unknown_run")
        .when(~F.col("found").eqNullSafe(True), "channel_not_found")
        .when(F.col("finished_at").isNull(), "unfinished")
        .when(F.col("videos_collected").isNull(), "no_videos")
        .otherwise("loaded")
    )
    metrics = {
        "videos_loaded": F.when(is_loaded(), F.col("videos_collected")).otherwise(0),
        "seconds_per_video": _seconds_per_video(F.col("ids_listed")),
    }
    return (
        _with_usage(
            runs.join(run_diagnostics, "run_id").join(totals, "run_id", "left"),
            call_costs,
        )
        .withColumn("outcome", outcome)
        .withColumn("elapsed_s", seconds_between("collected_at", "finished_at"))
        .withColumns(metrics)
    )


def is_loaded() -> Column:
    return F.col("outcome") == "loaded"


def _seconds_per_video(listed_count: Column) -> Column:
    return F.col("elapsed_s") / F.greatest(listed_count, F.lit(1))


def _with_usage(runs: DataFrame, call_costs: DataFrame) -> DataFrame:
    zero_usage = {
        "api_calls": 0,
        "quota_used": 0,
        "quota_pct": 0,
        "quota_left": DAILY_QUOTA,
    }
    defaults = {
        name: F.when(F.isnull("api_calls"), value).otherwise(F.col(name))
        for name, value in {**zero_usage, "alert": "normal"}.items()
    }
    return runs.join(quota_usage(call_costs), "run_id", "left").withColumns(defaults)
