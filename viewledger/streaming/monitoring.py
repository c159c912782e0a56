"""Live tables for monitoring the collector.

These jobs use no watermark: rows are included and deduplicated no matter how late they arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.numbers import percent
from viewledger.operators.quota import with_call_costs, usage_aggregates
from viewledger.operators.reconciliation import id_occurrences
from viewledger.operators.responses import (
    HTTP_OK,
    HTTP_QUOTA_EXCEEDED,
    PLAYLIST_ITEMS,
    VIDEOS,
)
from viewledger.streaming.live import LiveTable, build_summary_table


def quota_alerts(calls: DataFrame, folder: str, prices: DataFrame) -> LiveTable:
    """Track quota usage and alert level per API key and UTC day."""
    group_keys = ["key_id", "call_date"]

    def aggregate_usage(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(*usage_aggregates()).drop("quota_left")

    call_costs = with_call_costs(calls, prices).select("call_id", *group_keys, "cost")
    return build_summary_table(
        call_costs, folder, "call_date", group_keys, aggregate_usage
    )


def run_progress(responses: DataFrame, folder: str) -> LiveTable:
    """Track how many of each run's listed video IDs have details, regardless of arrival order."""

    def aggregate_progress(df: DataFrame) -> DataFrame:
        video_status = df.groupBy("run_id", "video_id").agg(
            F.bool_or("listed").alias("listed"), F.count("*").alias("sides")
        )
        listed_count = F.count_if("listed")
        fetched_count = F.count_if(F.col("sides") == 2)
        return video_status.groupBy("run_id").agg(
            listed_count.alias("listed"),
            fetched_count.alias("fetched"),
            (listed_count - fetched_count).alias("pending"),
            (F.count("*") - listed_count).alias("unlisted"),
            percent(fetched_count, listed_count).alias("progress_pct"),
        )

    occurrences = id_occurrences(responses, PLAYLIST_ITEMS, VIDEOS).drop(
        "response_id", "item_pos"
    )
    return build_summary_table(
        occurrences, folder, "run_id", ["run_id"], aggregate_progress
    )


def error_windows(
    responses: DataFrame, folder: str, length: str = "1 hour", slide: str = "15 minutes"
) -> LiveTable:
    """Count responses, failures and quota-exceeded errors per endpoint over a sliding window."""
    group_keys = ["window_start", "endpoint"]
    status = F.col("http_status")

    def aggregate_errors(df: DataFrame) -> DataFrame:
        failure_count = F.count_if(status != HTTP_OK)
        return df.groupBy(*group_keys).agg(
            F.count("*").alias("responses"),
            failure_count.alias("failures"),
            F.count_if(status == HTTP_QUOTA_EXCEEDED).alias("quota_refusals"),
            percent(failure_count, F.count("*")).alias("failure_pct"),
        )

    windowed = responses.withColumn(
        "window_start", F.window("received_at", length, slide)["start"]
    )
    outcomes = windowed.select(
        F.to_date("window_start").alias("day"), *group_keys, "response_id", status
    )
    return build_summary_table(outcomes, folder, "day", group_keys, aggregate_errors)
