"""Build and publish the thirteen standard reports."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.concurrency import run_concurrently
from viewledger.functions.numbers import total
from viewledger.operators import rankings, trends
from viewledger.sources.store import VideoStore


def standard_reports(videos: DataFrame, as_of: datetime) -> dict[str, DataFrame]:
    """Return the standard reports keyed by name, all built from the same snapshot."""
    return {
        "top_viewed": rankings.top_viewed(videos),
        "top_liked": rankings.top_liked(videos),
        "top_commented": rankings.top_commented(videos),
        "top_overlap": rankings.top_overlap(videos),
        "top_engagement": rankings.top_engagement(videos),
        "yearly_trend": trends.yearly_trend(videos),
        "monthly_trend": trends.monthly_trend(videos, as_of),
        "duration_bands": trends.duration_bands(videos),
        "first_vs_last": trends.first_vs_last(videos),
        "viral_outliers": rankings.viral_outliers(videos),
        "channel_kpis": trends.channel_kpis(videos, as_of),
        "metric_scatter": rankings.metric_scatter(videos),
        "publishing_growth": trends.publishing_growth(videos),
    }


def publish_standard_reports(
    videos: DataFrame, as_of: datetime, store: VideoStore
) -> DataFrame:
    """Publish each report as a table and SQL view, and return control totals read from them."""
    reports = standard_reports(videos, as_of)
    write_tasks = [
        partial(store.publish, name, report) for name, report in reports.items()
    ]
    tables = run_concurrently(store.spark, *write_tasks)
    return reduce(DataFrame.unionByName, map(_control_totals, reports, tables))


def _control_totals(name: str, table: DataFrame) -> DataFrame:
    views_col = next(
        (col for col in table.columns if col in ("views", "total_views")), None
    )
    return table.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        total(views_col or F.lit(None).cast("bigint")).alias("views_sum"),
    )
