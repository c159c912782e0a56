"""Jobs that compute changes over time from the history table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators import catalogues, growth, sketches
from viewledger.plans.defaults import PAST_SNAPSHOT_AT
from viewledger.sources.store import VideoStore, read_history


def view_gains(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each video's view, like and comment deltas between consecutive readings."""
    return growth.view_gains(read_history(spark, tables_dir, store_dir))


def half_year_gains(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each channel's views gained per half-year, prorated between collection times."""
    return growth.half_year_gains(read_history(spark, tables_dir, store_dir))


def trending_videos(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each month's 50 fastest-growing videos."""
    return growth.trending_videos(read_history(spark, tables_dir, store_dir))


def views_by_age(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Interpolate each video's views at 30, 90 and 365 days so old and new videos are comparable."""
    return growth.views_by_age(read_history(spark, tables_dir, store_dir))


def video_versions(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each video's title and thumbnail versions with validity intervals (SCD Type 2)."""
    versions = growth.video_versions(read_history(spark, tables_dir, store_dir))
    return VideoStore(spark, store_dir).publish("video_versions", versions)


def channel_growth(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Break down each channel's view growth by existing, added and removed videos."""
    return catalogues.channel_growth(read_history(spark, tables_dir, store_dir))


def snapshot_changes(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Detect videos that were added, removed or restored, or lost views, between collections."""
    return catalogues.snapshot_changes(read_history(spark, tables_dir, store_dir))


def snapshot_as_of(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    as_of: datetime = PAST_SNAPSHOT_AT,
) -> DataFrame:
    """Rebuild the point-in-time snapshot at `as_of` from the history."""
    return catalogues.snapshot_as_of(read_history(spark, tables_dir, store_dir), as_of)


def rank_movement(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report rank changes, entries and exits in each channel's top 50 at its latest collection."""
    return catalogues.rank_movement(read_history(spark, tables_dir, store_dir))


def approx_metric_quantiles(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate each counter's monthly median and upper percentiles as outlier-robust baselines."""
    return sketches.metric_quantiles(read_history(spark, tables_dir, store_dir))


def approx_distinct_videos(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish monthly sketches and use them to estimate distinct videos and channels per period."""
    monthly = sketches.monthly_sketches(read_history(spark, tables_dir, store_dir))
    stored = VideoStore(spark, store_dir).publish("monthly_sketches", monthly)
    return sketches.distinct_by_period(stored)
