"""The thirteen standard reports on the current snapshot, and their per-channel variants."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators import rankings, trends
from viewledger.plans.defaults import AS_OF
from viewledger.publication import publish_standard_reports
from viewledger.sources.store import VideoStore, read_snapshot

_PER_CHANNEL = ("channel_id",)


def top_viewed(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the 50 most viewed videos, with their durations and engagement rates."""
    return rankings.top_viewed(read_snapshot(spark, tables_dir, store_dir))


def top_liked(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the 50 most liked videos."""
    return rankings.top_liked(read_snapshot(spark, tables_dir, store_dir))


def top_commented(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the 50 most commented videos."""
    return rankings.top_commented(read_snapshot(spark, tables_dir, store_dir))


def top_overlap(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return videos in the top 100 by views, likes or comments, with a flag for each ranking."""
    return rankings.top_overlap(read_snapshot(spark, tables_dir, store_dir))


def top_engagement(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the top 50 videos by engagement rate among those with over 10,000 views."""
    return rankings.top_engagement(read_snapshot(spark, tables_dir, store_dir))


def viral_outliers(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the 50 most viewed videos among those with over twice the mean views or likes."""
    return rankings.viral_outliers(read_snapshot(spark, tables_dir, store_dir))


def metric_scatter(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return counts and rates of every video with over 1,000 views, for scatter plots."""
    return rankings.metric_scatter(read_snapshot(spark, tables_dir, store_dir))


def yearly_trend(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate video metrics by publication year."""
    return trends.yearly_trend(read_snapshot(spark, tables_dir, store_dir))


def monthly_trend(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Aggregate video metrics by publication month for the last two years."""
    return trends.monthly_trend(read_snapshot(spark, tables_dir, store_dir), as_of)


def duration_bands(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate video metrics by duration band: under 30, 30 to 60, and over 60 minutes."""
    return trends.duration_bands(read_snapshot(spark, tables_dir, store_dir))


def first_vs_last(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare the average metrics of the ten newest and ten oldest videos."""
    return trends.first_vs_last(read_snapshot(spark, tables_dir, store_dir))


def channel_kpis(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return one row of KPIs for the whole snapshot."""
    return trends.channel_kpis(read_snapshot(spark, tables_dir, store_dir), as_of)


def publishing_growth(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the month-over-month change in upload count for the latest 24 active months."""
    return trends.publishing_growth(read_snapshot(spark, tables_dir, store_dir))


def rankings_by_channel(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return four top-50 rankings per channel: views, likes, comments and engagement."""
    return rankings.rankings_by_channel(read_snapshot(spark, tables_dir, store_dir))


def viral_outliers_by_channel(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find viral outliers against per-channel baselines, so large channels do not dominate."""
    viral_df = rankings.viral_outliers(
        read_snapshot(spark, tables_dir, store_dir), by=_PER_CHANNEL
    )
    return viral_df.drop("title", "published_at", "comments", "thumbnail_url")


def kpis_by_channel(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return one row of KPIs per channel."""
    videos_df = read_snapshot(spark, tables_dir, store_dir)
    return trends.channel_kpis(videos_df, as_of, by=_PER_CHANNEL)


def first_vs_last_by_channel(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare the average metrics of each channel's ten newest and ten oldest videos."""
    return trends.first_vs_last(
        read_snapshot(spark, tables_dir, store_dir), by=_PER_CHANNEL
    )


def publishing_growth_by_channel(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each channel's month-over-month change in upload count."""
    return trends.publishing_growth(
        read_snapshot(spark, tables_dir, store_dir), by=_PER_CHANNEL
    )


def publish_reports(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the thirteen reports on the store's snapshot and return a manifest of the tables."""
    store = VideoStore(spark, store_dir, tables_dir)
    return publish_standard_reports(store.snapshot.read(), as_of, store)
