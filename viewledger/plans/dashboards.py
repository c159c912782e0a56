"""Jobs that derive dashboard tables and publishing insights from the current snapshot."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators import dashboards, periods, publishing, tiers
from viewledger.sources.store import VideoStore, read_snapshot


def curated_videos(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish every video with its duration band, engagement rate, views per day and ranks."""
    curated = dashboards.curated_videos(read_snapshot(spark, tables_dir, store_dir))
    return VideoStore(spark, store_dir).publish("curated_videos", curated)


def dashboard_cube(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish a cube of pre-aggregated totals by channel, year and duration band."""
    cube = dashboards.dashboard_cube(read_snapshot(spark, tables_dir, store_dir))
    return VideoStore(spark, store_dir).publish("dashboard_cube", cube)


def period_comparison(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare each channel's uploads per year and half-year with the previous period."""
    return periods.period_comparison(read_snapshot(spark, tables_dir, store_dir))


def metric_correlation(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute pairwise correlations of views, likes and comments, per channel and overall."""
    return dashboards.metric_correlation(read_snapshot(spark, tables_dir, store_dir))


def scatter_sample(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return a weighted sample for plotting that still represents rare high-view videos."""
    return dashboards.scatter_sample(read_snapshot(spark, tables_dir, store_dir))


def upload_cadence(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarise each channel's gaps between uploads and its longest weekly streak."""
    return publishing.upload_cadence(read_snapshot(spark, tables_dir, store_dir))


def publish_slot_performance(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate video performance by weekday and hour of publication."""
    return publishing.publish_slot_performance(
        read_snapshot(spark, tables_dir, store_dir)
    )


def title_term_performance(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate video performance by title term."""
    return publishing.title_term_performance(
        read_snapshot(spark, tables_dir, store_dir)
    )


def viral_tiers(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign each video a tier by how many of its channel's viral thresholds it exceeds."""
    return tiers.viral_tiers(read_snapshot(spark, tables_dir, store_dir))
