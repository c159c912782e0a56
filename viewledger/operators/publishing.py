"""Channel publishing patterns and how they relate to views."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.metrics import mean_engagement, title_terms, video_count
from viewledger.functions.numbers import total
from viewledger.functions.times import days_between
from viewledger.operators.groups import SkewAwareGroups, skew_aware_join
from viewledger.operators.sequences import exact_medians, with_neighbours


def with_views_multiple(videos: DataFrame) -> DataFrame:
    """Add `multiple`: the video's views divided by its channel's mean, or null if the mean is 0."""
    channel_means = videos.groupBy("channel_id").agg(
        F.avg("views").alias("channel_mean")
    )
    multiple = F.try_divide("views", "channel_mean")
    return skew_aware_join(videos, channel_means, ["channel_id"]).withColumn(
        "multiple", multiple
    )


def upload_cadence(videos: DataFrame) -> DataFrame:
    """Return each channel's median and longest gap between uploads, and longest weekly streak."""
    uploads = videos.select("channel_id", "video_id", "published_at").dropna(
        subset="published_at"
    )
    channel_groups = SkewAwareGroups(uploads, ["channel_id"])
    gaps = with_neighbours(
        uploads, channel_groups, ["published_at", "video_id"], ["published_at"]
    ).select(
        "channel_id", days_between("previous.published_at", "published_at").alias("gap")
    )
    gap_stats = exact_medians(
        gaps,
        channel_groups,
        "gap",
        "median_gap_days",
        F.max("gap").alias("longest_gap_days"),
    )
    return (
        _weekly_streaks(uploads)
        .join(gap_stats, "channel_id", "left")
        .select(
            "channel_id", "video_count", *gap_stats.columns[1:], "longest_week_streak"
        )
    )


def publish_slot_performance(videos: DataFrame) -> DataFrame:
    """Aggregate views and engagement by UTC weekday (1 is Monday) and hour of publication."""
    slot_columns = {
        "weekday": F.weekday("published_at") + 1,
        "hour": F.hour("published_at"),
    }

    def with_publish_slot(df: DataFrame) -> DataFrame:
        return df.where(F.col("published_at").isNotNull()).withColumns(slot_columns)

    uploads = with_publish_slot(videos)
    medians = exact_medians(
        uploads, SkewAwareGroups(uploads, list(slot_columns)), "views", "median_views"
    )
    means = (
        with_publish_slot(with_views_multiple(videos))
        .groupBy(*slot_columns)
        .agg(
            video_count(),
            F.avg("multiple").alias("avg_views_multiple"),
            mean_engagement(),
        )
    )
    return means.join(medians, list(slot_columns)).select(
        *slot_columns,
        "video_count",
        "median_views",
        "avg_views_multiple",
        "avg_engagement_rate"
    )


def title_term_performance(videos: DataFrame) -> DataFrame:
    """Aggregate video performance by title term, relative to each channel's mean views."""
    video_terms = with_views_multiple(videos).withColumn(
        "term", F.explode(title_terms())
    )
    return video_terms.groupBy("term").agg(
        video_count(),
        F.count_distinct("channel_id").alias("channel_count"),
        total("views").alias("total_views"),
        F.avg("multiple").alias("avg_views_multiple"),
    )


def _weekly_streaks(uploads: DataFrame) -> DataFrame:
    # The Unix epoch was a Thursday, so adding 3 aligns weeks to Monday.
    week = F.floor((F.unix_date(F.to_date("published_at")) + 3) / 7)
    weekly_counts = uploads.groupBy("channel_id", week.alias("week")).agg(video_count())
    # Gaps and islands: consecutive weeks share `week - position`. One row per week keeps the
    # window partitions small.
    position = F.row_number().over(Window.partitionBy("channel_id").orderBy("week"))
    return (
        weekly_counts.withColumn("streak", F.col("week") - position)
        .groupBy("channel_id", "streak")
        .agg(F.sum("video_count").alias("videos"), F.count("*").alias("weeks"))
        .groupBy("channel_id")
        .agg(
            F.sum("videos").alias("video_count"),
            F.max("weeks").alias("longest_week_streak"),
        )
    )
