"""Ranking reports over the video snapshot.

Each takes `by`, the grouping columns: `by=["channel_id"]` computes the report independently for
every channel. Hidden (null) counters rank last, and ties are broken by ascending video id.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.durations import duration_text
from viewledger.functions.metrics import (
    PLOT_MIN_VIEWS,
    RANKING_MIN_VIEWS,
    VIRAL_FACTOR,
    comment_rate,
    engagement_rate,
    like_rate,
)
from viewledger.functions.numbers import as_double, rounded_ratio
from viewledger.operators.groups import skew_aware_join
from viewledger.operators.selection import numbered_top_k, top_k
from viewledger.schemas import COUNTERS

DEFAULT_TOP_K = 50

_BASE_COLUMNS = ("video_id", "title", "published_at")


def ranking_order(metric: str) -> list[Column]:
    return [F.desc_nulls_last(metric), F.asc("video_id")]


def top_viewed(
    videos: DataFrame, k: int = DEFAULT_TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return the most viewed videos with their duration and like, comment and engagement rates."""
    return top_k(videos, ranking_order("views"), k, by).select(
        *by,
        *_BASE_COLUMNS,
        *COUNTERS,
        duration_text("duration_s").alias("duration_text"),
        "thumbnail_url",
        like_rate(),
        comment_rate(),
        engagement_rate(),
    )


def top_liked(
    videos: DataFrame, k: int = DEFAULT_TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return the most liked videos with their likes per 100 views."""
    return top_k(videos, ranking_order("likes"), k, by).select(
        *by, *_BASE_COLUMNS, "likes", "views", "comments", "thumbnail_url", like_rate()
    )


def top_commented(
    videos: DataFrame, k: int = DEFAULT_TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return the most commented videos with their comments per 100 views."""
    return top_k(videos, ranking_order("comments"), k, by).select(
        *by,
        *_BASE_COLUMNS,
        "comments",
        "views",
        "likes",
        "thumbnail_url",
        comment_rate(),
    )


def top_engagement(
    videos: DataFrame,
    k: int = DEFAULT_TOP_K,
    min_views: int = RANKING_MIN_VIEWS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top videos above `min_views`, ranked by engagement rate as rounded for display."""
    eligible_videos = videos.where(F.col("views") > min_views).select(
        *by, *_BASE_COLUMNS, *COUNTERS, "thumbnail_url", engagement_rate()
    )
    top_videos = top_k(eligible_videos, ranking_order("engagement_rate"), k, by)
    return top_videos.select("*", like_rate(), comment_rate())


def top_overlap(videos: DataFrame, k: int = 100, by: Sequence[str] = ()) -> DataFrame:
    """Return videos in the top `k` by views, likes or comments, with a flag for each ranking.

    The rankings use only ids and counters; titles are then read once for all three.
    """
    join_keys = [*by, "video_id"]
    rankings = [
        top_k(videos, ranking_order(counter), k, by).select(
            *join_keys, F.lit(counter).alias("list")
        )
        for counter in COUNTERS
    ]
    flags = [
        F.bool_or(F.col("list") == name).alias(f"in_top_{name}") for name in COUNTERS
    ]
    membership = reduce(DataFrame.unionByName, rankings).groupBy(*join_keys).agg(*flags)
    columns = [
        *join_keys,
        "title",
        *COUNTERS,
        "thumbnail_url",
        *membership.columns[len(join_keys) :],
    ]
    if by:
        return (
            videos.join(membership, join_keys)
            .select(*columns)
            .orderBy(*by, *ranking_order("views"))
        )
    # At most 3 * k videos qualify, so they can be broadcast, and sorted without a shuffle.
    enriched = videos.join(F.broadcast(membership), join_keys).select(*columns)
    return top_k(enriched, ranking_order("views"), len(rankings) * k)


def metric_scatter(
    videos: DataFrame, min_views: int = PLOT_MIN_VIEWS, by: Sequence[str] = ()
) -> DataFrame:
    """Return every video above `min_views` with its counters and rates, most viewed first."""
    return (
        videos.where(F.col("views") > min_views)
        .orderBy(*by, *ranking_order("views"))
        .select(
            *by,
            "video_id",
            "title",
            *COUNTERS,
            like_rate(),
            comment_rate(),
            "thumbnail_url",
        )
    )


def viral_outliers(
    videos: DataFrame,
    k: int = DEFAULT_TOP_K,
    factor: float = VIRAL_FACTOR,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the most viewed videos whose views or likes exceed `factor` times the mean.

    With `by`, means are computed per group and each row gets a `position` within its group.
    """
    metrics = ("views", "likes")
    # Keep means as sum and count to avoid division rounding errors in comparisons and multiples.
    baseline = F.struct(
        *[F.sum(as_double(counter)).alias(f"{counter}_sum") for counter in metrics],
        *[F.count(counter).alias(f"{counter}_count") for counter in metrics],
    )
    baselines = videos.groupBy(*by).agg(baseline.alias("norm"))
    scaled = {
        counter: as_double(counter) * F.col(f"norm.{counter}_count")
        for counter in metrics
    }
    sums = {counter: F.col(f"norm.{counter}_sum") for counter in metrics}
    is_views_outlier, is_likes_outlier = (
        scaled[name] > sums[name] * factor for name in metrics
    )
    is_viral = is_views_outlier | is_likes_outlier
    columns = [
        *_BASE_COLUMNS,
        *COUNTERS,
        "thumbnail_url",
        *[
            rounded_ratio(scaled[name], sums[name], 2).alias(f"{name}_multiple")
            for name in metrics
        ],
    ]
    if not by:
        viral_videos = videos.withColumn("norm", baselines.scalar()).where(is_viral)
        return top_k(viral_videos, ranking_order("views"), k).select(*columns)
    viral_videos = skew_aware_join(videos, baselines, by).where(is_viral)
    return numbered_top_k(viral_videos, ranking_order("views"), k, by).select(
        *by, "position", *columns
    )


def rankings_by_channel(
    videos: DataFrame, k: int = DEFAULT_TOP_K, min_views: int = RANKING_MIN_VIEWS
) -> DataFrame:
    """Return each channel's top `k` videos by views, likes, comments and engagement."""

    def metric_struct(metric: str, value: Column, counter: Column) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            value.alias("metric_value"),
            counter.cast("bigint").alias("counter"),
        )

    metric_structs = [
        metric_struct(counter, as_double(counter), F.col(counter))
        for counter in COUNTERS
    ]
    metric_structs.append(metric_struct("engagement", engagement_rate(), F.lit(None)))
    join_keys = ["channel_id", "video_id"]
    candidates = videos.select(
        *join_keys, "views", F.inline(F.array(*metric_structs))
    ).where((F.col("metric") != "engagement") | (F.col("views") > min_views))
    # Sort by the bigint counter first because a double loses precision for very large counters.
    order_by = [F.desc_nulls_last("counter"), *ranking_order("metric_value")]
    ranked = numbered_top_k(candidates, order_by, k, ["channel_id", "metric"])
    # Join titles after ranking to avoid carrying each one through the sort four times.
    return ranked.join(videos.select(*join_keys, "title"), join_keys).select(
        "channel_id", "metric", "position", "video_id", "title", "metric_value"
    )
