"""Changes in each channel's video catalogue between consecutive collections."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.metrics import video_count
from viewledger.functions.numbers import (
    grand_total,
    descending_sort_key,
    subtotal,
    total,
)
from viewledger.functions.times import time_literal
from viewledger.operators.groups import SkewAwareGroups, skew_aware_join
from viewledger.operators.growth import consecutive_readings
from viewledger.operators.rankings import DEFAULT_TOP_K
from viewledger.operators.selection import numbered_top_k
from viewledger.operators.sequences import with_neighbours, with_position
from viewledger.schemas import COLLECTION_KEY
from viewledger.sources.files import materialize

_CHANNEL_VIDEO_KEY = ("channel_id", "video_id")


def latest_collections(history: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each channel's latest collection."""
    latest = history.groupBy("channel_id").agg(
        F.max("collected_at").alias("collected_at")
    )
    return (
        skew_aware_join(history, latest, COLLECTION_KEY, "left_semi")
        .select(*history.columns)
        .distinct()
    )


def snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot, which can be used as input to any report."""
    return latest_collections(
        history.where(F.col("collected_at") <= time_literal(as_of))
    )


def channel_growth(history: DataFrame) -> DataFrame:
    """Return total views per collection, with the change split by retained, added and removed videos.

    Videos are aggregated by the timestamp of their previous reading. The most recent group holds
    the retained videos if its timestamp matches the previous collection. Added and removed views
    are then derived from the two collection totals, which avoids a self-join.
    """
    by_previous_reading = (
        consecutive_readings(history, keys=_CHANNEL_VIDEO_KEY)
        .groupBy(*COLLECTION_KEY, F.col("previous.collected_at").alias("seen_at"))
        .agg(
            video_count(),
            subtotal("views").alias("now"),
            total("previous.views").alias("then"),
        )
    )
    collections = by_previous_reading.groupBy(*COLLECTION_KEY).agg(
        F.sum("video_count").alias("video_count"),
        grand_total("now").alias("total_views"),
        F.max("seen_at").alias("seen_at"),
        F.max_by("now.sum", "seen_at").alias("now"),
        F.max_by("then", "seen_at").alias("then"),
    )
    with_adjacent = _with_adjacent_collections(collections, "total_views")

    previous_at = F.col("previous.collected_at")
    previous_total = F.col("previous.total_views")
    retained_views, prev_retained_views = (
        F.when(F.col("seen_at") == previous_at, F.col(name)).when(
            previous_at.isNotNull(), 0
        )
        for name in ("now", "then")
    )
    return with_adjacent.select(
        *COLLECTION_KEY,
        "video_count",
        "total_views",
        previous_at.alias("prev_collected_at"),
        F.try_subtract(retained_views, prev_retained_views).alias("kept_views_gained"),
        F.try_subtract("total_views", retained_views).alias("added_views"),
        F.try_subtract(previous_total, prev_retained_views).alias("removed_views"),
        F.try_subtract("total_views", previous_total).alias("views_change"),
    )


def snapshot_changes(history: DataFrame) -> DataFrame:
    """Return video change events: 'added', 'returned', 'removed' or 'views_fell'."""
    timeline = _with_adjacent_collections(
        history.select(*COLLECTION_KEY).distinct()
    ).select(
        *COLLECTION_KEY,
        F.col("previous.collected_at").alias("before"),
        F.col("next.collected_at").alias("after"),
    )
    with_timeline = skew_aware_join(history, timeline, COLLECTION_KEY)
    readings = consecutive_readings(
        with_timeline, carried=["before", "after"], keys=_CHANNEL_VIDEO_KEY
    )
    previous_at = F.col("before")
    next_at = F.col("after")
    views = F.col("views")
    is_retained = F.col("previous.collected_at") == previous_at
    current_event = F.struct(
        F.col("collected_at"),
        F.when(previous_at.isNull(), None)
        .when(F.col("previous").isNull(), "added")
        .when(~is_retained, "returned")
        .when(views < F.col("previous.views"), "views_fell")
        .alias("change"),
        F.when(is_retained, F.col("previous.views")).alias("prev_views"),
        views,
    )
    is_removed_next = next_at.isNotNull() & ~F.col("next.collected_at").eqNullSafe(
        next_at
    )
    removal_event = F.struct(
        next_at.alias("collected_at"),
        F.when(is_removed_next, "removed").alias("change"),
        views.alias("prev_views"),
        F.lit(None).cast("bigint").alias("views"),
    )
    return (
        readings.select(
            *_CHANNEL_VIDEO_KEY, F.inline(F.array(current_event, removal_event))
        )
        .where(F.col("change").isNotNull())
        .select(*COLLECTION_KEY, "video_id", "change", "prev_views", "views")
    )


def rank_movement(history: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Compare each channel's top `k` videos by views between its last two collections."""
    collections = history.select(*COLLECTION_KEY).distinct()
    last_two = (
        numbered_top_k(collections, [F.desc("collected_at")], 2, ["channel_id"])
        .groupBy("channel_id")
        .agg(F.sort_array(F.collect_list("collected_at")).alias("times"))
        .where(F.size("times") == 2)
        .select("channel_id", F.posexplode("times").alias("is_latest", "collected_at"))
    )
    projected = history.select(*COLLECTION_KEY, "video_id", "views")
    readings = skew_aware_join(projected, last_two, COLLECTION_KEY)
    groups = SkewAwareGroups(history, COLLECTION_KEY)
    order_by = [descending_sort_key("views"), "video_id"]
    ranked = with_position(
        groups.distinct(readings, *order_by), groups, order_by, "rank"
    )
    positions = ranked.groupBy(*_CHANNEL_VIDEO_KEY).agg(
        F.max(F.when(F.col("is_latest") == 1, F.col("rank"))).alias("position"),
        F.max(F.when(F.col("is_latest") == 0, F.col("rank"))).alias("prev_position"),
    )
    position = F.col("position")
    prev_position = F.col("prev_position")
    movement = (
        F.when(prev_position.isNull() | (prev_position > k), "entered")
        .when(position.isNull() | (position > k), "left")
        .when(position < prev_position, "up")
        .when(position > prev_position, "down")
        .otherwise("same")
    )
    return positions.where(F.least(position, prev_position) <= k).withColumn(
        "movement", movement
    )


def _with_adjacent_collections(collections: DataFrame, *metric_cols: str) -> DataFrame:
    """Add the timestamp and `metric_cols` of the channel's `previous` and `next` collections."""
    collections = materialize(collections)
    channel_groups = SkewAwareGroups(collections, ["channel_id"])
    return with_neighbours(
        collections, channel_groups, ["collected_at"], ["collected_at", *metric_cols]
    )
