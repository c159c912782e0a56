"""Changes in each video's cumulative counters between consecutive readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.numbers import as_double
from viewledger.functions.times import (
    days_between,
    half_year_label,
    half_year_index,
    half_year_start,
    month_label,
    truncate_to_month,
    seconds_between,
)
from viewledger.operators.groups import SkewAwareGroups
from viewledger.operators.periods import previous_period_value
from viewledger.operators.rankings import DEFAULT_TOP_K, ranking_order
from viewledger.operators.selection import numbered_top_k
from viewledger.operators.sequences import (
    distinct_with_neighbours,
    with_neighbours,
    with_running_total,
)
from viewledger.schemas import COUNTERS, READING_KEY


def consecutive_readings(
    history: DataFrame,
    compare_cols: Sequence[str] = ("views",),
    carried: Sequence[str] = (),
    keys: Sequence[str] = ("video_id",),
) -> DataFrame:
    """Deduplicate readings and add the timestamp and `compare_cols` of the `previous` and `next` ones.

    Only the named columns are read and shuffled.
    """
    video_groups = SkewAwareGroups(history, keys)
    projected = history.select(*keys, "collected_at", *compare_cols, *carried)
    return distinct_with_neighbours(
        projected, video_groups, ["collected_at"], ["collected_at", *compare_cols]
    )


def counter_delta(counter: str) -> Column:
    """Return the change in a counter since the `previous` reading."""
    return F.try_subtract(counter, f"previous.{counter}").alias(f"{counter}_gained")


def views_per_day() -> Column:
    days = days_between("previous.collected_at", "collected_at")
    return F.try_divide(counter_delta("views"), days).alias("views_per_day")


def view_gains(history: DataFrame) -> DataFrame:
    """Return each video's counter deltas since its previous reading, or nulls for its first."""
    return consecutive_readings(history, COUNTERS, ["channel_id"]).select(
        *READING_KEY,
        "channel_id",
        "views",
        F.col("previous.collected_at").alias("prev_collected_at"),
        *[counter_delta(counter) for counter in COUNTERS],
        views_per_day(),
    )


def half_year_gains(history: DataFrame) -> DataFrame:
    """Return views gained per channel and half-year, prorating each delta over its time interval."""
    start = F.col("previous.collected_at")
    end = F.col("collected_at")
    half_year = F.col("half")
    half_years = F.explode(F.sequence(half_year_index(start), half_year_index(end)))
    overlap = seconds_between(
        F.greatest(start, half_year_start(half_year)),
        F.least(end, half_year_start(half_year + 1)),
    )
    views_delta = as_double("views") - F.col("previous.views")
    return (
        consecutive_readings(history, carried=["channel_id"])
        .withColumn("half", half_years)
        .where(end > half_year_start(half_year))
        .groupBy("channel_id", "half")
        .agg(
            F.count_distinct("video_id").alias("video_count"),
            F.sum(views_delta * (overlap / seconds_between(start, end))).alias(
                "views_gained"
            ),
        )
        .select(
            "channel_id",
            half_year_label(half_year).alias("half_year"),
            "video_count",
            "views_gained",
            previous_period_value("views_gained", ["channel_id"], "half").alias(
                "prev_views_gained"
            ),
        )
    )


def trending_videos(history: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each month's top `k` videos by views gained per day at their last reading of the month."""
    month = truncate_to_month("collected_at")
    is_last_in_month = ~truncate_to_month("next.collected_at").eqNullSafe(month)
    candidates = (
        consecutive_readings(history)
        .where(F.col("previous").isNotNull() & is_last_in_month)
        .select(
            month.alias("month"), *READING_KEY, counter_delta("views"), views_per_day()
        )
    )
    top_videos = numbered_top_k(
        candidates, ranking_order("views_per_day"), k, ["month"]
    )
    # Join titles after ranking (at most `k` rows per month) to keep them out of the shuffle.
    return (
        history.join(F.broadcast(top_videos), list(READING_KEY))
        .select(
            month_label("month").alias("month"),
            "position",
            "video_id",
            "channel_id",
            "title",
            "views_gained",
            "views_per_day",
        )
        .distinct()
    )


def video_versions(history: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2) of each video's title and thumbnail."""
    tracked_cols = ["title", "thumbnail_url"]
    video_groups = SkewAwareGroups(history, ["video_id"])
    readings = history.select(*READING_KEY, *tracked_cols)
    has_changed = ~F.struct(*tracked_cols).eqNullSafe(F.col("previous"))
    flagged = distinct_with_neighbours(
        readings, video_groups, ["collected_at"], tracked_cols
    ).select(*readings.columns, has_changed.cast("int").alias("changed"))
    versions = (
        with_running_total(
            video_groups.reusable(flagged), video_groups, ["collected_at"], "changed"
        )
        .groupBy(
            "video_id",
            F.col("running_total").cast("int").alias("version"),
            *tracked_cols,
        )
        .agg(
            F.min("collected_at").alias("valid_from"),
            F.count("*").alias("observations"),
        )
    )
    return with_neighbours(
        video_groups.reusable(versions), video_groups, ["version"], ["valid_from"]
    ).select(
        "video_id",
        "version",
        *tracked_cols,
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        "observations",
    )


def views_by_age(history: DataFrame, ages: Sequence[int] = (30, 90, 365)) -> DataFrame:
    """Estimate each video's views at the given ages in days by interpolating between adjacent readings.

    The channel and publication timestamp come from the video's latest reading.
    """
    video_groups = SkewAwareGroups(history, ["video_id"])
    metadata = F.struct("channel_id", "published_at").alias("origin")
    readings = video_groups.distinct(
        history.select(*READING_KEY, "views", metadata), "collected_at"
    )
    with_latest = video_groups.with_figures(
        readings, latest=F.max_by("origin", "collected_at")
    )

    start = F.col("previous.collected_at")
    end = F.col("collected_at")
    target = F.col("latest.published_at") + F.make_dt_interval("age_days")
    elapsed_fraction = seconds_between(start, target) / seconds_between(start, end)
    prev_views = as_double("previous.views")
    estimate = F.when(target == end, as_double("views")).otherwise(
        prev_views + (F.col("views") - prev_views) * elapsed_fraction
    )
    return (
        with_neighbours(
            with_latest, video_groups, ["collected_at"], ["collected_at", "views"]
        )
        .withColumn("age_days", F.explode(F.lit(list(ages))))
        .where((target == end) | ((start < target) & (target < end)))
        .select(
            "video_id", "age_days", "latest.channel_id", estimate.alias("views_at_age")
        )
    )
