"""Aggregate reports on the snapshot. Each takes `by`, the additional columns to group by.

These reports group lifetime counters by publication time. For the views gained during a period,
see `viewledger.operators.growth`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.durations import (
    DURATION_BANDS,
    MEDIUM_MIN_SECONDS,
    MEDIUM_MAX_SECONDS,
    duration_band,
)
from viewledger.functions.metrics import (
    counter_means,
    counter_totals,
    mean_duration_minutes,
    publication_span,
    rounded_mean_engagement,
    video_count,
)
from viewledger.functions.numbers import rounded_mean
from viewledger.functions.times import (
    days_between,
    month_label,
    truncate_to_month,
    months_before,
    time_literal,
    year_label,
)
from viewledger.operators.selection import top_k


def yearly_trend(videos: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate totals, means and engagement by publication year (null for undated videos)."""
    return (
        videos.groupBy(*by, F.year("published_at").alias("year"))
        .agg(
            video_count(),
            *counter_totals(),
            *counter_means(),
            rounded_mean_engagement(),
        )
        .withColumn("year", year_label("year"))
        .orderBy(*by, "year")
    )


def monthly_trend(
    videos: DataFrame, as_of: datetime, months: int = 24, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate monthly uploads, totals and means, from the date `months` months before `as_of`."""
    return (
        videos.where(
            F.col("published_at") >= time_literal(months_before(as_of, months))
        )
        .groupBy(*by, truncate_to_month("published_at").alias("month"))
        .agg(
            video_count(),
            *counter_totals(),
            rounded_mean("views").alias("avg_views"),
            mean_duration_minutes(),
        )
        .withColumn("month", month_label("month"))
        .orderBy(*by, "month")
    )


def duration_bands(
    videos: DataFrame,
    medium_from: int = MEDIUM_MIN_SECONDS,
    medium_to: int = MEDIUM_MAX_SECONDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate metrics for long, medium and short videos. Empty bands still get a row."""
    band = duration_band("duration_s", medium_from, medium_to).alias("band")
    metrics = F.struct(video_count(), *counter_means(), rounded_mean_engagement())
    band_metrics = videos.groupBy(*by, band).agg(metrics.alias("figures"))
    band_structs = [
        F.struct(
            F.lit(name).alias("band"),
            F.max(F.when(F.col("band") == name, F.col("figures"))).alias("figures"),
        )
        for name in DURATION_BANDS
    ]
    return (
        band_metrics.groupBy(*by)
        .agg(F.array(*band_structs).alias("bands"))
        .select(*by, F.inline("bands"))
        .select(*by, "band", "figures.*")
        .fillna({"video_count": 0})
    )


def first_vs_last(videos: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Compare the `n` earliest videos with the `n` latest. Undated videos sort as the earliest."""

    def aggregate_cohort(name: str, order: Column) -> DataFrame:
        return (
            top_k(videos, [order, F.asc("video_id")], n, by)
            .groupBy(*by)
            .agg(F.lit(name).alias("cohort"), *counter_means(), *publication_span())
        )

    first = aggregate_cohort("first", F.asc_nulls_first("published_at"))
    return first.unionByName(
        aggregate_cohort("last", F.desc_nulls_last("published_at"))
    )


def channel_kpis(
    videos: DataFrame, as_of: datetime, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the twelve KPIs for the executive dashboard."""
    days_since_first = days_between(F.min("published_at"), time_literal(as_of))
    return videos.groupBy(*by).agg(
        video_count(),
        *counter_totals(),
        *counter_means(),
        rounded_mean_engagement(),
        mean_duration_minutes(),
        *publication_span(),
        F.round(days_since_first).alias("days_since_first"),
    )


def publishing_growth(
    videos: DataFrame, months: int = 24, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the month-over-month change in uploads for the latest `months` months with uploads.

    The previous count is null if the preceding calendar month had no uploads. Undated videos are
    grouped under a null month, which sorts as the oldest.
    """
    month = F.col("month")
    newest_first = [month.desc_nulls_last()]
    counts = videos.groupBy(*by, truncate_to_month("published_at").alias("month")).agg(
        video_count()
    )
    # Include one extra month so the oldest reported month can look up its previous count.
    recent = top_k(counts, newest_first, months + 1, by)
    prev_month_window = (
        Window.partitionBy(*by, month.isNull())
        .orderBy(F.year(month) * 12 + F.month(month))
        .rangeBetween(-1, -1)
    )
    prev_count = F.when(month.isNotNull(), F.max("video_count").over(prev_month_window))
    return top_k(
        recent.withColumn("prev_video_count", prev_count), newest_first, months, by
    ).select(
        *by,
        month_label(month).alias("month"),
        "video_count",
        "prev_video_count",
        (F.col("video_count") - F.coalesce("prev_video_count", F.lit(0))).alias(
            "count_change"
        ),
    )
