"""Period-over-period comparisons of channel metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.metrics import mean_engagement, video_count
from viewledger.functions.numbers import as_double, percent, total
from viewledger.functions.times import half_year_label, half_year_index, year_label


def previous_period_value(
    metric: str, keys: Sequence[str], period_index: str
) -> Column:
    """Return the metric for the immediately preceding period, or null if that period has no row.

    Intended for tables with one row per key and calendar period, so window partitions stay small.
    """
    previous_period_window = (
        Window.partitionBy(*keys).orderBy(period_index).rangeBetween(-1, -1)
    )
    return F.max(metric).over(previous_period_window)


def period_comparison(videos: DataFrame) -> DataFrame:
    """Compare each channel's publication years and half-years with the preceding period."""
    periods = F.array(
        F.struct(F.lit(True).alias("is_year"), F.year("published_at").alias("number")),
        F.struct(
            F.lit(False).alias("is_year"),
            half_year_index("published_at").alias("number"),
        ),
    )
    series_keys = ["channel_id", "is_year"]
    period_metrics = (
        videos.where(F.col("published_at").isNotNull())
        .select("*", F.inline(periods))
        .groupBy(*series_keys, "number")
        .agg(video_count(), total("views").alias("total_views"), mean_engagement())
    )
    prev_alias_by_metric = {
        "video_count": "prev_video_count",
        "total_views": "prev_total_views",
        "avg_engagement_rate": "prev_engagement_rate",
    }
    label = F.when(F.col("is_year"), year_label("number")).otherwise(
        half_year_label("number")
    )
    comparison = period_metrics.select(
        "channel_id",
        label.alias("period"),
        *prev_alias_by_metric,
        *[
            previous_period_value(metric, series_keys, "number").alias(alias)
            for metric, alias in prev_alias_by_metric.items()
        ],
    )
    views_change = as_double("total_views") - F.col("prev_total_views")
    return comparison.withColumn(
        "views_change_pct", percent(views_change, "prev_total_views")
    )
