"""Approximate aggregations using sketches that can be merged across tasks and periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.times import (
    half_year_label,
    half_year_index,
    month_label,
    truncate_to_month,
)
from viewledger.schemas import COUNTERS, READING_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def metric_quantiles(history: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Estimate the median and upper percentiles of each counter per collection month."""
    metric_values = (
        history.select(*READING_KEY, *COUNTERS)
        .distinct()
        .withColumn("month", truncate_to_month("collected_at"))
        .unpivot("month", list(COUNTERS), "metric", "value")
        .where(F.col("value").isNotNull())
    )
    # Double the requested accuracy to allow for the error added by merging partial sketches.
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), round(2 / relative_error)
    )
    return (
        metric_values.groupBy("month", "metric")
        .agg(
            F.count("*").alias("value_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
        .withColumn("month", month_label("month"))
    )


def monthly_sketches(history: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build monthly HyperLogLog sketches of videos and channels (about 0.8% error at 14 bits)."""
    return history.groupBy(truncate_to_month("collected_at").alias("month")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("video_id"), precision_bits).alias("videos"),
        F.hll_sketch_agg(F.xxhash64("channel_id"), precision_bits).alias("channels"),
    )


def distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct video and channel counts by month, half-year and 'all'."""
    periods = F.array(
        month_label("month"), half_year_label(half_year_index("month")), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("videos")).alias("approx_videos"),
            F.hll_sketch_estimate(F.hll_union_agg("channels")).alias("approx_channels"),
        )
    )
