"""The curated layer that dashboards read instead of the raw snapshot."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.durations import duration_band
from viewledger.functions.metrics import PLOT_MIN_VIEWS, engagement, video_count
from viewledger.functions.numbers import (
    as_double,
    grand_total,
    descending_sort_key,
    percent,
    subtotal,
)
from viewledger.functions.times import days_between, year_label
from viewledger.operators.groups import SkewAwareGroups
from viewledger.operators.selection import top_k
from viewledger.operators.sequences import with_rank
from viewledger.schemas import COUNTERS


def curated_videos(videos: DataFrame) -> DataFrame:
    """Return each video's duration band, engagement, views per day, and channel and overall ranks."""
    age_days = days_between("published_at", "collected_at")
    views_per_day = F.when(
        age_days.isNotNull(), F.col("views") / F.greatest(age_days, F.lit(1))
    )
    enriched = videos.select(
        "video_id",
        "channel_id",
        "views",
        duration_band("duration_s").alias("band"),
        engagement().alias("engagement_rate"),
        views_per_day.alias("views_per_day"),
    )
    channel_groups = SkewAwareGroups(videos, ["channel_id"])
    global_group = SkewAwareGroups(videos, [])
    with_share = channel_groups.with_figures(
        enriched, channel_views=F.sum(as_double("views"))
    ).select(
        *enriched.columns, percent("views", "channel_views").alias("channel_share_pct")
    )
    views_desc = descending_sort_key("views")
    ranked = with_rank(
        with_share, channel_groups, views_desc, "video_id", "channel_rank"
    )
    return with_rank(ranked, global_group, views_desc, "video_id", "overall_rank")


def dashboard_cube(videos: DataFrame) -> DataFrame:
    """Aggregate totals for every combination of channel, year and band. A null dimension means all.

    Videos are pre-aggregated at the finest grain, so only the aggregated rows are expanded into
    the eight grouping sets.
    """
    dimensions = ["channel_id", "year", "band"]
    unknown = F.lit("unknown")
    pre_aggregated = videos.groupBy(
        "channel_id",
        F.coalesce(year_label(F.year("published_at")), unknown).alias("year"),
        F.coalesce(duration_band("duration_s"), unknown).alias("band"),
    ).agg(
        video_count(),
        *[subtotal(counter).alias(counter) for counter in COUNTERS],
        F.sum(engagement()).alias("rate_sum"),
        F.count(engagement()).alias("rate_count"),
    )
    return pre_aggregated.cube(*dimensions).agg(
        F.sum("video_count").alias("video_count"),
        F.count_distinct("channel_id").alias("channel_count"),
        *[grand_total(counter).alias(f"total_{counter}") for counter in COUNTERS],
        F.try_divide(F.sum("rate_sum"), F.sum("rate_count")).alias(
            "avg_engagement_rate"
        ),
    )


def metric_correlation(videos: DataFrame, min_views: int = PLOT_MIN_VIEWS) -> DataFrame:
    """Compute Pearson correlations between counters, per channel and overall (null `channel_id`)."""
    eligible = videos.where(F.col("views") > min_views)
    aggregates = [
        video_count(),
        *[_safe_corr(x, y).alias(f"{x}_{y}") for x, y in combinations(COUNTERS, 2)],
    ]
    per_channel = eligible.groupBy("channel_id").agg(*aggregates)
    return per_channel.unionByName(eligible.agg(*aggregates), allowMissingColumns=True)


def scatter_sample(
    videos: DataFrame,
    per_stratum: int = 500,
    min_views: int = PLOT_MIN_VIEWS,
    seed: int = 0,
) -> DataFrame:
    """Return a weighted stratified sample of up to `per_stratum` videos per order of magnitude of views.

    Selecting the smallest hashes gives every video in a stratum the same probability and makes
    the sample independent of row order.
    """
    stratum = F.length(F.col("views").cast("string")).alias("stratum")
    eligible = videos.where(F.col("views") > min_views).select(
        "video_id", stratum, *COUNTERS
    )
    hash_order = [F.xxhash64("video_id", F.lit(seed)), F.col("video_id")]
    sampled = top_k(eligible, hash_order, per_stratum, ["stratum"])
    # Safe to broadcast: a bigint has at most 20 characters, which bounds the number of strata.
    stratum_sizes = F.broadcast(eligible.groupBy("stratum").count())
    weight = F.col("count") / F.least("count", F.lit(per_stratum))
    return sampled.join(stratum_sizes, "stratum").select(
        *eligible.columns, weight.alias("weight")
    )


def _safe_corr(x_col: str, y_col: str) -> Column:
    """Aggregate like `corr`, but return null for a constant column instead of an error or numerical noise."""
    both_non_null = F.isnotnull(x_col) & F.isnotnull(y_col)
    x = F.when(both_non_null, F.col(x_col))
    y = F.when(both_non_null, F.col(y_col))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    )
