"""Assign videos to tiers by iteratively applying the viral threshold."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.metrics import VIRAL_FACTOR
from viewledger.operators.groups import skew_aware_join
from viewledger.sizes import source_fits_broadcast
from viewledger.sources.files import materialize


def viral_tiers(videos: DataFrame) -> DataFrame:
    """Return each video's `tier` within its channel and the mean views at or above that tier.

    Tier 0 starts with the whole channel. Each later tier keeps the videos above twice the previous
    tier's mean. The mean more than doubles on every iteration, so a channel has at most 64 tiers.
    """
    videos = videos.select("video_id", "channel_id", "views")
    tier_videos = candidates = videos.drop("video_id")
    # An integer exceeds a ratio if and only if it exceeds its floor, which decimals compute exactly.
    scaled_total = F.sum(F.col("views").cast("decimal(20,0)")) * VIRAL_FACTOR
    threshold = F.greatest(
        (scaled_total - scaled_total % F.count("*")) / F.count("*"), F.lit(0)
    )
    tier_dfs = []
    while True:
        tier_stats = materialize(
            tier_videos.groupBy("channel_id").agg(
                F.lit(len(tier_dfs)).alias("tier"),
                F.avg("views").alias("tier_mean_views"),
                threshold.alias("bar"),
                (F.max("views") > threshold).alias("continues"),
            )
        )
        tier_dfs.append(tier_stats)
        thresholds = tier_stats.where("continues").select("channel_id", "bar")
        if thresholds.isEmpty():
            break
        joined = skew_aware_join(candidates, thresholds, ["channel_id"], stored=True)
        tier_videos = joined.where(F.col("views") > F.col("bar")).drop("bar")
        if not source_fits_broadcast(candidates):
            # Each tier is a fraction of the previous one, so the total cost is about one full scan.
            tier_videos = candidates = materialize(tier_videos)

    tier_struct = F.struct("tier", "tier_mean_views", "bar")
    channel_tiers = (
        reduce(DataFrame.unionByName, tier_dfs)
        .groupBy("channel_id")
        .agg(F.sort_array(F.collect_list(tier_struct)).alias("ladder"))
    )
    assigned_tier = F.get(
        F.filter("ladder", lambda tier: F.col("views") <= tier["bar"]), 0
    )
    return (
        skew_aware_join(videos, channel_tiers, ["channel_id"])
        .withColumn("reached", assigned_tier)
        .select(*videos.columns, "reached.tier", "reached.tier_mean_views")
    )
