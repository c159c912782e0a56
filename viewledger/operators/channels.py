"""Channel metadata and subscriber growth from channel lookup responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.bodies import parse_typed_items
from viewledger.functions.numbers import parse_integer, percent
from viewledger.operators.groups import SkewAwareGroups
from viewledger.operators.responses import CHANNELS, filter_successful
from viewledger.operators.selection import first_per_key
from viewledger.operators.sequences import with_neighbours
from viewledger.schemas import CHANNEL_ITEM


def channel_lookups(responses: DataFrame) -> DataFrame:
    """Return the first item of each run's first successful lookup, with a `found` flag."""
    parsed = filter_successful(responses, CHANNELS).withColumn(
        "items", parse_typed_items("body", CHANNEL_ITEM)
    )
    channels = parsed.withColumn("first", F.get("items", 0)).select(
        "run_id",
        "response_id",
        F.coalesce(F.array_size("items") > 0, F.lit(False)).alias("found"),
        F.col("first.snippet.title").alias("channel_name"),
        F.col("first.contentDetails.relatedPlaylists.uploads").alias("uploads_id"),
        parse_integer("first.statistics.subscriberCount").alias("subscribers"),
    )
    return first_per_key(channels, ["run_id"], ["response_id"]).drop("response_id")


def channel_info(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Return `channel_lookups` with each run's `channel_id`, which is null for unknown runs."""
    return (
        channel_lookups(responses)
        .join(runs, "run_id", "left")
        .select(
            "run_id", "channel_id", "found", "channel_name", "uploads_id", "subscribers"
        )
    )


def subscriber_growth(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each non-null subscriber count with the previous one for the same channel."""
    counts = (
        channel_lookups(responses)
        .where(F.col("subscribers").isNotNull())
        .join(runs, "run_id")
    )
    channel_groups = SkewAwareGroups(runs, ["channel_id"])
    counts = channel_groups.reusable(counts)
    delta = F.try_subtract("subscribers", "previous.subscribers")
    return with_neighbours(
        counts, channel_groups, ["collected_at", "run_id"], ["subscribers"]
    ).select(
        "channel_id",
        "collected_at",
        "subscribers",
        F.col("previous.subscribers").alias("prev_subscribers"),
        delta.alias("subscribers_gained"),
        percent(delta, "previous.subscribers").alias("growth_pct"),
    )
