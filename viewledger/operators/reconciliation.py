"""Reconcile the video ids listed by each run with the video details it received."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.items import (
    first_records,
    parse_items,
    extract_returned_ids,
    filter_valid_records,
)
from viewledger.operators.listings import extract_listed_ids
from viewledger.operators.responses import PLAYLIST_ITEMS, VIDEOS, filter_successful

_RUN_VIDEO_KEY = ["run_id", "video_id"]


def id_occurrences(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return one row per delivered item that has an id.

    `listed` is true for playlist items and false for returned video details.
    """
    is_listed = F.col("endpoint") == PLAYLIST_ITEMS
    ids = F.when(is_listed, extract_listed_ids("body")).otherwise(
        extract_returned_ids("body")
    )
    return (
        filter_successful(responses, *endpoints)
        .select(
            "run_id",
            "response_id",
            is_listed.alias("listed"),
            F.posexplode(ids).alias("item_pos", "video_id"),
        )
        .where(F.col("video_id").isNotNull())
    )


def listed_videos(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each run's first valid record for every video id listed by that run."""
    return deduplicate_listed_records(items, id_occurrences(responses, PLAYLIST_ITEMS))


def deduplicate_listed_records(items: DataFrame, listed_ids: DataFrame) -> DataFrame:
    """Return the first valid record for each run and video present in `listed_ids`."""
    records = first_records(filter_valid_records(items))
    listed_keys = listed_ids.select(*_RUN_VIDEO_KEY).distinct()
    return records.join(listed_keys, _RUN_VIDEO_KEY).select(*records.columns)


def listing_mismatches(responses: DataFrame) -> DataFrame:
    """Return each run's ids that were only listed ('missing') or only returned ('unlisted')."""
    listed_count = F.count_if("listed")
    total_count = F.count("*")
    mismatch = F.when(listed_count == total_count, "missing").when(
        listed_count == 0, "unlisted"
    )
    return (
        id_occurrences(responses, PLAYLIST_ITEMS, VIDEOS)
        .distinct()
        .groupBy(*_RUN_VIDEO_KEY)
        .agg(mismatch.alias("mismatch"), total_count.alias("occurrences"))
        .where(F.col("mismatch").isNotNull())
    )


def ingest_funnel(responses: DataFrame) -> DataFrame:
    """Count each run's items by outcome: returned = rejected + unlisted + duplicates + kept."""
    item_keys = ["run_id", "response_id", "item_pos", "video_id"]
    listed_items = id_occurrences(responses, PLAYLIST_ITEMS).select(
        *item_keys, F.lit("listed").alias("kind")
    )
    validation_status = F.when(F.col("reason").isNull(), "valid").otherwise("rejected")
    returned_items = parse_items(responses).select(
        *item_keys, validation_status.alias("kind")
    )
    # Placeholder rows with a null `kind` preserve runs that have no items.
    events = listed_items.unionByName(returned_items).unionByName(
        responses.select("run_id"), allowMissingColumns=True
    )
    counts = [
        F.count_if(F.col("kind") == kind).alias(kind)
        for kind in ("listed", "valid", "rejected")
    ]
    counts_by_video = events.distinct().groupBy(*_RUN_VIDEO_KEY).agg(*counts)

    valid_count = F.col("valid")
    matched_count = F.when(F.col("listed") > 0, valid_count).otherwise(0)
    deduplicated_count = F.least(matched_count, F.lit(1))
    return counts_by_video.groupBy("run_id").agg(
        F.sum("listed").alias("listed"),
        F.sum(valid_count + F.col("rejected")).alias("returned"),
        F.sum("rejected").alias("rejected"),
        F.sum(valid_count - matched_count).alias("unlisted"),
        F.sum(matched_count - deduplicated_count).alias("duplicates"),
        F.sum(deduplicated_count).alias("kept"),
    )
