"""Flatten the nested video items of detail responses into typed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.bodies import items_of, parse_typed_items
from viewledger.functions.columns import ColumnOrName, null_if_empty
from viewledger.functions.durations import duration_seconds, duration_text
from viewledger.functions.numbers import parse_integer
from viewledger.functions.times import parse_rfc3339
from viewledger.operators.responses import VIDEOS, filter_successful
from viewledger.operators.selection import first_per_key
from viewledger.schemas import COUNTERS, VIDEO_ITEM

# Defaults for fields missing from an item.
DEFAULT_TITLE = "Sem título"
DEFAULT_DURATION = "PT0S"
DEFAULT_THUMBNAIL = "https://img.youtube.com/vi/%s/hqdefault.jpg"
# Thumbnail sizes in order of preference.
THUMBNAIL_SIZES = ("maxres", "high", "medium", "default")
# API field name for each counter column.
COUNTER_FIELDS = {
    "views": "viewCount",
    "likes": "likeCount",
    "comments": "commentCount",
}

ARRIVAL_ORDER = ("response_id", "item_pos")


def extract_returned_ids(body: ColumnOrName) -> Column:
    """Extract the id of each item in a detail response. Missing or empty ids become null."""
    return F.transform(
        parse_typed_items(body, "id string"), lambda item: null_if_empty(item["id"])
    )


def parse_page_items(body: ColumnOrName) -> Column:
    """Parse each item of a detail response into record fields and a rejection `reason`, if any."""
    return F.transform(
        F.transform(parse_typed_items(body, VIDEO_ITEM), _extract_fields),
        _with_reject_reason,
    )


def rejected_json(body: ColumnOrName, items: ColumnOrName) -> Column:
    """Return the JSON of the items rejected by `parse_page_items`, preserving array positions.

    Pages with no rejected items are not parsed again.
    """

    def is_rejected(item: Column) -> Column:
        return item["reason"].isNotNull()

    raw_items = F.zip_with(
        items,
        items_of(body),
        lambda item, raw_json: F.when(is_rejected(item), raw_json),
    )
    return F.when(F.exists(items, is_rejected), raw_items)


def explode_items(pages: DataFrame) -> DataFrame:
    """Explode `items` into one row each, with the matching `rejected_json` element as `item`."""
    entries = F.arrays_zip(
        "items", F.coalesce("rejected_json", F.array()).alias("item")
    )
    exploded = pages.select(
        "run_id", "response_id", F.posexplode(entries).alias("item_pos", "entry")
    )
    return exploded.select("run_id", *ARRIVAL_ORDER, "entry.items.*", "entry.item")


def parse_items(responses: DataFrame, keep_rejected_json: bool = False) -> DataFrame:
    """Return one row per delivered video item, with its record fields and rejection `reason`, if any.

    With `keep_rejected_json`, `item` holds the JSON of rejected items. There is no shuffle, so
    redelivered responses are not deduplicated, and both batch and streaming inputs are supported.
    """
    pages = filter_successful(responses, VIDEOS).withColumn(
        "items", parse_page_items("body")
    )
    raw_items = rejected_json("body", "items") if keep_rejected_json else F.lit(None)
    return explode_items(
        pages.withColumn("rejected_json", raw_items.cast("array<string>"))
    )


def filter_valid_records(items: DataFrame) -> DataFrame:
    """Return the parsed items that passed validation, including redelivered duplicates."""
    return items.where(F.col("reason").isNull()).drop("reason", "item")


def normalized_videos(items: DataFrame) -> DataFrame:
    """Return deduplicated valid records with their publication date and formatted duration."""
    return (
        filter_valid_records(items)
        .distinct()
        .select(
            "run_id",
            *ARRIVAL_ORDER,
            "video_id",
            "title",
            "published_at",
            F.to_date("published_at").alias("published_date"),
            *COUNTERS,
            "duration_iso",
            "duration_s",
            duration_text("duration_s").alias("duration_text"),
            "thumbnail_url",
        )
    )


def rejected_items(items: DataFrame) -> DataFrame:
    """Return deduplicated rejected items with their rejection reason and JSON."""
    rejected = items.where(F.col("reason").isNotNull())
    return rejected.select(
        "run_id", *ARRIVAL_ORDER, "video_id", "reason", "item"
    ).distinct()


def first_records(records: DataFrame) -> DataFrame:
    """Keep the first record per run and video, since retries can return duplicates."""
    return first_per_key(records, ["run_id", "video_id"], ARRIVAL_ORDER)


def _extract_fields(video: Column) -> Column:
    snippet = video["snippet"]
    statistics = video["statistics"]
    counters = [
        parse_integer(F.coalesce(statistics[field], F.lit("0"))).alias(counter)
        for counter, field in COUNTER_FIELDS.items()
    ]
    duration = F.coalesce(video["contentDetails"]["duration"], F.lit(DEFAULT_DURATION))
    thumbnails = [
        null_if_empty(snippet["thumbnails"][size]["url"]) for size in THUMBNAIL_SIZES
    ]
    fallback = F.format_string(DEFAULT_THUMBNAIL, video["id"])
    return F.struct(
        null_if_empty(video["id"]).alias("video_id"),
        F.coalesce(snippet["title"], F.lit(DEFAULT_TITLE)).alias("title"),
        parse_rfc3339(snippet["publishedAt"]).alias("published_at"),
        *counters,
        duration.alias("duration_iso"),
        F.coalesce(*thumbnails, fallback).alias("thumbnail_url"),
        snippet["publishedAt"].isNotNull().alias("dated"),
    )


def _with_reject_reason(fields: Column) -> Column:
    views_invalid, likes_invalid, comments_invalid = (
        fields[counter].isNull() for counter in COUNTERS
    )
    reason = (
        F.when(fields["video_id"].isNull(), "missing_id")
        .when(views_invalid | likes_invalid | comments_invalid, "bad_counter")
        .when(fields["dated"] & fields["published_at"].isNull(), "bad_published_at")
    )
    leading_fields = ("video_id", "title", "published_at", *COUNTERS, "duration_iso")
    return F.struct(
        *[fields[name].alias(name) for name in leading_fields],
        duration_seconds(fields["duration_iso"]).alias("duration_s"),
        fields["thumbnail_url"].alias("thumbnail_url"),
        reason.alias("reason"),
    )
