"""Extract the video ids that each run listed from its channel's playlist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.bodies import parse_typed_items
from viewledger.functions.columns import ColumnOrName, null_if_empty
from viewledger.operators.groups import SkewAwareGroups
from viewledger.operators.responses import PLAYLIST_ITEMS, filter_successful
from viewledger.operators.sequences import with_running_total
from viewledger.schemas import PLAYLIST_ITEM

# API limit on both items per page and ids per request.
PAGE_SIZE = 50


def extract_listed_ids(body: ColumnOrName) -> Column:
    """Extract the video id of each item on a playlist page. Missing or empty ids become null."""
    items = parse_typed_items(body, PLAYLIST_ITEM)
    return F.transform(
        items, lambda item: null_if_empty(item["contentDetails"]["videoId"])
    )


def playlist_pages(responses: DataFrame) -> DataFrame:
    """Return each delivered playlist page with its `ids`, one per item and null where missing."""
    ids = extract_listed_ids("body")
    return filter_successful(responses, PLAYLIST_ITEMS).select(
        "run_id", "response_id", ids.alias("ids")
    )


def playlist_ids(responses: DataFrame) -> DataFrame:
    """Return each run's listed ids, including duplicates, with their 1-based position as `list_pos`.

    Positions come from a running total of page sizes, which avoids sorting the ids themselves.
    """
    run_groups = SkewAwareGroups(
        filter_successful(responses, PLAYLIST_ITEMS), ["run_id"], row_weight=PAGE_SIZE
    )
    indexed_ids = F.transform(
        "ids",
        lambda video_id, index: F.struct(
            index.alias("item_pos"), video_id.alias("video_id")
        ),
    )
    pages = run_groups.distinct(playlist_pages(responses), "response_id").select(
        "run_id",
        "response_id",
        F.filter(indexed_ids, lambda entry: entry["video_id"].isNotNull()).alias(
            "entries"
        ),
    )
    entry_count = F.coalesce(F.array_size("entries"), F.lit(0))
    return (
        with_running_total(pages, run_groups, ["response_id"], entry_count)
        .withColumn("earlier", F.col("running_total") - entry_count)
        .select(
            "run_id",
            "response_id",
            "earlier",
            F.posexplode("entries").alias("at", "entry"),
        )
        .select(
            "run_id",
            (F.col("earlier") + F.col("at") + 1).alias("list_pos"),
            "response_id",
            "entry.*",
        )
    )


def id_batches(listed_ids: DataFrame, batch_size: int = PAGE_SIZE) -> DataFrame:
    """Group the output of `playlist_ids` into comma-separated batches for detail requests."""
    sorted_entries = F.sort_array(F.collect_list(F.struct("list_pos", "video_id")))
    return listed_ids.groupBy(
        "run_id", F.floor((F.col("list_pos") - 1) / batch_size).alias("batch_no")
    ).agg(
        F.count("*").cast("int").alias("id_count"),
        F.array_join(sorted_entries["video_id"], ",").alias("video_ids"),
    )


def count_listed_ids(responses: DataFrame) -> DataFrame:
    """Count the ids listed by each run, before any cleaning, as `ids_listed`."""
    return (
        playlist_pages(responses)
        .select(
            "run_id", "response_id", F.array_size(F.array_compact("ids")).alias("size")
        )
        .distinct()
        .groupBy("run_id")
        .agg(F.sum("size").alias("ids_listed"))
    )
