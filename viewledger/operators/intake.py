"""Parse responses into the fields a load needs, so that no body has to be parsed twice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.bodies import items_of, parse_pagination
from viewledger.operators.items import explode_items, parse_page_items, rejected_json
from viewledger.operators.listings import extract_listed_ids
from viewledger.operators.reconciliation import deduplicate_listed_records
from viewledger.operators.responses import CHANNELS, HTTP_OK, PLAYLIST_ITEMS, VIDEOS


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses into one row per delivery, without a shuffle.

    A successful response populates the column for its endpoint: the channel `found` flag, the
    `listed` ids, or the video `items`. The `body` is retained only for `corrupt` responses.
    """
    is_successful = F.col("http_status") == HTTP_OK

    def when_endpoint(endpoint: str, value: Column) -> Column:
        return F.when(is_successful & (F.col("endpoint") == endpoint), value)

    parsed_cols = {
        "found": when_endpoint(
            CHANNELS, F.coalesce(F.array_size(items_of("body")) > 0, F.lit(False))
        ),
        "listed": when_endpoint(
            PLAYLIST_ITEMS,
            F.filter(extract_listed_ids("body"), lambda x: x.isNotNull()),
        ),
        "items": when_endpoint(VIDEOS, parse_page_items("body")),
    }
    is_corrupt = (
        is_successful
        & F.isnull("listed")
        & F.isnull("items")
        & parse_pagination("body").isNull()
    )
    return (
        responses.withColumns(parsed_cols)
        .withColumns(
            {"rejected_json": rejected_json("body", "items"), "corrupt": is_corrupt}
        )
        .withColumn("body", F.when(F.col("corrupt"), F.col("body")))
        .drop("page_token", "http_status")
    )


def extract_run_videos(parsed: DataFrame) -> DataFrame:
    """Return the first valid record for each video id listed in the same run."""
    listed_ids = parsed.select("run_id", F.explode("listed").alias("video_id"))
    return deduplicate_listed_records(explode_items(parsed), listed_ids)


def summarise_run_responses(parsed: DataFrame) -> DataFrame:
    """Count rejected items, corrupt responses and listed ids per run.

    `found` indicates whether the run's first successful lookup found its channel.
    """
    counts = {
        "items_rejected": F.array_size(F.array_compact("items.reason")),
        "corrupt_responses": F.col("corrupt").cast("int"),
        "ids_listed": F.array_size("listed"),
    }
    response_counts = parsed.withColumns(counts).select(
        "run_id", "response_id", "found", *counts
    )
    found = F.min_by("found", F.when(F.isnotnull("found"), F.col("response_id")))
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts]
    return (
        response_counts.distinct().groupBy("run_id").agg(found.alias("found"), *totals)
    )
