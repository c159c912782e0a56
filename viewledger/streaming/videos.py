"""Live tables for videos and channels.

These jobs use no watermark: late rows are always processed, and results do not depend on arrival
order or batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.metrics import counter_totals, mean_engagement, video_count
from viewledger.functions.numbers import descending_sort_key
from viewledger.operators import items
from viewledger.operators.catalogues import latest_collections
from viewledger.operators.groups import skew_aware_join
from viewledger.operators.growth import counter_delta, views_per_day
from viewledger.operators.selection import last_per_key, numbered_top_k
from viewledger.schemas import (
    COLLECTION_KEY,
    COUNTERS,
    READING_KEY,
    REJECTED_ITEM,
    VIDEO_COLUMNS,
)
from viewledger.sources.sinks import UpsertTable
from viewledger.sources.tables import format_schema
from viewledger.streaming.live import LiveTable, build_merged_table, build_summary_table


def ingested_videos(responses: DataFrame, folder: str, runs: DataFrame) -> LiveTable:
    """Keep the first valid record per run and video, and write rejected items to `quarantine`.

    Channel and collection time are joined at read time, so they are populated even if a run is
    registered after its responses arrive.
    """
    spark = responses.sparkSession
    parsed = items.parse_items(responses, keep_rejected_json=True).drop("duration_iso")
    schema = format_schema(items.filter_valid_records(parsed))
    keys = ["run_id", "video_id"]
    records_table = UpsertTable(
        spark, f"{folder}/table", schema, keys, items.first_records
    )
    quarantine_table = open_quarantine_table(spark, folder)

    def apply_batch(batch: DataFrame, _: int) -> None:
        batch.persist()
        try:
            records_table.upsert(items.first_records(items.filter_valid_records(batch)))
            quarantine_table.upsert(items.rejected_items(batch))
        finally:
            batch.unpersist()

    def read() -> DataFrame:
        run_metadata = runs.select("run_id", *COLLECTION_KEY)
        enriched = skew_aware_join(
            records_table.read(), run_metadata, ["run_id"], "left", stored=True
        )
        return enriched.select("run_id", *VIDEO_COLUMNS)

    return LiveTable(parsed, folder, apply_batch, read)


def open_quarantine_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Open the table of items rejected by `ingested_videos`, with rejection reasons and JSON."""
    keys = ["response_id"]
    return UpsertTable(
        spark, f"{folder}/quarantine", REJECTED_ITEM, keys, DataFrame.distinct
    )


def current_videos(staged: DataFrame, folder: str) -> LiveTable:
    """Keep the latest row per video by collection time, breaking ties by lowest `row_id`."""
    cleaned = staged.where(F.col("video_id").isNotNull()).fillna({"views": 0})
    keys = ["video_id"]
    order_by = ["collected_at", descending_sort_key("row_id")]
    return build_merged_table(
        cleaned, folder, keys, lambda df: last_per_key(df, keys, order_by)
    )


def latest_view_gains(history: DataFrame, folder: str) -> LiveTable:
    """Track each video's view growth between its two latest readings.

    Each row stores both readings, which is all the state needed to merge a late-arriving reading.
    """
    null_reading = F.lit(None).cast(
        "struct<collected_at: timestamp_ntz, views: bigint>"
    )
    initial_gains = _compute_gains(history.withColumn("previous", null_reading))
    return build_merged_table(initial_gains, folder, ["video_id"], _compute_latest_gain)


def channel_totals(history: DataFrame, folder: str) -> LiveTable:
    """Track the totals for each channel's latest collection, which may span multiple batches.

    Readings from superseded collections are dropped at the next compaction.
    """

    def aggregate_totals(df: DataFrame) -> DataFrame:
        aggregates = [video_count(), *counter_totals(), mean_engagement()]
        return df.groupBy(*COLLECTION_KEY).agg(*aggregates)

    readings = history.select("channel_id", *READING_KEY, *COUNTERS)
    return build_summary_table(
        readings,
        folder,
        "channel_id",
        ["channel_id"],
        aggregate_totals,
        latest_collections,
    )


def _compute_gains(readings: DataFrame) -> DataFrame:
    return readings.select(
        *READING_KEY,
        "views",
        F.col("previous.collected_at").alias("prev_collected_at"),
        F.col("previous.views").alias("prev_views"),
        counter_delta("views"),
        views_per_day(),
    )


def _compute_latest_gain(rows: DataFrame) -> DataFrame:
    reading = F.struct("collected_at", "views")
    previous_reading = F.struct(
        F.col("prev_collected_at").alias("collected_at"),
        F.col("prev_views").alias("views"),
    )
    readings = (
        rows.select("video_id", F.inline(F.array(reading, previous_reading)))
        .dropna()
        .distinct()
    )
    latest_two = numbered_top_k(readings, [F.desc("collected_at")], 2, ["video_id"])
    reading_pairs = latest_two.groupBy("video_id").agg(
        F.max(reading).alias("latest"),
        F.max(F.when(F.col("position") == 2, reading)).alias("previous"),
    )
    return _compute_gains(reading_pairs.select("video_id", "latest.*", "previous"))
