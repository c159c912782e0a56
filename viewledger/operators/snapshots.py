"""Merge strategies for the current snapshot, and formatting of full video records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.durations import duration_iso, duration_text
from viewledger.operators.groups import skew_aware_join
from viewledger.operators.selection import last_per_key
from viewledger.schemas import COLLECTION_KEY, COUNTERS, STORED_VIDEO, VIDEO_COLUMNS
from viewledger.sources.files import materialize
from viewledger.sources.tables import align_to_schema, format_schema


def replace_channels(snapshot: DataFrame, extracts: DataFrame) -> DataFrame:
    """Replace all of each channel's snapshot rows with its latest extract.

    An extract older than any stored row of its channel is ignored; ties go to the extract.
    Extracts are selected using only the two key columns, so the wide rows only need filtering.
    """
    collection_times = snapshot.select(
        *COLLECTION_KEY, F.lit(False).alias("incoming")
    ).unionByName(extracts.select(*COLLECTION_KEY, F.lit(True).alias("incoming")))
    latest_incoming = F.max(F.when(F.col("incoming"), F.col("collected_at")))
    replacement_keys = materialize(
        collection_times.groupBy("channel_id")
        .agg(
            latest_incoming.alias("collected_at"), F.max("collected_at").alias("latest")
        )
        .where(F.col("collected_at") == F.col("latest"))
        .select(*COLLECTION_KEY)
    )
    unchanged = skew_aware_join(
        snapshot,
        replacement_keys.select("channel_id"),
        ["channel_id"],
        "left_anti",
        stored=True,
    )
    replacements = skew_aware_join(
        extracts, replacement_keys, COLLECTION_KEY, "left_semi", stored=True
    )
    return unchanged.unionByName(replacements, allowMissingColumns=True).select(
        *snapshot.columns
    )


def upsert_videos(snapshot: DataFrame, extracts: DataFrame) -> DataFrame:
    """Upsert by `video_id`, updating only from strictly newer rows, and add each row's `action`."""

    def pack_as_struct(videos: DataFrame, name: str) -> DataFrame:
        aligned = align_to_schema(videos, format_schema(snapshot))
        return aligned.select("video_id", F.struct(*snapshot.columns).alias(name))

    latest = last_per_key(
        extracts.select(*VIDEO_COLUMNS), ["video_id"], ["collected_at"]
    )
    joined = pack_as_struct(snapshot, "stored").join(
        pack_as_struct(latest, "new"), "video_id", "full"
    )
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("new.collected_at") > F.col("stored.collected_at"), "updated")
        .otherwise("kept")
    )
    merged_record = F.when(action == "kept", F.col("stored")).otherwise(F.col("new"))
    return joined.select(merged_record.alias("video"), action.alias("action")).select(
        "video.*", "action"
    )


def full_records(videos: DataFrame) -> DataFrame:
    """Return videos with their publication date and their duration as ISO 8601 and readable text.

    An existing `duration_iso` is preserved. If missing, it is derived from `duration_s`.
    """
    return align_to_schema(videos, STORED_VIDEO).select(
        "video_id",
        "channel_id",
        "title",
        "published_at",
        *COUNTERS,
        F.coalesce("duration_iso", duration_iso("duration_s")).alias("duration_iso"),
        "duration_s",
        duration_text("duration_s").alias("duration_text"),
        "thumbnail_url",
        "collected_at",
        F.to_date("published_at").alias("published_date"),
    )
