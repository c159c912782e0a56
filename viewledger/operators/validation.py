"""Input validation that runs before every load writes, and cleaning of staged extracts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.selection import first_per_key
from viewledger.schemas import INPUT_TABLES, READING_KEY, column_types

# An extract is rejected if it lacks any of these video or delivery metadata columns.
REQUIRED_VIDEO_COLUMNS = (
    "video_id",
    "title",
    "published_at",
    "views",
    "likes",
    "comments",
    "thumbnail_url",
)
REQUIRED_DELIVERY_COLUMNS = ("row_id", "channel_id", "collected_at")


class InvalidInput(ValueError):
    """Raised when a load rejects an entire input."""


def validate_input(
    df: DataFrame,
    table: str,
    required_columns: Iterable[str] | None = None,
    may_be_empty: bool = False,
) -> DataFrame:
    """Cast `df` to the input table's declared schema, or raise InvalidInput if it is invalid.

    All declared columns are required unless `required_columns` specifies a subset. Missing
    optional columns are filled with nulls. Empty input is rejected unless `may_be_empty` is set.
    """
    types = column_types(INPUT_TABLES[table])
    present = set(df.columns)
    missing = [name for name in required_columns or types if name not in present]
    if missing:
        raise InvalidInput(f"{table} lacks the columns {', '.join(missing)}")
    if not may_be_empty and df.isEmpty():
        raise InvalidInput(f"{table} has no rows")
    return df.select(
        *[
            (F.col(name) if name in present else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in types.items()
        ]
    )


def validate_extracts(staged: DataFrame) -> DataFrame:
    return validate_input(
        staged, "staged_videos", (*REQUIRED_VIDEO_COLUMNS, *REQUIRED_DELIVERY_COLUMNS)
    )


def clean_extracts(staged: DataFrame) -> DataFrame:
    """Deduplicate by video and collection time, keeping the first row, and fill null views with 0.

    Rows with a null `video_id` are dropped. `copies` is the row count per key before deduplication.
    """
    valid = staged.where(F.col("video_id").isNotNull())
    flagged = valid.withColumn("views_filled", F.col("views").isNull())
    deduplicated = first_per_key(
        flagged, READING_KEY, ["row_id"], F.count("*").alias("copies")
    )
    return deduplicated.fillna({"views": 0})


def cleaning_report(staged: DataFrame) -> DataFrame:
    """Reconcile `clean_extracts` counts in a single row: received = dropped + repeated + kept."""
    has_video_id = F.col("video_id").isNotNull()
    per_key = staged.groupBy(*READING_KEY).agg(
        F.count("*").alias("rows"),
        F.min_by(F.col("views").isNull(), "row_id").alias("filled"),
    )
    return per_key.agg(
        F.sum("rows").alias("received"),
        F.sum(F.when(~has_video_id, F.col("rows"))).alias("dropped"),
        F.sum(F.when(has_video_id, F.col("rows") - 1)).alias("repeated"),
        F.count_if(has_video_id).alias("kept"),
        F.count_if(has_video_id & F.col("filled")).alias("filled"),
    ).fillna(0)
