"""Reconciliation and data quality checks for the stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.metrics import video_count
from viewledger.functions.numbers import total, total_or_zero
from viewledger.functions.times import month_label, truncate_to_month
from viewledger.operators.catalogues import latest_collections
from viewledger.operators.items import DEFAULT_TITLE
from viewledger.schemas import COLLECTION_KEY, VIDEO_COLUMNS


def audit_store(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Check whether each channel's snapshot matches its latest collection in the history."""
    joined_df = _join_for_comparison(
        stored=snapshot, logged=latest_collections(history)
    )
    channel_stats = joined_df.groupBy("channel_id").agg(
        F.max("stored.collected_at").alias("snapshot_at"),
        F.max("logged.collected_at").alias("history_at"),
        F.count("stored").alias("snapshot_rows"),
        F.count("logged").alias("history_rows"),
        F.count_if(~F.col("stored").eqNullSafe(F.col("logged"))).alias(
            "differing_videos"
        ),
    )
    snapshot_at = F.col("snapshot_at")
    history_at = F.col("history_at")
    status = (
        F.when(snapshot_at.isNull(), "no_snapshot")
        .when(history_at.isNull(), "no_history")
        .when(snapshot_at < history_at, "snapshot_behind")
        .when(history_at < snapshot_at, "history_behind")
        .when(F.col("differing_videos") > 0, "rows_differ")
        .otherwise("ok")
    )
    return channel_stats.withColumn("status", status)


def audit_loads(
    run_log: DataFrame, metric_cols: Sequence[str], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each logged run's row counts in every table and in the log, plus its log metrics."""
    audit_df = run_log.groupBy("run_id", *COLLECTION_KEY).agg(
        F.count("*").alias("log_rows"),
        *[F.max(name).alias(name) for name in metric_cols]
    )
    for name, table in tables.items():
        row_counts = table.groupBy(*COLLECTION_KEY).agg(F.count("*").alias(name))
        audit_df = audit_df.join(row_counts, list(COLLECTION_KEY), "left")
    filled_df = audit_df.fillna(0, list(tables))
    return filled_df.select(
        "run_id", *COLLECTION_KEY, *tables, "log_rows", *metric_cols
    )


def repair_report(
    audit_df: DataFrame,
    appended_df: DataFrame,
    before_df: DataFrame,
    after_df: DataFrame,
) -> DataFrame:
    """Summarise appended history rows and snapshot changes per channel in `audit_store` output."""
    old, new = F.col("old"), F.col("new")
    changes = (
        _join_for_comparison(old=before_df, new=after_df)
        .groupBy("channel_id")
        .agg(
            F.count_if(old.isNull()).alias("videos_added"),
            F.count_if(new.isNull()).alias("videos_removed"),
            F.count_if(old != new).alias("videos_updated"),
            F.count(new).alias("snapshot_rows"),
            total_or_zero("new.views").alias("total_views"),
        )
    )
    append_counts = appended_df.groupBy("channel_id").agg(
        F.count("*").alias("history_added")
    )
    statuses = audit_df.select("channel_id", F.col("status").alias("status_before"))
    return (
        statuses.join(append_counts, "channel_id", "left")
        .fillna(0)
        .join(changes, "channel_id")
    )


def snapshot_quality(videos: DataFrame) -> DataFrame:
    """Count the videos with each type of missing or suspect value, per channel."""
    title = F.coalesce("title", F.lit(""))
    quality_checks = {
        "untitled": (F.trim(title) == "") | (title == DEFAULT_TITLE),
        "undated": F.isnull("published_at"),
        "no_views": F.col("views") <= 0,
        "hidden_counters": F.isnull("likes") | F.isnull("comments"),
        "likes_over_views": F.col("likes") > F.col("views"),
        "no_duration": F.coalesce("duration_s", F.lit(0)) <= 0,
        "no_thumbnail": F.coalesce("thumbnail_url", F.lit("")) == "",
    }
    issue_counts = [
        F.count_if(condition).alias(name) for name, condition in quality_checks.items()
    ]
    return videos.groupBy("channel_id").agg(video_count(), *issue_counts)


def compaction_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare the history with its compacted copy by month.

    `rows_lost` counts the rows missing from the copy. Rows are compared by key and checksum to
    avoid shuffling their text columns.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    checksum = F.xxhash64(*VIDEO_COLUMNS, *map(F.isnull, VIDEO_COLUMNS))
    is_rewritten = F.col("rewritten")
    row_counts = (
        before_df.withColumn("rewritten", F.lit(False))
        .unionByName(after_df.withColumn("rewritten", F.lit(True)))
        .groupBy(*COLLECTION_KEY, "video_id", "views", checksum)
        .agg(
            F.count_if(~is_rewritten).alias("before"),
            F.count_if(is_rewritten).alias("after"),
        )
    )
    is_retained = F.col("after") > 0
    return (
        row_counts.groupBy(truncate_to_month("collected_at").alias("month"))
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            F.count_distinct(F.when(is_retained, F.col("video_id"))).alias(
                "video_count"
            ),
            F.count_distinct(F.when(is_retained, F.col("channel_id"))).alias(
                "channel_count"
            ),
            total(F.col("views") * F.col("after")).alias("total_views"),
            F.count_if(~is_retained).alias("rows_lost"),
        )
        .withColumn("month", month_label("month"))
    )


def _join_for_comparison(**tables: DataFrame) -> DataFrame:
    """Full outer join two video tables, with one named struct per table (null if unmatched)."""
    join_keys = ["channel_id", "video_id"]
    value_struct = F.struct(*[name for name in VIDEO_COLUMNS if name not in join_keys])
    left, right = (
        df.select(*join_keys, value_struct.alias(name)) for name, df in tables.items()
    )
    return left.join(right, join_keys, "full")
