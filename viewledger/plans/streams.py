"""Jobs that backfill a live table by replaying a stored table as a stream and return the result."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.sources.store import read_history
from viewledger.sources.tables import read_responses, read_table
from viewledger.streaming.replay import replay


def stream_ingest_videos(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest each run's video records from the response stream."""
    return replay(
        read_responses(spark, tables_dir), "ingested_videos", tables_dir, store_dir
    )


def stream_current_videos(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the latest record for each video from extracts that arrive out of order."""
    staged_df = read_table(spark, tables_dir, "staged_videos")
    return replay(staged_df, "current_videos", tables_dir, store_dir)


def stream_view_gains(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the latest view growth rate for each video."""
    history_df = read_history(spark, tables_dir, store_dir)
    return replay(history_df, "latest_view_gains", tables_dir, store_dir).drop(
        "prev_views"
    )


def stream_channel_totals(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each channel's totals as of its latest collection."""
    history_df = read_history(spark, tables_dir, store_dir)
    return replay(history_df, "channel_totals", tables_dir, store_dir)


def stream_quota_alerts(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally compute the daily quota usage and alert level for each API key."""
    return replay(
        read_table(spark, tables_dir, "api_calls"),
        "quota_alerts",
        tables_dir,
        store_dir,
    )


def stream_run_progress(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each run's progress in fetching its listed videos."""
    return replay(
        read_responses(spark, tables_dir), "run_progress", tables_dir, store_dir
    )


def stream_error_windows(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each endpoint's failure rate over one-hour windows sliding every 15 minutes."""
    responses_df = read_table(spark, tables_dir, "raw_responses").drop("body")
    return replay(responses_df, "error_windows", tables_dir, store_dir)
