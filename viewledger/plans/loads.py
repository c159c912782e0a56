"""Idempotent jobs that load new rows into the store."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.drills import restart_drill
from viewledger.functions.metrics import control_totals
from viewledger.operators.snapshots import replace_channels, upsert_videos
from viewledger.operators.validation import (
    validate_extracts,
    clean_extracts,
    cleaning_report,
)
from viewledger.refresh import Landed, refresh
from viewledger.schemas import COLLECTION_KEY, VIDEO_COLUMNS
from viewledger.sources.files import materialize
from viewledger.sources.history import collection_dates
from viewledger.sources.store import VideoStore
from viewledger.sources.tables import read_as_delivered

logger = logging.getLogger(__name__)


def refresh_video_store(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    landing_dir: str | None = None,
    must_load: bool = False,
) -> DataFrame:
    """Load all landed runs into snapshot, history, CSV copies and run log; return the snapshot.

    Responses are read from JSON Lines files in `landing_dir` if set, otherwise from the tables.
    """
    store = VideoStore(spark, store_dir, tables_dir)
    refresh(Landed.read(spark, tables_dir, landing_dir), store, must_load)
    return store.snapshot.read()


def refresh_report(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    landing_dir: str | None = None,
    must_load: bool = False,
) -> DataFrame:
    """Refresh the store and return per-run outcome, load and error counts, timing and quota alert.

    Without `store_dir`, this is a dry run against an empty store.
    """
    store = VideoStore(spark, store_dir, tables_dir if store_dir else None)
    refresh(Landed.read(spark, tables_dir, landing_dir), store, must_load)
    return store.refresh_report()


def full_video_records(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    must_load: bool = False,
) -> DataFrame:
    """Refresh the store and return the snapshot's SQL view, with formatted durations and dates."""
    store = VideoStore(spark, store_dir, tables_dir)
    refresh(Landed.read(spark, tables_dir), store, must_load)
    store.create_record_views()
    return spark.table("video_records")


def refresh_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test recovery on a temporary store: interrupt, restart and replay a refresh, then audit."""
    return restart_drill(Landed.read(spark, tables_dir))


def validate_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cleaned staged extracts and log a summary of the changes."""
    staged_df = _read_staged_extracts(spark, tables_dir)
    logger.info("validated extracts: %s", cleaning_report(staged_df).first().asDict())
    return clean_extracts(staged_df)


def snapshot_replace(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replace each channel's rows with its latest staged extract and return the snapshot."""
    extracts_df = materialize(_read_clean_extracts(spark, tables_dir))
    snapshot = VideoStore(spark, store_dir, tables_dir).snapshot
    snapshot.update(extracts_df, lambda df: replace_channels(df, extracts_df))
    return snapshot.read()


def snapshot_upsert(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert newer staged rows into the snapshot (no deletes); return each row with its action."""
    extracts_df = _read_clean_extracts(spark, tables_dir)
    snapshot = VideoStore(spark, store_dir, tables_dir).snapshot
    upserted_df = snapshot.replace(upsert_videos(snapshot.records(), extracts_df))
    return upserted_df.select(*VIDEO_COLUMNS, "action")


def history_append(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append the staged extracts to the history and return control totals per collection.

    The append runs twice, so the totals also verify that it is idempotent.
    """
    extracts_df = materialize(_read_clean_extracts(spark, tables_dir))
    dates = collection_dates(extracts_df)
    history = VideoStore(spark, store_dir, tables_dir).history
    history.append_new(extracts_df, dates)
    history.append_new(extracts_df, dates)
    return (
        history.read()
        .groupBy(*COLLECTION_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("video_id").alias("video_count"),
            *control_totals(),
        )
    )


def _read_staged_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_extracts(read_as_delivered(spark, tables_dir, "staged_videos"))


def _read_clean_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_extracts(_read_staged_extracts(spark, tables_dir)).select(
        *VIDEO_COLUMNS
    )
