"""Store maintenance jobs: export, backup, restore, compaction, audit and repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.metrics import control_totals, video_count
from viewledger.functions.numbers import total_or_zero
from viewledger.operators import audits
from viewledger.operators.backups import (
    parse_backups,
    rejected_records,
    restored_videos,
)
from viewledger.operators.catalogues import latest_collections
from viewledger.operators.groups import skew_aware_join
from viewledger.schemas import COLLECTION_KEY
from viewledger.sizes import repartition_for_parsing
from viewledger.sources.files import materialize
from viewledger.sources.history import HistoryTable, collection_dates
from viewledger.sources.layout import deduplicate_skewed_readings
from viewledger.sources.store import VideoStore, read_snapshot
from viewledger.sources.tables import read_table

# Above this many dates, skip the date filter and scan the full history.
_DATES_WORTH_LISTING = 10_000


def csv_export(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the snapshot's CSV export and return the rows read back from the files."""
    store = VideoStore(spark, store_dir, tables_dir)
    return store.export.replace(store.snapshot.records()).drop("duration_iso")


def csv_backup(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Back up the history to CSV by date and return control totals computed from the files.

    The latest date is rewritten at the end, as new rows may have arrived during the backup.
    """
    store = VideoStore(spark, store_dir, tables_dir)
    dates = collection_dates(store.history.read())
    store.backups.write(store.history.read(), dates)
    store.backups.write(store.history.read(), dates[-1:])
    title_chars = total_or_zero(F.length("title")).alias("title_chars")
    return (
        store.backups.read()
        .groupBy("backup", *COLLECTION_KEY)
        .agg(video_count(), *control_totals(), title_chars)
    )


def restore_csv_backups(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Restore missing history rows from old CSV backups and return the restored rows."""
    store = VideoStore(spark, store_dir, tables_dir)
    files_df = repartition_for_parsing(read_table(spark, tables_dir, "backup_files"))
    parsed_df = materialize(parse_backups(files_df))
    store.refused_backups.append_new(rejected_records(parsed_df))
    dates = collection_dates(parsed_df.where(F.isnull("reason")), _DATES_WORTH_LISTING)
    restored_df = materialize(store.history.lacking(restored_videos(parsed_df), dates))
    store.history.append(restored_df)
    return restored_df


def compact_history(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated history to `compacted_history` and return a per-month report.

    The source table is unchanged. Raises RuntimeError if the copy is missing any distinct row.
    """
    store = VideoStore(spark, store_dir, tables_dir)
    history_df = store.history.read()
    compacted = HistoryTable(spark, f"{store.folder}/compacted_history")
    compacted.append(compacted.lacking(deduplicate_skewed_readings(history_df)))
    report_df = materialize(audits.compaction_report(history_df, compacted.read()))
    if not report_df.where(F.col("rows_lost") > 0).isEmpty():
        raise RuntimeError(f"{compacted.folder} lacks rows of the history")
    return report_df.drop("rows_lost")


def store_audit(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check each channel for snapshot/history mismatches, such as an interrupted load causes."""
    store = VideoStore(spark, store_dir, tables_dir)
    return audits.audit_store(store.snapshot.read(), store.history.read())


def store_repair(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill the history from the snapshot, then update stale channels from the history.

    Raises RuntimeError if the two tables are still inconsistent after the repair.
    """
    store = VideoStore(spark, store_dir, tables_dir)
    snapshot, history = store.snapshot, store.history

    def get_failed_ids(audit_df: DataFrame) -> DataFrame:
        return audit_df.where(F.col("status") != "ok").select("channel_id")

    pre_repair_df = snapshot.records()
    audit_df = materialize(audits.audit_store(pre_repair_df, history.read()))

    def filter_by_failed_ids(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return skew_aware_join(
            df, get_failed_ids(audit_df), ["channel_id"], how, stored=True
        )

    missing_df = materialize(history.lacking(filter_by_failed_ids(pre_repair_df)))
    if not get_failed_ids(audit_df).isEmpty():
        history.append(missing_df)
        latest_df = latest_collections(filter_by_failed_ids(history.records()))
        snapshot.update(
            get_failed_ids(audit_df),
            lambda df: filter_by_failed_ids(df, "anti").unionByName(latest_df),
        )
        if not get_failed_ids(
            audits.audit_store(snapshot.read(), history.read())
        ).isEmpty():
            raise RuntimeError(f"snapshot and history of {store.folder} still disagree")
    return audits.repair_report(audit_df, missing_df, pre_repair_df, snapshot.read())


def snapshot_quality(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count each channel's videos with data quality issues that would distort the reports."""
    return audits.snapshot_quality(read_snapshot(spark, tables_dir, store_dir))
