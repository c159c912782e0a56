"""The video store: all job output tables under one root directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from viewledger import schemas
from viewledger.operators.snapshots import full_records
from viewledger.sources.csv_files import CsvBackups, CsvExport
from viewledger.sources.files import Location, new_scratch_path
from viewledger.sources.history import HistoryTable
from viewledger.sources.intake import ParsedResponseTable
from viewledger.sources.sinks import AppendOnlyTable, RevisedTable, VersionedTable
from viewledger.sources.snapshot import SnapshotTable
from viewledger.sources.tables import has_table, read_table


class VideoStore:
    """The tables in a store, each created lazily on first write.

    If `path` is omitted, the store uses a scratch directory. It starts empty or is seeded from
    `videos_current` and `videos_history` in `tables_dir`, which are never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        tables_dir: str | None = None,
    ):
        self.spark = spark
        self.folder = path = path or new_scratch_path(spark, "store")
        self._tables_dir = tables_dir

        def open_quarantine(name: str, schema: str, *keys: str) -> AppendOnlyTable:
            return AppendOnlyTable(spark, f"{path}/quarantine/{name}", schema, keys)

        self.export = CsvExport(spark, f"{path}/csv_export")
        self.backups = CsvBackups(spark, f"{path}/csv_backups")
        self.run_log = RevisedTable(
            spark, f"{path}/run_log", schemas.RUN_LOG, ["run_id"]
        )
        report_schema = f"{schemas.RUN_REPORT}, {schemas.RUN_INPUT_STATE}"
        self.judged_runs = RevisedTable(
            spark, f"{path}/run_reports", report_schema, ["run_id"]
        )
        self.responses = ParsedResponseTable(spark, f"{path}/intake/responses")
        self.calls = AppendOnlyTable(
            spark,
            f"{path}/intake/calls",
            schemas.INPUT_TABLES["api_calls"],
            ["call_id"],
        )
        self.corrupt_responses = open_quarantine(
            "responses", schemas.CORRUPT_RESPONSE, "response_id", "body"
        )
        self.rejected_items = open_quarantine(
            "items", schemas.REJECTED_ITEM, "response_id", "item_pos"
        )
        self.refused_runs = open_quarantine(
            "runs", schemas.REJECTED_RUN, "run_id", "reason"
        )
        self.refused_backups = open_quarantine(
            "backups", schemas.REJECTED_BACKUP, "file_id", "record_no"
        )

    @cached_property
    def snapshot(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.folder}/snapshot", self._opening("videos_current")
        )

    @cached_property
    def history(self) -> HistoryTable:
        return HistoryTable(
            self.spark, f"{self.folder}/history", self._opening("videos_history")
        )

    def refresh_report(self) -> DataFrame:
        """Return the latest outcome of every run evaluated by a refresh."""
        return self.judged_runs.read().select(*schemas.column_types(schemas.RUN_REPORT))

    def published(self, name: str) -> VersionedTable:
        """Return the named result table for dashboards."""
        return VersionedTable(self.spark, f"{self.folder}/published/{name}")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a result table, register it as a temp view, and return the written rows."""
        published_df = self.published(name).replace(df)
        published_df.createOrReplaceTempView(name)
        return published_df

    def create_record_views(self) -> None:
        """Register the full snapshot and history records as temp views."""
        full_records(self.snapshot.records()).createOrReplaceTempView("video_records")
        full_records(self.history.records()).createOrReplaceTempView("history_records")

    def create_views(self) -> None:
        """Register snapshot, history, full records, log, report and published tables as views."""
        self.create_record_views()
        views = {
            "videos_current": self.snapshot.read(),
            "videos_history": self.history.read(),
            "run_log": self.run_log.read(),
            "refresh_report": self.refresh_report(),
        }
        for name in Location(self.spark, f"{self.folder}/published").child_names():
            if self.published(name).live_versions():
                views[name] = self.published(name).read()
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def _opening(self, table_name: str) -> DataFrame | None:
        if self._tables_dir is None:
            return None
        if has_table(self.spark, self._tables_dir, table_name):
            return read_table(self.spark, self._tables_dir, table_name)
        if not Location(self.spark, self._tables_dir).exists():
            raise FileNotFoundError(f"there is no folder {self._tables_dir}")
        return None


def read_snapshot(
    spark: SparkSession, tables_dir: str, store_dir: str | None
) -> DataFrame:
    """Read the current snapshot from `store_dir` if given, otherwise from the input table."""
    if store_dir:
        return VideoStore(spark, store_dir, tables_dir).snapshot.read()
    return read_table(spark, tables_dir, "videos_current")


def read_history(
    spark: SparkSession, tables_dir: str, store_dir: str | None
) -> DataFrame:
    """Read the history from `store_dir` if given, otherwise from the input table."""
    if store_dir:
        return VideoStore(spark, store_dir, tables_dir).history.read()
    return read_table(spark, tables_dir, "videos_history")
