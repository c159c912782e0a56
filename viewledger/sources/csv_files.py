"""CSV video exports and backups: UTF-8 with headers, doubled quotes and microsecond timestamps.

All values round-trip, except that empty strings are read back as null.
"""

from uuid import uuid4

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F

from viewledger.functions.columns import null_if_empty
from viewledger.operators.groups import skew_aware_join
from viewledger.operators.snapshots import full_records
from viewledger.schemas import COLLECTION_KEY, VIDEO, VIDEO_COLUMNS
from viewledger.sources.files import Location, with_isolated_append, archive
from viewledger.sources.history import Dates, filter_by_collection_dates
from viewledger.sources.layout import (
    CHANNEL_READING_KEY,
    range_partition_readings,
    delete_unconfirmed_rows,
    with_digest,
    with_file_path,
    deduplicate_skewed_readings,
)
from viewledger.sources.snapshot import SnapshotTable
from viewledger.sources.tables import empty_table, align_to_schema

_EXPORT_SCHEMA = (
    f"{VIDEO}, published_date date, duration_text string, duration_iso string"
)
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
_WRITE_OPTIONS = {
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Multiline CSV is not splittable (one task reads each file), so keep files small.
    "maxRecordsPerFile": 1_000_000,
}


class CsvExport:
    """An export of the snapshot's full records for dashboard tools, in a dedicated directory.

    Each export is written to a staging directory and then swapped in, so a failed write leaves the
    previous export intact. Replaced exports are archived under `superseded`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def replace(self, videos: DataFrame) -> DataFrame:
        """Replace any existing export with `videos`, and return the rows read back from it."""
        staging_dir = f"{self.folder}-draft-{uuid4().hex}"
        target = Location(self._spark, self.folder)
        csv_writer(align_to_schema(full_records(videos), _EXPORT_SCHEMA)).csv(
            staging_dir
        )
        if target.exists():
            archive(self._spark, self.folder)
        Location(self._spark, staging_dir).move_to(target)
        return self.read()

    def mirror(self, snapshot: SnapshotTable) -> None:
        """Export the snapshot unless its current version has already been mirrored."""
        marker = Location(
            self._spark, f"{self.folder}/_BEFORE_VERSION_{snapshot.next_number()}"
        )
        if not marker.exists():
            self.replace(snapshot.records())
            marker.create_file()

    def read(self) -> DataFrame:
        if not Location(self._spark, self.folder).exists():
            return empty_table(self._spark, _EXPORT_SCHEMA)
        return _csv_reader(self._spark).csv(self.folder, _EXPORT_SCHEMA)


class CsvBackups:
    """CSV backups partitioned by collection date, as `backup=snapshot_yyyyMMdd`.

    Writing to an existing partition appends only the missing readings, so existing data is never
    at risk.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def write(self, readings: DataFrame, dates: Dates) -> None:
        """Back up the distinct readings that were collected on the given dates."""
        df = deduplicate_skewed_readings(
            filter_by_collection_dates(readings, dates)
        ).select(*VIDEO_COLUMNS)
        self._append(
            range_partition_readings(df, _backup_partition(), self._saved_on(dates))
        )

    def correct(self, collections: DataFrame, history: DataFrame, dates: Dates) -> None:
        """Delete backup rows of the given collections that are no longer in the history."""
        if (stored := self._saved_on(dates)) is None:
            return
        keys = collections.select(*COLLECTION_KEY)
        candidates = skew_aware_join(
            with_digest(stored, VIDEO_COLUMNS), keys, COLLECTION_KEY, stored=True
        )
        text_cols = ("title", "thumbnail_url")
        normalized = history.withColumns(
            {name: null_if_empty(name) for name in text_cols}
        )
        confirmed = with_digest(normalized, VIDEO_COLUMNS)
        delete_unconfirmed_rows(
            self.folder,
            stored,
            candidates,
            confirmed,
            _backup_partition(),
            self._append,
        )

    def read(self) -> DataFrame:
        if not Location(self._spark, self.folder).exists():
            return empty_table(self._spark, f"{VIDEO}, backup string")
        return self._read_files([self.folder], f"{VIDEO}, backup string").drop("file")

    def _saved_on(self, dates: Dates) -> DataFrame | None:
        partitions = {f"backup=snapshot_{str(day).replace('-', '')}" for day in dates}
        existing = partitions.intersection(
            Location(self._spark, self.folder).child_names()
        )
        paths = [f"{self.folder}/{name}" for name in sorted(existing)]
        return self._read_files(paths, VIDEO) if paths else None

    def _read_files(self, paths: list[str], schema: str) -> DataFrame:
        df = with_file_path(_csv_reader(self._spark).csv(paths, schema))
        # IDs are never null, so an empty field must have been an empty string.
        return df.fillna("", ["video_id", "channel_id"])

    def _append(self, partitioned: DataFrame) -> None:
        with_isolated_append(csv_writer(partitioned)).partitionBy("backup").csv(
            self.folder
        )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**_DIALECT, **_WRITE_OPTIONS)


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_DIALECT, multiLine=True, mode="FAILFAST")


def _backup_partition() -> Column:
    return F.date_format(F.to_date("collected_at"), "'snapshot_'yyyyMMdd").alias(
        "backup"
    )
