"""The history table: one reading of a video's counters per collection, partitioned by month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.times import month_label
from viewledger.operators.groups import skew_aware_join
from viewledger.schemas import READING_KEY, STORED_COLUMNS, STORED_VIDEO, VIDEO_COLUMNS
from viewledger.sources.files import Location, with_isolated_append
from viewledger.sources.layout import (
    CHANNEL_READING_KEY,
    range_partition_readings,
    delete_unconfirmed_rows,
    with_digest,
    with_file_path,
    deduplicate_skewed_readings,
)
from viewledger.sources.tables import empty_table, align_to_schema

# ISO strings are also accepted, since the data can contain years outside Python's date range.
Dates = Sequence[date | str]


class HistoryTable:
    """Readings stored on top of optional `baseline` rows, which are immutable and read in place.

    Monthly partitions allow partition pruning for lookups by time. Files are sorted by video, so
    Parquet statistics allow data skipping for lookups by video.
    """

    def __init__(
        self, spark: SparkSession, folder: str, baseline: DataFrame | None = None
    ):
        self._spark = spark
        self.folder = folder
        baseline = empty_table(spark, STORED_VIDEO) if baseline is None else baseline
        self._opening = align_to_schema(baseline, STORED_VIDEO)

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read all rows, or only those collected on `dates`, pruning other monthly partitions."""
        return self.records(dates).select(*VIDEO_COLUMNS)

    def records(self, dates: Dates | None = None) -> DataFrame:
        """Return the same rows as `read`, with all stored columns."""
        df = self._opening
        if Location(self._spark, self.folder).exists():
            df = df.unionByName(self._written(dates))
        return df if dates is None else filter_by_collection_dates(df, dates)

    def lacking(
        self,
        df: DataFrame,
        dates: Dates | None = None,
        keys: Sequence[str] = READING_KEY,
    ) -> DataFrame:
        """Return rows whose keys are not stored yet. Pass their `dates` to limit the scan."""
        existing_keys = self.read(dates).select(*keys)
        # Most loads contain only new dates, so the anti join and its shuffle can be skipped.
        if existing_keys.isEmpty():
            return df
        return df.join(existing_keys.distinct(), list(keys), "left_anti").select(
            *df.columns
        )

    def append(self, df: DataFrame) -> None:
        """Deduplicate the rows and append them."""
        self._write(
            range_partition_readings(
                align_to_schema(df, STORED_VIDEO), _month_partition()
            )
        )

    def append_new(self, df: DataFrame, dates: Dates) -> None:
        """Append only rows with new keys, so late and replayed rows are written exactly once."""
        self.append(self.lacking(df, dates))

    def set_runs(self, runs: DataFrame, readings: DataFrame, dates: Dates) -> None:
        """Replace the history rows for the given runs and dates with `readings`."""
        readings = align_to_schema(readings, STORED_VIDEO)
        if Location(self._spark, self.folder).exists():
            stored = with_file_path(self._written(dates))
            hashed = with_digest(
                filter_by_collection_dates(stored, dates), STORED_COLUMNS
            )
            candidates = skew_aware_join(
                hashed, runs.select("run_id"), ["run_id"], stored=True
            )
            confirmed = with_digest(readings, STORED_COLUMNS)
            delete_unconfirmed_rows(
                self.folder,
                stored,
                candidates,
                confirmed,
                _month_partition(),
                self._write,
            )
        stored_keys = self.read(dates).select(*CHANNEL_READING_KEY)
        exclude_keys = (
            None if stored_keys.isEmpty() else deduplicate_skewed_readings(stored_keys)
        )
        self._write(
            range_partition_readings(readings, _month_partition(), exclude_keys)
        )

    def _write(self, partitioned: DataFrame) -> None:
        with_isolated_append(partitioned.write).partitionBy("month").parquet(
            self.folder
        )

    def _written(self, dates: Dates | None) -> DataFrame:
        df = self._spark.read.schema(f"{STORED_VIDEO}, month string").parquet(
            self.folder
        )
        if dates is not None:
            df = df.where(F.col("month").isin({str(day)[:-3] for day in dates}))
        return df.select(*STORED_COLUMNS)


def collection_dates(df: DataFrame, limit: int | None = None) -> list[str] | None:
    """Return the sorted distinct collection dates, or None if there are more than `limit`."""
    dates_df = df.select(F.to_date("collected_at").alias("day")).distinct().dropna()
    dates_df = dates_df if limit is None else dates_df.limit(limit + 1)
    rows = sorted(
        dates_df.select(F.unix_date("day"), F.col("day").cast("string")).collect()
    )
    return (
        None
        if limit is not None and len(rows) > limit
        else [iso_date for _, iso_date in rows]
    )


def filter_by_collection_dates(df: DataFrame, dates: Dates) -> DataFrame:
    if not dates:
        return df.where(F.lit(False))
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    # The range is logically redundant, but only a range predicate is pushed down to Parquet.
    return df.where(
        f"""collected_at >= cast(array_min(array({date_literals})) AS timestamp_ntz)
        AND collected_at < cast(array_max(array({date_literals})) + 1 AS timestamp_ntz)
        AND to_date(collected_at) IN ({date_literals})"""
    )


def _month_partition() -> Column:
    return month_label("collected_at").alias("month")
