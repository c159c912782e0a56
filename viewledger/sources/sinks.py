"""Idempotent append, replace and upsert operations on plain Parquet tables.

Each table assumes a single writer at a time and never deletes or overwrites a file.
"""

import logging
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.operators.groups import skew_aware_join
from viewledger.operators.selection import last_per_key
from viewledger.schemas import column_types
from viewledger.sizes import source_fits_broadcast
from viewledger.sources.files import Location, with_isolated_append, materialize
from viewledger.sources.tables import empty_table, align_to_schema, format_schema

logger = logging.getLogger(__name__)

_COMMITTED = "_COMMITTED"
# Version types: full table, delta from one write, or compacted deltas since the last full version.
_WHOLE = "whole"
CHANGES = "changes"
_GATHERED = "gathered"
# Lookups of up to this many keys use an IN filter, so predicate pushdown can skip Parquet files.
_MAX_FILTER_KEYS = 1000


class AppendOnlyTable:
    """An append-only table that skips existing keys. A retried append adds only missing rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self.folder = path
        self._schema = schema
        self._keys = list(keys)

    def exists(self) -> bool:
        return Location(self._spark, self.folder).exists()

    def read(self) -> DataFrame:
        if not self.exists():
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self.folder)

    def append_new(self, df: DataFrame) -> None:
        new_rows = df.select(*column_types(self._schema))
        if self.exists():
            # Wrap the join keys in a struct for null-safe equality.
            join_key = F.struct(*self._keys).alias("key")
            unmatched = new_rows.select("*", join_key).join(
                self.read().select(join_key), "key", "left_anti"
            )
            new_rows = materialize(unmatched.drop("key"))
            if new_rows.isEmpty():
                return
        with_isolated_append(new_rows.write).parquet(self.folder)


class VersionedTable:
    """A table whose contents are replaced atomically.

    Each write goes to a new numbered directory and is committed by a marker file. Readers never
    see partial writes, a failed write leaves the previous version intact, and a new version can be
    derived from the previous one. Until the first write, reads return `initial_df`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        initial_df: DataFrame | None = None,
    ):
        self._spark = spark
        self.folder = path
        self._schema = schema
        self._opening = initial_df

    def read(self) -> DataFrame:
        return self._read_versions(self.live_versions())

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents and return the written rows, including any extra columns."""
        version_path = self._commit(_WHOLE, df.write.parquet)
        return self._spark.read.schema(format_schema(df)).parquet(version_path)

    def live_versions(self) -> list[str]:
        """Return the active version paths, newest first. Older versions are safe to expire."""
        return list(self._back_to_whole())

    def next_number(self) -> int:
        """Return the next version number, higher than any existing one, committed or not."""
        names = self._version_names()
        return int(names[-1].split("-")[0]) + 1 if names else 1

    def _back_to_whole(self) -> Iterator[str]:
        required_types = (_WHOLE, CHANGES, _GATHERED)
        for name in reversed(self._version_names()):
            version_path = f"{self.folder}/{name}"
            if (
                name.endswith(required_types)
                and Location(self._spark, f"{version_path}/{_COMMITTED}").exists()
            ):
                yield version_path
                if name.endswith(_WHOLE):
                    return
                if name.endswith(_GATHERED):
                    required_types = (_WHOLE,)

    def _version_names(self) -> list[str]:
        children = Location(self._spark, self.folder).child_names()
        return [
            name for name in children if name.endswith((_WHOLE, CHANGES, _GATHERED))
        ]

    def _commit(self, version_type: str, write_fn: Callable[[str], None]) -> str:
        version_path = f"{self.folder}/{self.next_number():010d}-{version_type}"
        write_fn(version_path)
        Location(self._spark, f"{version_path}/{_COMMITTED}").create_file()
        logger.info("committed %s", version_path)
        return version_path

    def _read_versions(self, versions: list[str]) -> DataFrame:
        if versions:
            return self._spark.read.load(versions, "parquet", self._schema)
        if self._opening is not None:
            return self._opening
        if self._schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return empty_table(self._spark, self._schema)


class UpsertTable(VersionedTable):
    """A merge-on-read table whose upsert cost scales with the changed rows, not the table size.

    Changes are written as deltas and merged on read, for the changed keys only. Once
    `max_versions` is exceeded, the deltas are compacted into one version, or merged into the base
    table if they have reached `compaction_ratio` of its size.

    `merge_fn` reduces any subset of the table to the rows to retain, comparing only rows with
    equal, non-null `keys`. Its result must not depend on row order or duplicates, which is what
    makes upserts idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        max_versions: int = 16,
        compaction_ratio: float = 0.25,
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._merge = merge_fn
        self._max_versions = max_versions
        self._fold_share = compaction_ratio

    def read(self) -> DataFrame:
        versions = self.live_versions()
        if len(versions) < 2:
            return self._read_versions(versions)
        changes = self._read_versions(versions[:-1])
        base = self._read_versions(versions[-1:])
        if source_fits_broadcast(base):
            return self._merge(self._read_versions(versions))
        changed_keys = materialize(changes.select(*self._keys).distinct())
        unaffected_rows, affected_rows = (
            skew_aware_join(base, changed_keys, self._keys, how, stored=True)
            for how in ("left_anti", "left_semi")
        )
        return self._merge(changes.unionByName(affected_rows)).unionByName(
            unaffected_rows
        )

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows that match `lookup_df` on the first key column."""
        versions = self.live_versions()
        key_col = self._keys[0]
        df = self._read_versions(versions)
        keys_df = lookup_df.select(key_col).distinct()
        key_values = [
            value for (value,) in keys_df.limit(_MAX_FILTER_KEYS + 1).collect()
        ]
        if len(key_values) <= _MAX_FILTER_KEYS:
            df = df.where(F.col(key_col).isin(key_values))
        else:
            df = skew_aware_join(df, keys_df, [key_col], "left_semi").select(
                *df.columns
            )
        return self._merge(df) if len(versions) > 1 else df

    def upsert(self, changes: DataFrame) -> DataFrame:
        """Upsert `changes`, which must already be merged by key, and return the written rows."""
        previous_versions = self.live_versions()
        version_path = self._write_sorted(
            CHANGES if previous_versions else _WHOLE, changes
        )
        if len(previous_versions) >= self._max_versions:
            self._compact(
                [version_path, *previous_versions[:-1]], previous_versions[-1]
            )
        return self._read_versions([version_path])

    def _compact(self, delta_paths: list[str], base_path: str) -> None:
        delta_bytes = sum(Location(self._spark, path).size() for path in delta_paths)
        if delta_bytes >= self._fold_share * Location(self._spark, base_path).size():
            version_type = _WHOLE
            df = self._read_versions([*delta_paths, base_path])
        else:
            version_type = _GATHERED
            df = self._read_versions(delta_paths)
        # Include a row hash so that a skewed key can be split across range partitions.
        partitioned = self._merge(df).repartitionByRange(
            *self._keys, F.xxhash64(*df.columns)
        )
        self._write_sorted(version_type, partitioned)

    def _write_sorted(self, version_type: str, df: DataFrame) -> str:
        return self._commit(
            version_type, df.sortWithinPartitions(*self._keys).write.parquet
        )


class RevisedTable:
    """A table with one row per key. Updates and soft deletes are appended as new revisions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.folder = path
        self._keys = list(keys)
        self._schema = schema
        self._revisions = UpsertTable(
            spark,
            path,
            f"{schema}, withdrawn boolean, revision bigint",
            keys,
            lambda df: last_per_key(df, keys, ["revision"]),
        )

    def exists(self) -> bool:
        return bool(self._revisions.live_versions())

    def read(self) -> DataFrame:
        return (
            self._revisions.read()
            .where(~F.col("withdrawn"))
            .drop("withdrawn", "revision")
        )

    def put(self, df: DataFrame, withdrawn: DataFrame | None = None) -> None:
        """Atomically upsert `df` and soft-delete `withdrawn`. Their keys must not overlap."""
        changes = align_to_schema(df, self._schema).withColumn(
            "withdrawn", F.lit(False)
        )
        if withdrawn is not None and self.exists():
            tombstones = withdrawn.select(*self._keys, F.lit(True).alias("withdrawn"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        revision = F.lit(self._revisions.next_number()).cast("bigint")
        self._revisions.upsert(changes.withColumn("revision", revision))

    def append_new(self, df: DataFrame) -> None:
        """Insert the rows whose keys are not already in the table."""
        if self.exists():
            df = materialize(df.join(self.read(), self._keys, "left_anti"))
            if df.isEmpty():
                return
        self.put(df)
