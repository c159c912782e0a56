"""File layout for partitioned writes of readings, and copy-on-write deletes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.operators.groups import SkewAwareGroups
from viewledger.operators.selection import last_per_key
from viewledger.schemas import READING_KEY
from viewledger.sizes import fits_broadcast
from viewledger.sources.files import archive, materialize

# Two channels can list the same video in the same second, and each keeps its own reading.
CHANNEL_READING_KEY = (*READING_KEY, "channel_id")
_DIGEST_BYTES = 16


def range_partition_readings(
    readings: DataFrame, partition_col: Column, exclude: DataFrame | None = None
) -> DataFrame:
    """Add the partition column, deduplicate, and range-partition and sort by it and by video.

    A small partition ends up in one or two files, a large one is split across many tasks, and each
    file covers its own range of videos. The same shuffle and sort are reused to drop duplicates and
    readings whose key appears in `exclude`. Only the key columns of `exclude` are shuffled.
    """
    df = readings.select("*", partition_col)
    partition_name = df.columns[-1]
    sort_cols = [partition_name, *READING_KEY]
    key_cols = [partition_name, *CHANNEL_READING_KEY]
    if exclude is None:
        return (
            df.repartitionByRange(*sort_cols)
            .dropDuplicates(key_cols)
            .sortWithinPartitions(*sort_cols)
        )
    exclude_keys = exclude.select(
        *CHANNEL_READING_KEY, partition_col, F.lit(True).alias("known")
    ).dropna()
    combined = df.withColumn("known", F.lit(False)).unionByName(
        exclude_keys, allowMissingColumns=True
    )
    deduplicated = last_per_key(
        combined.repartitionByRange(*sort_cols), key_cols, ["known"]
    )
    return (
        deduplicated.where(~F.col("known"))
        .drop("known")
        .sortWithinPartitions(*sort_cols)
    )


def deduplicate_skewed_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate ahead of later shuffles if any key has too many duplicates for one task."""
    return (
        readings.distinct()
        if SkewAwareGroups(readings, READING_KEY).any_hot
        else readings
    )


def with_file_path(stored: DataFrame) -> DataFrame:
    """Add a `file` column with each row's source path, relative to the partitioned table root."""
    return stored.withColumn("file", F.substring_index("_metadata.file_path", "/", -2))


def with_digest(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `digest` hash of `columns`, to compare rows without shuffling their string values.

    The digest is SHA-256 truncated to 128 bits. Values are length-prefixed, so null differs from
    an empty string and column boundaries are unambiguous.
    """
    values = [F.col(name).cast("string") for name in columns]
    prefixed = [
        F.concat(F.octet_length(col).cast("string"), F.lit(":"), col) for col in values
    ]
    payload = F.concat(*[F.coalesce(col, F.lit("-")) for col in prefixed])
    return df.withColumn(
        "digest", F.substring(F.unhex(F.sha2(payload, 256)), 1, _DIGEST_BYTES)
    )


def delete_unconfirmed_rows(
    folder: str,
    stored: DataFrame,
    candidates: DataFrame,
    confirmed: DataFrame,
    partition_col: Column,
    write: Callable[[DataFrame], None],
) -> None:
    """Delete the `candidates` that have no match in `confirmed` from a directory of readings.

    `candidates` and `confirmed` need the column added by `with_digest`. `stored` must hold the full
    partitions containing the candidates, and both need the column added by `with_file_path`. Only
    files with rows to delete are rewritten: `write` appends their remaining rows, and the originals
    are then archived. If interrupted, some rows appear twice until the call is retried.
    """
    key_cols = list(CHANNEL_READING_KEY)
    # Spark would push an anti join below the digest projection and shuffle the full rows.
    digests = confirmed.select("digest").distinct().withColumn("confirmed", F.lit(True))
    joined = candidates.join(digests, "digest", "left")
    unmatched = materialize(
        joined.where(F.isnull("confirmed")).select(*key_cols, "file")
    )
    files = [file for (file,) in unmatched.select("file").distinct().collect()]
    if not files:
        return
    is_affected = F.col("file").isin(files)
    df = stored.where(is_affected).drop("file")
    delete_keys = unmatched.select(*key_cols)
    if fits_broadcast(delete_keys) and not _may_have_duplicate_keys(
        stored, is_affected
    ):
        # Rows are already distinct and range-partitioned, so each task rewrites the files it reads.
        retained = df.join(F.broadcast(delete_keys), key_cols, "left_anti").select(
            *df.columns, partition_col
        )
        write(retained.sortWithinPartitions(retained.columns[-1], *READING_KEY))
    else:
        write(
            range_partition_readings(
                df,
                partition_col,
                stored.where(~is_affected).select(*key_cols).union(delete_keys),
            )
        )
    archive(stored.sparkSession, folder, files)


def _may_have_duplicate_keys(stored: DataFrame, predicate: Column) -> bool:
    """Return False only if no row matching `predicate` shares its key with another stored row."""
    is_duplicate = (F.bool_or(predicate) & (F.count("*") > 1)).alias("repeated")
    key_groups = stored.groupBy(F.xxhash64(*CHANNEL_READING_KEY)).agg(is_duplicate)
    return not key_groups.where("repeated").isEmpty()
