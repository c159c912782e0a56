"""The bucketed snapshot table. A load rewrites only the buckets that contain its channels."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.schemas import STORED_VIDEO, VIDEO_COLUMNS
from viewledger.sources.files import Location
from viewledger.sources.sinks import CHANGES, VersionedTable
from viewledger.sources.tables import align_to_schema

BUCKETS_CONFIG_KEY = "spark.viewledger.snapshotBuckets"
DEFAULT_BUCKETS = 16


class SnapshotTable(VersionedTable):
    """Each channel's current videos, hash-bucketed by channel ID.

    A version contains either the full table or a subset of buckets, and each bucket is read from
    the latest version that contains it. The bucket count is encoded in the version names. The
    configured count takes effect only for a new table or after a full replacement.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial_df: DataFrame | None = None
    ):
        initial_df = (
            None if initial_df is None else align_to_schema(initial_df, STORED_VIDEO)
        )
        super().__init__(spark, path, STORED_VIDEO, initial_df)

    def read(self) -> DataFrame:
        return self.records().select(*VIDEO_COLUMNS)

    def records(self) -> DataFrame:
        """Return the snapshot with all stored columns."""
        return self._read_buckets()

    def opening_records(self) -> DataFrame:
        return self._read_versions([])

    def update(
        self, channels: DataFrame, transform_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the buckets containing `channels` by applying `transform_fn` to their records."""
        num_buckets, _, _ = self._layout()
        affected_buckets = {
            bucket
            for (bucket,) in channels.select(_channel_bucket(num_buckets))
            .distinct()
            .collect()
        }
        if not affected_buckets:
            return
        updated = align_to_schema(
            transform_fn(self._read_buckets(affected_buckets)), STORED_VIDEO
        )
        bucketed = updated.withColumn("bucket", _channel_bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )

        def write_buckets(version_path: str) -> None:
            bucketed.write.partitionBy("bucket").parquet(version_path)
            # A bucket that is now empty still needs a directory to supersede its older versions.
            for bucket in affected_buckets:
                Location(self._spark, f"{version_path}/bucket={bucket}").create_folder()

        self._commit(f"of-{num_buckets}-{CHANGES}", write_buckets)

    def live_versions(self) -> list[str]:
        _, bucket_paths, base_paths = self._layout()
        return [*bucket_paths.values(), *base_paths]

    def _layout(self) -> tuple[int, dict[int, str], list[str]]:
        """Return the bucket count, written bucket paths, and any base version for other buckets."""
        num_buckets = int(
            self._spark.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_BUCKETS))
        )
        bucket_paths = {}
        for version_path in self._back_to_whole():
            if not version_path.endswith(CHANGES):
                return num_buckets, bucket_paths, [version_path]
            num_buckets = int(version_path.split("-")[-2])
            for name in Location(self._spark, version_path).child_names():
                if name.startswith("bucket="):
                    bucket_paths.setdefault(
                        int(name.removeprefix("bucket=")), f"{version_path}/{name}"
                    )
            if len(bucket_paths) == num_buckets:
                break
        return num_buckets, bucket_paths, []

    def _read_buckets(self, buckets: set[int] | None = None) -> DataFrame:
        num_buckets, bucket_paths, base_paths = self._layout()
        buckets = buckets or set(range(num_buckets))
        base_buckets = sorted(buckets - bucket_paths.keys())
        base = self._read_versions(base_paths)
        if len(base_buckets) < num_buckets:
            base = base.where(_channel_bucket(num_buckets).isin(base_buckets))
        selected_paths = [
            path for bucket, path in bucket_paths.items() if bucket in buckets
        ]
        return (
            base.unionByName(self._read_versions(selected_paths))
            if selected_paths
            else base
        )


def _channel_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("channel_id"), F.lit(num_buckets))
