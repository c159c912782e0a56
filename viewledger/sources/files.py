"""Hadoop file system utilities, and scratch storage that survives executor loss."""

import tempfile
from collections.abc import Sequence
from contextlib import closing
from datetime import UTC, datetime
from functools import cache, lru_cache
from secrets import randbits
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Location:
    """A file or directory on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        return self._system.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def create_file(self) -> None:
        self._system.create(self._path, False).close()

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self._path} to {target._path}")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory, deleted on application exit."""
    return f"{_create_application_dir(spark, _get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once into a scratch Parquet table that survives executor loss.

    Unlike a cache or an RDD checkpoint, the table supports column pruning and gives the optimizer
    accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to append without committing leftover output from a killed job.

    Hadoop's committer publishes all finished task output under the job's attempt ID, which is
    otherwise always 0. A random attempt ID prevents a restart from duplicating rows.
    """
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", randbits(31)
    )


def archive(spark: SparkSession, folder: str, files: Sequence[str] = ("",)) -> None:
    """Move a directory, or the given files, to a sibling `superseded` directory readers ignore."""
    parent, name = folder.rstrip("/").rsplit("/", 1)
    archive_dir = f"{parent}/superseded/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    for file in files:
        Location(spark, f"{folder}/{file}").move_to(
            Location(spark, f"{archive_dir}/{file}")
        )


def parquet_row_count(spark: SparkSession, uri: str) -> int:
    """Read a Parquet file's row count from its footer, without running a Spark job."""
    path = unquote(uri)
    return _read_footer_row_count(spark, path, Location(spark, path).modified_at())


@lru_cache(4096)
def _read_footer_row_count(spark: SparkSession, path: str, modified_at: int) -> int:
    location = Location(spark, path)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    reader_class = _java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(reader_class.open(hadoop_conf, location._path)) as reader:
        return reader.getRecordCount()


@cache
def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


@cache
def _create_application_dir(spark: SparkSession, shared_folder: str) -> str:
    """Create the application's scratch directory once, and mark it for deletion on exit."""
    path = f"{shared_folder}/viewledger-{uuid4().hex}"
    app_dir = Location(spark, path)
    app_dir.create_folder()
    app_dir._system.deleteOnExit(app_dir._path)
    return path
