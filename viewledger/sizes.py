"""DataFrame size estimation, and thresholds for broadcasting and skew handling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.sources.files import parquet_row_count

HOT_ROWS_SETTING = "spark.viewledger.hotGroupRows"
BROADCAST_ROWS_SETTING = "spark.viewledger.broadcastRows"
DEFAULT_HOT_ROWS = 100_000
DEFAULT_BROADCAST_ROWS = 500_000

# Spark's minimum file split size for a scan task.
_MIN_SPLIT_BYTES = 4 << 20
_TEXT_BYTES_PER_ROW = 100
_MAX_FOOTERS = 64


def hot_rows_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def source_fits_broadcast(df: DataFrame) -> bool:
    """Check whether the input files are small enough to broadcast, reading only Parquet footers.

    Byte size alone is not enough, since millions of duplicate rows compress to almost nothing.
    """
    spark = df.sparkSession
    size_bytes = _estimated_bytes(df)
    if size_bytes > spark._jconf.autoBroadcastJoinThreshold():
        return False
    files = [path for path in df.inputFiles() if path.endswith(".parquet")]
    if len(files) > _MAX_FOOTERS:
        return False
    return sum(
        parquet_row_count(spark, path) for path in files
    ) <= _broadcast_rows_limit(spark)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the row count and total string size are within the broadcast limits."""
    if source_fits_broadcast(df):
        return True
    size_exprs = [
        F.sum(F.octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    row_count, *string_bytes = df.agg(F.count("*"), *size_exprs).first()
    limit = _broadcast_rows_limit(df.sparkSession)
    return (
        row_count <= limit
        and sum(filter(None, string_bytes)) <= limit * _TEXT_BYTES_PER_ROW
    )


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition raw text across all cores if the scan is too small to use them all.

    Text compresses so well that a few megabytes keep a core busy for seconds. Larger tables are
    never shuffled before parsing.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if _estimated_bytes(df) < parallelism * _MIN_SPLIT_BYTES:
        return df.repartition(parallelism)
    return df


def _broadcast_rows_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `explain("cost")`."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
