"""Helpers for writing a stream to a persisted table.

The streaming queries are stateless. State is stored in Parquet tables instead, and each
micro-batch reads only the keys it affects.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewledger.schemas import INPUT_TABLES
from viewledger.sources.files import Location
from viewledger.sources.sinks import RevisedTable, UpsertTable
from viewledger.sources.tables import empty_table, format_schema

Transformation = Callable[[DataFrame], DataFrame]


def read_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    file_format: str = "parquet",
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Stream files from a directory using the declared schema of an input table.

    A backlog is processed in micro-batches of approximately `max_bytes_per_trigger` bytes.
    """
    Location(spark, path).create_folder()
    reader = spark.readStream.schema(INPUT_TABLES[table_name]).format(file_format)
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes_per_trigger
    ).load(path)


class LiveTable:
    """A streaming DataFrame with a micro-batch handler and a reader for its output.

    Progress is checkpointed under `path`, so the stream can be stopped and restarted at any time.
    An interrupted batch is replayed, so `apply_batch` must be idempotent.
    """

    def __init__(
        self,
        stream: DataFrame,
        path: str,
        apply_batch: Callable[[DataFrame, int], None],
        read: Callable[[], DataFrame],
    ):
        self._stream = stream
        self.checkpoint = f"{path}/checkpoint"
        self.apply_batch = apply_batch
        self.read = read

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the stream with a trigger such as `processingTime="1 minute"`."""
        writer = self._stream.writeStream.foreachBatch(self.apply_batch)
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(availableNow=True).awaitTermination()


def build_merged_table(
    stream: DataFrame, path: str, keys: Sequence[str], merge_fn: Transformation
) -> LiveTable:
    """Build a live table that maintains the result of `merge_fn` over the entire stream."""
    table = UpsertTable(
        stream.sparkSession, f"{path}/table", format_schema(stream), keys, merge_fn
    )

    def apply_batch(batch: DataFrame, _: int) -> None:
        table.upsert(merge_fn(batch))

    return LiveTable(stream, path, apply_batch, table.read)


def build_summary_table(
    stream: DataFrame,
    path: str,
    state_key: str,
    keys: Sequence[str],
    aggregate_fn: Transformation,
    merge_fn: Transformation = DataFrame.distinct,
) -> LiveTable:
    """Build a live table that aggregates the rows retained by `merge_fn` to one row per `keys`.

    Retained rows are stored in the `seen` state table, sorted by `state_key` (e.g. a date or run
    ID). No summary row may span multiple `state_key` values. Each batch recomputes the aggregates
    for the values it contains, so late and duplicate rows need no watermark, and inactive values
    cost only storage.
    """
    spark = stream.sparkSession
    schema = format_schema(stream)
    state_table = UpsertTable(spark, f"{path}/seen", schema, [state_key], merge_fn)
    summary_schema = format_schema(aggregate_fn(empty_table(spark, schema)))
    summary_table = RevisedTable(spark, f"{path}/table", summary_schema, keys)

    def apply_batch(batch: DataFrame, _: int) -> None:
        summary_table.put(
            aggregate_fn(state_table.read_keys(state_table.upsert(merge_fn(batch))))
        )

    return LiveTable(stream, path, apply_batch, summary_table.read)
