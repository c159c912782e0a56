"""Registry of live tables and their inputs."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from viewledger.sources.tables import read_table
from viewledger.streaming import monitoring, videos
from viewledger.streaming.live import LiveTable, read_stream


class LiveTableDefinition(NamedTuple):
    """A live table's builder function, streaming source table and static lookup tables."""

    build: Callable[..., LiveTable]
    streamed: str
    looked_up: tuple[str, ...] = ()


LIVE_TABLES = {
    "ingested_videos": LiveTableDefinition(
        videos.ingested_videos, "raw_responses", ("collection_runs",)
    ),
    "current_videos": LiveTableDefinition(videos.current_videos, "staged_videos"),
    "latest_view_gains": LiveTableDefinition(
        videos.latest_view_gains, "videos_history"
    ),
    "channel_totals": LiveTableDefinition(videos.channel_totals, "videos_history"),
    "quota_alerts": LiveTableDefinition(
        monitoring.quota_alerts, "api_calls", ("endpoint_costs",)
    ),
    "run_progress": LiveTableDefinition(monitoring.run_progress, "raw_responses"),
    "error_windows": LiveTableDefinition(monitoring.error_windows, "raw_responses"),
}


def open_live_table(
    spark: SparkSession,
    name: str,
    tables_dir: str,
    store_dir: str,
    file_format: str = "parquet",
) -> LiveTable:
    """Open the named live table in a store, using its `inbox_path` as the streaming source."""
    build, source_table, lookup_tables = LIVE_TABLES[name]
    stream = read_stream(spark, inbox_path(name, store_dir), source_table, file_format)
    lookup_dfs = [read_table(spark, tables_dir, table) for table in lookup_tables]
    return build(stream, f"{store_dir}/live/{name}", *lookup_dfs)


def inbox_path(name: str, store_dir: str) -> str:
    return f"{store_dir}/live/{name}/inbox"
