"""Helpers for building small test tables and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from viewledger.schemas import INPUT_TABLES, column_types
from viewledger.sizes import BROADCAST_ROWS_SETTING, HOT_ROWS_SETTING

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

# Force small tables through the large-data code paths: skew handling and no broadcast joins.
LARGE_DATA_CONF = {
    HOT_ROWS_SETTING: "4",
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

at = datetime.fromisoformat


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples, given a DDL schema or an input table name."""
    types = column_types(INPUT_TABLES.get(schema, schema))
    records = [
        dict(row) if isinstance(row, dict) else dict(zip(types, row)) for row in rows
    ]
    for record in records:
        for name, value in record.items():
            if types.get(name) == "timestamp_ntz" and isinstance(value, str):
                record[name] = at(value)
    fields = [(name, ARROW_TYPES[dtype]) for name, dtype in types.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, schema: str, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), INPUT_TABLES.get(schema, schema)
    )


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def video(video_id, **fields) -> dict:
    defaults = {"channel_id": "c", "views": 0, "collected_at": "2026-01-01"}
    return {"video_id": video_id, **defaults, **fields}


def make_response(response_id, endpoint, body, run_id=1, **fields) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    row = {
        "response_id": response_id,
        "run_id": run_id,
        "endpoint": endpoint,
        "body": text,
    }
    return {**row, "http_status": 200, "received_at": "2026-01-01", **fields}


def make_channel_response(response_id, subscribers="10", **fields) -> dict:
    items = [{"statistics": {"subscriberCount": subscribers}}]
    return make_response(response_id, "channels.list", {"items": items}, **fields)


def make_playlist_response(response_id, video_ids, next_token=None, **fields) -> dict:
    items = [{"contentDetails": {"videoId": video_id}} for video_id in video_ids]
    body = {"items": items, "nextPageToken": next_token}
    return make_response(response_id, "playlistItems.list", body, **fields)


def make_videos_response(response_id, items, **fields) -> dict:
    return make_response(response_id, "videos.list", {"items": items}, **fields)


def item(video_id, views="1") -> dict:
    return {"id": video_id, "statistics": {"viewCount": views}}


def values(df, *columns) -> list:
    """Collect columns in row order: scalars if exactly one column is given, otherwise tuples."""
    collected = [
        tuple(row[name] for name in columns or df.columns) for row in df.collect()
    ]
    return [row[0] for row in collected] if len(columns) == 1 else collected


def assert_same_rows(actual, expected) -> None:
    """Assert rows match in any order, tolerating floating-point error from summation order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def assert_matches_sql(df, query: str, folder) -> None:
    with connect_duckdb(folder) as connection:
        expected = connection.sql(query)
        types = [DUCKDB_TYPES[str(dtype)] for dtype in expected.types]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df, expected.fetchall())


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sorted_rows(rows) -> list[tuple]:
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    rows = rows.collect() if hasattr(rows, "collect") else rows
    return sorted(map(tuple, rows), key=sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
