"""Test live table correctness after each micro-batch and after a crash between write and commit."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_df,
    values,
    video,
    write_tables,
)
from viewledger.plans import ingestion_sql, streams, streams_sql
from viewledger.streaming.catalog import LIVE_TABLES, inbox_path, open_live_table
from viewledger.streaming.videos import open_quarantine_table

EXPECTED_SQL = {
    "ingested_videos": streams_sql.STREAM_INGEST_VIDEOS,
    "current_videos": streams_sql.STREAM_CURRENT_VIDEOS,
    "latest_view_gains": streams_sql.STREAM_VIEW_GAINS,
    "channel_totals": streams_sql.STREAM_CHANNEL_TOTALS,
    "quota_alerts": streams_sql.STREAM_QUOTA_ALERTS,
    "run_progress": streams_sql.STREAM_RUN_PROGRESS,
    "error_windows": streams_sql.STREAM_ERROR_WINDOWS,
}


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_replaying_uncommitted_batch_is_idempotent(spark, awkward_dir, tmp_path, name):
    tables = make_edge_case_tables()
    source_table = LIVE_TABLES[name].streamed
    store_dir = str(tmp_path / "store")
    rows = tables[source_table]
    early_rows = rows[: len(rows) // 2]
    late_rows = rows[len(rows) // 2 :]

    def reopen_table():
        return open_live_table(spark, name, awkward_dir, store_dir)

    def write_input_file(file_name, records):
        pq.write_table(
            make_arrow_table(source_table, records),
            Path(inbox_path(name, store_dir), file_name),
        )

    def assert_matches_reference(tables_dir):
        assert_matches_sql(
            reopen_table().read().drop("prev_views"), EXPECTED_SQL[name], tables_dir
        )

    live_table = reopen_table()
    write_input_file("early.parquet", early_rows)
    live_table.catch_up()
    assert_matches_reference(
        write_tables(tmp_path / "early", **tables | {source_table: early_rows})
    )

    original_apply_batch = live_table.apply_batch

    def write_then_crash(batch_df, batch_id):
        original_apply_batch(batch_df, batch_id)
        raise RuntimeError("crash made up for the test")

    live_table.apply_batch = write_then_crash
    write_input_file("late.parquet", late_rows + early_rows[:50])
    with pytest.raises(StreamingQueryException):
        live_table.catch_up()
    reopen_table().catch_up()
    assert_matches_reference(awkward_dir)


def test_rejected_items_are_quarantined_once(spark, awkward_dir, tmp_path):
    streams.stream_ingest_videos(spark, awkward_dir, str(tmp_path))
    quarantine = open_quarantine_table(spark, f"{tmp_path}/live/ingested_videos").read()
    assert_matches_sql(
        quarantine.drop("item"), ingestion_sql.REJECTED_ITEMS, awkward_dir
    )


def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    streams.stream_quota_alerts(spark, awkward_dir, str(tmp_path))
    rerun_df = streams.stream_quota_alerts(spark, awkward_dir, str(tmp_path))
    assert len(list(tmp_path.glob("live/quota_alerts/checkpoint/commits/[0-9]"))) == 6
    assert_matches_sql(rerun_df, streams_sql.STREAM_QUOTA_ALERTS, awkward_dir)


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_streams_are_stateless_and_use_no_python_udfs(
    spark, awkward_dir, tmp_path, name
):
    stream = open_live_table(spark, name, awkward_dir, str(tmp_path))._stream
    plan = stream._jdf.queryExecution().analyzed().toString()
    assert not re.search("Deduplicate|Aggregate|Python|Pandas|Arrow", plan)


def test_compaction_drops_superseded_collections(spark, awkward_dir, tmp_path):
    live_table = open_live_table(spark, "channel_totals", awkward_dir, str(tmp_path))
    for day in [*range(2, 18), 1]:
        rows = [
            video(video_id, views=day, collected_at=f"2025-01-{day:02}")
            for video_id in "ab"
        ]
        live_table.apply_batch(make_df(spark, "videos_history", rows), day)
    latest_version = max(tmp_path.glob("live/channel_totals/seen/*"))
    assert latest_version.name.endswith("whole") and pq.read_table(latest_version)[
        "views"
    ].to_pylist() == [17, 17]
    assert values(live_table.read(), "video_count", "total_views") == [(2, 34)]
