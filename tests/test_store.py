import shutil
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_df,
    settings,
    values,
    video,
    write_tables,
)
from viewledger.operators.audits import compaction_report
from viewledger.operators.selection import last_per_key
from viewledger.operators.snapshots import replace_channels
from viewledger.operators.validation import (
    InvalidInput,
    validate_extracts,
    cleaning_report,
)
from viewledger.plans import accounting, loads, reports, upkeep
from viewledger.schemas import RUN_LOG, VIDEO
from viewledger.sources.files import CHECKPOINT_SETTING, new_scratch_path
from viewledger.sources.history import HistoryTable
from viewledger.sources.sinks import UpsertTable
from viewledger.sources.snapshot import BUCKETS_CONFIG_KEY
from viewledger.sources.store import VideoStore

LOADS = [loads.snapshot_replace, loads.snapshot_upsert, loads.history_append]


@pytest.mark.parametrize("job", [*LOADS, accounting.run_log, upkeep.compact_history])
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_result = job(spark, awkward_dir, str(tmp_path)).drop("action").collect()
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)).drop("action"), first_result
    )


@pytest.mark.parametrize("job", LOADS)
def test_extract_missing_required_column_is_rejected_before_any_write(
    spark, tmp_path, job
):
    tables_dir = write_tables(tmp_path / "in", staged_videos=[video("a", row_id=1)])
    staged_path = f"{tables_dir}/staged_videos.parquet"
    pq.write_table(pq.read_table(staged_path).drop_columns("likes"), staged_path)
    with pytest.raises(InvalidInput, match="likes"):
        job(spark, tables_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_extract_duration_column_is_optional(spark):
    staged = make_df(spark, "staged_videos", [video("a", row_id=1, duration_s=5)])
    assert values(validate_extracts(staged.drop("duration_s")), "duration_s") == [None]


def test_cleaning_report_accounts_for_every_row(spark):
    rows = [
        video("a", views=None),
        video("a"),
        video("b"),
        video("b", views=None),
        video(None),
    ]
    staged = make_df(
        spark, "staged_videos", [{"row_id": n, **row} for n, row in enumerate(rows)]
    )
    report = cleaning_report(staged).first().asDict()
    assert report == {
        "received": 5,
        "dropped": 1,
        "repeated": 2,
        "kept": 2,
        "filled": 1,
    }


def test_reports_read_data_loaded_into_given_store(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "in",
        videos_current=[video("old")],
        staged_videos=[video("new", row_id=1)],
    )
    loads.snapshot_replace(spark, tables_dir, str(tmp_path / "out"))
    assert values(
        reports.top_viewed(spark, tables_dir, str(tmp_path / "out")), "video_id"
    ) == ["new"]
    assert values(reports.top_viewed(spark, tables_dir), "video_id") == ["old"]


def test_missing_tables_dir_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        upkeep.csv_export(spark, str(tmp_path / "typo"), str(tmp_path))


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    snapshot = VideoStore(spark, str(tmp_path)).snapshot
    snapshot.replace(make_df(spark, VIDEO, [video("a")]))
    with pytest.raises(PySparkException):
        snapshot.replace(
            snapshot.read().where(F.assert_true(F.col("views") > 0).isNull())
        )
    assert values(snapshot.read(), "video_id") == ["a"]
    snapshot.replace(snapshot.read().withColumn("video_id", F.upper("video_id")))
    assert values(snapshot.read(), "video_id") == ["A"]


@pytest.mark.parametrize("name", ["history", "backups", "run_log"])
def test_uncommitted_task_output_from_killed_append_is_ignored(spark, tmp_path, name):
    def append(store):
        videos = make_df(spark, VIDEO, [video("a")])
        dates = [date(2026, 1, 1)]
        store.history.append_new(videos, dates)
        store.backups.write(videos, dates)
        store.run_log.append_new(make_df(spark, RUN_LOG, [{"run_id": 1}]))

    finished_store, killed_store = (
        VideoStore(spark, str(tmp_path / subdir)) for subdir in ("finished", "killed")
    )
    append(finished_store)
    # Output from a completed task is staged here until the job commits.
    staging_dir = Path(
        getattr(killed_store, name).folder, "_temporary/0/task_20260101_0000_m_000000"
    )
    shutil.copytree(getattr(finished_store, name).folder, staging_dir)
    append(killed_store)
    assert getattr(killed_store, name).read().count() == 1


def test_compacted_history_can_seed_new_store(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "in", videos_history=[video("a"), video("a"), video("b")]
    )
    upkeep.compact_history(spark, tables_dir, str(tmp_path / "old"))
    shutil.copytree(
        tmp_path / "old/compacted_history", tmp_path / "next/videos_history.parquet"
    )
    history = VideoStore(spark, str(tmp_path / "new"), str(tmp_path / "next")).history
    history.append_new(
        make_df(spark, VIDEO, [video("b"), video("c")]), [date(2026, 1, 1)]
    )
    assert sorted(values(history.read(), "video_id")) == ["a", "b", "c"]


VERSIONS_SCHEMA = "key string, version int"


def make_upsert_table(spark, table_dir, **options) -> UpsertTable:
    def get_latest_records(df):
        return last_per_key(df, ["key"], ["version"])

    return UpsertTable(
        spark, str(table_dir), VERSIONS_SCHEMA, ["key"], get_latest_records, **options
    )


def test_upserts_are_merged_and_compacted(spark, tmp_path):
    table = make_upsert_table(spark, tmp_path, max_versions=2)
    for change in [("a", 1), ("b", 5), ("a", 3), ("b", 4), ("a", 3), ("c", 1)]:
        table.upsert(make_df(spark, VERSIONS_SCHEMA, [change]))
        assert len(table.live_versions()) <= 2
    assert sorted(values(table.read())) == [("a", 3), ("b", 5), ("c", 1)]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = make_upsert_table(spark, tmp_path)
    table.upsert(
        spark.range(100_000).selectExpr("cast(id AS string) AS key", "0 AS version")
    )
    (base_version,) = table.live_versions()
    for version in range(1, 51):
        table.upsert(make_df(spark, VERSIONS_SCHEMA, [(str(version % 7), version)]))
    assert (
        table.live_versions()[-1] == base_version and len(table.live_versions()) <= 16
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        totals = table.read().agg(F.count("*"), F.sum("version")).first()
    assert totals == (100_000, sum(range(44, 51)))


def test_loading_one_channel_rewrites_only_its_bucket(spark, tmp_path):
    snapshot = VideoStore(spark, str(tmp_path)).snapshot

    def load(*videos):
        extracts = make_df(spark, VIDEO, videos)
        snapshot.update(extracts, lambda df: replace_channels(df, extracts))
        return set(snapshot.live_versions())

    before = load(*[video(f"old{i}", channel_id=str(i)) for i in range(200)])
    after = load(video("new", channel_id="7"))
    assert len(before) == len(after) == 16 and len(after - before) == 1
    expected = {f"old{i}" for i in range(200)} ^ {"old7", "new"}
    with settings(spark, {BUCKETS_CONFIG_KEY: "5"}):
        assert sorted(values(snapshot.read(), "video_id")) == sorted(expected)


def test_repair_reconciles_snapshot_and_history_and_is_idempotent(spark, tmp_path):
    def make_record(video_id, channel, day, views=1):
        return video(
            video_id, channel_id=channel, collected_at=f"2025-01-0{day}", views=views
        )

    synced_row = make_record("s", "sound", 1)
    stale_rows = [make_record(video_id, "stale", 1) for video_id in "ab"]
    tables_dir = write_tables(
        tmp_path / "in",
        videos_current=[synced_row, *stale_rows, make_record("x", "new", 2)],
        videos_history=[
            synced_row,
            synced_row,
            make_record("a", "stale", 2, 5),
            make_record("c", "stale", 2, 7),
        ],
    )
    store_dir = str(tmp_path / "out")
    assert sorted(values(upkeep.store_repair(spark, tables_dir, store_dir))) == [
        ("new", "no_history", 1, 0, 0, 0, 1, 1),
        ("sound", "ok", 0, 0, 0, 0, 1, 1),
        ("stale", "snapshot_behind", 2, 1, 1, 1, 2, 12),
    ]
    files_before = sorted(tmp_path.rglob("*"))
    assert set(
        values(upkeep.store_repair(spark, tables_dir, store_dir), "status_before")
    ) == {"ok"}
    assert sorted(tmp_path.rglob("*")) == files_before


def test_history_read_prunes_month_partitions(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path))
    timestamps = ["2025-01-30", "2025-01-31 23:59:59.999999", "2025-02-01"]
    history.append(
        make_df(spark, VIDEO, [video(ts, collected_at=ts) for ts in timestamps])
    )
    # Corrupt the February partition so the read fails if it is scanned.
    (february_file,) = Path(tmp_path, "month=2025-02").glob("*.parquet")
    february_file.write_text("not parquet")
    assert values(history.read([date(2025, 1, 31)]), "video_id") == [timestamps[1]]


def test_compaction_report_detects_lost_or_altered_rows(spark):
    before = make_df(spark, VIDEO, [video("a"), video("a"), video("b"), video("c")])
    after = make_df(spark, VIDEO, [video("a"), video("b", title="altered")])
    assert values(compaction_report(before, after), "rows_before", "rows_lost") == [
        (4, 2)
    ]


def test_scratch_path_is_under_shared_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    assert new_scratch_path(session, "test").startswith(f"{tmp_path}/")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(session, "test")
