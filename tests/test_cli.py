import pandas as pd
import pytest

from tests.support import (
    make_channel_response,
    make_df,
    item,
    make_playlist_response,
    video,
    make_videos_response,
    write_tables,
)
from viewledger.cli import main
from viewledger.plans.catalog import JOBS
from viewledger.sources.landing import write_landing
from viewledger.streaming.catalog import inbox_path

RESPONSES = [
    make_channel_response(1),
    make_playlist_response(2, ["clip"]),
    make_videos_response(
        3, [item("clip", "42") | {"snippet": {"publishedAt": "2025-12-01T00:00:00Z"}}]
    ),
]


@pytest.fixture
def folders(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "in", collection_runs=[(1, "c", "2026-01-01", "2026-01-02")]
    )
    return ["--tables", tables_dir, "--store", str(tmp_path / "store")]


def test_refresh_from_landing_folder_then_report(spark, tmp_path, folders, capsys):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "kpis")
    write_landing(make_df(spark, "raw_responses", RESPONSES), landing_dir)
    assert main(["refresh_video_store", *folders, "--landing", landing_dir]) == 0
    assert (
        main(
            ["channel_kpis", *folders, "--as-of", "2025-12-11", "--output", output_dir]
        )
        == 0
    )
    (kpis,) = pd.read_parquet(output_dir).itertuples()
    assert (kpis.total_views, kpis.days_since_first) == (42, 10)

    assert main(["sql", "SELECT total_views * 1000 FROM run_log", *folders]) == 0
    assert "42000" in capsys.readouterr().out


def test_follow_json_lines(spark, tmp_path, folders, capsys):
    inbox_dir = inbox_path("ingested_videos", str(tmp_path / "store"))
    write_landing(make_df(spark, "raw_responses", RESPONSES), inbox_dir)
    assert main(["follow", "ingested_videos", *folders, "--input-format", "json"]) == 0
    assert "clip" in capsys.readouterr().out


def test_failures_return_nonzero_exit_code(tmp_path, folders):
    assert main(["refresh_video_store", *folders]) == 3
    assert main(["top_viewed", "--tables", str(tmp_path / "absent")]) == 1


def test_refresh_reports_reason_and_fails_when_all_runs_are_rejected(
    spark, tmp_path, folders, capsys
):
    landing_dir = str(tmp_path / "landing")
    write_landing(make_df(spark, "raw_responses", RESPONSES[1:]), landing_dir)
    assert main(["refresh_video_store", *folders, "--landing", landing_dir]) == 4
    assert "channel_not_found" in capsys.readouterr().out
    assert main(["read_landed_files", *folders, "--landing", landing_dir]) == 0
    assert "playlistItems.list" in capsys.readouterr().out


def test_recovery_drill_does_not_modify_user_store(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "in",
        collection_runs=[(1, "c", "2026-01-01", "2026-01-02")],
        raw_responses=RESPONSES,
        videos_current=[video("kept", channel_id="other")],
    )
    path_args = ["--tables", tables_dir, "--store", str(tmp_path / "store")]
    assert main(["refresh_restart", *path_args]) == 0
    assert not (tmp_path / "store").exists()
    assert (
        main(["refresh_video_store", *path_args, "--output", str(tmp_path / "result")])
        == 0
    )
    assert sorted(pd.read_parquet(tmp_path / "result").video_id) == ["clip", "kept"]


def test_existing_output_folder_is_not_overwritten(tmp_path, folders):
    assert (
        main(
            [
                "top_viewed",
                *folders,
                "--output",
                str(tmp_path / "in"),
                "--format",
                "csv",
            ]
        )
        == 1
    )
    assert (tmp_path / "in" / "collection_runs.parquet").exists()


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
