import logging
from dataclasses import replace
from datetime import timedelta
from unittest.mock import patch

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_channel_response,
    make_df,
    item,
    make_playlist_response,
    make_response,
    values,
    video,
    make_videos_response,
    write_tables,
)
from viewledger.drills import late_delivery_drill
from viewledger.operators.validation import InvalidInput
from viewledger.refresh import Landed, refresh, refresh_in_stages
from viewledger.sources.landing import write_landing, read_landing
from viewledger.sources.store import VideoStore

RUNS = [
    (1, "c", "2026-01-05 08:00:00", "2026-01-05 08:00:59.5"),
    (2, "c", "2026-01-05 20:00:00", "2026-01-05 20:01:00"),
    (3, "other", "2026-01-06 08:00:00", "2026-01-06 08:01:00"),
    (4, "c", "2026-01-07 08:00:00", None),
    (5, "c", "2026-01-08 08:00:00", "2026-01-08 08:01:00"),
    (6, "c", "2026-01-09 08:00:00", "2026-01-09 08:01:00"),
    (7, "twin", "2026-01-05 08:00:00", "2026-01-05 08:01:00"),
]


def run(run_id, *video_ids):
    """Build a run's API responses, with `run_id` views per video and one invalid item."""
    details = [item(video_id, str(run_id)) for video_id in video_ids] + [
        item("bad", "n/a")
    ]
    return [
        make_channel_response(run_id * 10, run_id=run_id),
        make_playlist_response(run_id * 10 + 1, video_ids, run_id=run_id),
        make_videos_response(run_id * 10 + 2, details, run_id=run_id),
    ]


def make_landed_tables(spark, responses) -> Landed:
    return Landed(
        make_df(spark, "raw_responses", responses),
        make_df(spark, "collection_runs", RUNS),
        make_df(spark, "api_calls", [(1, 1, 1, "videos.list", 3, "2026-01-05")]),
        make_df(spark, "endpoint_costs", []),
    )


def read_store_contents(store) -> dict:
    tables = ("snapshot", "history", "export", "backups")
    contents = {
        name: values(getattr(store, name).read(), "video_id", "views")
        for name in tables
    }
    contents["log"] = values(
        store.run_log.read(), "run_id", "videos_collected", "quota_used"
    )
    contents["rejected"] = values(store.rejected_items.read(), "run_id")
    return {name: sorted(rows) for name, rows in contents.items()}


EXPECTED_AFTER_THREE_RUNS = {
    "snapshot": [("b", 2), ("c", 2), ("x", 3)],
    "export": [("b", 2), ("c", 2), ("x", 3)],
    "history": [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("x", 3)],
    "backups": [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("x", 3)],
    "log": [(1, 2, 3), (2, 2, 0), (3, 1, 0)],
    "rejected": [1, 2, 3],
}
FIRST = run(1, "a", "b")
SECOND = run(2, "b", "c")
OTHER = run(3, "x")


@pytest.mark.parametrize(
    "deliveries",
    [(FIRST + OTHER, SECOND), (SECOND, OTHER + FIRST)],
    ids=["in order", "late"],
)
def test_refresh_is_order_independent_and_idempotent(spark, tmp_path, deliveries):
    store = VideoStore(spark, str(tmp_path))
    for responses in deliveries:
        refresh(make_landed_tables(spark, responses), store)
    assert read_store_contents(store) == EXPECTED_AFTER_THREE_RUNS

    files_before = sorted(tmp_path.rglob("*"))
    with patch("viewledger.sources.intake.parse_responses", side_effect=AssertionError):
        refresh(make_landed_tables(spark, FIRST + SECOND + OTHER), store)
    assert sorted(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize("last_stage", ["history", "snapshot and CSV copies"])
def test_interrupted_refresh_completes_on_restart(spark, tmp_path, last_stage):
    landed = make_landed_tables(spark, FIRST + SECOND + OTHER)
    interrupted_store = VideoStore(spark, str(tmp_path))
    assert last_stage in refresh_in_stages(landed, interrupted_store)
    assert (
        interrupted_store.history.read().count() == 5
        and interrupted_store.run_log.read().isEmpty()
    )

    restarted_store = VideoStore(spark, str(tmp_path))
    refresh(landed, restarted_store)
    assert read_store_contents(restarted_store) == EXPECTED_AFTER_THREE_RUNS


def test_rejected_runs_are_not_loaded_until_complete(spark, tmp_path):
    store = VideoStore(spark, str(tmp_path))
    channel_lookup, *rest = run(5, "late")
    refresh(
        make_landed_tables(spark, FIRST + run(4, "z") + rest + run(6) + run(99, "z")),
        store,
    )
    assert read_store_contents(store)["snapshot"] == [("a", 1), ("b", 1)]
    assert dict(values(store.refused_runs.read(), "run_id", "reason")) == {
        4: "unfinished",
        5: "channel_not_found",
        6: "no_videos",
        99: "unknown_run",
    }
    refresh(make_landed_tables(spark, [*rest, channel_lookup]), store)
    assert read_store_contents(store)["snapshot"] == [("late", 5)]


def test_invalid_input_is_rejected_before_any_write(spark, tmp_path):
    valid_input = make_landed_tables(spark, FIRST)
    invalid_inputs = {
        "no rows": make_landed_tables(spark, []),
        "body": replace(valid_input, responses=valid_input.responses.drop("body")),
        "unit_cost": replace(valid_input, prices=valid_input.prices.drop("unit_cost")),
    }
    for error_pattern, invalid_input in invalid_inputs.items():
        with pytest.raises(InvalidInput, match=error_pattern):
            refresh(invalid_input, VideoStore(spark, str(tmp_path)))
    assert not any(tmp_path.iterdir())


# Late responses for run 1: its first attempt (different view count) and a page with a new video.
LATE_RESPONSES = [
    make_videos_response(5, [item("a", "100")]),
    make_playlist_response(13, ["new"]),
    make_videos_response(14, [item("new", "9")]),
]
EXPECTED_AFTER_LATE_ROWS = [("a", 7), ("a", 100), ("b", 1), ("new", 9)]


def test_late_rows_are_upserted_after_crash(spark, tmp_path):
    store = VideoStore(spark, str(tmp_path))
    refresh(make_landed_tables(spark, FIRST + run(7, "a")), store)
    with patch("viewledger.sources.layout.archive", side_effect=OSError), pytest.raises(
        OSError
    ):
        refresh(make_landed_tables(spark, LATE_RESPONSES), store)
    refresh(make_landed_tables(spark, LATE_RESPONSES), store)
    contents = read_store_contents(store)
    for name in ("snapshot", "history", "export", "backups"):
        assert contents[name] == EXPECTED_AFTER_LATE_ROWS
    assert contents["log"] == [(1, 3, 3), (7, 1, 0)]


def test_late_delivery_drill_counts_corrections_and_keeps_video_in_both_channels(spark):
    audit = late_delivery_drill(
        make_landed_tables(spark, FIRST),
        make_landed_tables(spark, LATE_RESPONSES + run(7, "a")),
    )
    assert sorted(values(audit.drop("channel_id", "collected_at"))) == [
        (1, 2, 1, 3, 3, 3, 1, 110, 1, 3),
        (7, 0, 0, 1, 1, 1, 1, 7, 0, 0),
    ]


def test_late_api_calls_and_rejected_runs_do_not_rewrite_videos(spark, tmp_path):
    store = VideoStore(spark, str(tmp_path))
    landed = make_landed_tables(spark, FIRST + OTHER)
    refresh(landed, store)
    files_before = set(tmp_path.rglob("*"))
    late_calls = make_df(
        spark, "api_calls", [(2, 3, 1, "videos.list", 40, "2026-01-06")]
    )
    refresh(replace(landed, calls=late_calls), store)
    assert sorted(values(store.run_log.read(), "run_id", "quota_used")) == [
        (1, 3),
        (3, 40),
    ]
    changed_dirs = {
        path.relative_to(tmp_path).parts[0]
        for path in files_before ^ set(tmp_path.rglob("*"))
    }
    assert changed_dirs == {"intake", "run_log", "run_reports"}

    refresh(make_landed_tables(spark, run(4, "unfinished")), store)
    assert not (tmp_path / "superseded").exists()


def test_run_invalidated_by_late_channel_lookup_is_rolled_back(spark, tmp_path):
    initial_rows = [video("old", channel_id="other", collected_at="2025-01-01")]
    tables_dir = write_tables(tmp_path / "in", videos_current=initial_rows)
    store = VideoStore(spark, str(tmp_path / "out"), tables_dir)
    refresh(make_landed_tables(spark, FIRST + SECOND + OTHER + run(7, "a")), store)
    not_found = [
        make_response(n, "channels.list", {"items": []}, run_id=n) for n in (2, 3, 7)
    ]
    refresh(make_landed_tables(spark, not_found), store)
    contents = read_store_contents(store)
    assert contents["history"] == contents["backups"] == [("a", 1), ("b", 1)]
    assert (
        contents["snapshot"] == contents["export"] == [("a", 1), ("b", 1), ("old", 0)]
    )
    assert contents["log"] == [(1, 2, 3)]


def test_incremental_load_of_late_sample_rows_matches_full_load(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")

    def is_late(table, key_col, time_col):
        pdf = pd.read_parquet(
            f"{tables_dir}/{table}.parquet", columns=[key_col, time_col]
        )
        late_keys = pdf[key_col][
            pdf[time_col].cummax() - pdf[time_col] > timedelta(days=1)
        ].tolist()
        assert late_keys
        return F.col(key_col).isin(late_keys)

    def load_and_checksum(*deliveries):
        store = VideoStore(spark, tables_dir=tables_dir)
        for delivery in deliveries:
            refresh(delivery, store)
        dfs = [table.read() for table in (store.export, store.backups, store.run_log)]
        dfs += [
            store.snapshot.records(),
            store.history.records(),
            store.refresh_report(),
        ]
        return [df.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first() for df in dfs]

    full_input = Landed.read(spark, tables_dir)
    is_late_response = is_late("raw_responses", "response_id", "received_at")
    on_time_input = replace(
        full_input,
        responses=full_input.responses.where(~is_late_response),
        calls=full_input.calls.where(~is_late("api_calls", "call_id", "called_at")),
    )
    assert load_and_checksum(on_time_input, full_input) == load_and_checksum(full_input)


def test_refresh_reports_runs_logs_warnings_and_quarantines_corrupt_responses(
    spark, tmp_path, caplog
):
    # The truncated response body and the partially written JSON line are synthetic.
    responses = [
        *FIRST,
        *FIRST,
        make_response(15, "videos.list", '{"items": [{'),
        *run(5, "z")[1:],
    ]
    write_landing(make_df(spark, "raw_responses", responses), str(tmp_path / "landing"))
    (tmp_path / "landing/torn.json").write_text('{"response_id": 9\n')
    landed = replace(
        make_landed_tables(spark, []),
        responses=read_landing(spark, str(tmp_path / "landing")),
        prices=make_df(spark, "endpoint_costs", [("videos.list", 2500)]),
    )
    store = VideoStore(spark, str(tmp_path / "store"))
    with caplog.at_level(logging.INFO, "viewledger.refresh"):
        refresh(landed, store)

    assert sorted(
        values(store.refresh_report().drop("channel_id", "collected_at"))
    ) == [
        (1, "loaded", 2, 1, 1, 2, 59.5, 29.75, 1, 7500, 75, 2500, "warning"),
        (5, "channel_not_found", 0, 1, 0, 1, 60, 60, 0, 0, 0, 10000, "normal"),
    ]
    quarantined = values(store.corrupt_responses.read(), "body")
    assert sorted(quarantined) == ['{"items": [{', '{"response_id": 9']
    assert {
        "loaded 1 runs with 2 videos; refused: {'channel_not_found': 1}",
        "1 runs did not find their channel",
        "1 runs reached the quota alert 'warning'",
    } <= set(caplog.messages)


def test_full_records_preserve_source_duration(spark, tmp_path):
    initial_rows = [
        video(
            "old", channel_id="other", duration_s=93784, published_at="2020-02-03 04:05"
        )
    ]
    store = VideoStore(spark, None, write_tables(tmp_path, videos_current=initial_rows))
    duration_response = make_videos_response(
        5, [item("a") | {"contentDetails": {"duration": "PT90M"}}]
    )
    refresh(make_landed_tables(spark, [*run(1, "a"), duration_response]), store)
    store.create_views()
    expected = [("a", "PT90M", "1:30:00"), ("old", "P1DT2H3M4S", "1 day, 2:03:04")]
    columns = ("video_id", "duration_iso", "duration_text")
    assert sorted(values(spark.table("video_records"), *columns)) == expected
    assert sorted(values(store.export.read(), *columns)) == expected
    assert values(spark.table("history_records"), *columns) == expected[:1]
