"""Test jobs on small synthetic inputs against hand-calculated results."""

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_channel_response,
    item,
    make_playlist_response,
    make_response,
    video,
    make_videos_response,
    write_tables,
)
from viewledger.plans import (
    accounting,
    dashboards,
    ingestion,
    loads,
    reports,
    streams,
    upkeep,
)

JANUARY, FEBRUARY, MARCH = (at(f"2026-0{month}-01") for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def test_retry_report(run):
    statuses_by_run = {
        1: [200, 200, 503, 200],
        2: [500, 500, 502],
        3: [403, 500, 200],
        4: [200, 500],
        5: [200],
    }
    responses = [
        make_response(run_id * 10 + i, "videos.list", None, run_id, http_status=status)
        for run_id, statuses in statuses_by_run.items()
        for i, status in enumerate(statuses)
    ]
    assert_same_rows(
        run(accounting.retry_report, raw_responses=responses * 2).drop("endpoint"),
        [
            (1, 1, 503, 2, "recovered"),
            (2, 3, 502, 0, "gave_up"),
            (3, 2, 500, 0, "quota_exceeded"),
            (4, 1, 500, 1, "unresolved"),
        ],
    )


def test_subscriber_growth_skips_unparseable_count(run):
    result = run(
        ingestion.subscriber_growth,
        collection_runs=[
            (3, "c", JANUARY, None),
            (2, "c", FEBRUARY, None),
            (1, "c", MARCH, None),
        ],
        raw_responses=[
            make_channel_response(n, count, run_id=n)
            for n, count in enumerate([150, "n/a", "200"], 1)
        ],
    )
    expected = [
        ("c", JANUARY, 200, None, None, None),
        ("c", MARCH, 150, 200, -50, -25.0),
    ]
    assert_same_rows(result, expected)


def test_run_throughput_of_4380_videos_in_59_seconds(run):
    pages = [
        make_playlist_response(n, ["id"] * size)
        for n, size in enumerate([50] * 87 + [30])
    ]
    result = run(
        accounting.run_throughput,
        collection_runs=[(1, "c", JANUARY, "2026-01-01 00:00:59.04")],
        raw_responses=pages + pages[:3],
    )
    assert_same_rows(result, [(1, "c", JANUARY, 59.04, 4380, 0.013479452054794)])


MISMATCHED_RESPONSES = [
    make_playlist_response(1, ["both", "lost", "lost", "Case", ""]),
    make_videos_response(2, [item("both", "n/a"), item("case")]),
    make_videos_response(3, [item("lost")], run_id=2),
] * 2


def test_listing_mismatches(run):
    assert_same_rows(
        run(ingestion.listing_mismatches, raw_responses=MISMATCHED_RESPONSES),
        [
            (1, "lost", "missing", 2),
            (1, "Case", "missing", 1),
            (1, "case", "unlisted", 1),
            (2, "lost", "unlisted", 1),
        ],
    )


def test_page_links(run):
    pages = [
        make_playlist_response(1, [], "second"),
        make_playlist_response(2, [], "lost", page_token="second"),
        make_playlist_response(3, [], "", page_token="after the lost one"),
        make_response(
            4, "playlistItems.list", '{"nextPageToken": "sec', page_token="second"
        ),
        make_playlist_response(5, [], "second", run_id=2),
    ]
    assert_same_rows(
        run(ingestion.page_chain_walk, raw_responses=pages * 2).drop("run_id"),
        [
            (1, 1, "next"),
            (2, 2, "broken"),
            (3, None, "end"),
            (4, 2, "unreadable"),
            (5, 1, "broken"),
        ],
    )


def test_store_audit(run):
    def make_record(channel, collected_at=JANUARY, **fields):
        return video(channel, channel_id=channel, collected_at=collected_at, **fields)

    common_rows = [make_record("ok"), make_record("snapshot_behind")]
    result = run(
        upkeep.store_audit,
        videos_current=[
            *common_rows,
            make_record("no_history"),
            make_record("history_behind", MARCH),
            make_record("rows_differ"),
        ],
        videos_history=[
            *common_rows * 2,
            make_record("no_snapshot"),
            make_record("history_behind"),
            make_record("snapshot_behind", MARCH),
            make_record("rows_differ", title=""),
        ],
    ).collect()
    assert len(result) == 6 and all(row.status == row.channel_id for row in result)
    assert all(row.differing_videos == (row.status != "ok") for row in result)


def test_snapshot_quality(run):
    valid_fields = dict(
        published_at=JANUARY, views=5, comments=0, duration_s=1, thumbnail_url="u"
    )
    videos = [
        video("bare"),
        video("fine", title="\t", likes=5, **valid_fields),
        video("inflated", title="Sem título", likes=6, **valid_fields),
    ]
    result = run(upkeep.snapshot_quality, videos_current=videos)
    assert_same_rows(result, [("c", 3, 2, 1, 1, 1, 1, 1, 1)])


def test_period_comparison_is_null_when_previous_half_year_is_empty(run):
    videos = [
        video("a", published_at="2024-06-30", views=100, likes=8, comments=2),
        video("b", published_at="2025-01-01", views=150, likes=3, comments=0),
        video("c", published_at="2025-07-01", views=300),
    ]
    assert_same_rows(
        run(dashboards.period_comparison, videos_current=videos).drop("channel_id"),
        [
            ("2024", 1, 100, 10.0, None, None, None, None),
            ("2024-H1", 1, 100, 10.0, None, None, None, None),
            ("2025", 2, 450, 2.0, 1, 100, 10.0, 350.0),
            ("2025-H1", 1, 150, 2.0, None, None, None, None),
            ("2025-H2", 1, 300, None, 1, 150, 2.0, 100.0),
        ],
    )


def test_publish_slot_baseline_includes_undated_videos(run):
    videos = [
        video("a", published_at="2026-01-04 23:00", views=100, likes=4, comments=1),
        video("b", published_at="2026-01-11 23:59", views=500),
        video("undated"),
    ]
    result = run(dashboards.publish_slot_performance, videos_current=videos)
    assert_same_rows(result, [(7, 23, 2, 300.0, 1.5, 5.0)])


def test_rankings_by_channel(run):
    videos = [
        video("a", views=10_000, comments=1),
        video("B", views=20_000, likes=200, comments=1),
    ]
    assert_same_rows(
        run(reports.rankings_by_channel, videos_current=videos).drop(
            "channel_id", "title"
        ),
        [
            ("views", 1, "B", 20_000.0),
            ("views", 2, "a", 10_000.0),
            ("likes", 1, "B", 200.0),
            ("likes", 2, "a", None),
            ("comments", 1, "B", 1.0),
            ("comments", 2, "a", 1.0),
            ("engagement", 1, "B", 1.01),
        ],
    )


STAGED_VIDEOS = [
    video("newer", row_id=1, views=None, collected_at=FEBRUARY),
    video("newer", row_id=2, views=8, collected_at=FEBRUARY),
    video("newer", row_id=3, views=7),
    video("same time", row_id=4, views=6),
    video("unknown", row_id=5, views=5),
    video(None, row_id=6),
]


def test_snapshot_upsert(run):
    existing_rows = [
        video(video_id, views=1, likes=1)
        for video_id in ("newer", "same time", "absent")
    ]
    result = run(
        loads.snapshot_upsert, videos_current=existing_rows, staged_videos=STAGED_VIDEOS
    )
    assert_same_rows(
        result.select("video_id", "views", "likes", "action"),
        [
            ("newer", 0, None, "updated"),
            ("same time", 1, 1, "kept"),
            ("absent", 1, 1, "kept"),
            ("unknown", 5, None, "inserted"),
        ],
    )


RETRIED_RESPONSES = [
    make_channel_response(1),
    make_playlist_response(2, ["a", "b"]),
    make_videos_response(3, [item("a", "10"), item("b", "n/a")]),
    make_videos_response(4, [item("a", "11"), item("b", "20"), item("unlisted", "5")]),
]


def test_refresh_restart(run):
    runs = [(1, "c", JANUARY, MARCH)]
    result = run(
        loads.refresh_restart, raw_responses=RETRIED_RESPONSES, collection_runs=runs
    )
    assert_same_rows(result, [(1, "c", JANUARY, 2, 2, 2, 1, 30, 0, 0)])


def test_stream_ingest_videos(run):
    result = run(
        streams.stream_ingest_videos, raw_responses=RETRIED_RESPONSES[::-1] * 2
    )
    expected = [("a", None, 10), ("b", None, 20), ("unlisted", None, 5)]
    assert_same_rows(result.select("video_id", "channel_id", "views"), expected)


def test_stream_current_videos(run):
    result = run(streams.stream_current_videos, staged_videos=STAGED_VIDEOS)
    assert_same_rows(result.select("row_id", "views"), [(1, 0), (4, 6), (5, 5)])


READINGS = [
    video("a", collected_at=MARCH, views=400, likes=6, comments=2),
    video("a", collected_at=JANUARY, views=10, likes=9, comments=1),
    video("a", collected_at=FEBRUARY, views=120),
    video("b", collected_at=MARCH, views=0, likes=1),
] * 2


def test_stream_view_gains(run):
    result = run(streams.stream_view_gains, videos_history=READINGS)
    expected = [
        ("a", MARCH, 400, FEBRUARY, 280, 10.0),
        ("b", MARCH, 0, None, None, None),
    ]
    assert_same_rows(result, expected)


def test_stream_channel_totals(run):
    result = run(streams.stream_channel_totals, videos_history=READINGS)
    assert_same_rows(result, [("c", MARCH, 2, 400, 7, 2, 2.0)])


def test_stream_quota_alerts(run):
    calls = [
        (1, 1, 9, "search.list", 69, "2026-01-31 00:00"),
        (2, 2, 9, "search.list", None, "2026-01-31 23:59"),
        (3, 2, 9, "unpriced", 5, FEBRUARY),
    ]
    costs = [("search.list", 100)]
    result = run(streams.stream_quota_alerts, api_calls=calls * 3, endpoint_costs=costs)
    expected = [(9, 2, 7000, 70.0, "warning"), (9, 1, 5, 0.05, "normal")]
    assert_same_rows(result.drop("call_date"), expected)


def test_stream_run_progress(run):
    result = run(streams.stream_run_progress, raw_responses=MISMATCHED_RESPONSES)
    assert_same_rows(result, [(1, 3, 1, 2, 1, 100 / 3), (2, 0, 0, 0, 1, None)])


def test_stream_error_windows_across_midnight(run):
    responses = [
        make_response(1, "videos.list", None, received_at="2025-12-31 23:59:59"),
        make_response(2, "videos.list", None, received_at=JANUARY, http_status=403),
    ]
    assert_same_rows(
        run(streams.stream_error_windows, raw_responses=responses * 3).drop("endpoint"),
        [
            (at("2025-12-31 23:00"), 1, 0, 0, 0.0),
            *[
                (at(f"2025-12-31 23:{minute}"), 2, 1, 1, 50.0)
                for minute in (15, 30, 45)
            ],
            (JANUARY, 1, 1, 1, 100.0),
        ],
    )
