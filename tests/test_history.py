"""Test the history operators against hand-calculated results for a single channel."""

import pytest

from tests.support import assert_same_rows, at, make_df, values, video
from viewledger.operators import catalogues, growth
from viewledger.schemas import VIDEO

JUNE = at("2025-06-21")
JULY = at("2025-07-31")
AUGUST = at("2025-08-10")


@pytest.fixture(scope="module")
def history(spark):
    """Build snapshots where a is retitled twice, b is removed then returns, c is only in July."""
    observations = [
        ("a", JUNE, 100, "old"),
        ("a", JULY, 500, "new"),
        ("a", JULY, 500, "new"),
        ("a", AUGUST, 450, "old"),
        ("b", JUNE, 10, None),
        ("b", AUGUST, 1010, None),
        ("c", JULY, 7, ""),
    ]
    rows = [
        video(
            video_id,
            collected_at=timestamp,
            views=views,
            title=title,
            published_at="2025-06-01",
        )
        for video_id, timestamp, views, title in observations
    ]
    return make_df(spark, VIDEO, rows)


def test_view_gains_span_missing_snapshots(history):
    gains_df = growth.view_gains(history).dropna(subset="prev_collected_at")
    assert_same_rows(
        gains_df.select(
            "video_id", "prev_collected_at", "views_gained", "views_per_day"
        ),
        [("a", JUNE, 400, 10.0), ("a", JULY, -50, -5.0), ("b", JUNE, 1000, 20.0)],
    )


def test_gains_are_prorated_across_half_years(history):
    assert_same_rows(
        growth.half_year_gains(history).drop("channel_id"),
        [("2025-H1", 2, 300.0, None), ("2025-H2", 2, 1050.0, 300.0)],
    )


def test_trending_videos_rank_by_growth_rate_not_total_views(history):
    trending_df = growth.trending_videos(history, k=1)
    assert sorted(values(trending_df, "month", "video_id")) == [
        ("2025-07", "a"),
        ("2025-08", "b"),
    ]


def test_views_by_age_are_interpolated_but_never_extrapolated(history):
    assert_same_rows(
        growth.views_by_age(history, ages=(10, 30, 60, 90)).drop("channel_id"),
        [
            ("a", 30, 200.0),
            ("a", 60, 500.0),
            ("b", 30, 210.0),
            ("b", 60, 810.0),
            ("c", 60, 7.0),
        ],
    )


def test_reverted_title_creates_new_version(history):
    assert_same_rows(
        growth.video_versions(history).drop("thumbnail_url"),
        [
            ("a", 1, "old", JUNE, JULY, 1),
            ("a", 2, "new", JULY, AUGUST, 1),
            ("a", 3, "old", AUGUST, None, 1),
            ("b", 1, None, JUNE, None, 2),
            ("c", 1, "", JULY, None, 1),
        ],
    )


def test_channel_growth_is_split_into_kept_added_and_removed(history):
    columns = (
        "total_views",
        "kept_views_gained",
        "added_views",
        "removed_views",
        "views_change",
    )
    assert values(
        catalogues.channel_growth(history).sort("collected_at"), *columns
    ) == [
        (110, None, None, None, None),
        (507, 400, 7, 10, 397),
        (1460, -50, 1010, 7, 953),
    ]


def test_snapshot_changes(history):
    assert_same_rows(
        catalogues.snapshot_changes(history).drop("channel_id"),
        [
            (JULY, "b", "removed", 10, None),
            (JULY, "c", "added", None, 7),
            (AUGUST, "a", "views_fell", 500, 450),
            (AUGUST, "b", "returned", None, 1010),
            (AUGUST, "c", "removed", 7, None),
        ],
    )


def test_snapshot_as_of_excludes_removed_videos(history):
    assert sorted(values(catalogues.snapshot_as_of(history, JULY), "video_id")) == [
        "a",
        "c",
    ]


def test_rank_movement_reports_overall_rank_after_leaving_top_k(history):
    assert_same_rows(
        catalogues.rank_movement(history, k=1).drop("channel_id"),
        [("a", 2, 1, "left"), ("b", 1, None, "entered")],
    )
