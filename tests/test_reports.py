"""Test the standard reports against hand-calculated results for six videos."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, make_df, values, video
from viewledger.operators import rankings, trends
from viewledger.publication import publish_standard_reports
from viewledger.schemas import VIDEO
from viewledger.sources.store import VideoStore
from viewledger.sources.tables import read_table

AS_OF = at("2026-01-22")


@pytest.fixture(scope="module")
def videos(spark):
    columns = ("video_id", "published_at", "views", "likes", "comments", "duration_s")
    rows = [
        ("a", "2023-12-31 23:59:59", 0, 0, 0, 0),
        ("b", "2024-01-21 23:59:59", 1000, 100, 10, 1799),
        ("c", "2024-01-22 00:00:00", 10000, 500, 50, 1800),
        ("e", "2024-04-05 08:00:00", 20000, 4000, 0, 3601),
        ("d", "2024-02-10 12:00:00", 20000, 1000, 200, 3600),
        ("f", "2025-06-01 00:00:00", 249000, 2490, 0, 7200),
    ]
    return make_df(spark, VIDEO, [video(**dict(zip(columns, row))) for row in rows])


def test_rankings_are_sorted_and_break_ties_by_id(videos):
    assert values(rankings.top_viewed(videos, k=3), "video_id") == ["f", "d", "e"]
    assert values(rankings.top_liked(videos, k=3), "video_id") == ["e", "f", "d"]
    assert values(rankings.top_commented(videos, k=3), "video_id") == ["d", "c", "b"]


def test_top_overlap_includes_videos_in_any_ranking(videos):
    flags = ("in_top_views", "in_top_likes", "in_top_comments")
    assert values(rankings.top_overlap(videos, k=1), "video_id", *flags) == [
        ("f", True, False, False),
        ("d", False, False, True),
        ("e", False, True, False),
    ]


def test_min_views_thresholds_are_exclusive(videos):
    engagement_rates = values(
        rankings.top_engagement(videos), "video_id", "engagement_rate"
    )
    assert engagement_rates == [("e", 20.0), ("d", 6.0), ("f", 1.0)]
    assert values(rankings.metric_scatter(videos), "video_id") == ["f", "d", "e", "c"]


def test_viral_outliers_qualify_by_views_or_likes(videos):
    outliers = values(
        rankings.viral_outliers(videos), "video_id", "views_multiple", "likes_multiple"
    )
    assert outliers == [("f", 4.98, 1.85), ("e", 0.4, 2.97)]


def test_viral_threshold_is_exclusive_and_multiple_is_null_for_zero_mean(spark):
    def find_outliers(*views):
        rows = [video(str(n), views=count, likes=0) for n, count in enumerate(views)]
        return values(
            rankings.viral_outliers(make_df(spark, VIDEO, rows)),
            "views",
            "likes_multiple",
        )

    assert find_outliers(0, 1, 2) == []
    assert find_outliers(0, 1, 3) == [(3, None)]


def test_yearly_engagement_averages_per_video_rates(videos):
    columns = ("year", "video_count", "avg_views", "avg_engagement_rate")
    assert values(trends.yearly_trend(videos), *columns) == [
        ("2023", 1, 0, None),
        ("2024", 4, 12750, 10.63),
        ("2025", 1, 249000, 1.0),
    ]


def test_monthly_trend_starts_at_midnight_of_the_cutoff_day(videos):
    months = trends.monthly_trend(videos, at("2026-01-22 18:30"))
    assert values(months, "month", "video_count", "avg_duration_min") == [
        ("2024-01", 1, 30.0),
        ("2024-02", 1, 60.0),
        ("2024-04", 1, 60.0),
        ("2025-06", 1, 120.0),
    ]


def test_duration_bands(videos):
    columns = ("band", "video_count", "avg_views", "avg_engagement_rate")
    assert values(trends.duration_bands(videos), *columns) == [
        ("long", 2, 134500, 10.5),
        ("medium", 2, 15000, 5.75),
        ("short", 2, 500, 11.0),
    ]
    with_empty_long_band = trends.duration_bands(videos, medium_to=7200)
    assert values(with_empty_long_band, *columns)[0] == ("long", 0, None, None)


def test_first_vs_last(videos):
    cohorts = values(trends.first_vs_last(videos, n=2), "cohort", "avg_views")
    assert cohorts == [("first", 500), ("last", 134500)]


def test_kpis_count_fractional_days(videos):
    published_range = (at("2023-12-31 23:59:59"), at("2025-06-01"))
    expected = (6, 300000, 8090, 260, 50000, 1348, 43, 8.7, 50.0, *published_range, 752)
    assert values(trends.channel_kpis(videos, AS_OF)) == [expected]


def test_publishing_growth_compares_calendar_months(videos):
    expected = [
        ("2025-06", 1, None, 1),
        ("2024-04", 1, None, 1),
        ("2024-02", 1, 2, -1),
        ("2024-01", 2, 1, 1),
        ("2023-12", 1, None, 1),
    ]
    assert values(trends.publishing_growth(videos)) == expected
    assert values(trends.publishing_growth(videos, months=3)) == expected[:3]


@pytest.mark.parametrize(
    "report",
    [
        partial(rankings.top_viewed, k=5),
        partial(rankings.top_liked, k=5),
        partial(rankings.top_commented, k=5),
        partial(rankings.top_engagement, k=5),
        partial(rankings.top_overlap, k=5),
        partial(rankings.viral_outliers, k=5),
        partial(rankings.metric_scatter),
        partial(trends.yearly_trend),
        partial(trends.monthly_trend, as_of=AS_OF),
        partial(trends.duration_bands),
        partial(trends.first_vs_last),
        partial(trends.channel_kpis, as_of=AS_OF),
        partial(trends.publishing_growth, months=5),
    ],
    ids=lambda report: report.func.__name__,
)
def test_report_grouped_by_channel_matches_single_channel_report(
    spark, awkward_dir, report
):
    snapshot = read_table(spark, awkward_dir, "videos_current")
    channel_filter = F.col("channel_id") == "Big"
    single_channel_df = report(snapshot.where(channel_filter))
    grouped_df = report(snapshot.repartition(5), by=["channel_id"])
    assert_same_rows(
        grouped_df.where(channel_filter).select(*single_channel_df.columns),
        single_channel_df,
    )


def test_publishing_overwrites_previous_reports(spark, videos, tmp_path):
    store = VideoStore(spark, str(tmp_path))
    publish_standard_reports(videos, AS_OF, store)
    manifest = publish_standard_reports(videos.where("views <= 1000"), AS_OF, store)
    assert {("top_viewed", 2, 1000), ("metric_scatter", 0, None)} < set(
        values(manifest)
    )
    assert values(spark.sql("SELECT * FROM channel_kpis"), "video_count") == [2]
    assert store.published("top_viewed").read().count() == 2
