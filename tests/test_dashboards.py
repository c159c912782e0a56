from tests.support import make_df, values, video
from viewledger.operators import dashboards
from viewledger.operators.publishing import title_term_performance, upload_cadence
from viewledger.operators.tiers import viral_tiers
from viewledger.schemas import VIDEO


def make_videos_df(spark, **columns):
    rows = [dict(zip(columns, row)) for row in zip(*columns.values())]
    return make_df(spark, VIDEO, [video(str(i), **row) for i, row in enumerate(rows)])


def test_ties_share_a_rank(spark):
    videos = make_videos_df(spark, channel_id="aaab", views=[40, 40, 20, 30])
    curated_df = dashboards.curated_videos(videos).sort("video_id")
    assert values(curated_df, "channel_share_pct", "channel_rank", "overall_rank") == [
        (40, 1, 1),
        (40, 1, 1),
        (20, 3, 4),
        (100, 1, 3),
    ]


def test_cube_cell_overflow_propagates_null_to_grand_total(spark):
    cube = dashboards.dashboard_cube(
        make_videos_df(spark, channel_id="aab", views=[2**62, 2**62, 5])
    )
    by_channel = values(
        cube.where("year IS NULL AND band IS NULL"), "channel_id", "total_views"
    )
    assert dict(by_channel) == {"a": None, "b": 5, None: None}


def test_correlation_is_null_for_constant_metric(spark):
    videos = make_videos_df(
        spark, views=[2000, 4000, 9000], likes=[3, 1, None], comments=[7, 7, 7]
    )
    correlations = dashboards.metric_correlation(videos)
    assert set(values(correlations, "views_likes", "views_comments")) == {(-1, None)}


def test_weekly_streak_spans_year_boundary(spark):
    days = ["2024-12-29", "2024-12-30", "2024-12-30", "2025-01-12", "2025-02-01", None]
    assert values(upload_cadence(make_videos_df(spark, published_at=days))) == [
        ("c", 5, 7, 20, 3)
    ]


def test_terms_are_deduplicated_per_video_ignoring_case(spark):
    videos = make_videos_df(spark, title=["São-SÃO #1", "sao", None], views=[20, 10, 0])
    terms = values(
        title_term_performance(videos), "term", "video_count", "avg_views_multiple"
    )
    assert sorted(terms) == [("1", 1, 2), ("sao", 1, 1), ("são", 1, 2)]


def test_tiering_iterates_until_no_outliers_remain(spark, at_any_size):
    views = [4**tier for tier in range(6) for _ in range(8 ** (5 - tier))]
    tiers = (
        viral_tiers(make_videos_df(spark, views=views))
        .select("views", "tier")
        .distinct()
    )
    assert dict(values(tiers)) == {4**tier: tier for tier in range(6)}


def test_tier_threshold_uses_exact_mean(spark):
    tiers = viral_tiers(make_videos_df(spark, views=[0, 0, 2**54 - 1, 2**54 + 1]))
    assert values(tiers.sort("video_id"), "tier") == [0, 0, 0, 1]
