from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, make_df, values, video
from viewledger.models.anomalies import growth_anomalies
from viewledger.models.engagement import engagement_drivers
from viewledger.models.forecast import backtest_forecast
from viewledger.models.segments import FEATURE_COLUMNS, segment_videos
from viewledger.models.virality import score_new_videos
from viewledger.models.year_effects import channel_year_effects
from viewledger.plans import modelling
from viewledger.plans.defaults import CLASSIFIER_CUTOFF, FORECAST_CUTOFF
from viewledger.schemas import VIDEO
from viewledger.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "sf0.01", "awkward"])
def folder(request, data_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / request.param)


def read_snapshot(input_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{input_dir}/videos_current.parquet")


def test_engagement_fit_matches_numpy_least_squares(spark, folder):
    pdf = read_snapshot(folder)
    pdf["age"] = (pdf.collected_at - pdf.published_at) / pd.Timedelta(days=1)
    pdf = pdf.query(
        "views > 1000 and likes + comments > 0 and duration_s > 0 and age >= 0"
    )
    features = np.log(
        [np.full(len(pdf), np.e), pdf.views, pdf.duration_s, 1 + pdf.age]
    ).T
    target = np.log(100 * (pdf.likes + pdf.comments) / pdf.views)
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(features, target)
    r_squared = float(1 - residual_sum_squares / len(pdf) / target.var(ddof=0))
    terms = ("intercept", "log_views", "log_duration", "log_age")
    expected = [
        (*pair, len(pdf), r_squared) for pair in zip(terms, coefficients.tolist())
    ]
    assert_same_rows(modelling.engagement_drivers(spark, folder), expected)


def test_engagement_fit_on_degenerate_input(spark):
    def fit(duration_func, likes_func):
        rows = [
            video(
                str(n),
                views=2000 * n,
                likes=likes_func(n),
                comments=0,
                duration_s=duration_func(n),
            )
            | {"published_at": at("2025-01-01") + timedelta(days=n * n % 17)}
            for n in range(1, 30)
        ]
        return engagement_drivers(make_df(spark, VIDEO, rows)).first()

    assert fit(lambda n: 60, lambda n: 5) == ("intercept", None, 29, None)
    assert fit(lambda n: 3 * n, lambda n: 5) == ("intercept", None, 29, None)
    constant_target_fit = fit(lambda n: 1 + n % 5, lambda n: 200 * n)
    assert constant_target_fit == ("intercept", pytest.approx(np.log(10)), 29, None)


def test_year_effects_match_numpy_least_squares(spark, folder):
    pdf = read_snapshot(folder).dropna(subset="published_at").query("views > 0")
    pdf = pdf.assign(year=pdf.published_at.dt.strftime("%Y"), level=np.log(pdf.views))
    indicators = pd.get_dummies(pdf[["channel_id", "year"]]).to_numpy(float)
    pdf["fitted"] = indicators @ np.linalg.lstsq(indicators, pdf.level)[0]
    expected = [
        (*key, len(group), *np.exp([observed, fitted, observed - fitted]).tolist())
        for key, group in pdf.groupby(["channel_id", "year"])
        for observed, fitted in [group[["level", "fitted"]].mean()]
    ]
    assert_same_rows(modelling.channel_year_effects(spark, folder), expected)


def test_year_effects_for_channels_with_disjoint_years(spark):
    records = [
        ("a", 2020, 10),
        ("a", 2021, 70),
        ("b", 2022, 5),
        ("b", 2023, 9),
        ("c", 2024, 3),
    ]
    rows = [
        video(str(year), channel_id=channel, views=views, published_at=f"{year}-01-01")
        for channel, year, views in records
    ]
    performance = values(
        channel_year_effects(make_df(spark, VIDEO, rows)), "performance"
    )
    assert performance == pytest.approx([1] * 5)


def test_segments_are_near_optimal_kmeans_clusters(spark, folder):
    features = (
        read_snapshot(folder).set_index("video_id")[list(FEATURE_COLUMNS)].dropna()
    )
    log_features = np.log1p(features[(features >= 0).all(axis=1)])
    points = (
        (log_features - log_features.mean()) / log_features.std(ddof=0)
    ).to_numpy()

    def compute_distances(centroids):
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    def compute_centroids(labels):
        return pd.DataFrame(points).groupby(labels).mean().to_numpy()

    def compute_kmeans_cost(seed):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(200):
            centroids = compute_centroids(compute_distances(centroids).argmin(axis=1))
        return (compute_distances(centroids).min(axis=1) ** 2).sum()

    segments_pdf = (
        modelling.video_segments(spark, folder).toPandas().set_index("video_id")
    )
    assert sorted(segments_pdf.index) == sorted(log_features.index)
    labels = segments_pdf.segment[log_features.index].to_numpy() - 1
    centroids = compute_centroids(labels)
    assigned_distances = compute_distances(centroids)[np.arange(len(points)), labels]
    assert set(labels) == set(range(5)) and (np.diff(centroids[:, 0]) > 0).all()
    assert segments_pdf.distance[log_features.index].to_numpy() == pytest.approx(
        assigned_distances
    )
    assert (
        assigned_distances <= compute_distances(centroids).min(axis=1)
    ).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 1.2 * min(
        map(compute_kmeans_cost, range(10))
    )
    segment_sizes = values(
        spark.table("segment_centres").sort("segment"), "video_count"
    )
    assert segment_sizes == np.bincount(labels).tolist()


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_segment_count_is_min_of_five_and_distinct_points(spark, kinds):
    views = [1] * 500 + [10**power for power in range(1, kinds)]
    rows = [
        video(str(n), views=v, likes=1, comments=0, duration_s=7)
        for n, v in enumerate(views)
    ]
    assignments_df, _ = segment_videos(make_df(spark, VIDEO, rows))
    assert set(values(assignments_df, "segment")) == set(range(1, min(kinds, 5) + 1))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_outperforms_no_growth_baseline(spark, data_dir, scale):
    forecast_pdf = modelling.view_forecast(spark, str(data_dir / scale)).toPandas()
    model_error, baseline_error = (
        (np.log1p(forecast_pdf[name]) - np.log1p(forecast_pdf.actual_views))
        .abs()
        .mean()
        for name in ("predicted_views", "last_views")
    )
    assert model_error <= 0.6 * baseline_error
    reported_metrics = tuple(spark.table("view_forecast_errors").first())
    assert reported_metrics == pytest.approx(
        (len(forecast_pdf), model_error, baseline_error)
    )


def test_forecast_covers_expected_rows_without_data_leakage(
    spark, awkward_dir, at_any_size
):
    history_df = read_table(spark, awkward_dir, "videos_history")
    history_pdf = history_df.toPandas().drop_duplicates().sort_values("collected_at")
    train = (
        history_pdf[history_pdf.collected_at < FORECAST_CUTOFF]
        .groupby("video_id")
        .views
    )
    holdout = history_pdf[history_pdf.collected_at >= FORECAST_CUTOFF]
    expected = holdout.join(
        train.last()[train.size() >= 2].rename("last"), "video_id", how="inner"
    )

    forecast_df = backtest_forecast(history_df, FORECAST_CUTOFF)
    assert_same_rows(
        forecast_df.select("video_id", "last_views", "actual_views"),
        expected[["video_id", "last", "views"]].itertuples(index=False),
    )
    assert all(0 <= views < np.inf for views in values(forecast_df, "predicted_views"))

    is_train = F.col("collected_at") < FORECAST_CUTOFF.isoformat()
    masked_columns = {
        name: F.when(is_train, F.col(name)) for name in ("views", "published_at")
    }
    masked_forecast_df = backtest_forecast(
        history_df.withColumns(masked_columns), FORECAST_CUTOFF
    )
    assert_same_rows(
        masked_forecast_df.drop("actual_views"), forecast_df.drop("actual_views")
    )


@pytest.mark.parametrize(("scale", "floor"), [("sf0.01", 0.55), ("sf0.1", 0.65)])
def test_classifier_meets_minimum_holdout_auc(spark, data_dir, scale, floor):
    pdf = read_snapshot(data_dir / scale).set_index("video_id")
    is_viral = pdf.views > 2 * pdf.groupby("channel_id").views.transform("mean")
    scored_pdf = modelling.viral_classifier(spark, str(data_dir / scale)).toPandas()
    labels = dict(zip(scored_pdf.video_id, scored_pdf.is_viral))
    assert labels == is_viral[pdf.published_at >= CLASSIFIER_CUTOFF].to_dict()
    assert scored_pdf.score.between(0, 1).all()

    positives = scored_pdf.is_viral.sum()
    negatives = (~scored_pdf.is_viral).sum()
    auc = (
        scored_pdf.score.rank()[scored_pdf.is_viral].mean() - (positives + 1) / 2
    ) / negatives
    assert auc >= floor
    reported_auc = spark.table("viral_classifier_quality").first().area_under_roc
    assert reported_auc == pytest.approx(auc, abs=0.002)


def test_classifier_scores_without_positive_training_examples(spark):
    dates = {"old": "2024-01-01", "new": "2025-01-01", "undated": None}
    videos_df = make_df(
        spark, VIDEO, [video(id_, published_at=day) for id_, day in dates.items()]
    )
    (scored,) = score_new_videos(videos_df, CLASSIFIER_CUTOFF).collect()
    assert (scored.video_id, scored.is_viral) == (
        "new",
        False,
    ) and 0 < scored.score < 0.5


def test_flags_exactly_the_injected_anomalies(spark):
    rng = Random(2)
    injected = {"0": ("jump", 30), "1": ("stall", 0), "2": ("drop", -5)}
    rows = []
    for video_id in map(str, range(300)):
        published = at("2024-01-01") - timedelta(days=rng.randrange(5, 2000))
        scale, views = rng.uniform(1e4, 1e6), 0
        ages = [0] + [
            (at(f"2024-{month:02}-01") - published).days for month in range(1, 9)
        ]
        for month, (prev_age, age) in enumerate(zip(ages, ages[1:]), start=1):
            factor = injected[video_id][1] if video_id in injected and month == 5 else 1
            views += int(
                scale * (age**0.3 - prev_age**0.3) * rng.uniform(0.8, 1.2) * factor
            )
            timestamp = f"2024-{month:02}-01"
            rows.append(
                video(
                    video_id,
                    views=views,
                    published_at=published,
                    collected_at=timestamp,
                )
            )

    anomalies_df = growth_anomalies(make_df(spark, VIDEO, rows + rows[:40]))
    assert sorted(
        values(anomalies_df, "video_id", "metric", "kind", "collected_at")
    ) == [
        (video_id, "views", kind, at("2024-05-01"))
        for video_id, (kind, _) in injected.items()
    ]


def test_low_count_metrics_use_separate_anomaly_baselines(spark):
    # Comment counts triple for all but one video, and all counts stay below 100.
    rows = [
        video(
            str(index),
            published_at="2023-12-01",
            collected_at=timestamp,
            comments=count,
        )
        for index in range(200)
        for timestamp, count in [
            ("2024-01-01", 30),
            ("2024-06-01", 90 if index else 30),
        ]
    ]
    anomalies_df = growth_anomalies(make_df(spark, VIDEO, rows))
    assert values(anomalies_df, "video_id", "metric", "kind") == [
        ("0", "comments", "stall")
    ]
