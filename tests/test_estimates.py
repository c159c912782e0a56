"""Tests that sketches and samples stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows
from viewledger.operators.dashboards import scatter_sample
from viewledger.plans import history
from viewledger.sources.tables import read_table


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward_dir):
    return str(data_dir / "sf0.1") if request.param == "sample" else awkward_dir


def test_approx_quantiles_are_within_rank_error(spark, folder):
    history_pdf = pd.read_parquet(f"{folder}/videos_history.parquet").drop_duplicates()
    history_pdf["month"] = history_pdf.collected_at.dt.strftime("%Y-%m")
    metrics = history_pdf.melt(
        "month", ["views", "likes", "comments"], "metric"
    ).dropna()
    groups = metrics.groupby(["month", "metric"]).value
    estimates = history.approx_metric_quantiles(spark, folder).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        group = groups.get_group((row.month, row.metric))
        assert row.value_count == len(group)
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert (group == estimate).any()
            assert (group < estimate).sum() <= (quantile + 0.001) * len(group) + 1
            assert (group <= estimate).sum() >= (quantile - 0.001) * len(group) - 1


def test_approx_distinct_counts_roll_up_across_months(spark, folder):
    history_pdf = pd.read_parquet(f"{folder}/videos_history.parquet")
    collected_at = history_pdf.collected_at.dt
    half_years = collected_at.strftime("%Y") + np.where(
        collected_at.month <= 6, "-H1", "-H2"
    )
    labels = (collected_at.strftime("%Y-%m"), half_years, "all")
    periods = pd.concat([history_pdf.assign(period=label) for label in labels]).groupby(
        "period"
    )
    estimates = history.approx_distinct_videos(spark, folder).collect()
    assert len(estimates) == periods.ngroups
    for row in estimates:
        period = periods.get_group(row.period)
        assert row.row_count == len(period)
        assert row.approx_videos == pytest.approx(
            period.video_id.nunique(), rel=0.05, abs=2
        )
        assert row.approx_channels == pytest.approx(
            period.channel_id.nunique(), rel=0.05, abs=2
        )


def test_scatter_sample_represents_every_stratum(spark, folder):
    videos = read_table(spark, folder, "videos_current")
    eligible = videos.where("views > 1000").select("views").toPandas().views
    sample = scatter_sample(videos).toPandas()
    assert sample.video_id.is_unique
    assert sample.weight.sum() == pytest.approx(len(eligible))
    for stratum, population in eligible.groupby(eligible.astype(str).str.len()):
        sampled_views = sample.views[sample.stratum == stratum]
        assert len(sampled_views) == min(len(population), 500)
        sample_cdf, population_cdf = (
            np.sort(views).searchsorted(population, "right") / len(views)
            for views in (sampled_views, population)
        )
        assert np.abs(sample_cdf - population_cdf).max() <= 0.12
    assert_same_rows(scatter_sample(videos.repartition(7)), scatter_sample(videos))
