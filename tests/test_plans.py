"""Test that physical plans include the optimizations needed to scale to large tables."""

import re

import pytest

from tests.support import make_df
from viewledger.operators import page_chains
from viewledger.plans import history, ingestion, reports
from viewledger.plans.catalog import JOBS


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job, mode="formatted") -> str:
        job(spark, str(data_dir / "sf0.001")).explain(mode)
        return capsys.readouterr().out

    return explain


REPORTS = [
    job
    for job in JOBS.values()
    if job.__module__ == reports.__name__ and job is not reports.publish_reports
]


@pytest.mark.parametrize("job", REPORTS)
def test_reports_avoid_python_udfs_and_cross_joins(plan_of, job):
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_of(job))


@pytest.mark.parametrize("job", [reports.top_viewed, reports.top_engagement])
def test_top_k_avoids_shuffle(plan_of, job):
    plan = plan_of(job)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        reports.rankings_by_channel,
        reports.viral_outliers_by_channel,
        reports.first_vs_last_by_channel,
        history.trending_videos,
        JOBS["scatter_sample"],
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(job, "simple"))


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (reports.top_engagement, "GreaterThan(views,10000)"),
        (reports.monthly_trend, "GreaterThanOrEqual(published_at,2024-01-22"),
        (history.snapshot_as_of, "LessThanOrEqual(collected_at,2025-07-01"),
        (ingestion.normalize_videos, "EqualTo(endpoint,videos.list)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(plan_of, job, pushed):
    assert pushed in plan_of(job)


@pytest.mark.parametrize("job", [history.view_gains, history.views_by_age])
def test_history_jobs_shuffle_once_and_prune_text_columns(plan_of, job):
    plan = plan_of(job, "simple")
    assert plan.count("Exchange") == 1 and "title" not in plan


def test_view_gains_use_one_sort_and_one_window(plan_of):
    plan = plan_of(history.view_gains, "simple")
    assert (plan.count("Sort ["), plan.count("Window [")) == (1, 1)


def test_filters_do_not_reparse_json(plan_of):
    filters = re.findall(r"Condition : .*", plan_of(ingestion.normalize_videos))
    assert filters and not any("from_json" in condition for condition in filters)


def test_page_chains_avoid_python_udfs(spark):
    edges_df = make_df(
        spark, "run_id bigint, token string, target string, length bigint", []
    )
    plan = (
        page_chains._shortest_distances(edges_df, collapse=True)
        ._jdf.queryExecution()
        .analyzed()
    )
    assert not re.search("Python|Pandas|Arrow", plan.toString())
