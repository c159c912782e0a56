from tests.support import at, make_df, values, video
from viewledger.operators import quota
from viewledger.schemas import VIDEO


def costed(spark, overrides):
    defaults = {
        "run_id": 1,
        "key_id": 1,
        "endpoint": "videos.list",
        "called_at": "2026-01-01",
    }
    calls = [
        {"call_id": call_id, **defaults, **fields}
        for call_id, fields in enumerate(overrides)
    ]
    costs_df = make_df(
        spark, "endpoint_costs", [("videos.list", 1), ("search.list", 100)]
    )
    return quota.with_call_costs(make_df(spark, "api_calls", calls * 2), costs_df)


def test_quota_usage_for_run_with_177_calls(spark):
    assert values(quota.quota_usage(costed(spark, [{}] * 177))) == [
        (1, 177, 177, 1.77, 9823, "normal")
    ]


def test_unknown_endpoint_cost_defaults_to_one_unit(spark):
    overrides = [
        {"endpoint": name, "quantity": 3} for name in ("search.list", "Search.List")
    ]
    assert sorted(values(costed(spark, overrides).distinct(), "cost")) == [3, 300]


def test_alert_thresholds_are_inclusive(spark):
    levels = {6999: "normal", 7000: "warning", 8999: "warning", 9000: "critical"}
    calls_df = costed(spark, [{"run_id": units, "quantity": units} for units in levels])
    assert dict(values(quota.quota_usage(calls_df), "quota_used", "alert")) == levels
    usage_by_key_df = quota.quota_usage(calls_df, by=["key_id"], quota=40000)
    assert values(usage_by_key_df, "quota_left", "alert") == [(8002, "warning")]


def test_api_key_quota_is_shared_across_runs_and_resets_at_midnight(spark):
    overrides = [
        {"run_id": 1, "quantity": 6999, "called_at": "2026-01-01 08:00"},
        {"run_id": 2, "quantity": 2001, "called_at": "2026-01-01 23:59:59"},
        {"run_id": 2, "quantity": 5000, "called_at": "2026-01-02"},
    ]
    daily_usage_df = quota.daily_quota_by_key(costed(spark, overrides)).sort(
        "call_date"
    )
    threshold_reached_at = at("2026-01-01 23:59:59")
    assert values(
        daily_usage_df, "run_count", "warning_at", "critical_at", "exhausted_at"
    ) == [
        (2, threshold_reached_at, threshold_reached_at, None),
        (1, None, None, None),
    ]


def test_refresh_plan_estimates_177_units_for_4380_videos(spark):
    plan_df = quota.refresh_plan(
        make_df(spark, "tracked_channels", [("c", 1), ("fresh", 1), ("new", 1)]),
        make_df(spark, "collection_runs", [(1, "fresh", "2025-07-22", "2025-07-23")]),
        make_df(spark, VIDEO, [video(str(index)) for index in range(4380)]),
        at("2026-01-22"),
    )
    assert values(
        plan_df.sort("channel_id"), "due", "expected_units", "key_due_units"
    ) == [
        (True, 177, 179),
        (False, 2, 179),
        (True, 2, 179),
    ]


def test_quota_totals_are_null_on_bigint_overflow(spark):
    overflow_call = {
        "endpoint": "search.list",
        "quantity": 2**62,
        "called_at": "2026-01-01 12:00",
    }
    calls_df = costed(
        spark, [{}, overflow_call, *[{"run_id": 2, "key_id": 2, "quantity": 2**62}] * 2]
    )
    usage = values(
        quota.quota_usage(calls_df), "api_calls", "quota_used", "quota_left", "alert"
    )
    assert usage == [(2, None, None, "critical")] * 2
    daily_usage_df = quota.daily_quota_by_key(calls_df).where("key_id = 1")
    assert values(daily_usage_df, "quota_used", "exhausted_at") == [
        (None, at("2026-01-01 12:00"))
    ]
