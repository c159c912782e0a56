"""API call costs and daily quota usage per run and API key."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.metrics import video_count
from viewledger.functions.numbers import as_double, percent, total
from viewledger.functions.times import months_before, time_literal
from viewledger.operators.groups import SkewAwareGroups, skew_aware_join
from viewledger.operators.listings import PAGE_SIZE
from viewledger.operators.sequences import with_running_total
from viewledger.sizes import fits_broadcast
from viewledger.sources.files import materialize

# Daily quota units per API key, and the alert thresholds as percentages of the quota.
DAILY_QUOTA = 10_000
WARNING_PCT = 70
CRITICAL_PCT = 90
# Units per call for endpoints missing from the price list.
DEFAULT_UNIT_COST = 1
# Months after which a channel is collected again.
COLLECTION_INTERVAL_MONTHS = 6


def with_call_costs(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Add `cost` and `call_date` to each entry of a batch or streaming call ledger.

    A cost that overflows 64 bits is null, as is any total that includes it. A null total
    triggers a critical alert.
    """
    if fits_broadcast(prices):
        prices = F.broadcast(prices)
    priced_calls = calls.join(prices, "endpoint", "left")
    unit_cost = F.coalesce("unit_cost", F.lit(DEFAULT_UNIT_COST))
    cost = F.try_multiply(unit_cost, F.coalesce("quantity", F.lit(1)))
    return priced_calls.select(
        *calls.columns, F.to_date("called_at").alias("call_date"), cost.alias("cost")
    )


def usage_aggregates(quota: int = DAILY_QUOTA) -> list[Column]:
    """Return call count, quota usage and alert level aggregates for deduplicated, costed calls."""
    units_used = _units_used()
    alert = (
        F.when(
            units_used.isNull() | _reaches_threshold(units_used, CRITICAL_PCT, quota),
            "critical",
        )
        .when(_reaches_threshold(units_used, WARNING_PCT, quota), "warning")
        .otherwise("normal")
    )
    return [
        F.count("*").alias("api_calls"),
        units_used.alias("quota_used"),
        percent(units_used, F.lit(quota)).alias("quota_pct"),
        F.try_subtract(F.lit(quota), units_used).alias("quota_left"),
        alert.alias("alert"),
    ]


def quota_usage(
    call_costs: DataFrame, by: Sequence[str] = ("run_id",), quota: int = DAILY_QUOTA
) -> DataFrame:
    """Aggregate quota usage for each `by` group. Redelivered entries are deduplicated."""
    distinct_calls = call_costs.select("call_id", *by, "cost").distinct()
    return distinct_calls.groupBy(*by).agg(*usage_aggregates(quota))


def daily_quota_by_key(call_costs: DataFrame, quota: int = DAILY_QUOTA) -> DataFrame:
    """Return usage across all runs per API key and UTC day, and when each threshold was reached."""
    daily_groups = SkewAwareGroups(call_costs, ["key_id", "call_date"])
    order_by = ["called_at", "call_id"]
    distinct_calls = daily_groups.distinct(
        call_costs.select(*daily_groups.keys, *order_by, "run_id", "cost"), *order_by
    )
    thresholds = {
        "warning_at": WARNING_PCT,
        "critical_at": CRITICAL_PCT,
        "exhausted_at": 100,
    }
    threshold_times = [
        F.min(
            F.when(
                _reaches_threshold(F.col("running_total"), pct, quota),
                F.col("called_at"),
            )
        ).alias(name)
        for name, pct in thresholds.items()
    ]
    cost_or_infinity = F.coalesce(as_double("cost"), F.lit(math.inf))
    return (
        with_running_total(distinct_calls, daily_groups, order_by, cost_or_infinity)
        .groupBy(*daily_groups.keys)
        .agg(
            F.count_distinct("run_id").alias("run_count"),
            F.count("*").alias("api_calls"),
            _units_used().alias("quota_used"),
            F.try_subtract(F.lit(quota), _units_used()).alias("quota_left"),
            *threshold_times,
        )
    )


def refresh_plan(
    channels: DataFrame,
    runs: DataFrame,
    videos: DataFrame,
    as_of: datetime,
    interval_months: int = COLLECTION_INTERVAL_MONTHS,
) -> DataFrame:
    """Flag tracked channels due for a refresh and estimate quota units per channel and API key."""
    finished = runs.where(F.col("finished_at").isNotNull())
    latest_runs = finished.groupBy("channel_id").agg(
        F.max("collected_at").alias("last_collected_at")
    )
    last_collected_at = F.col("last_collected_at")
    is_due = last_collected_at.isNull() | (
        last_collected_at < time_literal(months_before(as_of, interval_months))
    )
    num_videos = F.coalesce("video_count", F.lit(0))
    num_batches = F.ceil(num_videos / PAGE_SIZE)
    plan = materialize(
        channels.join(latest_runs, "channel_id", "left")
        .join(videos.groupBy("channel_id").agg(video_count()), "channel_id", "left")
        .select(
            "channel_id",
            "key_id",
            last_collected_at,
            is_due.alias("due"),
            num_videos.alias("video_count"),
            # One channel lookup, at least one playlist page, and one detail call per batch.
            (1 + F.greatest(num_batches, F.lit(1)) + num_batches).alias(
                "expected_units"
            ),
        )
    )
    due_units = F.sum(F.when(F.col("due"), F.col("expected_units")).otherwise(0))
    units_by_key = plan.groupBy("key_id").agg(due_units.alias("key_due_units"))
    return skew_aware_join(plan, units_by_key, ["key_id"], "left").select(
        *plan.columns, "key_due_units"
    )


def _units_used() -> Column:
    return F.when(F.count("cost") == F.count("*"), total("cost"))


def _reaches_threshold(units: Column, pct: int, quota: int) -> Column:
    return units >= quota * pct / 100
