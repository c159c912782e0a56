"""Test that splitting hot keys to handle skew changes the partitioning but not the results."""

from collections import Counter
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, assert_same_rows, make_df, settings, values
from viewledger.operators.groups import SkewAwareGroups, skew_aware_join
from viewledger.operators.sequences import (
    exact_medians,
    with_neighbours,
    with_rank,
    with_running_total,
)
from viewledger.sizes import BROADCAST_ROWS_SETTING, HOT_ROWS_SETTING, fits_broadcast


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed data with two hot keys, many small groups, frequent ties and non-uniform IDs."""
    rng = Random(3)
    keys = (
        ["hot"] * 2000
        + ["warm"] * 900
        + [f"k{rng.randrange(300)}" for _ in range(2000)]
    )
    ids = rng.sample([*range(4000), *range(10**6, 10**18, 10**15)], len(keys))
    records = [
        (key, id_, rng.choice([0, 0, rng.randrange(-50, 50)]), rng.choice([None, "x"]))
        for key, id_ in zip(keys, ids)
    ]
    return make_df(spark, "key string, id bigint, amount bigint, note string", records)


@pytest.fixture(params=["300", "1000000"], ids=["split", "whole"])
def groups(rows, request):
    return make_groups(request.param, rows)


def make_groups(hot_key_threshold, rows):
    conf = {
        HOT_ROWS_SETTING: hot_key_threshold,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(rows.sparkSession, conf):
        return SkewAwareGroups(rows, ["key"])


def ordered_window():
    return Window.partitionBy("key").orderBy("id")


def test_with_neighbours_matches_lag_and_lead(rows, groups):
    payload = F.struct("note")
    expected = rows.select(
        "*",
        F.lag(payload).over(ordered_window()),
        F.lead(payload).over(ordered_window()),
    )
    assert_same_rows(with_neighbours(rows, groups, ["id"], ["note"]), expected)


def test_running_total(rows, groups):
    total = F.sum("amount")
    expected = rows.select(
        "*", total.over(ordered_window()), total.over(Window.partitionBy("key"))
    )
    assert_same_rows(with_running_total(rows, groups, ["id"], "amount"), expected)


def test_rank_with_ties_that_span_slices(rows, groups):
    expected = rows.select(
        "*", F.rank().over(Window.partitionBy("key").orderBy("amount"))
    )
    assert_same_rows(with_rank(rows, groups, "amount", "id", "rank"), expected)


def test_rank_without_partition_keys(rows):
    expected = rows.select("*", F.rank().over(Window.orderBy("amount")))
    assert_same_rows(
        with_rank(rows, SkewAwareGroups(rows, []), "amount", "id", "rank"), expected
    )


@pytest.mark.parametrize("column", ["amount", "id"])
def test_exact_medians(rows, groups, column):
    values_by_key = {}
    for key, value in values(rows, "key", column):
        values_by_key.setdefault(key, []).append(value)
    expected = [(key, float(median(group))) for key, group in values_by_key.items()]
    assert_same_rows(exact_medians(rows, groups, column, "median"), expected)


def test_only_hot_groups_are_split_and_slice_size_is_bounded(rows):
    groups = make_groups("300", rows)
    assert set(values(rows.where(groups.is_hot), "key")) == {"hot", "warm"}
    sliced_df = rows.withColumn("slice", groups.slice_number(rows, ["amount", "id"]))
    assert max(Counter(values(sliced_df, "key", "slice")).values()) <= 300


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, rows, at_any_size, how):
    lookup_rows = [
        (key, len(key)) for key in ["hot", "absent", *[f"k{n}" for n in range(150)]]
    ]
    lookup_df = make_df(spark, "key string, size int", lookup_rows)
    assert_same_rows(
        skew_aware_join(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_deduplication_keeps_same_row_regardless_of_skew(rows, groups):
    expected = rows.groupBy("key", "amount").agg(F.min("id"))
    assert_same_rows(
        groups.distinct(rows, "amount").select("key", "amount", "id"), expected
    )


def test_rows_with_identical_timestamps_are_split_by_id(rows):
    df = rows.withColumn(
        "time", F.lit("2026-01-01 12:00:00.000123").cast("timestamp_ntz")
    )
    slice_number = make_groups("300", df).slice_number(df, ["time", "id"])
    assert (
        max(Counter(values(df.select("key", slice_number.alias("slice")))).values())
        <= 300
    )


def test_highly_compressed_table_size_is_not_underestimated(spark, tmp_path):
    spark.range(3_000_000).select(F.lit("same").alias("key")).write.parquet(
        f"{tmp_path}/a b"
    )
    duplicates_df = spark.read.parquet(f"{tmp_path}/a b")
    assert (
        not fits_broadcast(duplicates_df)
        and SkewAwareGroups(duplicates_df, ["key"]).any_hot
    )


def test_few_rows_with_large_strings_are_not_broadcast(spark):
    tokens_df = make_df(spark, "token string", [("x" * 2000,), ("y",)])
    with settings(spark, LARGE_DATA_CONF | {BROADCAST_ROWS_SETTING: "10"}):
        assert not fits_broadcast(tokens_df) and fits_broadcast(
            tokens_df.where("token = 'y'")
        )


def test_hot_group_and_slice_counts_scale_with_data(spark):
    many_keys_df = spark.range(330_000).select((F.col("id") % 1100).alias("key"), "id")
    assert many_keys_df.where(~make_groups("2", many_keys_df).is_hot).isEmpty()
    one_key_df = many_keys_df.withColumn("key", F.lit(0))
    sizes_df = one_key_df.groupBy(
        make_groups("1", one_key_df).slice_number(one_key_df, ["id"])
    ).count()
    assert sizes_df.agg(F.max("count")).first()[0] <= 200
