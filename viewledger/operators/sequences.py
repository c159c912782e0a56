"""Exact, skew-aware window functions over groups of any size.

Without hot groups, each function uses a regular window. Otherwise hot groups are split into
slices of consecutive rows, the window runs on every slice in parallel, and a small summary table
with one row per slice propagates the results across slice boundaries.

`order_by` is ascending and must uniquely identify each row within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewledger.functions.columns import ColumnOrName, as_column
from viewledger.functions.numbers import as_double
from viewledger.operators.groups import SkewAwareGroups
from viewledger.sources.files import materialize

_SLICE_COLUMN = "_slice"


def with_neighbours(
    df: DataFrame,
    groups: SkewAwareGroups,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous` and `next`: the `columns` of the adjacent rows, null at group boundaries."""
    values = F.struct(*columns)

    def neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        ordered_window = window.orderBy(*order_by)
        return {
            "previous": F.lag(values).over(ordered_window),
            "next": F.lead(values).over(ordered_window),
        }

    if not groups.any_hot:
        return df.withColumns(neighbour_columns(Window.partitionBy(*groups.keys)))

    slices = _SliceWindows(df, groups, order_by)
    sort_key = F.struct(*order_by)
    boundaries = slices.hot_rows.groupBy(*slices.keys).agg(
        F.lag(F.max_by(values, sort_key)).over(slices.across).alias("_before"),
        F.lead(F.min_by(values, sort_key)).over(slices.across).alias("_after"),
    )
    merged_columns = {
        "previous": F.coalesce("previous", "_before"),
        "next": F.coalesce("next", "_after"),
    }
    partial_results = slices.cut(df).withColumns(neighbour_columns(slices.within))
    return (
        slices.attach(partial_results, boundaries)
        .withColumns(merged_columns)
        .drop("_before", "_after")
    )


def distinct_with_neighbours(
    df: DataFrame,
    groups: SkewAwareGroups,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Deduplicate and apply `with_neighbours`. Rows tied on `order_by` must be exact duplicates."""
    if groups.any_hot:
        return with_neighbours(
            groups.distinct(df, *order_by), groups, order_by, columns
        )
    # Deduplication keeps the first occurrence, whose `previous` is already correct, so one window
    # pass does both. Spark prunes the second pass unless `next` is used.
    values = F.struct(*columns)
    ordered_window = Window.partitionBy(*groups.keys).orderBy(*order_by)
    deduplicated = groups.first_copies(df, order_by, previous=values)
    return deduplicated.withColumn("next", F.lead(values).over(ordered_window))


def with_running_total(
    df: DataFrame,
    groups: SkewAwareGroups,
    order_by: Sequence[ColumnOrName],
    amount: ColumnOrName,
) -> DataFrame:
    """Add the `running_total` (including this row) and `group_total` of a non-null `amount`."""

    def total_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "running_total": F.sum(amount).over(
                _cumulative_window(window.orderBy(*order_by), 0)
            ),
            "group_total": F.sum(amount).over(window),
        }

    if not groups.any_hot:
        return df.withColumns(total_columns(Window.partitionBy(*groups.keys)))

    slices = _SliceWindows(df, groups, order_by)
    sum_of_slice_totals = F.sum(F.sum(amount))
    offsets = slices.hot_rows.groupBy(*slices.keys).agg(
        sum_of_slice_totals.over(_cumulative_window(slices.across, -1)).alias(
            "_before"
        ),
        sum_of_slice_totals.over(
            _cumulative_window(slices.across, Window.unboundedFollowing)
        ).alias("_all"),
    )
    merged_columns = {
        "running_total": F.col("running_total") + F.coalesce("_before", F.lit(0)),
        "group_total": F.coalesce("_all", "group_total"),
    }
    partial_results = slices.cut(df).withColumns(total_columns(slices.within))
    return (
        slices.attach(partial_results, offsets)
        .withColumns(merged_columns)
        .drop("_before", "_all")
    )


def with_position(
    df: DataFrame,
    groups: SkewAwareGroups,
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group."""
    numbered = with_running_total(df, groups, order_by, F.lit(1))
    return numbered.withColumnRenamed("running_total", output_col).drop("group_total")


def with_rank(
    df: DataFrame,
    groups: SkewAwareGroups,
    value: ColumnOrName,
    row_id: str,
    output_col: str,
) -> DataFrame:
    """Add a rank: 1 plus the number of rows in the group with a smaller value. Ties share a rank.

    `row_id` lets a slice boundary fall within a long run of ties. Slices are computed on the table
    that `groups` was created from, so `df` must have one row for each row of that table.
    """
    value = as_column(value)
    if not groups.any_hot:
        window = Window.partitionBy(*groups.keys).orderBy(value)
        return df.withColumn(output_col, F.rank().over(window).cast("bigint"))

    slices = _SliceWindows(groups.table, groups, [value, row_id])
    value_counts = slices.hot_rows.groupBy(*slices.keys, value.alias("_value")).count()
    slice_ends = value_counts.groupBy(*slices.keys).agg(
        F.max("_value").alias("_value"),
        F.max_by("count", "_value").alias("_tied"),
        F.sum(F.sum("count"))
        .over(_cumulative_window(slices.across, 0))
        .alias("_through"),
    )
    # The last value in a slice may first appear several slices earlier.
    value_window = Window.partitionBy(*groups.keys, "_value")
    slice_ends = slice_ends.withColumn(
        "_rank", F.min(F.col("_through") - F.col("_tied") + 1).over(value_window)
    )
    end_state = F.struct("_value", "_rank", "_through")
    boundaries = slice_ends.select(
        *slices.keys, F.lag(end_state).over(slices.across).alias("_before")
    )

    partial_results = slices.cut(df).withColumn(
        output_col, F.rank().over(slices.within.orderBy(value))
    )
    rank = F.when(value == F.col("_before._value"), F.col("_before._rank")).otherwise(
        F.coalesce("_before._through", F.lit(0)) + F.col(output_col)
    )
    return (
        slices.attach(partial_results, boundaries)
        .withColumn(output_col, rank)
        .drop("_before")
    )


def exact_medians(
    df: DataFrame,
    groups: SkewAwareGroups,
    value_col: str,
    output_col: str,
    *extra_aggs: Column
) -> DataFrame:
    """Compute each group's median of non-null values, averaging the middle two for an even count.

    Spark's built-in `median` holds all of a group's distinct values in one task's memory. This
    function counts each value and locates the middle from the cumulative count. Any `extra_aggs`
    are computed over the distinct values.
    """
    value_counts = groups.reusable(
        df.dropna(subset=value_col).groupBy(*groups.keys, value_col).count()
    )
    running_count = F.col("running_total")
    group_size = F.col("group_total")
    is_middle_value = (running_count * 2 >= group_size) & (
        (running_count - F.col("count")) * 2 <= group_size
    )
    return (
        with_running_total(value_counts, groups, [value_col], "count")
        .groupBy(*groups.keys)
        .agg(
            F.avg(F.when(is_middle_value, as_double(value_col))).alias(output_col),
            *extra_aggs
        )
    )


class _SliceWindows:
    """Slice assignment for a DataFrame, with window specs within and across a group's slices."""

    def __init__(
        self, df: DataFrame, groups: SkewAwareGroups, order_by: Sequence[ColumnOrName]
    ):
        self.keys = [*groups.keys, _SLICE_COLUMN]
        self._number = groups.slice_number(df, order_by)
        self.hot_rows = self.cut(df.where(groups.is_hot))
        self.within = Window.partitionBy(*self.keys)
        self.across = Window.partitionBy(*groups.keys).orderBy(_SLICE_COLUMN)

    def cut(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_SLICE_COLUMN, self._number)

    def attach(self, df: DataFrame, slice_summary: DataFrame) -> DataFrame:
        """Broadcast join a summary table with one row per hot slice.

        The table is about as large as the slice boundaries already embedded in the query plan.
        """
        joined = df.join(F.broadcast(materialize(slice_summary)), self.keys, "left")
        return joined.select(
            *df.columns, *slice_summary.columns[len(self.keys) :]
        ).drop(_SLICE_COLUMN)


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
