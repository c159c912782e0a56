"""Top-k and per-key row selection. Rows are reduced map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.columns import ColumnOrName


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows according to `order_by`, overall or for each `by` group."""
    if not by:
        return df.orderBy(*order_by).limit(k)
    return numbered_top_k(df, order_by, k, by).drop("position")


def numbered_top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, by: Sequence[str]
) -> DataFrame:
    """Return the first `k` rows of each group with their 1-based `position`.

    Spark plans this as a window group limit on both sides of the shuffle, so each task sends at
    most `k` rows per group regardless of group size. This applies for `k` up to
    spark.sql.optimizer.windowGroupLimitThreshold, 1000 by default.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= k)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the row with the lowest `order_by` value per key, plus any per-key `extra_aggs`."""
    return _select_per_key(F.min_by, df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the highest `order_by` value per key."""
    return _select_per_key(F.max_by, df, keys, order_by, ())


def _select_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_row = agg_func(F.struct(*value_columns), F.struct(*order_by)).alias(
        "chosen"
    )
    aggregated = df.groupBy(*keys).agg(selected_row, *extra_aggs)
    original_columns = [
        name if name in keys else f"chosen.{name}" for name in df.columns
    ]
    return aggregated.select(*original_columns, *aggregated.columns[len(keys) + 1 :])
