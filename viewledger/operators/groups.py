"""Hot key detection and skew-aware joins for groups that are too large for one task.

A single channel, run or API key may account for a large share of a table. Aggregations tolerate
this skew because of map-side partial aggregation. Joins and windows do not, and adaptive query
execution (AQE) splits neither a window nor a join against an aggregate.

Sampling is used here only to decide how rows are partitioned. It never changes a result.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.columns import ColumnOrName, as_column
from viewledger.sizes import fits_broadcast, hot_rows_limit, source_fits_broadcast
from viewledger.sources.files import materialize

# Soft limits on the number of hot groups and slices whose metadata is collected or broadcast.
# They are exceeded only if a group or slice would otherwise hold more than _MAX_OVERSIZE_FACTOR
# times the row limit, in which case the number scales with the row count.
_TARGET_HOT_GROUPS = 1024
_TARGET_SLICES = 8192
_MAX_OVERSIZE_FACTOR = 100

_SAMPLED_ROWS_PER_HOT_GROUP = 32
_SLICES_PER_HOT_GROUP = 8
_SEED = 17
# The default JSON timestamp formats have only millisecond precision.
_PRECISE_TIMESTAMP_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class SkewAwareGroups:
    """A grouping of a table by non-null keys that tracks which groups are hot.

    Construction scans the key columns once, unless the table is small enough to broadcast. The
    instance applies to any DataFrame derived from that table, so build it from the stored table
    rather than an expensive intermediate result. Without keys, the whole table is one hot group.
    `row_weight` is the number of records that each row represents.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], row_weight: int = 1):
        self.table = df
        self.keys = list(keys)
        self._fingerprint = F.xxhash64(*keys) if keys else F.lit(0)
        self._limit = max(hot_rows_limit(df.sparkSession) // row_weight, 1)
        self._hot_sizes = self._estimate_hot_sizes(df) if keys else {0: df.count()}

    @property
    def any_hot(self) -> bool:
        return bool(self._hot_sizes)

    @property
    def is_hot(self) -> Column:
        return self._fingerprint.isin(list(self._hot_sizes))

    def distinct(self, df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
        """Deduplicate rows on the group keys and `order_by`.

        If duplicates differ in other columns, the lowest row, compared column by column, is kept.
        Without hot groups, this shares its shuffle and sort with a subsequent window in the same
        order. With hot groups, duplicates are combined map-side first, as they may cause the skew.
        """
        if not self.any_hot:
            return self.first_copies(df, order_by)
        min_row = F.min(F.struct(*df.columns)).alias("lowest")
        return self.reusable(
            df.groupBy(*self.keys, *order_by).agg(min_row).select("lowest.*")
        )

    def first_copies(
        self, df: DataFrame, order_by: Sequence[ColumnOrName], **lag_exprs: Column
    ) -> DataFrame:
        """Deduplicate with one window over whole groups, adding `lag_exprs` from the previous row."""
        sort_cols = {
            *self.keys,
            *(column for column in order_by if isinstance(column, str)),
        }
        tiebreakers = [name for name in df.columns if name not in sort_cols]
        window = Window.partitionBy(*self.keys).orderBy(*order_by, *tiebreakers)
        matches_previous = [
            F.lag(column).over(window).eqNullSafe(as_column(column))
            for column in order_by
        ]
        lagged_cols = {
            name: F.lag(expr).over(window) for name, expr in lag_exprs.items()
        }
        flagged = df.withColumns(
            {**lagged_cols, "_copy": reduce(and_, matches_previous)}
        )
        return flagged.where(~F.col("_copy")).drop("_copy")

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive window input if there are hot groups, which are read more than once."""
        return materialize(df) if self.any_hot else df

    def with_figures(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""
        if not self.any_hot:
            window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )
        aggregated = (
            df.groupBy(*self.keys)
            .agg(*aggregates.values())
            .toDF(*self.keys, *aggregates)
        )
        return skew_aware_join(df, aggregated, self.keys).select(
            *df.columns, *aggregates
        )

    def slice_number(self, df: DataFrame, order_by: Sequence[ColumnOrName]) -> Column:
        """Return a slice number that range-partitions each hot group. Other groups get slice 0.

        Boundaries are sampled from the rows, so slices stay small for any value distribution. They
        are embedded in the plan as a literal, so slice assignment is stable across task retries.
        """
        fields = [self._fingerprint, *map(as_column, order_by)]
        sort_key = F.struct(
            *[field.alias(f"by{index}") for index, field in enumerate(fields)]
        )
        hot_row_count = max(sum(self._hot_sizes.values()), 1)
        ideal_slices = _SLICES_PER_HOT_GROUP * max(hot_row_count / self._limit, 1)
        num_slices = max(
            min(ideal_slices, _TARGET_SLICES), ideal_slices / _MAX_OVERSIZE_FACTOR
        )
        sampled = (
            df.where(self.is_hot)
            .select(sort_key.alias("place"))
            .sample(min(num_slices / hot_row_count, 1.0), _SEED)
            .agg(F.sort_array(F.collect_set("place")).alias("cuts"))
        )
        bounds_json, count = sampled.select(
            F.to_json("cuts", _PRECISE_TIMESTAMP_FORMATS), F.size("cuts")
        ).first()
        bounds = F.from_json(
            F.lit(bounds_json),
            sampled.schema["cuts"].dataType,
            _PRECISE_TIMESTAMP_FORMATS,
        )
        return F.when(self.is_hot, _bisect_right(bounds, count, sort_key)).otherwise(0)

    def _estimate_hot_sizes(self, df: DataFrame) -> dict[int, float]:
        if source_fits_broadcast(df):
            return {}
        fraction = min(_SAMPLED_ROWS_PER_HOT_GROUP / self._limit, 1.0)
        hot_groups = (
            df.select(*self.keys)
            .sample(fraction, _SEED)
            .groupBy(self._fingerprint)
            .agg((F.count("*") / fraction).alias("size"))
            .where(F.col("size") > self._limit)
        )
        largest = hot_groups.orderBy(F.desc("size")).limit(_TARGET_HOT_GROUPS).collect()
        max_group_size = self._limit * _MAX_OVERSIZE_FACTOR
        if len(largest) == _TARGET_HOT_GROUPS and largest[-1]["size"] > max_group_size:
            largest = hot_groups.where(F.col("size") > max_group_size).collect()
        return dict(largest)


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Join `df` to a narrow lookup table with one row per key, handling skewed join keys.

    A small lookup is broadcast in full. For a large one, only the hot keys are broadcast and the
    remaining rows use a shuffle join. The lookup is read more than once, so it is materialized
    unless it is already `stored` or its source is small enough to broadcast.
    """
    keys = list(keys)
    lookup = lookup if stored or source_fits_broadcast(lookup) else materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    groups = SkewAwareGroups(df, keys)
    if not groups.any_hot:
        return df.join(lookup, keys, how)
    hot_joined = df.where(groups.is_hot).join(
        F.broadcast(lookup.where(groups.is_hot)), keys, how
    )
    return df.where(~groups.is_hot).join(lookup, keys, how).unionByName(hot_joined)


def _bisect_right(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most `value`, using binary search."""
    strides = F.array(
        *[F.lit(1 << bit) for bit in reversed(range(max(size.bit_length(), 1)))]
    )

    def search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return F.when(
                F.get(sorted_array, next_index - 1) <= target, next_index
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)

    # Bind the value to a lambda argument so it is evaluated once per row instead of once per step.
    return F.transform(F.array(value), search)[0]
