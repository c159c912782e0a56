"""Arithmetic that handles division by zero, malformed input and overflow, with ANSI on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewledger.functions.columns import ColumnOrName, as_column


def as_double(value: ColumnOrName) -> Column:
    return as_column(value).cast("double")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse optionally signed digits as a bigint; null for other input or on overflow."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return 100 * numerator / denominator; null if the denominator is 0."""
    return F.try_divide(as_double(numerator) * 100, denominator)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 0
) -> Column:
    """Return the rounded ratio of two integers, with ties rounded away from zero.

    Scale the operands rather than the result. A single division turns an exact tie such as
    1.005 into the double that prints as 1.005, and Spark rounds that decimal representation.
    """
    return F.round(F.try_divide(as_double(numerator), denominator), places)


def rounded_mean(value: ColumnOrName, places: int = 0, unit: int = 1) -> Column:
    """Aggregate: return the rounded mean of an integer column, in multiples of `unit`."""
    return rounded_ratio(F.sum(as_double(value)), F.count(value) * unit, places)


def total(value: ColumnOrName) -> Column:
    """Aggregate: return the sum, or null on 64-bit overflow so an outlier cannot fail the job."""
    return F.try_sum(value)


def total_or_zero(value: ColumnOrName) -> Column:
    """Aggregate: like `total`, counting null values as 0."""
    return total(F.coalesce(value, F.lit(0)))


def subtotal(value: ColumnOrName) -> Column:
    """Aggregate: return a partial sum and count that `grand_total` can merge."""
    return F.struct(total(value).alias("sum"), F.count(value).alias("count"))


def grand_total(subtotals: ColumnOrName) -> Column:
    """Aggregate: merge subtotals into a `total`; null if any of them overflowed."""
    partial = as_column(subtotals)
    overflowed = partial["sum"].isNull() & (partial["count"] > 0)
    return F.when(~F.bool_or(overflowed), total(partial["sum"]))


def descending_sort_key(counter: ColumnOrName) -> Column:
    """Return an overflow-safe key that reverses the counter's sort order."""
    return F.bitwise_not(counter)
