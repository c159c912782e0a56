"""Date and time helpers for UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewledger.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86400

# RFC 3339 date-time. Group 1 is the local time and group 2 the numeric offset, if any.
_RFC_3339 = (
    r"\A(\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(?:\.\d+)?)"
    r"(?:[Zz]|([+-](?:[01]\d|2[0-3]):[0-5]\d))\z"
)
_SECONDS_POSITION = len("yyyy-MM-ddTHH:mm:s")


def time_literal(moment: datetime) -> Column:
    """Convert a datetime to a UTC TIMESTAMP_NTZ literal. Naive datetimes are treated as UTC."""
    utc = moment.replace(tzinfo=None) - (moment.utcoffset() or timedelta())
    return F.lit(utc.isoformat()).cast("timestamp_ntz")


def months_before(moment: datetime, months: int) -> datetime:
    """Return midnight on the same day `months` earlier. Days past the month's end roll over."""
    year, month = divmod(moment.year * 12 + moment.month - 1 - months, 12)
    return datetime(year, month + 1, 1) + timedelta(days=moment.day - 1)


def parse_rfc3339(text: ColumnOrName) -> Column:
    """Parse an RFC 3339 timestamp to UTC; null for malformed input or invalid dates.

    A leap second is valid only at the end of a month and maps to the following second.
    """
    text = as_column(text)
    one_second = F.expr("INTERVAL 1 SECOND")
    after_leap = (
        _parse_as_utc(F.overlay(text, F.lit("59"), _SECONDS_POSITION)) + one_second
    )
    is_month_start = (
        after_leap < truncate_to_month(after_leap).cast("timestamp_ntz") + one_second
    )
    is_leap = F.substring(text, _SECONDS_POSITION, 2) == "60"
    return F.when(~is_leap, _parse_as_utc(text)).when(
        is_leap & is_month_start, after_leap
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return seconds_between(start, end) / SECONDS_PER_DAY


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month, which is cheaper to group by than a string label."""
    return F.trunc(F.to_date(timestamp), "month")


def month_label(timestamp: ColumnOrName) -> Column:
    return F.date_format(F.to_date(timestamp), "yyyy-MM")


def year_label(year: ColumnOrName) -> Column:
    return F.lpad(as_column(year).cast("string"), 4, "0")


def half_year_index(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's half-year index, which increases by 1 every half-year."""
    return F.year(timestamp) * 2 + (F.month(timestamp) > 6).cast("int")


def half_year_start(half_year: ColumnOrName) -> Column:
    first_month = as_column(half_year) % 2 * 6 + 1
    return F.make_date(F.shiftright(half_year, 1), first_month, F.lit(1)).cast(
        "timestamp_ntz"
    )


def half_year_label(half_year: ColumnOrName) -> Column:
    half = (as_column(half_year) % 2 + 1).cast("string")
    return F.concat(year_label(F.shiftright(half_year, 1)), F.lit("-H"), half)


def _parse_as_utc(text: Column) -> Column:
    local = F.translate(F.regexp_extract(text, _RFC_3339, 1), "t", "T").try_cast(
        "timestamp_ntz"
    )
    offset = F.regexp_extract(text, _RFC_3339, 2)
    return F.when(offset == "", local).otherwise(
        local - offset.cast("interval hour to minute")
    )
