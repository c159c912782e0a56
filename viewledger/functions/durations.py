"""Parsing, formatting and binning of video durations."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewledger.functions.columns import ColumnOrName, as_column
from viewledger.functions.times import SECONDS_PER_DAY

# Duration bands and the inclusive bounds of the medium band.
DURATION_BANDS = ("long", "medium", "short")
MEDIUM_MIN_SECONDS = 1800
MEDIUM_MAX_SECONDS = 3600

# Fixed-length ISO 8601 durations (no years or months), and seconds per unit for each capture group.
_ISO_DURATION = (
    r"\AP(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z"
)
_UNIT_SECONDS = (7 * SECONDS_PER_DAY, SECONDS_PER_DAY, 3600, 60, 1)


def duration_seconds(iso_text: ColumnOrName) -> Column:
    """Parse an ISO 8601 duration into whole seconds; 0 on invalid input or 64-bit overflow."""
    parts = []
    for group, unit in enumerate(_UNIT_SECONDS, start=1):
        digits = F.concat(F.lit("0"), F.regexp_extract(iso_text, _ISO_DURATION, group))
        parts.append(F.try_multiply(digits.try_cast("bigint"), F.lit(unit)))
    return F.coalesce(reduce(F.try_add, parts), F.lit(0))


def duration_text(seconds: ColumnOrName) -> Column:
    """Seconds as '1:02:03' or '2 days, 0:00:03'; null if they are null or negative."""
    seconds = as_column(seconds)

    def to_units(unit: int) -> Column:
        return F.call_function("div", seconds, F.lit(unit))

    days = to_units(SECONDS_PER_DAY)
    prefix = (
        F.when(days == 0, "")
        .when(days == 1, "1 day, ")
        .otherwise(F.format_string("%d days, ", days))
    )
    text = F.format_string(
        "%s%d:%02d:%02d", prefix, to_units(3600) % 24, to_units(60) % 60, seconds % 60
    )
    return F.when(seconds >= 0, text)


def duration_iso(seconds: ColumnOrName) -> Column:
    """Format seconds as ISO 8601 ('P1DT2H3M4S'), omitting zero components; null if negative."""
    seconds = as_column(seconds)

    def format_part(remaining: Column, unit: int, designator: str) -> Column:
        count = F.call_function("div", remaining, F.lit(unit))
        return F.when(count > 0, F.concat(count.cast("string"), F.lit(designator)))

    time_seconds = seconds % SECONDS_PER_DAY
    time_parts = [
        format_part(time_seconds, 3600, "H"),
        format_part(seconds % 3600, 60, "M"),
        format_part(seconds % 60, 1, "S"),
    ]
    day_part = format_part(seconds, SECONDS_PER_DAY, "D")
    iso_text = F.concat_ws(
        "", F.lit("P"), day_part, F.when(time_seconds > 0, "T"), *time_parts
    )
    return F.when(seconds > 0, iso_text).when(seconds == 0, "PT0S")


def duration_band(
    seconds: ColumnOrName,
    medium_from: int = MEDIUM_MIN_SECONDS,
    medium_to: int = MEDIUM_MAX_SECONDS,
) -> Column:
    """Classify a duration as 'long', 'medium' or 'short'; null if the duration is null."""
    seconds = as_column(seconds)
    return (
        F.when(seconds > medium_to, "long")
        .when(seconds >= medium_from, "medium")
        .when(seconds < medium_from, "short")
    )
