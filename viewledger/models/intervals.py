"""Power-law growth helpers shared by forecasting and anomaly detection.

Cumulative counters roughly follow a power law in video age, so growth is measured as
elasticity: the change in log count per unit change in log age. This makes growth comparable
across interval lengths and audience sizes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewledger.functions.columns import ColumnOrName
from viewledger.functions.times import days_between

# Default age for videos with a null `published_at`.
_UNKNOWN_AGE_DAYS = 365


def log_count(counter: ColumnOrName) -> Column:
    return F.log1p(F.greatest(counter, F.lit(0)))


def log_age_interval(start: ColumnOrName, end: ColumnOrName) -> tuple[Column, Column]:
    """Return the midpoint and length of an interval on the video's log-age scale."""
    age_days = F.coalesce(days_between("published_at", start), F.lit(_UNKNOWN_AGE_DAYS))
    age_days = F.greatest(age_days, F.lit(0))
    interval_length = F.log1p(days_between(start, end) / (1 + age_days))
    return F.log1p(age_days) + interval_length / 2, interval_length
