"""Per-video and aggregate metrics shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewledger.functions.numbers import (
    as_double,
    percent,
    rounded_mean,
    total,
    total_or_zero,
)
from viewledger.schemas import COUNTERS

# A video is viral above this multiple of the mean.
VIRAL_FACTOR = 2
# At or below these view counts, rates are too noisy for plots and rankings respectively.
PLOT_MIN_VIEWS = 1_000
RANKING_MIN_VIEWS = 10_000


def engagement() -> Column:
    """Return likes plus comments per 100 views, unrounded; null for 0 views or a null counter."""
    return percent(as_double("likes") + F.col("comments"), "views")


def engagement_rate() -> Column:
    return F.round(engagement(), 2).alias("engagement_rate")


def like_rate() -> Column:
    return F.round(percent("likes", "views"), 2).alias("like_rate")


def comment_rate() -> Column:
    return F.round(percent("comments", "views"), 2).alias("comment_rate")


def title_terms() -> Column:
    """Tokenize the lowercased title into distinct terms of Unicode letters, marks and digits."""
    terms = F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    return F.array_distinct(terms)


def video_count() -> Column:
    return F.count("*").alias("video_count")


def counter_totals() -> list[Column]:
    """Return total_views, total_likes and total_comments, each null if all its inputs are null."""
    return [total(counter).alias(f"total_{counter}") for counter in COUNTERS]


def control_totals() -> list[Column]:
    """Return counter totals for logs and manifests, treating hidden (null) counters as 0."""
    return [total_or_zero(counter).alias(f"total_{counter}") for counter in COUNTERS]


def counter_means() -> list[Column]:
    """Return avg_views, avg_likes and avg_comments, rounded to whole numbers."""
    return [rounded_mean(counter).alias(f"avg_{counter}") for counter in COUNTERS]


def mean_engagement() -> Column:
    """Return the unweighted mean of per-video rates, so that one viral video cannot dominate."""
    return F.avg(engagement()).alias("avg_engagement_rate")


def rounded_mean_engagement() -> Column:
    """Return `mean_engagement` rounded to 2 decimal places.

    Rounding to 10 places first removes floating-point error, which would otherwise make the
    rounding of ties depend on summation order.
    """
    return F.round(F.round(F.avg(engagement()), 10), 2).alias("avg_engagement_rate")


def mean_duration_minutes() -> Column:
    return rounded_mean("duration_s", places=1, unit=60).alias("avg_duration_min")


def publication_span() -> list[Column]:
    return [
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
    ]
