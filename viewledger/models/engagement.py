"""Regression analysis of the drivers of video engagement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.metrics import PLOT_MIN_VIEWS, engagement
from viewledger.functions.times import days_between
from viewledger.models.least_squares import fit_least_squares


def engagement_drivers(videos: DataFrame, min_views: int = PLOT_MIN_VIEWS) -> DataFrame:
    """Regress log engagement on log views, log duration and log age.

    The coefficients and R-squared are null if the fit has no unique solution.
    """
    age_days = days_between("published_at", "collected_at")
    eligible_videos = videos.where(
        (F.col("views") > min_views)
        & (engagement() > 0)
        & (F.col("duration_s") > 0)
        & (age_days >= 0)
    )
    features = {
        "log_views": F.ln("views"),
        "log_duration": F.ln("duration_s"),
        "log_age": F.log1p(age_days),
    }
    fit = fit_least_squares(eligible_videos, features, F.ln(engagement()))

    def null_unless_unique(value: float | None) -> Column:
        return F.lit(value if fit.unique else None).cast("double")

    coefficients = [
        F.struct(
            F.lit(term).alias("term"), null_unless_unique(value).alias("coefficient")
        )
        for term, value in {"intercept": fit.intercept, **fit.slopes}.items()
    ]
    return videos.sparkSession.tvf.inline(F.array(*coefficients)).withColumns(
        {
            "video_count": F.lit(fit.row_count).cast("bigint"),
            "r_squared": null_unless_unique(fit.r_squared),
        }
    )
