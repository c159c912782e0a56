"""Forecast a video's views from its age and recent growth."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.times import time_literal
from viewledger.models.intervals import log_age_interval, log_count
from viewledger.models.least_squares import fit_least_absolute_deviations
from viewledger.operators.groups import skew_aware_join
from viewledger.operators.growth import consecutive_readings
from viewledger.sources.files import materialize

# Log residuals below this threshold are treated as noise and get squared loss.
_LAD_SMOOTHING = 0.005
# Log of the maximum value of a bigint counter.
_MAX_LOG_VIEWS = 63 * math.log(2)


def backtest_forecast(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on readings before `cutoff` and predict those at or after it.

    Every reading with both a previous and a next reading is a training example, and the fit
    minimises absolute log error. A video needs two readings before the cutoff to be forecast.
    """
    is_before_cutoff = F.col("collected_at") < time_literal(cutoff)
    readings = consecutive_readings(
        history.where(is_before_cutoff), carried=["published_at"]
    )
    past_readings = materialize(readings.where(F.col("previous").isNotNull()))

    log_age, horizon = log_age_interval("collected_at", "next.collected_at")
    _, lookback = log_age_interval("previous.collected_at", "collected_at")
    base_features = {
        "age": log_age,
        "ahead": horizon,
        "recent": F.try_divide(
            log_count("views") - log_count("previous.views"), lookback
        ),
    }
    # Damp extreme growth, which reflects a view purge or a revival and does not persist.
    damping = 1 / (1 + F.col("recent") ** 2) ** 2
    elasticity_features = {
        "constant": F.lit(1.0),
        "age": F.col("age"),
        "age_squared": F.col("age") ** 2,
        "recent_rise": F.greatest("recent", F.lit(0)) * damping,
        "recent_fall": F.least("recent", F.lit(0)) * damping,
        "unusual": 1 - damping,
    }
    # Multiply by the forecast horizon to convert elasticity to log growth.
    features = {
        name: feature * F.col("ahead") for name, feature in elasticity_features.items()
    }
    train_df = past_readings.where(F.col("next").isNotNull()).withColumns(base_features)
    slopes = fit_least_absolute_deviations(
        train_df, features, log_count("next.views") - log_count("views"), _LAD_SMOOTHING
    )

    test_df = history.where(~is_before_cutoff).select(
        "video_id", F.struct("collected_at", "views").alias("next")
    )
    latest_readings = past_readings.where(F.col("next").isNull()).drop("next")
    log_views = log_count("views") + sum(
        features[name] * slope for name, slope in slopes.items()
    )
    predicted_views = F.expm1(
        F.least(F.greatest(log_views, F.lit(0)), F.lit(_MAX_LOG_VIEWS))
    )
    return (
        skew_aware_join(test_df, latest_readings, ["video_id"], stored=True)
        .distinct()
        .withColumns(base_features)
        .select(
            "video_id",
            "next.collected_at",
            F.col("views").alias("last_views"),
            F.col("next.views").alias("actual_views"),
            predicted_views.alias("predicted_views"),
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the forecast and a no-growth baseline."""

    def mean_absolute_log_error(prediction_col: str) -> Column:
        return F.avg(F.abs(log_count(prediction_col) - log_count("actual_views")))

    return forecast.agg(
        F.count("*").alias("readings"),
        mean_absolute_log_error("predicted_views").alias("forecast_error"),
        mean_absolute_log_error("last_views").alias("baseline_error"),
    )
