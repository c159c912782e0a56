"""Two-way fixed effects model separating channel effects from publication year effects."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.metrics import video_count
from viewledger.functions.times import year_label
from viewledger.sources.files import materialize


def channel_year_effects(videos: DataFrame) -> DataFrame:
    """Compare each channel-year with the least-squares fit of ln(views) = channel + year.

    Given the year effects, a channel's effect is its mean residual. Substituting it leaves one
    equation per year regardless of the number of channels, so the fit is exact without iterating.
    Each window partition holds only one row per year for a single channel.
    """
    channel_window = Window.partitionBy("channel_id")
    channel_years = materialize(
        videos.where(F.col("published_at").isNotNull() & (F.col("views") > 0))
        .groupBy("channel_id", F.year("published_at").alias("year"))
        .agg(video_count(), F.avg(F.ln("views")).alias("level"))
        .withColumn(
            "share", F.col("video_count") / F.sum("video_count").over(channel_window)
        )
    )
    years = sorted(
        year for (year,) in channel_years.select("year").distinct().collect()
    )
    effects_by_year = F.map_from_arrays(
        F.lit(years).cast("array<int>"),
        F.lit(_solve_year_effects(channel_years, years)).cast("array<double>"),
    )
    year_effect = effects_by_year[F.col("year")]
    mean_log_views = F.col("level")
    expected = year_effect + F.sum(
        F.col("share") * (mean_log_views - year_effect)
    ).over(channel_window)
    return channel_years.withColumn("expected", expected).select(
        "channel_id",
        year_label("year").alias("year"),
        "video_count",
        F.exp(mean_log_views).alias("typical_views"),
        F.exp("expected").alias("expected_views"),
        F.exp(mean_log_views - F.col("expected")).alias("performance"),
    )


def _solve_year_effects(channel_years: DataFrame, years: list[int]) -> list[float]:
    """Solve the normal equations of the year indicators, centred within each channel."""
    if not years:
        return []
    channel_window = Window.partitionBy("channel_id")
    cols = [*[(F.col("year") == year).cast("double") for year in years], F.col("level")]
    centred_cols = [
        col - F.sum(col * F.col("share")).over(channel_window) for col in cols
    ]
    sum_exprs = [
        F.sum(F.col("centred")[i] * F.col("video_count")) for i in range(len(cols))
    ]
    equations_by_year = dict(
        channel_years.withColumn("centred", F.array(*centred_cols))
        .groupBy("year")
        .agg(F.array(*sum_exprs))
        .collect()
    )
    equations = np.array([equations_by_year[year] for year in years])
    # The system is singular: channel and year effects are only identified up to a constant.
    return np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-12)[0].tolist()
