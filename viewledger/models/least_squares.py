"""Ordinary and iteratively reweighted least squares, using one aggregation per solve.

Spark ML's regression silently picks one of many solutions when features are collinear, and fails
on an empty DataFrame. Reports need to distinguish both cases from a valid fit.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.sources.files import materialize

# Features are considered collinear when their correlation matrix has an eigenvalue this small.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """Linear regression result. If `unique` is False, it holds the minimum-norm solution."""

    row_count: int
    intercept: float
    slopes: dict[str, float]
    r_squared: float | None
    unique: bool


def fit_least_squares(
    df: DataFrame, features: dict[str, Column], target: Column
) -> LinearFit:
    """Regress `target` on `features` with an intercept. All values must be non-null."""
    col_names = [f"x{i}" for i in range(len(features) + 1)]
    col_pairs = combinations_with_replacement(col_names, 2)
    row_count, means, has_variance, upper_triangle = (
        df.select(*features.values(), target)
        .toDF(*col_names)
        .agg(
            F.count("*"),
            F.array(*[F.avg(name) for name in col_names]),
            F.array(*[F.min(name) < F.max(name) for name in col_names]),
            F.array(*[F.covar_pop(*pair) for pair in col_pairs]),
        )
        .first()
    )
    if row_count == 0:
        return LinearFit(0, 0.0, dict.fromkeys(features, 0.0), None, False)

    covariance = np.zeros((len(col_names), len(col_names)))
    covariance[np.triu_indices(len(col_names))] = upper_triangle
    covariance = (covariance + np.triu(covariance, 1).T) * np.outer(
        has_variance, has_variance
    )
    scale = np.where(np.diag(covariance) > 0, np.sqrt(np.diag(covariance)), 1.0)
    correlation = covariance / np.outer(scale, scale)
    target_corr = correlation[:-1, -1]
    scaled_slopes, _, rank, _ = np.linalg.lstsq(
        correlation[:-1, :-1], target_corr, rcond=_COLLINEARITY_TOLERANCE
    )
    slopes = scaled_slopes * scale[-1] / scale[:-1]
    return LinearFit(
        row_count=row_count,
        intercept=float(means[-1] - slopes @ means[:-1]),
        slopes=dict(zip(features, slopes.tolist())),
        r_squared=float(scaled_slopes @ target_corr) if has_variance[-1] else None,
        unique=bool(rank == len(features)),
    )


def fit_least_absolute_deviations(
    df: DataFrame,
    features: dict[str, Column],
    target: Column,
    smoothing: float,
    num_iter: int = 6,
) -> dict[str, float]:
    """Return slopes that approximately minimise absolute error over all rows, with no intercept.

    Each iteration weights a row by the inverse of its previous absolute residual, so outliers have
    no more influence than other rows. Residuals well below `smoothing` get squared loss.
    """
    col_names = [f"x{i}" for i in range(len(features))]
    train_df = materialize(df.select(*features.values(), target).toDF(*col_names, "y"))
    slopes = np.zeros(len(col_names))
    for _ in range(num_iter):
        residual = F.col("y") - sum(
            F.col(name) * slope for name, slope in zip(col_names, slopes.tolist())
        )
        weighted_df = train_df.withColumn(
            "weight", 1 / F.hypot(residual, F.lit(smoothing))
        )
        sum_exprs = [
            f"coalesce(sum(weight * {a} * {b}), 0)"
            for a in col_names
            for b in [*col_names, "y"]
        ]
        equations = np.reshape(
            weighted_df.selectExpr(*sum_exprs).first(), (len(col_names), -1)
        )
        slopes = np.linalg.lstsq(
            equations[:, :-1], equations[:, -1], rcond=_COLLINEARITY_TOLERANCE
        )[0]
    return dict(zip(features, slopes.tolist()))
