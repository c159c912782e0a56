"""Score document quality using kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel. The normal equations
are accumulated per partition, so all labelled rows are used and only one small matrix is collected
to the driver. Isotonic regression then calibrates the ridge scores into probabilities. It is fitted
on leave-one-out scores, which have a closed form for ridge regression, so no holdout set is needed.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.batches import OutputSchema
from viewledger.llm.labels import get_binary_labels
from viewledger.llm.statistics import features
from viewledger.sources.files import materialize

_BATCH_ROWS = 2048
# Resolution and range used to bin ridge scores for calibration. The regression targets are 0 and 1.
_BINS_PER_UNIT = 1000
_SCORE_RANGE = (-1.0, 2.0)


@dataclass(frozen=True, eq=False)
class FourierFeatureMap:
    """Standardises vectors and maps them so that dot products approximate a Gaussian kernel."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        angles = (vectors - self.centre) / self.scale @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])

    def blocks(self, vectors: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, Fourier features) for an Arrow vector column in bounded-size batches."""
        matrix = vectors.flatten().to_numpy().reshape(-1, len(self.centre))
        for start in range(0, max(len(matrix), 1), _BATCH_ROWS):
            rows = slice(start, start + _BATCH_ROWS)
            yield rows, self(matrix[rows])


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """Ridge weights fitted to mean-centred labels, and the knots of the calibration curve."""

    mapping: FourierFeatureMap
    mean: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray


def train_quality_classifier(
    statistics: DataFrame,
    labels: DataFrame,
    num_frequencies: int = 192,
    bandwidth: float = 4.0,
    reg_param: float = 0.05,
    seed: int = 0,
) -> QualityClassifier:
    """Train on all `with_statistics` rows whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    `bandwidth` is the kernel bandwidth, in feature standard deviations. Null labels are ignored and
    rows are deduplicated. If only one class is present, every score equals that class's label. If
    there are no labelled rows, every score is 0.5.
    """
    vectors = statistics.select("doc_id", _log_feature_vector().alias("vector"))
    train_df = materialize(
        vectors.join(get_binary_labels(labels, "quality"), "doc_id").distinct()
    )
    feature_cols = [F.col("vector")[i] for i in range(len(features()))]
    label_mean, centre, scale = train_df.agg(
        F.coalesce(F.avg("label"), F.lit(0.5)),
        F.array(*[F.coalesce(F.avg(col), F.lit(0.0)) for col in feature_cols]),
        F.array(*[F.greatest(F.stddev_pop(col), F.lit(0.01)) for col in feature_cols]),
    ).first()
    frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(feature_cols), num_frequencies)
    )
    feature_map = FourierFeatureMap(np.array(centre), np.array(scale), frequencies)

    gram, moments = _compute_normal_equations(train_df, feature_map, label_mean)
    inverse = np.linalg.inv(gram + reg_param * np.eye(feature_map.width))
    weights = inverse @ moments

    def predict_with_leverage(fourier_features: np.ndarray) -> dict[str, np.ndarray]:
        leverage = ((fourier_features @ inverse) * fourier_features).sum(axis=1)
        return {"fit": label_mean + fourier_features @ weights, "leverage": leverage}

    in_sample = _apply_to_fourier_features(
        F.col("vector"),
        feature_map,
        predict_with_leverage,
        "fit double, leverage double",
    )
    loo_score = (in_sample["fit"] - in_sample["leverage"] * F.col("label")) / (
        1 - in_sample["leverage"]
    )
    knots, probabilities = _fit_calibration(
        train_df.select("label", loo_score.alias("score"))
    )
    return QualityClassifier(feature_map, label_mean, weights, knots, probabilities)


def with_quality_scores(statistics: DataFrame, model: QualityClassifier) -> DataFrame:
    """Add `score` (the probability of good quality) and `ridge_score` to `with_statistics` rows.

    Null and empty texts are scored normally from their all-zero statistics. Scores are rounded to 6
    decimal places to hide floating-point differences caused by summation order during training.
    """

    def predict_scores(fourier_features: np.ndarray) -> dict[str, np.ndarray]:
        raw_scores = model.mean + fourier_features @ model.weights
        calibrated_scores = np.interp(raw_scores, model.knots, model.probabilities)
        return {"score": calibrated_scores.round(6), "ridge_score": raw_scores.round(6)}

    result = _apply_to_fourier_features(
        _log_feature_vector(),
        model.mapping,
        predict_scores,
        "score double, ridge_score double",
    )
    return statistics.withColumns(
        {name: result[name] for name in ("score", "ridge_score")}
    )


def isotonic_regression(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit non-decreasing values to `totals / counts` with the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for total, count in zip(totals.tolist(), counts.tolist()):
        size = 1
        while pools and pools[-1][0] * count >= total * pools[-1][1]:
            previous = pools.pop()
            total, count, size = (
                total + previous[0],
                count + previous[1],
                size + previous[2],
            )
        pools.append((total, count, size))
    return np.repeat(
        [total / count for total, count, _ in pools], [size for *_, size in pools]
    )


def _log_feature_vector() -> Column:
    """Build the feature vector, log-transformed to compress long-tailed distributions."""
    return F.array(
        *[F.coalesce(F.log1p(value), F.lit(0.0)) for value in features().values()]
    )


def _apply_to_fourier_features(
    vector: Column,
    feature_map: FourierFeatureMap,
    compute: Callable[[np.ndarray], dict],
    schema_ddl: str,
) -> Column:
    output = OutputSchema(schema_ddl)

    def evaluate(vectors: pa.Array) -> pa.Array:
        batches = (
            output.batch(**compute(fourier_features))
            for _, fourier_features in feature_map.blocks(vectors)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return F.arrow_udf(evaluate, output.schema)(vector)


def _compute_normal_equations(
    train_df: DataFrame, feature_map: FourierFeatureMap, label_mean: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y. Partial sums are reduced by equation, so no task receives them all."""
    output = OutputSchema("equation int, terms array<double>")

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = np.zeros((feature_map.width, feature_map.width + 1))
        for batch in batches:
            targets = batch["label"].to_numpy() - label_mean
            for rows, fourier_features in feature_map.blocks(batch["vector"]):
                system += fourier_features.T @ np.column_stack(
                    [fourier_features, targets[rows]]
                )
        yield output.batch(equation=np.arange(feature_map.width), terms=list(system))

    def sum_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            terms = (
                batch["terms"].flatten().to_numpy().reshape(-1, feature_map.width + 1)
            )
            for equation, row in zip(batch["equation"].to_pylist(), terms):
                sums[equation] += row
        yield output.batch(equation=list(sums), terms=list(sums.values()))

    partial_sums = train_df.select("vector", "label").mapInArrow(
        sum_partition, output.schema
    )
    totals = partial_sums.repartition("equation").mapInArrow(
        sum_equations, output.schema
    )
    system = np.zeros((feature_map.width, feature_map.width + 1))
    for equation, terms in totals.collect():
        system[equation] = terms
    return system[:, :-1], system[:, -1]


def _fit_calibration(scored_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    low, high = _SCORE_RANGE
    bin_index = F.round(
        F.least(F.greatest("score", F.lit(low)), F.lit(high)) * _BINS_PER_UNIT
    )
    bins = sorted(
        scored_df.groupBy(bin_index).agg(F.sum("label"), F.count("*")).collect()
    )
    bin_indices, totals, counts = np.array(bins or [(0, 1, 2)], float).T
    return bin_indices / _BINS_PER_UNIT, isotonic_regression(totals, counts)
