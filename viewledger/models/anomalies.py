"""Detect anomalous counter growth relative to other videos of the same age."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.columns import evaluate_once
from viewledger.functions.numbers import as_double
from viewledger.models.intervals import log_age_interval, log_count
from viewledger.operators.growth import consecutive_readings
from viewledger.schemas import COUNTERS
from viewledger.sources.files import materialize

# Log elasticities are binned to this many decimal places before computing quartiles.
_DECIMAL_PLACES = 2
# The interquartile range of a normal distribution, in standard deviations.
_IQR_IN_SIGMAS = 1.349
# Lower bound on the spread of log gains, to avoid flagging tiny changes in low-variance data.
_MIN_SPREAD = 0.25


def growth_anomalies(
    history: DataFrame,
    threshold: float = 4.0,
    half_weight_count: float = 100,
    prior_weight: float = 10,
) -> DataFrame:
    """Return one row per reading and counter whose gain has an absolute z-score >= `threshold`.

    The baseline is the median elasticity per counter and age band, with the spread estimated from
    the interquartile range, so it is robust to outliers. `kind` is 'jump' for an unusually large
    gain, 'stall' for an unusually small gain and 'drop' for a decrease.

    Every interval contributes to the baseline. Small counters change in coarse steps, so an
    interval's weight grows from 0 towards 1 with the counter value, reaching 0.5 at
    `half_weight_count`. Each band's baseline is shrunk towards the baseline across all ages, with
    `prior_weight` as a pseudo-count of intervals.
    """
    changes = _counter_changes(history)
    baselines = _shrink_baselines(
        _elasticity_baselines(changes, half_weight_count), prior_weight
    )
    # Safe to broadcast: fewer than 30 age bands means fewer than 100 baseline rows.
    with_baselines = changes.join(
        F.broadcast(materialize(baselines)), ["metric", "band"]
    )

    elasticity = F.exp("median")
    expected_gain = F.exp(log_count("prev_value")) * F.expm1(
        elasticity * F.col("length")
    )
    gain = as_double("value") - F.col("prev_value")
    # Small counts also have Poisson noise, whose variance on the log scale is 1 / count.
    noise_variance = 1 / (1 + F.col("expected_gain"))
    stddev = F.sqrt(F.greatest("spread", F.lit(_MIN_SPREAD)) ** 2 + noise_variance)
    z_score = (_signed_log(gain) - F.log1p("expected_gain")) / stddev
    anomaly_type = (
        F.when(F.col("score") > 0, "jump").when(gain < 0, "drop").otherwise("stall")
    )
    return (
        with_baselines.select("*", evaluate_once(expected_gain=expected_gain))
        .withColumn("score", z_score)
        .where(F.abs("score") >= threshold)
        .select(
            "video_id",
            "channel_id",
            F.col("previous.collected_at").alias("prev_collected_at"),
            "collected_at",
            "metric",
            anomaly_type.alias("kind"),
            "prev_value",
            "value",
            "expected_gain",
            "score",
        )
    )


def _counter_changes(history: DataFrame) -> DataFrame:
    """Return one row per interval and counter with non-null start and end values."""
    log_age, interval_length = log_age_interval("previous.collected_at", "collected_at")
    intervals = materialize(
        consecutive_readings(history, COUNTERS, ["channel_id", "published_at"])
        .where(F.col("previous").isNotNull())
        .withColumns(
            {"band": F.floor(log_age / F.ln(F.lit(2))), "length": interval_length}
        )
        .drop("next", "published_at")
    )
    counter_structs = [
        F.struct(
            F.lit(counter).alias("metric"),
            F.col(f"previous.{counter}").alias("prev_value"),
            F.col(counter).alias("value"),
        )
        for counter in COUNTERS
    ]
    changes = intervals.select("*", F.inline(F.array(*counter_structs)))
    return changes.dropna(subset=["prev_value", "value"])


def _elasticity_baselines(changes: DataFrame, half_weight_count: float) -> DataFrame:
    """Compute the weighted median and spread of log elasticity per metric and age band."""
    base_count = F.exp(log_count("prev_value"))
    # A counter that did not increase gained less than 1, so floor the gain at 0.5.
    gain = F.greatest(as_double("value") - F.col("prev_value"), F.lit(0.5))
    log_elasticity = F.round(
        F.ln(F.log1p(gain / base_count) / F.col("length")), _DECIMAL_PLACES
    )
    band_window = Window.partitionBy("metric", "band")
    cdf = F.sum("weight").over(band_window.orderBy("level")) / F.sum("weight").over(
        band_window
    )

    def quantile(probability: float) -> Column:
        return F.min(F.when(F.col("share_so_far") >= probability, F.col("level")))

    return (
        changes.groupBy("metric", "band", log_elasticity.alias("level"))
        .agg(F.sum(base_count / (base_count + half_weight_count)).alias("weight"))
        .withColumn("share_so_far", cdf)
        .groupBy("metric", "band")
        .agg(
            F.sum("weight").alias("weight"),
            quantile(0.5).alias("median"),
            ((quantile(0.75) - quantile(0.25)) / _IQR_IN_SIGMAS).alias("spread"),
        )
    )


def _shrink_baselines(baselines: DataFrame, prior_weight: float) -> DataFrame:
    """Shrink each age band's baseline towards its metric's weighted mean across all bands."""
    weight = F.col("weight")
    metric_window = Window.partitionBy("metric")

    def shrink(stat: str) -> Column:
        prior = F.sum(F.col(stat) * weight).over(metric_window) / F.sum(weight).over(
            metric_window
        )
        return (F.col(stat) * weight + prior * prior_weight) / (weight + prior_weight)

    shrunk_stats = [shrink(stat).alias(stat) for stat in ("median", "spread")]
    return baselines.select("metric", "band", *shrunk_stats)


def _signed_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))
