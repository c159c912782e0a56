"""Jobs that fit a model and return its results. Evaluation metrics are logged and published."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewledger.models import (
    anomalies,
    engagement,
    forecast,
    segments,
    virality,
    year_effects,
)
from viewledger.plans.defaults import CLASSIFIER_CUTOFF, FORECAST_CUTOFF
from viewledger.sources.store import VideoStore, read_history, read_snapshot

logger = logging.getLogger(__name__)


def engagement_drivers(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate how engagement varies with a video's views, duration and age."""
    return engagement.engagement_drivers(read_snapshot(spark, tables_dir, store_dir))


def channel_year_effects(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate each channel's yearly performance, controlling for overall year effects."""
    return year_effects.channel_year_effects(
        read_snapshot(spark, tables_dir, store_dir)
    )


def growth_anomalies(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Detect spikes, stalls and drops in counters relative to other videos of the same age."""
    return anomalies.growth_anomalies(read_history(spark, tables_dir, store_dir))


def view_forecast(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = FORECAST_CUTOFF,
) -> DataFrame:
    """Forecast views from the history before `cutoff`; return predictions with later actuals."""
    store = VideoStore(spark, store_dir)
    backtest_df = forecast.backtest_forecast(
        read_history(spark, tables_dir, store_dir), cutoff
    )
    predictions_df = store.publish("view_forecast", backtest_df)
    _publish_metrics(
        store, "view_forecast_errors", forecast.forecast_errors(predictions_df)
    )
    return predictions_df


def viral_classifier(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = CLASSIFIER_CUTOFF,
) -> DataFrame:
    """Return each recent video's viral probability as of publication, with its actual label."""
    store = VideoStore(spark, store_dir)
    scores_df = virality.score_new_videos(
        read_snapshot(spark, tables_dir, store_dir), cutoff
    )
    published_df = store.publish("viral_scores", scores_df)
    _publish_metrics(
        store, "viral_classifier_quality", virality.evaluate_classifier(published_df)
    )
    return published_df


def video_segments(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign each video to one of five segments and publish the segment centroids and sizes."""
    segments_df, centroids_df = segments.segment_videos(
        read_snapshot(spark, tables_dir, store_dir)
    )
    VideoStore(spark, store_dir).publish("segment_centres", centroids_df)
    return segments_df


def _publish_metrics(store: VideoStore, name: str, metrics_df: DataFrame) -> None:
    logger.info("%s: %s", name, store.publish(name, metrics_df).first().asDict())
