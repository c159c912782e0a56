"""Predict at publication time which videos will go viral relative to their channel."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.metrics import VIRAL_FACTOR, title_terms
from viewledger.functions.times import time_literal
from viewledger.operators.publishing import with_views_multiple
from viewledger.sources.files import materialize

_HASHED_FEATURES = 1 << 16
# Precision of the prior on each weight. The L2 regularisation weakens as the training set grows.
_PRIOR_PRECISION = 4.0


def score_new_videos(videos: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on videos published before `cutoff` and score those published at or after it.

    The model is a logistic regression on title terms and video duration. Counters are used only
    for the label: a video is viral if its views exceed twice its channel's mean.
    """
    labelled_df = materialize(
        with_views_multiple(videos)
        .where(F.col("published_at").isNotNull())
        .select(
            "video_id",
            "channel_id",
            (F.col("views") > F.col("channel_mean") * VIRAL_FACTOR).alias("is_viral"),
            (F.col("published_at") >= time_literal(cutoff)).alias("is_new"),
            _feature_tokens().alias("traits"),
        )
    )
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_HASHED_FEATURES
    )
    features_df = hasher.transform(labelled_df).withColumn(
        "label", F.col("is_viral").cast("double")
    )
    train_df = features_df.where(~F.col("is_new"))
    test_df = features_df.where("is_new")

    train_count, viral_count = train_df.agg(
        F.count("*"), F.count_if("is_viral")
    ).first()
    if 0 < viral_count < train_count:
        estimator = LogisticRegression(
            regParam=_PRIOR_PRECISION / train_count, standardization=False, maxIter=25
        )
        test_df = estimator.fit(train_df).transform(test_df)
        score = vector_to_array("probability")[1]
    else:
        score = F.lit((viral_count + 1) / (train_count + 2))
    return test_df.select("video_id", "channel_id", "is_viral", score.alias("score"))


def evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """Return one row with the class counts and ROC AUC. AUC is null if either class is empty."""
    labelled_df = predictions.select(
        "score", F.col("is_viral").cast("double").alias("label")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled_df)
    viral_count = F.count_if("is_viral")
    non_viral_count = F.count_if(~F.col("is_viral"))
    return predictions.agg(
        viral_count.alias("viral_videos"),
        non_viral_count.alias("ordinary_videos"),
        F.when(F.least(viral_count, non_viral_count) > 0, auc).alias("area_under_roc"),
    )


def _feature_tokens() -> Column:
    """Return title terms plus a log2 duration bucket, since both short and long videos do well."""
    duration_bucket = F.floor(F.log2(F.col("duration_s") + 1.0)).cast("string")
    duration_token = F.concat(
        F.lit("length:"), F.coalesce(duration_bucket, F.lit("unknown"))
    )
    return F.array_append(F.coalesce(title_terms(), F.array()), duration_token)
