"""Cluster videos into performance segments by views, engagement and duration."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.concurrency import run_concurrently
from viewledger.functions.metrics import video_count
from viewledger.sources.files import materialize

FEATURE_COLUMNS = ("views", "likes", "comments", "duration_s")


def segment_videos(
    videos: DataFrame, k: int = 5, num_inits: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Cluster videos with k-means on the log-transformed, standardised FEATURE_COLUMNS.

    Returns each video's segment and distance to its centroid, and each segment's size, centroid
    and typical feature values. Segments are numbered from 1 in ascending order of views. Videos
    with a missing or negative feature are excluded.
    """
    points = materialize(_standardise_features(videos))
    clustered_df = _assign_clusters(points, k, num_inits)
    dims = range(len(FEATURE_COLUMNS))
    summary = F.struct(
        *[F.expm1(F.avg(name)).alias(f"typical_{name}") for name in FEATURE_COLUMNS],
        video_count(),
        F.array(*[F.avg(F.col("point")[dim]) for dim in dims]).alias("centre"),
        F.col("cluster"),
    )
    segments = materialize(
        clustered_df.groupBy("cluster")
        .agg(summary.alias("summary"))
        .agg(F.sort_array(F.collect_list("summary")).alias("by_views"))
        .select(F.posexplode("by_views").alias("index", "summary"))
        .select((F.col("index") + 1).alias("segment"), "summary.*")
    )
    distance = F.sqrt(
        sum((F.col("point")[dim] - F.col("centre")[dim]) ** 2 for dim in dims)
    )
    assignments = clustered_df.join(F.broadcast(segments.limit(k)), "cluster").select(
        "video_id", "segment", distance.alias("distance")
    )
    return assignments, segments.drop("cluster")


def _standardise_features(videos: DataFrame) -> DataFrame:
    log_features = (
        videos.dropna(subset=list(FEATURE_COLUMNS))
        .where(F.least(*FEATURE_COLUMNS) >= 0)
        .select("video_id", *[F.log1p(name).alias(name) for name in FEATURE_COLUMNS])
    )
    feature_stats = log_features.agg(
        *[
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURE_COLUMNS
        ]
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURE_COLUMNS, feature_stats)
    ]
    return log_features.withColumn("point", F.array(*z_scores))


def _assign_clusters(points: DataFrame, k: int, num_inits: int) -> DataFrame:
    """Add `cluster` from the best of `num_inits` runs, as one run may hit a poor local optimum."""
    # The HLL sketch avoids shuffling the points and is exact for cardinalities as small as `k`.
    (distinct_count,) = points.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("point")))
    ).first()
    if distinct_count <= k:
        return points.withColumn("cluster", F.col("point"))
    features_df = points.withColumn("features", array_to_vector("point"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
        ).fit(features_df)

    models = run_concurrently(
        points.sparkSession, *[partial(fit, seed) for seed in range(num_inits)]
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
