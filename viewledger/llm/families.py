"""Prove similarity within large groups of near-duplicate sets without pairwise comparisons.

A group's centroid holds the `c` tokens that occur in most of its sets. Two sets that contain `a`
and `b` of those tokens overlap in at least `a + b - c` tokens. Substituting this bound into the
threshold gives one term per set, its margin, and two sets whose margins sum to 0 or more are
similar. A set's links within its family thus follow from a single comparison with the centroid.

The bound holds for any centroid. A poor one only leaves more pairs for the regular search.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger.llm.set_skipping import JaccardThreshold
from viewledger.sources.files import materialize

# For smaller groups, searching is cheaper than computing a centroid.
_MIN_LARGE_GROUP_SIZE = 100
# Approximate number of sets sampled from a group to compute its centroid.
_CENTROID_SAMPLE_SIZE = 50


def find_families(
    sets: DataFrame,
    groups: DataFrame,
    threshold: JaccardThreshold,
    require_clique: bool,
    tile_weight: int,
) -> DataFrame:
    """Return `set_id`, `family` and `links` for the sets that belong to a family.

    `groups` holds each set's group leaders and `weight`. A family is connected by links and is
    identified by one of its set ids. With `require_clique`, its sets are pairwise similar, and
    `links` is the row count of the other members. Otherwise families are larger and `links` is 1,
    which marks every member as linked, including a lone core set linked only to non-core sets.
    If no large group exceeds `tile_weight`, searching is cheaper and the result is empty.
    """
    aggregations = F.count("*").alias("crowd"), F.sum("weight").alias("load")
    group_stats = groups.where("indexed").groupBy("leader").agg(*aggregations)
    large_groups = materialize(
        group_stats.where(F.col("crowd") >= _MIN_LARGE_GROUP_SIZE)
    )
    if large_groups.where(F.col("load") > tile_weight).count() == 0:
        return sets.selectExpr("set_id", "set_id AS family", "copies AS links").limit(0)

    margins = materialize(
        _compute_margins(
            _assign_primary_group(sets, groups.join(large_groups, "leader")), threshold
        )
    )
    is_core = F.col("margin") >= 0
    cores = margins.where(is_core).groupBy("leader")
    aggregations = F.min("set_id"), F.sum("copies"), F.max("margin")
    cores = materialize(
        cores.agg(*aggregations).toDF("leader", "family", "core_rows", "best")
    )
    is_member = is_core if require_clique else F.col("margin") + F.col("best") >= 0
    links = F.col("core_rows") - F.col("copies") if require_clique else F.lit(1)
    members = margins.join(cores, "leader").where(is_member)
    return materialize(members.select("set_id", "family", links.alias("links")))


def _assign_primary_group(sets: DataFrame, memberships: DataFrame) -> DataFrame:
    """Assign each set in `memberships` to its largest group, preferring those that index it."""
    primary_group = F.max(F.struct("indexed", "crowd", "leader")).alias("home")
    assignments = materialize(
        memberships.groupBy("set_id").agg(primary_group).select("set_id", "home.*")
    )
    return materialize(
        sets.select("set_id", "size", "copies", "tokens").join(assignments, "set_id")
    )


def _compute_margins(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Compute each set's margin against its group's centroid.

    Both sides of the join are materialized, so adaptive execution can split a skewed group.
    """
    overlap = F.size(F.array_intersect("tokens", "centre")).cast("bigint")
    margin = threshold.margin(
        2 * overlap - F.size("centre"), F.col("size"), F.col("size")
    )
    with_centroids = sets.join(materialize(_compute_centroids(sets)), "leader")
    return with_centroids.select("leader", "set_id", "copies", margin.alias("margin"))


def _compute_centroids(sets: DataFrame) -> DataFrame:
    is_sampled = F.col("indexed") & (
        F.pmod(F.xxhash64("set_id"), F.col("crowd")) < _CENTROID_SAMPLE_SIZE
    )
    return (
        sets.where(is_sampled)
        .select("leader", F.explode("tokens").alias("token"))
        .groupBy("leader", "token")
        .agg(F.count("*").alias("votes"))
        .withColumn("most", F.max("votes").over(Window.partitionBy("leader")))
        .where(2 * F.col("votes") > F.col("most"))
        .groupBy("leader")
        .agg(F.collect_list("token").alias("centre"))
    )
