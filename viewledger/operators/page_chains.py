"""Following page tokens, to prove that a playlist was listed from its first page to its last.

The tokens of a run form a graph: a page is an edge from the token that requested it to the token
it hands out. A page's number is the shortest distance from the start to its token, plus 1.

A run of ordinary size is gathered into one row and searched by array functions. A larger one is
first reduced by pointer jumping, which collapses a chain of n pages in log n joins, until only the
tokens where chains meet are left.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.bodies import parse_pagination
from viewledger.functions.columns import evaluate_once, null_if_empty
from viewledger.operators.groups import skew_aware_join
from viewledger.operators.responses import PLAYLIST_ITEMS, filter_successful
from viewledger.sizes import hot_rows_limit
from viewledger.sources.files import materialize

# Every real token gets a prefix, which leaves the empty text free to name the start.
_START_TOKEN = ""
_TOKEN_PREFIX = ">"
# Searching a row takes time with the square of its edges.
_EDGES_PER_ROW = 512
_HOPS_PER_STEP = 6


def walk_page_chains(responses: DataFrame) -> DataFrame:
    """One row per playlist page with its `page_no`, null if no chain reaches it, and its `link`.

    The link is 'unreadable', 'end', 'next', or 'broken' if the page that follows never landed.
    """
    pages = materialize(_parse_pages(responses))
    edges = (
        pages.where(F.col("target").isNotNull())
        .select("run_id", "token", "target")
        .distinct()
    )
    distances = _shortest_distances(
        edges.withColumn("length", F.lit(1).cast("bigint")), collapse=True
    )
    landed = pages.select(
        "run_id", F.col("token").alias("target"), F.lit(True).alias("followed")
    )

    numbered = skew_aware_join(pages, distances, ["run_id", "token"], "left")
    linked = skew_aware_join(numbered, landed.distinct(), ["run_id", "target"], "left")
    page_no = F.when(F.col("token") == _START_TOKEN, 1).otherwise(F.col("distance") + 1)
    link = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("target").isNull(), "end")
        .when(F.col("followed"), "next")
        .otherwise("broken")
    )
    return linked.select(
        "run_id", "response_id", page_no.alias("page_no"), link.alias("link")
    )


def _parse_pages(responses: DataFrame) -> DataFrame:
    prefix = F.lit(_TOKEN_PREFIX)
    return (
        filter_successful(responses, PLAYLIST_ITEMS)
        .select("*", evaluate_once(paging=parse_pagination("body")))
        .select(
            "run_id",
            "response_id",
            F.coalesce(F.concat(prefix, "page_token"), F.lit(_START_TOKEN)).alias(
                "token"
            ),
            F.concat(prefix, null_if_empty("paging.nextPageToken")).alias("target"),
            F.col("paging").isNotNull().alias("readable"),
        )
        .distinct()
    )


def _shortest_distances(edges: DataFrame, collapse: bool) -> DataFrame:
    """The distance of every token that can be reached, the start itself left out."""
    sizes = edges.groupBy("run_id").count()
    limit = min(_EDGES_PER_ROW, hot_rows_limit(edges.sparkSession))
    large_runs = sizes.where(F.col("count") > limit)
    if large_runs.isEmpty():
        return _dijkstra_per_run(edges)
    small = _dijkstra_per_run(
        skew_aware_join(edges, large_runs, ["run_id"], "left_anti")
    )
    large = materialize(skew_aware_join(edges, large_runs, ["run_id"], "left_semi"))
    return small.unionByName(
        _search_contracted_graph(large) if collapse else _relax_edges(large)
    )


def _dijkstra_per_run(edges: DataFrame) -> DataFrame:
    """Dijkstra's search on runs that are known to be small. Each step settles one token."""

    def offer(distance: Column, token: Column) -> Column:
        return F.struct(distance.alias("distance"), token.alias("token"))

    def state(settled: Column, offers: Column) -> Column:
        return F.struct(settled.alias("settled"), F.sort_array(offers).alias("offers"))

    def settle_nearest(search: Column, _: Column) -> Column:
        nearest = F.get(search["offers"], 0)
        settled = F.array_append(search["settled"], nearest)
        leaving = F.filter(
            "edges",
            lambda edge: (edge["token"] == nearest["token"])
            & ~F.array_contains(settled["token"], edge["target"]),
        )
        new = F.transform(
            leaving,
            lambda edge: offer(nearest["distance"] + edge["length"], edge["target"]),
        )
        others = F.filter(
            search["offers"], lambda other: other["token"] != nearest["token"]
        )
        return F.when(nearest.isNull(), search).otherwise(
            state(settled, F.concat(others, new))
        )

    start = F.array(offer(F.lit(0).cast("bigint"), F.lit(_START_TOKEN)))
    steps = F.sequence(F.lit(0), F.size("edges"))
    finished = F.aggregate(steps, state(F.slice(start, 1, 0), start), settle_nearest)
    return (
        edges.groupBy("run_id")
        .agg(F.collect_list(F.struct("token", "target", "length")).alias("edges"))
        .select("run_id", F.inline(finished["settled"]))
        .where(F.col("token") != _START_TOKEN)
    )


def _search_contracted_graph(edges: DataFrame) -> DataFrame:
    """Search only the junctions, then add each other token's distance from its junction."""
    edges = edges.where(F.col("target") != _START_TOKEN)
    anchored = _find_token_anchors(edges)
    junctions = anchored.where(F.col("hops") == 0).select(
        "run_id", F.col("token").alias("target")
    )
    arriving = skew_aware_join(
        edges, junctions, ["run_id", "target"], "left_semi", stored=True
    )
    shortcuts = (
        skew_aware_join(arriving, anchored, ["run_id", "token"], stored=True)
        .groupBy("run_id", F.col("anchor").alias("token"), "target")
        .agg((F.min("hops") + 1).alias("length"))
    )
    of_junctions = _shortest_distances(materialize(shortcuts), collapse=False)
    of_anchors = of_junctions.withColumnRenamed("token", "anchor")
    distance = F.col("hops") + F.when(F.col("anchor") == _START_TOKEN, 0).otherwise(
        F.col("distance")
    )
    return (
        skew_aware_join(
            anchored.where(F.col("token") != _START_TOKEN),
            of_anchors,
            ["run_id", "anchor"],
            "left",
        )
        .select("run_id", "token", distance.alias("distance"))
        .where(F.col("distance").isNotNull())
    )


def _find_token_anchors(edges: DataFrame) -> DataFrame:
    """Each token's nearest `anchor` upstream, the start or a junction, and the `hops` from it.

    Each step doubles how far a token looks back. Tokens behind a lost page drop out, and tokens
    on a closed loop are what remains when a step anchors nothing new.
    """
    is_junction = F.count("*") > 1
    inner = edges.groupBy("run_id", "target").agg(
        F.when(is_junction, F.col("target")).otherwise(F.min("token")).alias("anchor"),
        (~is_junction).cast("bigint").alias("hops"),
        is_junction.alias("anchored"),
    )
    start = {"token": _START_TOKEN, "anchor": _START_TOKEN, "hops": 0, "anchored": True}
    starts = edges.select(
        "run_id", *[F.lit(v).alias(k) for k, v in start.items()]
    ).distinct()
    pointers = materialize(
        inner.withColumnRenamed("target", "token").unionByName(starts)
    )

    anchored_before = 0
    while True:
        anchored, everything = pointers.agg(
            F.count_if("anchored"), F.count("*")
        ).first()
        if anchored in (anchored_before, everything):
            return pointers.where("anchored").drop("anchored")
        anchored_before = anchored
        upstream = pointers.select(
            "run_id",
            F.col("token").alias("anchor"),
            F.struct("anchor", "hops", "anchored").alias("upstream"),
        )
        adrift = pointers.where(~F.col("anchored"))
        jumped = skew_aware_join(
            adrift, upstream, ["run_id", "anchor"], stored=True
        ).select(
            "run_id",
            "token",
            "upstream.anchor",
            (F.col("hops") + F.col("upstream.hops")).alias("hops"),
            "upstream.anchored",
        )
        pointers = materialize(
            pointers.where("anchored").unionByName(jumped).hint("rebalance")
        )


def _relax_edges(edges: DataFrame) -> DataFrame:
    """Distances by repeated joins, for runs whose junctions alone are too many for one row.

    A step advances several hops and writes only the distances that it improved.
    """
    token_of_run = ["run_id", "token"]

    def shortest(*tables: DataFrame) -> DataFrame:
        offers = reduce(DataFrame.unionByName, tables)
        return offers.groupBy(*token_of_run).agg(F.min("distance").alias("distance"))

    def onward(reached: DataFrame) -> DataFrame:
        # With a shuffle between it and the aggregate, the join can be split at a hot token.
        joined = edges.join(reached.hint("rebalance"), token_of_run)
        offers = joined.selectExpr(
            "run_id", "target AS token", "distance + length AS distance"
        )
        return shortest(offers)

    start = [
        F.lit(_START_TOKEN).alias("token"),
        F.lit(0).cast("bigint").alias("distance"),
    ]
    improvements = [materialize(edges.select("run_id", *start).distinct())]
    while not improvements[-1].isEmpty():
        hops = [onward(improvements[-1])]
        while len(hops) < _HOPS_PER_STEP:
            hops.append(onward(hops[-1]))
        known = shortest(*improvements).withColumnRenamed("distance", "known")
        compared = shortest(*hops).join(known, token_of_run, "left")
        improved = compared.where(
            F.col("known").isNull() | (F.col("distance") < F.col("known"))
        )
        improvements.append(materialize(improved.drop("known")))
    return shortest(*improvements).where(F.col("token") != _START_TOKEN)
