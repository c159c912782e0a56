"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.batches import Columns, OutputSchema
from viewledger.sources.files import materialize


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Map each non-root `node` to its `component`, the smallest node ID reachable from it.

    `edges` must be materialized and have two non-null columns of integer node IDs. Each task first
    contracts its edges into stars, `edges_per_task` at a time, so the iterations only have to merge
    those stars. The edge count never grows, and the iteration count is logarithmic in practice.
    Each step is materialized, so losing an executor recomputes at most one step. Skew from
    high-degree nodes is reduced by partial aggregation, and since both sides of each join are
    materialized, adaptive query execution can split skewed join partitions.
    """
    star_edges = materialize(_contract_partitions(edges, edges_per_task))
    while not _is_star_forest(star_edges):
        star_edges = _materialize_links(
            _large_star(_materialize_links(_small_star(star_edges)))
        )
    return star_edges.toDF("node", "component")


def _contract_partitions(edges: DataFrame, edges_per_task: int) -> DataFrame:
    output = OutputSchema("child bigint, parent bigint")

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [column.to_numpy() for column in batch.columns]]
            )
            while buffer.shape[1] > edges_per_task:
                yield output.batch(**_find_local_components(buffer[:, :edges_per_task]))
                buffer = buffer[:, edges_per_task:]
        yield output.batch(**_find_local_components(buffer))

    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    return edges.coalesce(num_partitions).mapInArrow(contract, output.schema)


def _find_local_components(edges: np.ndarray) -> Columns:
    """Map each non-root node of a (2, n) edge array to the smallest node in its component.

    Uses hooking and pointer jumping.
    """
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    pairs = node_indices.reshape(edges.shape)
    while (pairs[0] != pairs[1]).any():
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        pairs = roots[pairs]
    is_child = nodes[roots] != nodes
    return {"child": nodes[is_child], "parent": nodes[roots[is_child]]}


def _materialize_links(edges: DataFrame) -> DataFrame:
    return materialize(edges.where(F.col("child") != F.col("parent")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children."""
    endpoints = edges.selectExpr(
        "stack(2, child, 1, 0, parent, 0, 1) AS (node, up, down)"
    )
    degrees = endpoints.groupBy("node").agg(
        (F.sum("up") + F.max("down")).alias("roles")
    )
    return degrees.where("roles > 1").count() == 0


def _get_min_parents(edges: DataFrame, key_col: str) -> DataFrame:
    return materialize(
        edges.groupBy("child").agg(F.min("parent")).toDF(key_col, "lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its smallest parent."""
    joined = edges.join(_get_min_parents(edges, "parent"), "parent", "left")
    return joined.select("child", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined = edges.join(_get_min_parents(edges, "child"), "child")
    return joined.selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )
