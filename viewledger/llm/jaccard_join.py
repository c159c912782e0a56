"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The join uses prefix filtering: similar sets share a token in their prefixes, their rarest tokens.
Each prefix token maps to a leader, the lowest id among the sets that have it, and sets are grouped
by the leaders of their tokens. Near-duplicates share most tokens but only a few leaders, so a set
is shuffled a few times rather than once per token. Each leader's group is partitioned into tiles of
bounded size, which `set_skipping` searches.

Pairs are never materialized as rows. A tile returns a spanning forest of its links and a count per
set, and each pair is counted under the lowest leader for which it is a candidate.

Identical sets are deduplicated before the join. So are sets with the same `twin_key`: sets of equal
size that differ only in shingles found nowhere else, such as pages from one template, since they
have the same overlap with every other set. Within a large group of other near-duplicates,
`families` proves most links with one comparison per set, and tiles cover only the remaining pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.batches import Columns, OutputSchema
from viewledger.llm.components import connected_components
from viewledger.llm.families import find_families
from viewledger.llm.ragged import Ragged
from viewledger.llm.set_skipping import JaccardThreshold, Tile
from viewledger.llm.shingle_sets import build_candidate_sets, summarize_shingle_sets
from viewledger.llm.words import SHINGLE_WORDS
from viewledger.sources.files import materialize

# Fixed weight added to each set's shingle count, to bound the number of small sets per chunk or tile.
_SET_OVERHEAD = 128


def link_near_duplicates(
    documents: DataFrame,
    min_percent: int = 75,
    shingle_words: int = SHINGLE_WORDS,
    task_shingles: int = 500_000,
    count_links: bool = True,
) -> DataFrame:
    """Link near-duplicates, returning only `doc_id`, `n_shingles`, `component_id` and `n_links`.

    Every input row is returned. A document's set holds its distinct shingles, with A-Z lowercased.
    A text shorter than a shingle counts as one shingle. Two rows are linked if their intersection
    is at least `min_percent` of their union. `component_id` is the smallest id in the connected
    component, and `n_links` is the number of other rows that are directly linked.

    Null and blank texts have empty sets and no links. Repeated rows count as ordinary duplicates. A
    row with a null id is linked as usual, and `component_id` is null if all of its ids are null.

    No link is missed, and shingles are compared by 56-bit hashes. `task_shingles` is roughly how
    many a task holds at a time; it does not affect the result. If `count_links` is false, `n_links`
    is omitted, and the same components are found with less work in large groups of near-duplicates.
    """
    threshold = JaccardThreshold(min_percent)
    summaries = materialize(summarize_shingle_sets(documents, shingle_words))
    non_empty = summaries.where(F.col("n_shingles") > 0)
    total_weight = (
        non_empty.agg(F.sum(F.col("n_shingles") + _SET_OVERHEAD)).first()[0] or 0
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_chunks = max(math.ceil(total_weight / task_shingles), parallelism)
    sets = materialize(
        build_candidate_sets(documents, shingle_words, threshold, num_chunks)
    )
    deduped_sets = materialize(_deduplicate_by_twin_key(sets))
    leaders = _assign_leaders(deduped_sets, threshold)
    families = find_families(
        deduped_sets, leaders, threshold, count_links, task_shingles
    )
    tile_results = _search_tiles(
        _assign_tiles(deduped_sets, leaders, families, task_shingles), threshold
    )
    forests = materialize(tile_results.union(families))

    set_counts = non_empty.groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    set_components = set_counts.join(
        _resolve_set_components(sets, deduped_sets, forests, threshold),
        "set_key",
        "left",
    ).select(
        "set_key",
        F.coalesce("component_id", "first_id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    linked = summaries.join(
        materialize(set_components.where("n_links > 0")), "set_key", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return linked if count_links else linked.drop("n_links")


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the smallest id in each component, with all columns unchanged.

    `options` are passed to `link_near_duplicates`. Null and blank texts have no links, so they are
    kept. An id identifies one document: among rows that share it, the one whose text sorts first is
    kept. Rows with a null id cannot be distinguished, so they are all kept.
    """
    linked = link_near_duplicates(documents, count_links=False, **options)
    canonical_ids = (
        linked.where(F.col("doc_id") == F.col("component_id"))
        .select("doc_id")
        .distinct()
    )
    min_text_row = F.min_by(F.struct("*"), F.struct("text")).alias("row")
    deduped = (
        documents.groupBy("doc_id")
        .agg(min_text_row)
        .join(canonical_ids, "doc_id", "left_semi")
    )
    return deduped.select("row.*").union(documents.where(F.col("doc_id").isNull()))


def _deduplicate_by_twin_key(sets: DataFrame) -> DataFrame:
    return sets.groupBy("twin_key", "size").agg(
        F.min("set_id").alias("set_id"),
        F.sum("copies").alias("copies"),
        F.min("first_id").alias("first_id"),
        F.first("tokens").alias("tokens"),
    )


def _assign_leaders(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return one row per set and leader group it probes, with its `indexed` flag and `weight`."""
    num_shared = F.size("tokens").cast("bigint")
    prefix_length = (
        num_shared - F.expr(f"(size * {threshold.percent} + 99) div 100") + 1
    )
    prefix = F.posexplode(F.slice("tokens", 1, prefix_length.cast("int"))).alias(
        "place", "token"
    )
    indexed = threshold.in_index_prefix(F.col("shared") - F.col("place"), F.col("size"))
    postings = sets.select("set_id", "size", num_shared.alias("shared"), prefix).select(
        "token",
        "set_id",
        indexed.alias("indexed"),
        (F.col("size") + _SET_OVERHEAD).alias("weight"),
    )
    has_candidates = (F.count("*") > 1) & F.bool_or("indexed")
    token_leaders = postings.groupBy("token").agg(
        F.min("set_id").alias("leader"), has_candidates.alias("useful")
    )
    with_leaders = postings.join(
        materialize(token_leaders.where("useful").drop("useful")), "token"
    )
    memberships = with_leaders.groupBy("leader", "set_id", "weight")
    return materialize(memberships.agg(F.bool_or("indexed").alias("indexed")))


def _assign_tiles(
    sets: DataFrame, leaders: DataFrame, families: DataFrame, task_shingles: int
) -> DataFrame:
    """Replicate each set to every tile that needs it.

    A group is a grid of index blocks by probe blocks. A set probes one column of the grid and, if
    indexed, is stored in one row, so each pair of a probing and an indexed set shares one tile. The
    last rows and columns are reserved for the group's main family, with no tiles where they cross.
    """
    memberships = leaders.join(families.select("set_id", "family"), "set_id", "left")
    grids = materialize(_plan_grids(memberships, task_shingles))
    in_main_family = F.col("family") == F.col("main_family")

    def assign_blocks(axis: str) -> tuple[Column, Column]:
        """Return a set's own block along `axis` and the blocks it must be compared against."""
        outer_blocks = F.col(f"outer_{axis}")
        inner_blocks = F.col(f"inner_{axis}")
        set_hash = F.xxhash64("set_id")
        own_block = F.when(
            in_main_family, outer_blocks + F.pmod(set_hash, inner_blocks)
        )
        num_targets = F.when(in_main_family, outer_blocks).otherwise(
            outer_blocks + inner_blocks
        )
        target_blocks = F.array_remove(F.sequence(F.lit(0), num_targets), num_targets)
        return own_block.otherwise(F.pmod(set_hash, outer_blocks)), target_blocks

    (row, rows), (column, columns) = assign_blocks("rows"), assign_blocks("columns")
    positions = memberships.join(grids, "leader").withColumns(
        {"row": F.when(F.col("indexed"), row), "column": column}
    )

    def build_assignment(tile_row: Column, tile_column: Column) -> Column:
        return F.struct(
            "leader",
            (F.shiftleft(tile_row, 32) + tile_column).alias("tile"),
            (tile_column == F.col("column")).alias("probing"),
            tile_row.eqNullSafe(F.col("row")).alias("indexed"),
        )

    probe_tiles = F.transform(
        rows, lambda block: build_assignment(block, F.col("column"))
    )
    index_tiles = F.transform(
        columns, lambda block: build_assignment(F.col("row"), block)
    )
    index_only_tiles = F.filter(index_tiles, lambda tile: ~tile["probing"])
    assignments = F.when(
        F.col("indexed"), F.concat(probe_tiles, index_only_tiles)
    ).otherwise(probe_tiles)
    routes = positions.groupBy("set_id").agg(
        F.coalesce(F.max("family"), "set_id").alias("family"),
        F.flatten(F.collect_list(assignments)).alias("seats"),
        F.collect_list("leader").alias("probes_under"),
        F.collect_list(F.when(F.col("indexed"), F.col("leader"))).alias(
            "indexed_under"
        ),
    )
    payload_columns = [
        "set_id",
        "size",
        "copies",
        "family",
        "tokens",
        "probes_under",
        "indexed_under",
    ]
    return sets.join(routes, "set_id").select(*payload_columns, F.inline("seats"))


def _plan_grids(memberships: DataFrame, task_shingles: int) -> DataFrame:
    """Find each leader's highest-weight family and size the grid for it (inner) and the rest (outer)."""
    weight = F.col("weight")
    indexed = F.col("indexed").cast("int")
    loads = {
        "columns_weight": weight,
        "columns_sets": F.lit(1),
        "rows_weight": weight * indexed,
        "rows_sets": indexed,
    }
    main_family = F.max(
        F.when(F.isnotnull("family"), F.struct(*loads, "family"))
    ).alias("main")
    groups = (
        memberships.groupBy("leader", "family")
        .agg(*[F.sum(load).alias(name) for name, load in loads.items()])
        .groupBy("leader")
        .agg(main_family, *[F.sum(name).alias(name) for name in loads])
    )
    inner_load = {name: F.coalesce(f"main.{name}", F.lit(0)) for name in loads}
    outer_load = {name: F.col(name) - inner_load[name] for name in loads}
    block_counts = [
        F.least(F.ceil(load[f"{axis}_weight"] / task_shingles), load[f"{axis}_sets"])
        for load in (inner_load, outer_load)
        for axis in ("rows", "columns")
    ]
    return groups.select("leader", "main.family", *block_counts).toDF(
        "leader",
        "main_family",
        "inner_rows",
        "inner_columns",
        "outer_rows",
        "outer_columns",
    )


def _search_tiles(tiles: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    output = OutputSchema("set_id bigint, root bigint, links bigint")

    def search(tile: pa.Table) -> pa.Table:
        return output.table(**_search_tile(tile, threshold))

    return tiles.groupBy("leader", "tile").applyInArrow(search, output.schema)


def _search_tile(table: pa.Table, threshold: JaccardThreshold) -> Columns:
    """Return each linked set's root (lowest reachable id) and the matching rows this tile adds."""
    table = table.sort_by([("size", "ascending"), ("set_id", "ascending")])
    names = ("set_id", "size", "copies", "family", "probing", "indexed")
    ids, sizes, copies, families, probing, indexed = (
        table[name].to_numpy() for name in names
    )
    leader = table["leader"][0].as_py()
    lower_probe_leaders, lower_index_leaders = (
        leaders.where(leaders.values < leader)
        for leaders in map(
            Ragged.from_lists, (table["probes_under"], table["indexed_under"])
        )
    )
    roots = ids.copy()
    links = np.zeros(len(ids), np.int64)
    tile = Tile(Ragged.from_lists(table["tokens"]), sizes, indexed, threshold)
    for row, matches in tile.answers(probing):
        matches = matches[families[matches] != families[row]]
        if (roots[matches] != roots[row]).any():
            roots_to_merge = np.append(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        if len(matches) and len(lower_probe_leaders[row]):
            shared_leader_counts = lower_index_leaders.sums(
                np.isin(lower_index_leaders.values, lower_probe_leaders[row])
            )
            matches = matches[shared_leader_counts[matches] == 0]
        links[row] += copies[matches].sum()
        links[matches] += copies[row]
    is_linked = (links > 0) | (roots != ids)
    return {
        "set_id": ids[is_linked],
        "root": roots[is_linked],
        "links": links[is_linked],
    }


def _resolve_set_components(
    sets: DataFrame,
    deduped_sets: DataFrame,
    forests: DataFrame,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Return `set_key`, `component_id` and `links` for at least every set linked to another.

    Sets that share a `twin_key` may not be similar to each other. In that case they are in the same
    component only if they have a common neighbor.
    """
    components = connected_components(forests.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    is_clique = threshold.is_met(
        F.size("tokens").cast("bigint"), F.col("size"), F.col("size")
    )
    clique_size = F.when(is_clique, F.col("copies")).alias("alike")
    linked = materialize(
        deduped_sets.select("twin_key", "set_id", "first_id", clique_size)
        .join(
            forests.groupBy("set_id").agg(F.sum("links").alias("links")),
            "set_id",
            "left",
        )
        .where(F.isnotnull("alike") | F.isnotnull("links"))
        .join(components, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    component_ids = materialize(
        linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    links = F.coalesce("links", F.lit(0)) + F.coalesce(
        F.col("alike") - F.col("copies"), F.lit(0)
    )
    return (
        linked.join(component_ids, "component")
        .join(sets.select("twin_key", "set_key", "copies"), "twin_key")
        .select("set_key", "component_id", links.alias("links"))
    )
