import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    row,
    shingle_set,
    with_extra_columns,
)
from tests.support import assert_same_rows, make_df, read_rows, values
from viewledger.llm import frequencies, jaccard_join, jobs
from viewledger.llm.components import connected_components
from viewledger.llm.jaccard_join import drop_near_duplicates, link_near_duplicates
from viewledger.llm.ragged import Ragged
from viewledger.llm.set_skipping import JaccardThreshold, Tile
from viewledger.llm.shingle_sets import combine_duplicates


def is_similar(left: set, right: set, percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def all_pairs_join(rows, percent=75, width=5) -> list[tuple]:
    shingle_sets = [shingle_set(doc[1], width) for doc in rows]
    groups = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, shingles in enumerate(shingle_sets):
        for j in range(i):
            if is_similar(shingles, shingle_sets[j], percent):
                link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
                if j not in groups[i]:
                    merged = groups[i] | groups[j]
                    for member in merged:
                        groups[member] = merged
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc[0], len(shingles), *rest)
        for doc, shingles, *rest in zip(rows, shingle_sets, component_ids, link_counts)
    ]


def make_skewed_corpus() -> list[tuple]:
    """Build a corpus with large exact/near-duplicate groups, a similarity chain and boilerplate."""
    rng = random.Random(3)
    texts = [generate_text(60, 1)] * 60
    texts += [
        apply_random_edits(generate_text(120, 2), rng.randint(1, 5), rng)
        for _ in range(120)
    ]
    words = generate_text(400, 3).split()
    texts += [" ".join(words[start : start + 80]) for start in range(0, 320, 8)]
    texts += [
        f"{generate_text(70, 4)} {generate_text(rng.randint(2, 30), 100 + n)}"
        for n in range(80)
    ]
    texts += [generate_text(rng.randint(1, 7), n % 9).upper() for n in range(30)] + [
        generate_text(60, 1).title()
    ]
    rng.shuffle(texts)
    return [row(100 + n, text) for n, text in enumerate(texts)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 11), min_size=1),
            st.integers(0, 1),
            st.booleans(),
            st.booleans(),
        ),
        min_size=1,
        max_size=25,
    ),
    st.sampled_from([1, 30, 50, 75, 100]),
)
def test_set_skipping_matches_brute_force(entries, percent):
    entries = sorted(entries, key=lambda entry: len(entry[0]) + entry[1])
    shared_tokens, n_unique, is_probe, is_indexed = zip(*entries)
    full_sets = [
        tokens | ({-1 - i} if n_unique[i] else set())
        for i, tokens in enumerate(shared_tokens)
    ]
    tokens = Ragged.from_lengths(
        np.concatenate(list(map(sorted, shared_tokens))), list(map(len, shared_tokens))
    )
    tile = Tile(
        tokens,
        np.array(list(map(len, full_sets))),
        np.array(is_indexed),
        JaccardThreshold(percent),
    )
    assert sorted(
        (i, matches.tolist()) for i, matches in tile.answers(np.array(is_probe))
    ) == [
        (
            i,
            [
                j
                for j in range(i)
                if is_indexed[j] and is_similar(probe_set, full_sets[j], percent)
            ],
        )
        for i, probe_set in enumerate(full_sets)
        if is_probe[i]
    ]


@pytest.mark.parametrize(
    "percent, width, task_shingles", [(75, 5, 4000), (50, 2, 500_000)]
)
def test_join_matches_brute_force(spark, percent, width, task_shingles):
    # These two documents share 6 of 8 shingles, exactly the 75% threshold.
    boundary_rows = [row(20, "a b c d e f g h i j k"), row(21, "a b c d e f g h i j l")]
    rows = [
        *boundary_rows,
        row(None, generate_text(60, 1)),
        *make_skewed_corpus(),
        *EDGE_CASE_ROWS,
    ]
    df = with_extra_columns(
        documents(spark, rows), "set_key", "component_id", "chunk"
    ).repartition(3)
    linked_df = link_near_duplicates(df, percent, width, task_shingles)
    assert_same_rows(linked_df, all_pairs_join(rows, percent, width))


def test_join_matches_brute_force_with_relays_and_multiple_batches_per_task(
    spark, monkeypatch
):
    monkeypatch.setattr(frequencies, "FAN_OUT", 6)
    rows = [*make_skewed_corpus(), *EDGE_CASE_ROWS]
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        linked_df = link_near_duplicates(
            documents(spark, rows).coalesce(2), task_shingles=5000
        )
        assert_same_rows(linked_df, all_pairs_join(rows))


def test_frequent_duplicate_text_is_shuffled_once_per_task():
    duplicate_text = generate_text(50, 1).encode()
    unique_texts = [generate_text(50, 2 + n).encode() for n in range(3)]
    batches = [
        pa.record_batch(
            {
                "doc_id": [n, 10 + n, 20 + n],
                "text": [duplicate_text, duplicate_text, text],
            }
        )
        for n, text in enumerate(unique_texts)
    ]
    combined = pa.concat_tables(
        map(pa.table, combine_duplicates(iter(batches), 5))
    ).sort_by("first_id")
    assert combined["copies"].to_pylist() == [2, 2, 2, 1, 1, 1]
    assert combined["text"].to_pylist() == [duplicate_text, None, None, *unique_texts]


def test_large_group_of_templated_pages_avoids_pairwise_comparison(spark):
    # Pages from the first template are near duplicates. The second template is too short to match.
    template = F.when(F.col("id") < 60_000, generate_text(40, 1)).otherwise(
        generate_text(8, 2)
    )
    text = F.concat_ws(" ", template, F.col("id").cast("string"))
    pages_df = spark.range(61_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    grouped = link_near_duplicates(pages_df).groupBy("n_links")
    counts_df = grouped.agg(
        F.count("*"), F.count_distinct("component_id"), F.min("component_id")
    )
    assert_same_rows(counts_df, [(59_999, 60_000, 1, 0), (0, 1_000, 1_000, 60_000)])


@pytest.fixture
def seats(monkeypatch) -> list[int]:
    """Record the number of sets assigned to tiles in each join, including replicas."""
    counts = []
    original_search = jaccard_join._search_tiles

    def count_and_search(tiles, threshold):
        counts.append(tiles.count())
        return original_search(tiles, threshold)

    monkeypatch.setattr(jaccard_join, "_search_tiles", count_and_search)
    return counts


@pytest.mark.parametrize("count_links", [True, False])
def test_preserves_links_to_outliers_and_between_clusters(spark, count_links):
    rng = random.Random(5)
    words = generate_text(200, 5).split()
    # The first two originals are just similar enough for some of their copies to be linked.
    originals = [" ".join(words[:120]), " ".join(words[12:132]), generate_text(90, 6)]
    texts = [
        apply_random_edits(text, rng.randint(0, 6), rng)
        for text in originals
        for _ in range(350)
    ]
    rng.shuffle(texts)
    rows = [row(n, text) for n, text in enumerate(texts)]
    linked_df = link_near_duplicates(documents(spark, rows), 75, 5, 20_000, count_links)
    assert_same_rows(
        linked_df, [record[: len(linked_df.columns)] for record in all_pairs_join(rows)]
    )


@pytest.mark.parametrize(
    "task_shingles", [20_000, 500_000], ids=["above_a_tile", "within_a_tile"]
)
def test_deduplicates_group_connected_only_through_original(spark, task_shingles):
    rng = random.Random(8)
    original = generate_text(200, 8)
    rows = [row(9_000, original)]
    for n in range(300):
        words = original.split()
        for start in range(5, 200, 50):
            words[start + rng.randrange(40)] = f"x{n}"
        rows.append(row(n, " ".join(words)))
    assert {component for _, _, component, _ in all_pairs_join(rows)} == {0}
    deduped_df = drop_near_duplicates(
        documents(spark, rows), task_shingles=task_shingles
    )
    assert values(deduped_df, "doc_id") == [0]


def test_large_group_of_near_duplicates_avoids_pairwise_comparison(spark, seats):
    rng = random.Random(7)
    original = generate_text(200, 7)
    rows = [row(n, apply_random_edits(original, 2, rng)) for n in range(5_000)]
    linked_df = link_near_duplicates(documents(spark, rows), task_shingles=50_000)
    assert_same_rows(
        linked_df.groupBy("component_id", "n_links").count(), [(0, 4_999, 5_000)]
    )
    assert seats == [0]


def test_job_matches_brute_force_with_recomputation_and_small_batches(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sf_dir, "documents")]
    recompute_conf = {
        "spark.sql.exchange.reuse": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with support.settings(spark, recompute_conf):
        assert_same_rows(jobs.near_duplicates(spark, sf_dir), all_pairs_join(rows))


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [*EDGE_CASE_ROWS, row(2, ""), row(6, generate_text(40, 6), None)]
    df = with_extra_columns(documents(spark, rows), "component_id", "row", "a.b")
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert_same_rows(deduped_df, {doc for doc in df.collect() if doc.doc_id != 7})


@pytest.mark.parametrize("task_links", [1, 7, 500_000])
def test_connected_components_of_shuffled_path_and_star_graph(spark, task_links):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (500, 500),
    ]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), task_links
    )
    expected = {node: 0 for node in range(1, 40)} | {
        node: 100 for node in [*range(101, 400), 900]
    }
    assert sorted(values(components_df)) == sorted(expected.items())
