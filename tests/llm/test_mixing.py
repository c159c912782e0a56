from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    row,
    with_extra_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows, read_rows, values
from viewledger.llm import jobs
from viewledger.llm.mixing import (
    allocate_word_budget,
    cyclic_weights,
    fixed_weights,
    mix_documents,
)

ROUND_ROBIN_WEIGHTS = cyclic_weights((1, 2, 3))


def expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = Fraction(sizes.total() - sum(targets.values()), sum(weights.values()))
        capped_sources = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_exact_mix(allocations):
    sizes = Counter()
    allocated_words = Counter()
    n_truncated = Counter()
    for doc in allocations:
        sizes[doc.source] += doc["size"]
        allocated_words[doc.source] += doc.taken
        n_truncated[doc.source] += bool(doc.taken % max(doc["size"], 1))
    targets = expected_targets(sizes)
    for doc in allocations:
        assert doc.source_size == sizes[doc.source]
        assert doc.target == pytest.approx(float(targets[doc.source]))
        epochs = allocated_words[doc.source] // max(doc.source_size, 1)
        assert epochs * doc["size"] <= doc.taken <= min(epochs + 1, 3) * doc["size"]
    assert all(
        abs(allocated_words[source] - targets[source]) <= 0.5
        and n_truncated[source] <= 1
        for source in sizes
    )


def test_job_meets_word_budgets_exactly(spark, sample_dir):
    allocations = jobs.source_mix(spark, sample_dir).collect()
    input_rows = read_rows(sample_dir, "documents")
    sizes = {doc["doc_id"]: len(split_on_whitespace(doc["text"])) for doc in input_rows}
    assert {doc.doc_id: doc["size"] for doc in allocations} == sizes
    assert_exact_mix(allocations)


def test_small_sources_are_capped_iteratively(spark):
    counts = {"hot": 400, "Z": 1, "é": 12, "🙂": 35, "￿": 60, "": 20, None: 3}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        row(n, generate_text(5 + n % 17, n), source) for n, source in enumerate(sources)
    ]
    df = documents(spark, [*rows, row(-1, None, "wordless")])
    allocations = allocate_word_budget(df, ROUND_ROBIN_WEIGHTS).collect()
    assert_exact_mix(allocations)
    assert_same_rows(
        allocate_word_budget(df.repartition(5), ROUND_ROBIN_WEIGHTS), allocations
    )

    # Within a source, the final epoch selects documents in ascending hash order.
    hash_by_id = dict(
        df.select("doc_id", F.xxhash64(F.lit(0), "doc_id", "text")).collect()
    )
    hot_docs = [doc for doc in allocations if doc.source == "hot"]
    hot_docs.sort(key=lambda doc: hash_by_id[doc.doc_id])
    epochs = [doc.taken / doc["size"] for doc in hot_docs]
    assert epochs == sorted(epochs, reverse=True) and epochs[0] > epochs[-1]


def test_mixed_edge_case_rows_match_allocated_word_counts(odd_documents, at_any_size):
    df = with_extra_columns(odd_documents, "size", "key", "row", "epochs", "a.b")
    allocations = allocate_word_budget(df, ROUND_ROBIN_WEIGHTS).collect()
    mixed_df = mix_documents(df, ROUND_ROBIN_WEIGHTS)
    assert len(allocations) == len(EDGE_CASE_ROWS) and mixed_df.dtypes == df.dtypes
    expected = Counter()
    actual = Counter()
    texts = {doc[0]: doc[1] for doc in EDGE_CASE_ROWS}
    for doc in allocations:
        assert doc["size"] == len(split_on_whitespace(texts[doc.doc_id]))
        expected[doc.doc_id] += doc.taken
    for doc in mixed_df.collect():
        assert texts[doc.doc_id].startswith(doc.text) and doc["size"] == "extra"
        actual[doc.doc_id] += len(split_on_whitespace(doc.text))
    assert actual == expected


def test_duplicate_rows_split_budget_evenly_and_unweighted_sources_get_zero(spark):
    df = documents(spark, [row(1, "a b c d")] * 3 + [row(2, "e f", "other")])
    allocations_df = allocate_word_budget(df, fixed_weights({"a": 0.5}), total=19)
    assert sorted(values(allocations_df, "doc_id", "taken")) == [
        (1, 6),
        (1, 6),
        (1, 6),
        (2, 0),
    ]


def test_empty_input_produces_no_allocations(no_documents):
    assert allocate_word_budget(no_documents, ROUND_ROBIN_WEIGHTS).collect() == []
