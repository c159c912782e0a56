from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    library_encoding,
    with_extra_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows, read_rows
from viewledger.llm import jobs
from viewledger.sources.files import materialize

STAGES = dict(corpus_pipeline.STAGES)
EDGE_CASE_IDS = {row[0] for row in EDGE_CASE_ROWS}


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


def test_each_stage_produces_expected_output(spark, folder):
    docs = jobs.read_documents(spark, folder)
    results = []
    for stage in STAGES.values():
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = materialize(stage(spark, docs, folder))
        results.append(docs.collect())
    high_quality, non_toxic, deduped, mixed, encoded = results

    def retention_rate(before, after, column, label):
        labelled_ids = {
            row["doc_id"] for row in read_rows(folder, "labels") if row[column] == label
        }
        ids = [
            {row["doc_id"] for row in rows} & labelled_ids for rows in (before, after)
        ]
        return len(ids[1]) / len(ids[0])

    raw_docs = read_rows(folder, "documents")
    assert retention_rate(raw_docs, high_quality, "quality", 0) < 0.2
    assert retention_rate(raw_docs, high_quality, "quality", 1) > 0.9
    assert retention_rate(high_quality, non_toxic, "toxic", 1) < 0.4
    assert retention_rate(high_quality, non_toxic, "toxic", 0) > 0.95
    assert len({row.text for row in deduped}) == len(deduped) < len(non_toxic)

    words_before, words_after = (
        sum(len(split_on_whitespace(row.text)) for row in rows)
        for rows in (deduped, mixed)
    )
    assert abs(words_before - words_after) <= len({row.source for row in deduped}) / 2
    assert 1 < max(Counter(row.doc_id for row in mixed).values()) <= 3
    assert all(row.n_chars == len(row.text) for row in mixed)

    decode = library_encoding(jobs.TRAINING_TOKENIZER).decode
    texts = [decode(np.frombuffer(row.token_ids, "<u4").tolist()) for row in encoded]
    assert sorted(texts) == sorted(row.text for row in mixed)
    assert all(row.lossless for row in encoded)
    assert_same_rows(corpus_pipeline.run(spark, folder), encoded)


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_rules", {1, 2, 3, 4, 12, 2**62}),
        ("toxicity", set()),
        ("near_duplicates", {7}),
        ("source_mix", {1, 2, 3}),
        ("bpe_encoding", set()),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(
    spark, folder, odd_documents, no_documents, name, dropped
):
    docs_df = with_extra_columns(odd_documents, "score", "kept", "size", "component_id")
    rows = STAGES[name](spark, docs_df, folder).collect()
    assert {row.doc_id for row in rows} == EDGE_CASE_IDS - dropped
    assert all(
        row[column] == "extra" for row in rows for column in docs_df.columns[-4:]
    )
    assert STAGES[name](spark, no_documents, folder).collect() == []
