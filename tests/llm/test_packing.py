from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    library_encoding,
    get_physical_plan,
    with_extra_columns,
)
from tests.support import read_rows, settings
from viewledger.llm import jobs
from viewledger.llm.packing import SequencePacker, best_fit_decreasing


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_training_vocabulary()


def assert_lossless(packer, table, texts):
    """Assert segments equal the document tokens, split only at multiples of the sequence length."""
    encoding = library_encoding(jobs.TRAINING_TOKENIZER)
    seq_len = packer.sequence_length
    expected = []
    for doc_id, text in texts:
        ids = [*encoding.encode_ordinary(text or ""), packer.end_id]
        expected += [
            (str(doc_id), i, ids[i : i + seq_len]) for i in range(0, len(ids), seq_len)
        ]

    matrices, actual = packer.matrices(table), []
    for sequence, ids, positions in zip(table.to_pylist(), *matrices[:2], strict=True):
        bounds = sequence["cu_seqlens"]
        assert (bounds[0], bounds[-1]) == (0, sequence["n_tokens"])
        assert (ids[bounds[-1] :] == packer.end_id).all() and not positions[
            bounds[-1] :
        ].any()
        segments = zip(
            sequence["doc_ids"], sequence["doc_offsets"], pairwise(bounds), strict=True
        )
        for doc_id, offset, (start, end) in segments:
            assert positions[start:end].tolist() == list(range(end - start))
            actual.append((str(doc_id), offset, ids[start:end].tolist()))
    assert sorted(actual) == sorted(expected)
    assert not matrices.position_ids.ravel()[matrices.cu_seqlens[:-1]].any()
    assert matrices.cu_seqlens[-1] == matrices.input_ids.size


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    capacity, lengths = case
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + length)
    bins = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(np.bincount(bins, lengths)) == sorted(loads)


@pytest.mark.parametrize("length, pool", [(64, 1 << 20), (50, 1), (70_000, 1 << 20)])
def test_packs_edge_case_rows_without_shuffle(
    spark, odd_documents, vocabulary, length, pool
):
    packer = SequencePacker(vocabulary, length, pool)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        packed_df = packer.pack(
            with_extra_columns(odd_documents, "input_ids", "doc_ids")
        )
        assert_lossless(
            packer, packed_df.toArrow(), [doc[:2] for doc in EDGE_CASE_ROWS]
        )
    assert "Exchange" not in get_physical_plan(packed_df)


def test_empty_input_produces_no_sequences(no_documents, vocabulary, tmp_path):
    assert (
        SequencePacker(vocabulary).write(no_documents, str(tmp_path / "packed")).count()
        == 0
    )


def test_job_writes_parquet_readable_by_data_loader(
    spark, sample_dir, vocabulary, tmp_path
):
    packed_df = jobs.packed_sequences(spark, sample_dir, str(tmp_path / "packed"))
    table = pq.read_table(tmp_path / "packed")
    texts = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    assert_lossless(SequencePacker(vocabulary), table, texts)
    assert (
        packed_df.count() == len(table)
        and table["n_tokens"].to_numpy().mean() > 0.97 * 2048
    )
