"""Tests for token counting, encoding and decoding against the reference tokenizer libraries."""

import base64
import hashlib
import random
import string

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    batch,
    library_encoding,
    get_physical_plan,
    with_extra_columns,
)
from tests.support import assert_same_rows, read_rows, values
from viewledger.llm import jobs
from viewledger.llm.pretokens import SPLIT_PATTERN, split_pretokens
from viewledger.llm.token_counts import count_tokens, with_token_counts
from viewledger.llm.tree_encoding import (
    decode_ids,
    encode_texts,
    with_decoded_bytes,
    with_token_ids,
)
from viewledger.llm.vocabulary import (
    Vocabulary,
    read_rank_file,
    read_tokenizer_json,
    get_tokenizer_path,
)

FRAGMENTS = [
    *" \n\t'stdmaS1.=é漢🙂² 　\x1c\x85",
    "re",
    "ll",
    "ve",
    "<|endoftext|>",
    "<|end",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
    max_size=8,
)


def make_edge_case_texts() -> list[str]:
    """Build character runs with long-range BPE merge effects, plus a broad Unicode sample."""
    rng = random.Random(1)
    code_points = [cp for cp in range(0x33500) if not 0xD800 <= cp < 0xE000]
    runs = [
        prefix + unit * repeats
        for unit in ("a", "=", " ", "ab", "0", "漢", "\n")
        for prefix in ("", "b")
        for repeats in (3, 31, 64, 257, 5001)
    ]
    long_pretokens = [
        "".join(rng.choices(alphabet, k=3000))
        for alphabet in ("ab", "ethan", "-=_*", "01")
    ]
    unicode_text = "".join(f" a{chr(cp)}'s1" for cp in rng.sample(code_points, 30_000))
    return [*runs, *long_pretokens, unicode_text]


@pytest.fixture(scope="module")
def ranks():
    return jobs.load_training_vocabulary()


@pytest.fixture(scope="module")
def merges():
    return read_tokenizer_json(get_tokenizer_path(jobs.COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def library_ids(text) -> list[int]:
    return library_encoding(jobs.TRAINING_TOKENIZER).encode_ordinary(text or "")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=8)
)
def test_pretokens_match_regex_split(texts):
    pretokens, offsets = split_pretokens(batch(texts))
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert [bytes(pretoken).decode() for pretoken in pretokens] == sum(expected, [])
    assert np.diff(offsets).tolist() == list(map(len, expected))


@settings(deadline=None)
@given(TEXTS)
def test_counts_and_ids_match_reference_libraries(ranks, merges, library_count, texts):
    assert count_tokens(batch(texts), merges).tolist() == list(
        map(library_count, texts)
    )
    encoded = encode_texts(batch(texts), ranks)
    assert [ids.tolist() for ids in encoded] == list(map(library_ids, texts))


def test_edge_case_texts_match_reference_and_round_trip(ranks, merges, library_count):
    texts = make_edge_case_texts()
    assert count_tokens(batch(texts), merges).tolist() == list(
        map(library_count, texts)
    )
    encoded = encode_texts(batch(texts), ranks)
    assert [ids.tolist() for ids in encoded] == list(map(library_ids, texts))
    assert [bytes(decoded).decode() for decoded in decode_ids(encoded, ranks)] == texts


def test_long_pretoken_is_merged_in_bounded_chunks(merges, library_count, monkeypatch):
    max_lengths, original_merge = [], Vocabulary.merge

    def merge_spy(vocabulary, pieces):
        max_lengths.append(pieces.lengths.max(initial=0))
        return original_merge(vocabulary, pieces)

    monkeypatch.setattr(Vocabulary, "merge", merge_spy)
    long_pretoken = "".join(random.Random(2).choices(string.ascii_lowercase, k=500_000))
    texts = ["short words", f"before {long_pretoken} after", long_pretoken[:129]]
    assert count_tokens(batch(texts), merges).tolist() == list(
        map(library_count, texts)
    )
    assert max(max_lengths) <= 128


def test_token_counting_handles_edge_cases(
    odd_documents, no_documents, merges, library_count
):
    result = with_token_counts(
        with_extra_columns(odd_documents, "n_tokens", "other"), merges
    )
    texts = [text or "" for _, text, *_ in EDGE_CASE_ROWS]
    expected = [(len(text.encode()), library_count(text), "extra") for text in texts]
    assert values(result, "n_bytes", "n_tokens", "other") == expected
    assert get_physical_plan(result).count(
        "evaluate("
    ) == 1 and "Exchange" not in get_physical_plan(result)
    assert with_token_counts(no_documents, merges).collect() == []


def test_edge_case_rows_round_trip(odd_documents, no_documents, ranks):
    encoded_df = with_token_ids(
        with_extra_columns(odd_documents, "token_ids", "decoded"), ranks
    )
    rows = with_decoded_bytes(encoded_df, ranks).collect()
    assert [np.frombuffer(row.token_ids, "<u4").tolist() for row in rows] == [
        library_ids(text) for _, text, *_ in EDGE_CASE_ROWS
    ]
    assert all(row.decoded.decode() == (row.text or "") for row in rows)
    assert (
        with_decoded_bytes(with_token_ids(no_documents, ranks), ranks).collect() == []
    )


def test_handles_corrupt_token_ids_and_invalid_utf8(spark, ranks):
    # The token IDs and the text are intentionally corrupted.
    valid_ids = np.array(library_ids("ok"), "<u4").tobytes()
    rows = [(None,), (b"\x01\x00\x00",), (b"\xff" * 4,), (valid_ids,)]
    decoded_df = with_decoded_bytes(
        spark.createDataFrame(rows, "token_ids binary").coalesce(1), ranks
    )
    assert values(decoded_df, "decoded") == [b"", None, None, b"ok"]
    invalid_df = spark.sql("SELECT cast(x'61ffe262' AS string) AS text")
    assert (
        with_token_ids(invalid_df, ranks, decode=True).first().decoded.decode()
        == "a��b"
    )


def test_rejects_unsupported_vocabularies(tmp_path):
    with pytest.raises(ValueError, match="not a plain"):
        read_tokenizer_json(get_tokenizer_path("word_bpe_49k.json"))
    tokens = [bytes([value]) for value in range(256)] + [b"abc"]
    path = tmp_path / "unreachable.tiktoken"
    path.write_text(
        "\n".join(f"{base64.b64encode(t).decode()} {n}" for n, t in enumerate(tokens))
    )
    with pytest.raises(ValueError, match="do not merge"):
        read_rank_file(str(path))


def test_tokenizer_jobs_match_reference_libraries(spark, sample_dir, library_count):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    counts = {doc_id: library_count(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 512)
        for doc_id, n in counts.items()
    ]
    assert_same_rows(jobs.token_counts(spark, sample_dir), expected)

    def compute_digests(text):
        ids = np.array(library_ids(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [(doc_id, *compute_digests(text)) for doc_id, text in texts.items()]
    assert_same_rows(jobs.encoding_digests(spark, sample_dir), expected)
