"""Tests that batched splitting and hashing match per-text reference implementations."""

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import batch, shingle_set, split_on_whitespace
from viewledger.llm.characters import character_offsets
from viewledger.llm.ragged import Ragged
from viewledger.llm.words import hash_shingles, split_terms, split_words

TEXTS = st.lists(st.text("aAb1 \n\t\x00.éÉİ漢🙂 ", max_size=60), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = split_words(batch(texts)).hashes
    words = [word for text in texts for word in split_on_whitespace(text)]
    assert hashes.lengths.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    blocks = ["abcdefgh", "ijklmnop", "qrstuvwx"]
    words = [a + b + c for a in blocks for b in blocks for c in blocks]
    words += [word + "\x00" for word in words]
    assert len(set(split_words(batch(words)).hashes.values)) == len(words)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    actual = [
        set(shingles) for shingles in hash_shingles(batch(texts), width).as_sets()
    ]
    expected = [shingle_set(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@settings(deadline=None)
@given(TEXTS)
def test_term_offsets_count_code_points_of_the_original_text(texts):
    terms = split_terms(batch(texts))
    bounds = np.stack([terms.starts, terms.ends])
    actual = character_offsets(
        terms.texts, terms.hashes.row_of_value, bounds
    ).T.tolist()
    matches = [
        match for text in texts for match in regex.finditer(r"[\p{L}\p{N}]+", text)
    ]
    assert actual == [list(match.span()) for match in matches]


@given(st.lists(st.binary(max_size=9), max_size=9), st.integers(1, 12))
def test_slices_respect_size_limit_and_preserve_rows(rows, size_limit):
    chunks = list(Ragged.from_bytes(rows).slices(size_limit))
    assert Ragged.stack(chunks).to_binary().to_pylist() == rows
    assert all(len(chunk.values) <= size_limit or len(chunk) == 1 for chunk in chunks)
