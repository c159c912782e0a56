"""Byte-level BPE as a tree reduction: encode each half, then combine the encodings.

Encodings form a monoid, with the empty sequence as its identity. Combining relies on an invariant:
a token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes, because the first merge across a token boundary would also occur for that pair in
isolation. It is therefore enough to re-encode a window of tokens around the split point. If the
window's first and last tokens are unchanged, every adjacent pair in the result occurs in one of
three correct encodings, and the tokens outside the window are final. Otherwise the window size is
doubled.

Merges never cross pre-token boundaries, so at and above that level encodings are concatenated.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.batches import Columns, compute_arrow_columns, utf8
from viewledger.llm.pretokens import split_pretokens
from viewledger.llm.ragged import Ragged
from viewledger.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary

# Tree nodes are deduplicated within each slice before encoding, so large slices save work.
ENCODING_SLICE_BYTES = 4 << 20


def with_token_ids(
    documents: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Add `n_tokens` and `token_ids` (packed little-endian uint32 values), without a shuffle.

    Special tokens are neither added nor recognised. Null and empty texts have no ids, and long
    texts are not truncated. If `decode` is true, also add `decoded`, the ids decoded back to bytes.
    """

    def encode_batch(texts: Ragged) -> Columns:
        ids = encode_texts(texts, vocabulary)
        columns = {"n_tokens": ids.lengths, "token_ids": ids.to_binary()}
        if decode:
            columns["decoded"] = decode_ids(ids, vocabulary).to_binary()
        return columns

    schema = "n_tokens bigint, token_ids binary" + (
        ", decoded binary" if decode else ""
    )
    columns = compute_arrow_columns(
        utf8("text"), encode_batch, schema, ENCODING_SLICE_BYTES
    )
    return documents.withColumns(columns)


def with_decoded_bytes(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    The column is binary because a token sequence may end mid-character. Null ids decode to empty
    bytes. Rows with truncated or out-of-vocabulary ids decode to null.
    """
    ids = F.coalesce("token_ids", F.lit(b""))
    decode_batch = partial(_decode_binary_ids, vocabulary=vocabulary)
    return encoded.withColumns(
        compute_arrow_columns(ids, decode_batch, "decoded binary")
    )


def encode_texts(texts: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Encode each text as token ids."""
    pretokens, pretoken_offsets = split_pretokens(texts)
    return _encode_level(pretokens, vocabulary).joined(pretoken_offsets)


def decode_ids(ids: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Decode each row of token ids to bytes.

    The leaves are stored contiguously, so each tree node is already the concatenation of its
    children, and reducing to the roots only drops the intermediate offsets.
    """
    return vocabulary.tokens.take(ids.values).joined(ids.offsets)


def _encode_level(nodes: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Encode one tree level for all pre-tokens at once. The leaves are single bytes."""
    if nodes.lengths.max(initial=0) <= 1:
        return nodes.with_values(vocabulary.byte_ids[nodes.values])
    distinct, inverse = nodes.distinct()
    return merge_halves(_encode_level(distinct.halved(), vocabulary), vocabulary).take(
        inverse
    )


def merge_halves(halves: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Merge the encodings pairwise: rows 0 and 1, rows 2 and 3, and so on."""
    tokens = halves.values
    begin = halves.offsets[:-1:2]
    mid = halves.offsets[1::2]
    end = halves.offsets[2::2]
    # Each result is three ranges of the concatenated buffers: prefix, re-encoded window and suffix.
    starts = np.stack([begin, mid, mid], axis=1)
    stops = np.stack([mid, mid, end], axis=1)
    buffers, n_buffered = [tokens], len(tokens)
    pending = np.flatnonzero((begin < mid) & (mid < end))
    radius = 2
    while len(pending):
        low = np.maximum(mid[pending] - radius, begin[pending])
        high = np.minimum(mid[pending] + radius, end[pending])
        window = vocabulary.merge(
            decode_ids(Ragged.from_ranges(tokens, low, high), vocabulary)
        )
        first = window.offsets[:-1]
        last = window.offsets[1:] - 1
        stops[pending, 0], starts[pending, 2] = low, high
        starts[pending, 1], stops[pending, 1] = (
            n_buffered + first,
            n_buffered + last + 1,
        )
        buffers.append(window.values)
        n_buffered += len(window.values)

        left_is_final = (low == begin[pending]) | (window.values[first] == tokens[low])
        right_is_final = (high == end[pending]) | (
            window.values[last] == tokens[high - 1]
        )
        pending = pending[~(left_is_final & right_is_final)]
        radius = radius * 2
    parts = Ragged.from_ranges(np.concatenate(buffers), starts.ravel(), stops.ravel())
    return Ragged(parts.values, parts.offsets[::3])


def _decode_binary_ids(stored: Ragged, vocabulary: Vocabulary) -> Columns:
    is_aligned = stored.lengths % TOKEN_ID_DTYPE.itemsize == 0
    ids = Ragged.from_binary(
        stored.where(np.repeat(is_aligned, stored.lengths)).to_binary(), TOKEN_ID_DTYPE
    )
    in_vocabulary = ids.values < len(vocabulary.tokens)
    is_valid = is_aligned & (ids.sums(~in_vocabulary) == 0)
    decoded = decode_ids(ids.where(in_vocabulary), vocabulary).to_binary()
    return {"decoded": decoded.take(np.ma.masked_array(np.arange(len(ids)), ~is_valid))}
