"""Compute exact token counts by applying BPE merges to a batch's pre-tokens as ragged arrays."""

import re
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from viewledger.llm.batches import Columns, compute_arrow_columns, utf8
from viewledger.llm.pretokens import split_pretokens
from viewledger.llm.ragged import Ragged
from viewledger.llm.tree_encoding import merge_halves
from viewledger.llm.vocabulary import Vocabulary

# Pre-tokens are deduplicated within each slice before merging, so large slices save work.
_SLICE_BYTES = 4 << 20
_MAX_SEQUENCE_LENGTH = 128


def with_token_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_bytes` and `n_tokens` to every row, without a shuffle.

    No BOS or EOS token is added, but a special token that appears literally in a text counts as
    one token. Both counts are 0 for null and empty texts; long texts are not truncated.
    """
    count = partial(_count, vocabulary=vocabulary)
    columns = compute_arrow_columns(
        utf8("text"), count, "n_bytes bigint, n_tokens bigint", _SLICE_BYTES
    )
    return documents.withColumns(columns)


def count_tokens(texts: Ragged, vocabulary: Vocabulary) -> np.ndarray:
    """Return the number of tokens in each text after BPE merging."""
    starts, ends = _find_special_tokens(texts, vocabulary.special_tokens)
    segments = Ragged(
        texts.values, np.unique(np.concatenate([texts.offsets, starts, ends]))
    )
    pretokens, pretoken_offsets = split_pretokens(segments)
    distinct, inverse = pretokens.distinct()
    per_pretoken = _apply_merges(distinct, vocabulary).lengths[inverse]
    per_segment = Ragged(per_pretoken, pretoken_offsets).sums(per_pretoken)
    per_segment[np.searchsorted(segments.offsets, starts)] = 1
    return Ragged(per_segment, np.searchsorted(segments.offsets, texts.offsets)).sums(
        per_segment
    )


def _apply_merges(sequences: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Apply BPE merges to each byte sequence and return the resulting token ids.

    Every merge step scans the whole sequence, so the cost is quadratic in its length. Long
    sequences are therefore merged in halves and then re-merged around the boundary, which produces
    the same ids.
    """
    is_long = sequences.lengths > _MAX_SEQUENCE_LENGTH
    if not is_long.any():
        return vocabulary.merge(sequences)
    if is_long.all():
        distinct, inverse = sequences.distinct()
        return merge_halves(
            _apply_merges(distinct.halved(), vocabulary), vocabulary
        ).take(inverse)
    row_groups = np.flatnonzero(~is_long), np.flatnonzero(is_long)
    merged = Ragged.stack(
        [_apply_merges(sequences.take(rows), vocabulary) for rows in row_groups]
    )
    return merged.take(np.argsort(np.concatenate(row_groups)))


def _count(texts: Ragged, vocabulary: Vocabulary) -> Columns:
    return {"n_bytes": texts.lengths, "n_tokens": count_tokens(texts, vocabulary)}


def _find_special_tokens(
    texts: Ragged, special_tokens: tuple[bytes, ...]
) -> np.ndarray:
    """Return the start and end offsets of special tokens, using leftmost-longest matching."""
    data = texts.values.tobytes()
    present = sorted(
        (token for token in special_tokens if token in data), key=len, reverse=True
    )
    spans = []
    if present:
        pattern = re.compile(b"|".join(map(re.escape, present)))
        for start, end in zip(texts.offsets[:-1], texts.offsets[1:]):
            spans += [match.span() for match in pattern.finditer(data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2).T
