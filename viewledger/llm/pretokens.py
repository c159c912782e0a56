r"""Pre-tokenization for byte-level BPE. Merges never cross pretoken boundaries.

Pretokens are the matches of `SPLIT_PATTERN`. Each boundary depends only on a few neighbouring
characters, so all boundaries in a batch are found with vectorized operations.
"""

import numpy as np

from viewledger.llm.characters import (
    LETTER,
    NUMBER,
    SPACE,
    byte_flags,
    is_character_start,
)
from viewledger.llm.ragged import Ragged

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def split_pretokens(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return all pretokens in order, and the offsets at which each text's pretokens start."""
    data = texts.values
    char_classes = byte_flags(data) & (LETTER | NUMBER | SPACE)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.offsets] = True
    split_mask = is_text_boundary.copy()
    split_mask[1:-1] |= char_classes[1:] != char_classes[:-1]
    _split_trailing_whitespace(
        data, char_classes == SPACE, is_text_boundary, split_mask
    )
    _isolate_contractions(texts, split_mask)
    split_offsets = np.flatnonzero(split_mask)
    return Ragged(data, split_offsets), np.searchsorted(split_offsets, texts.offsets)


def _split_trailing_whitespace(
    data: np.ndarray,
    is_whitespace: np.ndarray,
    is_text_boundary: np.ndarray,
    split_mask: np.ndarray,
):
    """Split off the last character of each whitespace run that is followed by non-whitespace.

    If that character is an ASCII space, it becomes the prefix of the next pretoken.
    """
    positions = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    split_mask[positions + 1] = data[positions] != ord(" ")
    while len(positions):
        at_char_start = is_character_start(data[positions])
        split_mask[positions[at_char_start]] = True
        positions = positions[~at_char_start] - 1


def _isolate_contractions(texts: Ragged, split_mask: np.ndarray):
    """Make each contraction suffix a separate pretoken if its apostrophe starts a pretoken."""
    data = texts.values
    apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
    remaining_bytes = (
        texts.offsets[np.searchsorted(texts.offsets, apostrophes, "right")]
        - apostrophes
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes > len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[data[matches + offset] == letter]
        split_mask[matches + 1] = False
        split_mask[matches + 1 + len(suffix)] = True
