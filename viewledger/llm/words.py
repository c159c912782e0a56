"""Extract and hash words, lines and shingles from batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from viewledger.llm.characters import (
    LETTER,
    NUMBER,
    byte_flags,
    lower_ascii,
    lower_unicode,
)
from viewledger.llm.ragged import Ragged, concat_ranges

SHINGLE_WORDS = 5

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer, a pseudorandom uint64 permutation that differs for each salt."""
    mixed = values + np.atleast_1d(salt).astype(np.uint64) * _SPLITMIX_GAMMA
    mixed ^= mixed >> 30
    mixed *= _SPLITMIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _SPLITMIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


@dataclass(frozen=True, eq=False)
class Spans:
    """Ordered byte ranges within a batch of texts."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of_runs(cls, texts: Ragged, mask: np.ndarray) -> "Spans":
        """Build spans from the maximal runs of True in `mask`, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[texts.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return cls(texts, starts, np.flatnonzero(mask & ~continues_run[1:]) + 1)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each span as a uint64."""
        return self._eight_bytes(self.starts, self.lengths)

    @cached_property
    def hashes(self) -> Ragged:
        """A 64-bit hash of each span's full contents, with one row per text."""
        hashes = mix64(self.heads, self.lengths)
        long_span_idx = np.flatnonzero(self.lengths > 8)
        tail_block_counts = (self.lengths[long_span_idx] - 1) // 8
        block_idx = concat_ranges(
            np.ones_like(tail_block_counts), tail_block_counts + 1
        )
        span_idx = np.repeat(long_span_idx, tail_block_counts)
        block_offsets = self.starts[span_idx] + 8 * block_idx
        tail_blocks = self._eight_bytes(
            block_offsets, self.ends[span_idx] - block_offsets
        )
        np.add.at(hashes, span_idx, mix64(tail_blocks, -block_idx))
        return Ragged(hashes, np.searchsorted(self.starts, self.texts.offsets))

    def contain(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each span has a byte set in `mask`, which must be False outside spans."""
        return np.logical_or.reduceat(mask, self.starts)

    @cached_property
    def _number_at_byte(self) -> np.ndarray:
        padded = np.concatenate([self.texts.values, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.texts.values), "<u8", padded, strides=1)

    def _eight_bytes(
        self, offsets: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        return (
            self._number_at_byte[offsets]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split_words(texts: Ragged) -> Spans:
    """Split texts on ASCII whitespace, keeping punctuation."""
    return Spans.of_runs(texts, is_word_byte(texts.values))


def split_terms(texts: Ragged) -> Spans:
    """Lowercase texts and extract runs of Unicode letters and digits."""
    lowercased = lower_unicode(texts)
    return Spans.of_runs(
        lowercased, byte_flags(lowercased.values) & (LETTER | NUMBER) > 0
    )


def hash_word_windows(word_hashes: Ragged, width: int) -> Ragged:
    """Hash each sliding window of `width` words. Shorter rows yield one hash, empty rows none."""
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], width - 1), 0
    )
    num_positions = max(len(padded) - width + 1, 0)
    window_hashes = padded[:num_positions].copy()
    for offset in range(1, width):
        window_hashes *= _SPLITMIX_GAMMA
        window_hashes += padded[offset : offset + num_positions]
    starts = word_hashes.offsets[:-1] + (width - 1) * np.arange(len(word_hashes))
    window_counts = np.maximum(
        word_hashes.lengths - width + 1, np.minimum(word_hashes.lengths, 1)
    )
    return Ragged.from_ranges(mix64(window_hashes), starts, starts + window_counts)


def hash_shingles(texts: Ragged, width: int) -> Ragged:
    """Hash each text's word shingles after ASCII lowercasing, keeping duplicates."""
    return hash_word_windows(split_words(lower_ascii(texts)).hashes, width)
