"""Exact set similarity search within one tile of a join, using set relations to skip work.

Based on Wang, Qin, Lin, Zhang and Chang 2017, "Leveraging Set Relations in Exact Set Similarity
Join":

- Posting lists are partitioned into blocks by set size and sorted by token position. Once an entry
  fails the position filter, the rest of its block is skipped.
- A set that is similar to an already processed set skips probing and verification. Its overlaps
  are computed incrementally from that set's, using the posting lists of the few tokens that differ.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from viewledger.llm.ragged import Ragged, concat_ranges

# Probe-only sets are not indexed, so finding those that can reuse a result requires a scan. The
# scan is only worthwhile after a probe that returned many candidates.
_UNLISTED_PER_CANDIDATE = 4


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity in percent.

    The predicates accept integers, arrays and Spark columns. `suffix_length` is the number of
    tokens from the current one (inclusive) to the end of a set sorted by ascending frequency.
    """

    percent: int

    def __post_init__(self):
        if not isinstance(self.percent, int) or not 0 < self.percent <= 100:
            raise ValueError("the threshold must be a whole percentage from 1 to 100")

    def margin(self, overlap, size, other_size):
        """Return the overlap minus the required fraction of the union, in hundredths of a token."""
        return 100 * overlap - self.percent * (size + other_size - overlap)

    def is_met(self, overlap, size, other_size):
        return self.margin(overlap, size, other_size) >= 0

    def in_probe_prefix(self, suffix_length, size):
        """Check whether a token can be the first one shared with a similar set."""
        return 100 * suffix_length >= self.percent * size

    def in_index_prefix(self, suffix_length, size):
        """Check whether a token can be the first shared with a similar set at least as large."""
        return self.is_met(suffix_length, size, size)


class Tile:
    """Sets sorted by ascending size, with a search index over those flagged in `indexed`.

    `tokens` holds each set's tokens in ascending order, which is rarest first. Tokens unique to one
    set may be omitted, provided they sort first and are still counted in `sizes`.
    """

    def __init__(
        self,
        tokens: Ragged,
        sizes: np.ndarray,
        indexed: np.ndarray,
        threshold: JaccardThreshold,
    ):
        universe, token_ids = np.unique(tokens.values, return_inverse=True)
        self._sets = tokens.with_values(token_ids)
        self._sizes = sizes
        self._indexed = indexed
        self._threshold = threshold
        self._universe = len(universe)
        self._index = _BlockIndex(self._sets, sizes, indexed, threshold)

    def answers(self, probe_mask: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe row once, with the similar indexed rows that precede it."""
        pending = probe_mask.copy()
        for row in np.flatnonzero(probe_mask)[::-1]:
            if not pending[row]:
                continue
            pending[row] = False
            candidates = self._index.candidates(self._sets[row], self._sizes[row])
            matches = self._similar(row, candidates[candidates < row])
            yield row, matches
            derived_rows = matches[pending[matches]]
            unindexed_rows = np.flatnonzero(pending & ~self._indexed)
            if len(unindexed_rows) <= _UNLISTED_PER_CANDIDATE * len(candidates):
                derived_rows = np.append(
                    derived_rows, self._similar(row, unindexed_rows)
                )
            if len(derived_rows):
                pending[derived_rows] = False
                yield from self._derive(row, derived_rows)

    def _similar(self, row: int, others: np.ndarray) -> np.ndarray:
        if not len(others):
            return others
        other_sets = self._sets.take(others)
        overlaps = other_sets.sums(self._members(row)[other_sets.values])
        return others[
            self._threshold.is_met(overlaps, self._sizes[row], self._sizes[others])
        ]

    def _derive(
        self, base_row: int, derived_rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        base = self._sets[base_row]
        in_base = self._members(base_row)
        base_overlaps = self._occurrences(base)
        for row in derived_rows:
            tokens = self._sets[row]
            added = tokens[~in_base[tokens]]
            removed = base[~self._members(row)[base]]
            overlaps = (
                base_overlaps + self._occurrences(added) - self._occurrences(removed)
            )
            is_similar = self._threshold.is_met(
                overlaps[:row], self._sizes[row], self._sizes[:row]
            )
            yield row, np.flatnonzero(is_similar)

    def _members(self, row: int) -> np.ndarray:
        is_member = np.zeros(self._universe, bool)
        is_member[self._sets[row]] = True
        return is_member

    def _occurrences(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each indexed set contains."""
        return np.bincount(self._holders.take(tokens).values, minlength=len(self._sets))

    @cached_property
    def _holders(self) -> Ragged:
        """Inverted index from each token to all indexed sets that contain it."""
        entries = self._sets.where(self._indexed[self._sets.row_of_value])
        postings = entries.row_of_value[np.argsort(entries.values)]
        return Ragged.from_lengths(
            postings, np.bincount(entries.values, minlength=self._universe)
        )


class _BlockIndex:
    """Inverted index over the indexed sets' prefixes, sorted by token, set size and position."""

    def __init__(
        self,
        sets: Ragged,
        sizes: np.ndarray,
        indexed: np.ndarray,
        threshold: JaccardThreshold,
    ):
        self._threshold = threshold
        self._radix = sizes.max() + 1
        rows = sets.row_of_value
        suffix_lengths = sets.offsets[rows + 1] - np.arange(len(rows))
        in_prefix = indexed[rows] & threshold.in_index_prefix(
            suffix_lengths, sizes[rows]
        )
        rows = rows[in_prefix]
        block_keys = sets.values[in_prefix] * self._radix + sizes[rows]
        self._blocks, block_ids = np.unique(block_keys, return_inverse=True)
        entries = block_ids * self._radix + sizes[rows] - suffix_lengths[in_prefix]
        order = np.argsort(entries)
        self._entries = entries[order]
        self._owners = rows[order]

    def candidates(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """Return the sets no larger than `size` that pass prefix, length and position filtering."""
        percent = self._threshold.percent
        suffix_lengths = np.arange(len(tokens), 0, -1)
        suffix_lengths = suffix_lengths[
            self._threshold.in_probe_prefix(suffix_lengths, size)
        ]
        token_keys = tokens[: len(suffix_lengths)] * self._radix
        min_size = -(-size * percent // 100)
        max_sizes = np.clip(
            suffix_lengths * (100 + percent) // percent - size, min_size - 1, size
        )
        blocks = _indices_in_intervals(
            self._blocks, token_keys + min_size, token_keys + max_sizes
        )

        sizes = self._blocks[blocks] % self._radix
        min_overlaps = -(-(size + sizes) * percent // (100 + percent))
        start_keys = blocks * self._radix
        entries = _indices_in_intervals(
            self._entries, start_keys, start_keys + sizes - min_overlaps
        )
        return np.flatnonzero(np.bincount(self._owners[entries]))


def _indices_in_intervals(
    sorted_values: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Return the indices of the values in each closed interval `[lower, upper]`."""
    return concat_ranges(
        np.searchsorted(sorted_values, lower),
        np.searchsorted(sorted_values, upper, "right"),
    )
