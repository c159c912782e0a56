"""Variable-length rows stored in one flat array for vectorised NumPy operations on a batch."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges `[start, end)` into one array."""
    lengths = ends - starts
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True, eq=False)
class Ragged:
    """A ragged array whose row `i` is `values[offsets[i]:offsets[i + 1]]`.

    Every value belongs to a row.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_ranges(
        cls, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Ragged":
        return cls.from_lengths(values[concat_ranges(starts, ends)], ends - starts)

    @classmethod
    def from_bytes(cls, rows: Sequence[bytes]) -> "Ragged":
        return cls.from_binary(pa.array(rows, pa.large_binary()))

    @classmethod
    def from_binary(cls, array: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> "Ragged":
        """View each entry of an Arrow binary column as a row of `dtype` values, without copying."""
        array = _to_contiguous(array.cast(pa.large_binary()))
        if not len(array):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets_buffer, data = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, array.offset * 8
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.Array | pa.ChunkedArray) -> "Ragged":
        array = _to_contiguous(array)
        return cls.from_lengths(
            array.flatten().to_numpy(), array.value_lengths().to_numpy()
        )

    @classmethod
    def stack(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Stack the rows of one or more ragged arrays, preserving order."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls.from_lengths(
            np.concatenate([part.values for part in parts]), lengths
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def row_of_value(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the per-row sums of a numeric or boolean array aligned with `self.values`."""
        totals = np.zeros(len(self), np.result_type(values.dtype, np.int64))
        nonempty = self.lengths > 0
        totals[nonempty] = np.add.reduceat(
            values, self.offsets[:-1][nonempty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, keeping every row."""
        return Ragged.from_lengths(self.values[mask], self.sums(mask))

    def take(self, rows: np.ndarray) -> "Ragged":
        return Ragged.from_binary(self.to_binary().take(rows), self.values.dtype)

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate groups of consecutive rows. `group_offsets` is measured in rows."""
        return Ragged(self.values, self.offsets[group_offsets])

    def halved(self) -> "Ragged":
        """Split each row in half. For odd lengths, the second half gets the extra value."""
        offsets = np.repeat(self.offsets, 2)[:-1]
        offsets[1::2] += self.lengths // 2
        return Ragged(self.values, offsets)

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct rows and the inverse indices that reconstruct the original rows."""
        encoded = self.to_binary().dictionary_encode()
        return (
            Ragged.from_binary(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def sorted(self) -> "Ragged":
        result = self.with_values(self.values.copy())
        for row in result:
            row.sort()
        return result

    def as_sets(self) -> "Ragged":
        """Sort each row in ascending order and deduplicate its values."""
        sorted_rows = self.sorted()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def slices(self, max_values: int) -> Iterator["Ragged"]:
        """Yield slices of whole rows with at most `max_values` values each.

        A row that exceeds the limit gets its own slice. At least one slice is always yielded.
        """
        start = 0
        while True:
            max_end = (
                np.searchsorted(self.offsets, self.offsets[start] + max_values, "right")
                - 1
            )
            end = min(max(max_end, start + 1), len(self))
            offsets = self.offsets[start : end + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])
            if end == len(self):
                return
            start = end

    def to_binary(self) -> pa.LargeBinaryArray:
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        values = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, values]
        )

    def to_lists(self) -> pa.LargeListArray:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)


def _to_contiguous(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    return array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
