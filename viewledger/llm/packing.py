"""Pack documents into fixed-length training sequences using best-fit decreasing.

A document is split only if it exceeds the sequence length, and no tokens are dropped (Ding et al.
2024, "Fewer Truncations Improve Language Modeling"). Each task packs its own partition one pool at
a time, so there is no shuffle and a retried task packs the same documents. Partition and sort the
input to control which documents can be packed together.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewledger.llm.batches import Columns, OutputSchema, utf8
from viewledger.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from viewledger.llm.tree_encoding import ENCODING_SLICE_BYTES, encode_texts
from viewledger.llm.vocabulary import Vocabulary

PACKED_SCHEMA = (
    "n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<bigint>, doc_offsets array<bigint>"
)


class PackedBatch(NamedTuple):
    """A batch of packed sequences in model input format.

    `cu_seqlens` holds the segment boundaries in the flattened matrix. A row's padding counts as a
    separate segment.
    """

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: np.ndarray


@dataclass(frozen=True)
class SequencePacker:
    """Tokenizes documents and packs them into fixed-length sequences.

    The first ID after the vocabulary is both the end-of-document token and the padding token. A
    pool of buffered documents is flushed once it reaches `pool_tokens` tokens to bound task memory.
    """

    vocabulary: Vocabulary
    sequence_length: int = 2048
    pool_tokens: int = 4 << 20

    def __post_init__(self):
        if self.sequence_length < 1:
            raise ValueError("sequence_length must be positive")

    @property
    def end_id(self) -> int:
        return len(self.vocabulary.tokens)

    @property
    def dtype(self) -> np.dtype:
        """The little-endian integer type used to store token and position IDs."""
        return np.dtype(
            "<u2" if max(self.end_id, self.sequence_length - 1) < 1 << 16 else "<u4"
        )

    def pack(self, documents: DataFrame) -> DataFrame:
        """Tokenize and pack the documents, returning one row per sequence.

        `input_ids` and `position_ids` each hold `sequence_length` integers, of which `n_tokens`
        are not padding. Positions restart at 0 in every segment, and `cu_seqlens` contains 0
        followed by each segment's end offset. Segment `i` holds the tokens of `doc_ids[i]`
        starting at `doc_offsets[i]`.

        A null or empty text produces only the end-of-document token. Null IDs and duplicate rows
        are preserved, and segments of equal length are placed in input order. Other columns are
        ignored, and empty input produces no sequences.
        """
        output = OutputSchema(PACKED_SCHEMA)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, tokens in self._pools(batches):
                yield output.batch(**self._pack_pool(doc_ids, tokens))

        texts = documents.select(
            documents["doc_id"].cast("bigint"), utf8("text").alias("text")
        )
        return texts.mapInArrow(pack_partition, output.schema)

    def write(self, documents: DataFrame, path: str) -> DataFrame:
        """Write packed sequences to a new Parquet directory and return the written rows.

        Any subset of the rows can be decoded with `matrices`.
        """
        self.pack(documents).write.option("compression", "zstd").parquet(path)
        return documents.sparkSession.read.schema(PACKED_SCHEMA).parquet(path)

    def matrices(self, rows: pa.Table | pa.RecordBatch) -> PackedBatch:
        """Decode packed rows, such as a data loader batch, into NumPy arrays."""
        input_ids, position_ids = (
            Ragged.from_binary(rows[name], self.dtype).values.reshape(
                -1, self.sequence_length
            )
            for name in ("input_ids", "position_ids")
        )
        boundaries = Ragged.from_lists(rows["cu_seqlens"])
        flat_boundaries = (
            boundaries.values + boundaries.row_of_value * self.sequence_length
        )
        return PackedBatch(
            input_ids, position_ids, np.union1d(flat_boundaries, [input_ids.size])
        )

    def _pools(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, Ragged]]:
        doc_ids, token_chunks = [], []
        for batch in batches:
            remaining_doc_ids = batch["doc_id"]
            for texts in Ragged.from_binary(batch["text"]).slices(ENCODING_SLICE_BYTES):
                token_ids = encode_texts(texts, self.vocabulary)
                ids_with_eos = np.insert(
                    token_ids.values.astype(self.dtype),
                    token_ids.offsets[1:],
                    self.end_id,
                )
                token_chunks.append(
                    Ragged.from_lengths(ids_with_eos, token_ids.lengths + 1)
                )
                doc_ids.append(remaining_doc_ids[: len(texts)])
                remaining_doc_ids = remaining_doc_ids[len(texts) :]
                if sum(len(chunk.values) for chunk in token_chunks) >= self.pool_tokens:
                    yield pa.concat_arrays(doc_ids), Ragged.stack(token_chunks)
                    doc_ids, token_chunks = [], []
        if token_chunks:
            yield pa.concat_arrays(doc_ids), Ragged.stack(token_chunks)

    def _pack_pool(self, doc_ids: pa.Array, tokens: Ragged) -> Columns:
        seq_len = self.sequence_length
        segment_counts = -(-tokens.lengths // seq_len)
        doc_indices = np.repeat(np.arange(len(tokens)), segment_counts)
        doc_offsets = (
            concat_ranges(np.zeros_like(segment_counts), segment_counts) * seq_len
        )
        lengths = np.minimum(tokens.lengths[doc_indices] - doc_offsets, seq_len)

        sequence_ids = best_fit_decreasing(lengths, seq_len)
        order = np.lexsort((-lengths, sequence_ids))
        segments = Ragged.from_lengths(tokens.values, lengths).take(order)
        first_segments = lengths_to_offsets(np.bincount(sequence_ids))
        sequences = segments.joined(first_segments)
        segment_ends = segments.offsets[1:] - sequences.offsets[sequence_ids[order]]
        cu_seqlens = np.insert(segment_ends, first_segments[:-1], 0)

        token_mask = np.arange(seq_len) < sequences.lengths[:, None]
        positions = np.arange(seq_len, dtype=self.dtype)

        def pad_sequences(values: np.ndarray, pad_value: int) -> pa.Array:
            matrix = np.full(token_mask.shape, pad_value, self.dtype)
            matrix[token_mask] = values
            return Ragged(
                matrix.ravel(), np.arange(len(matrix) + 1) * seq_len
            ).to_binary()

        return {
            "n_tokens": sequences.lengths,
            "input_ids": pad_sequences(sequences.values, self.end_id),
            "position_ids": pad_sequences(
                np.concatenate([positions[:size] for size in segments.lengths]), 0
            ),
            "cu_seqlens": Ragged.from_lengths(
                cu_seqlens, np.diff(first_segments) + 1
            ).to_lists(),
            "doc_ids": pa.LargeListArray.from_arrays(
                first_segments, doc_ids.take(doc_indices[order])
            ),
            "doc_offsets": Ragged(doc_offsets[order], first_segments).to_lists(),
        }


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin ID, assigning items longest first to the fullest bin they fit in."""
    open_bins, num_bins = _OpenBins(capacity), 0
    assignments = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        assignments[item] = bin_id
        if free_space > length:
            open_bins.put(bin_id, free_space - length)
    return assignments


class _OpenBins:
    """Open bins indexed by free space, using a segment tree with one leaf per free space value.

    Each node stores the maximum free space in its subtree, so a lookup takes O(log(capacity)) time
    regardless of the number of bins.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def put(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin and return its ID and free space, or None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._update(free_space)
        return bin_id, free_space

    def _update(self, free_space: int) -> None:
        tree = self._most_room
        node = self._leaves + free_space
        tree[node] = free_space if self._bins[free_space] else 0
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
