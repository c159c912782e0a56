"""Compute corpus-wide hash frequencies and return them to the chunks that contain each hash.

Each bucket owns a range of hashes. A chunk sends it one packed row, with a 32-bit truncated hash
(`marks`) and a count per hash, and receives one byte per hash, its frequency class. Even a hash
that occurs in a third of all documents costs only one entry per chunk.

If every chunk wrote to every bucket, the row count would grow quadratically with the corpus until
each row held a single hash. So no task writes to more than `FAN_OUT` others. Beyond that, buckets
are reached through relays, which aggregate requests, forward them, and route the replies back to
the senders. A relay or bucket holds about as many entries as a chunk.

Collisions between truncated hashes inflate a frequency, equally for every chunk and on any route.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from viewledger.llm.batches import Columns, OutputSchema
from viewledger.llm.ragged import Ragged

HASH_BITS = 56
FAN_OUT = 8192
REQUEST_COLUMNS = "sender bigint, receiver bigint, marks binary, counts binary"

_REPLY_COLUMNS = "sender bigint, receiver bigint, classes binary"
_CLASSES_PER_DOUBLING = 3
_TOP_COUNT = (1 << 32) - 1


@dataclass(frozen=True)
class Route:
    """A routing plan that reaches `buckets` buckets in `hops` hops, each with fan-out `radix`."""

    buckets: int
    radix: int
    hops: int

    @classmethod
    def shortest(cls, buckets: int) -> "Route":
        """Return the route with the fewest hops within `FAN_OUT`, then the smallest radix."""
        hops = next(hops for hops in range(1, 64) if FAN_OUT**hops >= buckets)
        radix = next(radix for radix in range(1, FAN_OUT + 1) if radix**hops >= buckets)
        return cls(buckets, radix, hops)

    def requests(self, sender: int, hashes: np.ndarray, counts: np.ndarray) -> Columns:
        """Build the `REQUEST_COLUMNS` for a chunk's or relay's distinct, ascending hashes.

        A bucket range has as many relays as buckets, and senders are assigned to them round-robin.
        Relays need the full hashes to determine the next receiver.
        """
        range_size = self.radix ** (self.hops - 1)
        bucket_ids = ((hashes >> (HASH_BITS - 32)) * np.uint64(self.buckets)) >> 32
        range_ids, lengths = np.unique(bucket_ids // range_size, return_counts=True)
        hash_keys = hashes if self.hops > 1 else hashes.astype(np.uint32)
        counts = np.minimum(counts, _TOP_COUNT).astype(np.uint32)
        return {
            "sender": np.full(len(range_ids), sender),
            "receiver": range_ids * range_size + sender % range_size,
            "marks": Ragged.from_lengths(hash_keys, lengths).to_binary(),
            "counts": Ragged.from_lengths(counts, lengths).to_binary(),
        }


def group_replies_by_sender(requests: DataFrame, route: Route) -> GroupedData:
    """Compute the replies to the requests sent along `route`, grouped by sender.

    Use `read_frequency_classes` to decode one sender's group.
    """
    request_output = OutputSchema(REQUEST_COLUMNS)
    reply_output = OutputSchema(_REPLY_COLUMNS)
    next_route = replace(route, hops=route.hops - 1)

    def classify(bucket: pa.Table) -> pa.Table:
        indices, _ = pd.factorize(_unpack_column(bucket, "marks", np.uint32))
        totals = np.bincount(indices, _unpack_column(bucket, "counts", np.uint32))
        classes = _CLASSES_PER_DOUBLING * np.log2(np.minimum(totals, _TOP_COUNT))
        return reply_output.table(
            **_build_replies(bucket, classes.astype(np.uint8)[indices])
        )

    def forward_requests(relay: pa.Table) -> pa.Table:
        hashes, indices = np.unique(
            _unpack_column(relay, "marks", np.uint64), return_inverse=True
        )
        totals = np.bincount(indices, _unpack_column(relay, "counts", np.uint32))
        return request_output.table(
            **next_route.requests(relay["receiver"][0].as_py(), hashes, totals)
        )

    def scatter_replies(relay: pa.Table, replies: pa.Table) -> pa.Table:
        classes = read_frequency_classes(
            _unpack_column(relay, "marks", np.uint64), replies
        )
        return reply_output.table(**_build_replies(relay, classes))

    by_receiver = requests.groupBy("receiver")
    if route.hops == 1:
        return by_receiver.applyInArrow(classify, reply_output.schema).groupBy("sender")
    relay_replies = group_replies_by_sender(
        by_receiver.applyInArrow(forward_requests, request_output.schema), next_route
    )
    return (
        by_receiver.cogroup(relay_replies)
        .applyInArrow(scatter_replies, reply_output.schema)
        .groupBy("sender")
    )


def read_frequency_classes(hashes: np.ndarray, replies: pa.Table) -> np.ndarray:
    """Return the frequency classes for all of a sender's hashes, which may be unsorted or repeated.

    Class 0 means a count of one, and a higher count never has a lower class.
    """
    _, indices = np.unique(hashes, return_inverse=True)
    return _unpack_column(replies.sort_by("receiver"), "classes", np.uint8)[indices]


def _unpack_column(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return Ragged.from_binary(table[column], dtype).values


def _build_replies(requests: pa.Table, classes: np.ndarray) -> Columns:
    packed = (
        Ragged.from_binary(requests["counts"], np.uint32)
        .with_values(classes)
        .to_binary()
    )
    return {
        "sender": requests["sender"],
        "receiver": requests["receiver"],
        "classes": packed,
    }
