import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from viewledger.llm import frequencies
from viewledger.llm.batches import OutputSchema
from viewledger.llm.frequencies import (
    FAN_OUT,
    HASH_BITS,
    REQUEST_COLUMNS,
    Route,
    read_frequency_classes,
    group_replies_by_sender,
)


def random_hashes(count: int, seed: int) -> np.ndarray:
    return np.unique(
        np.random.default_rng(seed).integers(0, 1 << HASH_BITS, count, np.uint64)
    )


def compute_frequency_classes(
    spark, route: Route, chunks: list[dict[int, int]]
) -> list[dict[int, int]]:
    """Return a hash-to-frequency-class mapping for each chunk, given its counts by hash."""
    hashes = [np.array(sorted(chunk), np.uint64) for chunk in chunks]
    counts = [
        np.array([chunk[key] for key in sorted(chunk)], np.int64) for chunk in chunks
    ]
    schema = OutputSchema(REQUEST_COLUMNS)
    requests = [
        schema.table(**route.requests(n, *arrays))
        for n, arrays in enumerate(zip(hashes, counts))
    ]
    grouped = group_replies_by_sender(
        spark.createDataFrame(pa.concat_tables(requests)), route
    )
    replies = grouped.applyInArrow(
        lambda table: table, frequencies._REPLY_COLUMNS
    ).toArrow()
    replies_by_chunk = [
        replies.filter(replies["sender"].to_numpy() == n) for n in range(len(chunks))
    ]
    return [
        dict(
            zip(
                chunk_hashes.tolist(),
                read_frequency_classes(chunk_hashes, chunk_replies).tolist(),
            )
        )
        for chunk_hashes, chunk_replies in zip(hashes, replies_by_chunk)
    ]


@pytest.mark.parametrize(
    "route", [Route(23, 23, 1), Route(23, 5, 2), Route(23, 3, 3)], ids=str
)
def test_frequency_classes_match_global_counts_for_every_route(spark, route):
    rng = np.random.default_rng(1)
    hash_pool = random_hashes(3000, 2)
    # Every chunk contains the minimum and maximum hash, and one total overflows 32 bits.
    common_counts = {0: 7, (1 << HASH_BITS) - 1: 1 << 31}
    chunks = [
        dict(Counter(rng.choice(hash_pool, 200).tolist())) | common_counts
        for _ in range(22)
    ] + [{}]
    totals = sum(map(Counter, chunks), Counter())
    assert compute_frequency_classes(spark, route, chunks) == [
        {key: int(3 * math.log2(min(totals[key], 2**32 - 1))) for key in chunk}
        for chunk in chunks
    ]


@pytest.mark.parametrize(
    "buckets, hops",
    [(1, 1), (FAN_OUT, 1), (FAN_OUT + 1, 2), (60_000_000, 2), (10**9, 3)],
)
def test_chunk_fan_out_is_bounded_for_any_corpus_size(buckets, hops):
    route = Route.shortest(buckets)
    hashes = random_hashes(400_000, 3)
    requests = route.requests(buckets - 1, hashes, np.ones(len(hashes), np.int64))
    assert route.hops == hops
    assert len(requests["receiver"]) <= route.radix <= FAN_OUT


def test_load_is_balanced_across_relays():
    route, load_by_relay = Route(90, 10, 2), Counter()
    for chunk_id in range(90):
        requests = route.requests(
            chunk_id, random_hashes(2000, chunk_id), np.ones(2000, np.int64)
        )
        entry_counts = [len(counts) // 4 for counts in requests["counts"].to_pylist()]
        load_by_relay.update(dict(zip(requests["receiver"].tolist(), entry_counts)))
    assert len(load_by_relay) == 90
    assert max(load_by_relay.values()) < 2200
