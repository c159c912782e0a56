"""Build the distinct shingle sets of a corpus, with shingles sorted by ascending frequency.

Most shingles occur in only one set and cannot contribute to any overlap. Counting them all is the
most expensive step of a similarity join, so it uses packed arrays instead of one row per shingle:

1. The distinct sets are hash-partitioned into chunks of bounded size. They are shuffled as text,
   which is smaller than their shingle hashes.
2. Each chunk counts its shingles locally and looks up their frequency classes via `frequencies`.
3. Each chunk drops the shingles unique to one set and sorts the rest by frequency class.

A frequency class may be overestimated, but consistently across chunks. This affects only the token
order, and any consistent order produces the same join result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.batches import (
    SLICE_BYTES,
    Columns,
    OutputSchema,
    compute_arrow_columns,
    utf8,
)
from viewledger.llm.frequencies import (
    HASH_BITS,
    REQUEST_COLUMNS,
    Route,
    read_frequency_classes,
    group_replies_by_sender,
)
from viewledger.llm.ragged import Ragged
from viewledger.llm.set_skipping import JaccardThreshold
from viewledger.llm.words import hash_shingles


def summarize_shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `set_key` (a 128-bit digest of the set) for every row."""
    summarize = partial(_summarize_batch, width=width)
    columns = compute_arrow_columns(
        utf8("text"), summarize, "n_shingles bigint, set_key binary"
    )
    return documents.select(
        "doc_id", *[column.alias(name) for name, column in columns.items()]
    )


def build_candidate_sets(
    documents: DataFrame, width: int, threshold: JaccardThreshold, n_chunks: int
) -> DataFrame:
    """Return the distinct sets that share enough shingles with other sets to be join candidates.

    Each row has a unique `set_id`, the set's `set_key` and `size`, its document count (`copies`),
    its lowest document id (`first_id`) and its potentially shared shingles, rarest first
    (`tokens`). Sets with equal sizes and tokens have the same `twin_key`.
    """
    route = Route.shortest(n_chunks)
    request_output = OutputSchema(REQUEST_COLUMNS)
    set_output = OutputSchema(
        "set_id bigint, set_key binary, size bigint, copies bigint, first_id bigint, "
        "tokens array<bigint>, twin_key binary"
    )

    def count_shingles(chunk: pa.Table) -> pa.Table:
        return request_output.table(**_count_chunk_shingles(chunk, width, route))

    def sort_tokens(chunk: pa.Table, chunk_replies: pa.Table) -> pa.Table:
        return set_output.table(
            **_sort_chunk_tokens(chunk, chunk_replies, width, threshold)
        )

    chunks = _deduplicate_and_chunk(documents, width, n_chunks).groupBy("chunk")
    replies = group_replies_by_sender(
        chunks.applyInArrow(count_shingles, request_output.schema), route
    )
    return chunks.cogroup(replies).applyInArrow(sort_tokens, set_output.schema)


def combine_duplicates(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    """Yield `set_key`, `copies`, `first_id` and one `text` per distinct set in each batch.

    All duplicates of a set are shuffled to the same task. To limit skew, once a set appears twice
    in a batch, later batches emit only its aggregates, with a null text.
    """
    hot_keys = set()
    for batch in batches:
        parts = Ragged.from_binary(batch["text"]).slices(SLICE_BYTES)
        keys = [
            key for part in parts for key in _summarize_batch(part, width)["set_key"]
        ]
        rows = pa.table(
            {"key": keys, "id": batch["doc_id"], "row": np.arange(len(keys))}
        )
        aggregations = [("row", "count"), ("id", "min"), ("row", "min")]
        sets = rows.group_by("key", use_threads=False).aggregate(aggregations)
        distinct_keys, counts = sets["key"].to_pylist(), sets["row_count"].to_numpy()
        omit_text = np.array([key in hot_keys for key in distinct_keys], bool)
        hot_keys.update(compress(distinct_keys, counts > 1))
        texts = batch["text"].take(pa.array(sets["row_min"].to_numpy(), mask=omit_text))
        yield {
            "set_key": sets["key"],
            "copies": counts,
            "first_id": sets["id_min"],
            "text": texts,
        }


def _sets(texts: Ragged, width: int) -> Ragged:
    hashed = (hash_shingles(part, width) for part in texts.slices(SLICE_BYTES))
    truncated = (
        hashes.with_values(hashes.values >> (64 - HASH_BITS)) for hashes in hashed
    )
    return Ragged.stack([hashes.as_sets() for hashes in truncated])


def _summarize_batch(texts: Ragged, width: int) -> Columns:
    sets = _sets(texts, width)
    return {
        "n_shingles": sets.lengths,
        "set_key": [xxhash.xxh3_128_digest(row) for row in sets],
    }


def _deduplicate_and_chunk(
    documents: DataFrame, width: int, n_chunks: int
) -> DataFrame:
    """Keep one text per set and assign it a chunk, combining duplicates before the shuffle."""
    output = OutputSchema("set_key binary, copies bigint, first_id bigint, text binary")

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            output.batch(**columns) for columns in combine_duplicates(batches, width)
        )

    return (
        documents.select(F.col("doc_id").cast("bigint"), utf8("text").alias("text"))
        .mapInArrow(combine, output.schema)
        .withColumn("chunk", F.pmod(F.xxhash64("set_key"), F.lit(n_chunks)))
        .repartition("chunk")
        .groupBy("chunk", "set_key")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("first_id").alias("first_id"),
            F.first("text", ignorenulls=True).alias("text"),
        )
    )


def _count_chunk_shingles(chunk: pa.Table, width: int, route: Route) -> Columns:
    sets = _sets(Ragged.from_binary(chunk["text"]), width)
    return route.requests(
        chunk["chunk"][0].as_py(), *np.unique(sets.values, return_counts=True)
    )


def _sort_chunk_tokens(
    chunk: pa.Table, replies: pa.Table, width: int, threshold: JaccardThreshold
) -> Columns:
    # Sort so that the ids are deterministic regardless of input order, including on task retries.
    chunk = chunk.sort_by("set_key")
    sets = _sets(Ragged.from_binary(chunk["text"]), width)
    classes = read_frequency_classes(sets.values, replies)
    # Pack the frequency class into the bits above the shingle hash, so tokens sort rarest first.
    tokens = sets.with_values(
        sets.values.view(np.int64) | classes.astype(np.int64) << HASH_BITS
    )
    shared_tokens = tokens.where(classes > 0)
    can_match = threshold.in_probe_prefix(shared_tokens.lengths, sets.lengths)
    rows = np.flatnonzero(can_match & (sets.lengths > 0))
    sizes = sets.lengths[rows]
    sorted_tokens = shared_tokens.take(rows).sorted()
    return {
        "set_id": chunk["chunk"][0].as_py() << 32 | rows,
        "size": sizes,
        "tokens": sorted_tokens.to_lists(),
        "twin_key": list(map(xxhash.xxh3_128_digest, sorted_tokens, sizes.tolist())),
        **{name: chunk[name].take(rows) for name in ("set_key", "copies", "first_id")},
    }
