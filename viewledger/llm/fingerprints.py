"""Compact fingerprints for estimating the Jaccard similarity of two texts.

One-permutation MinHash (Li, Owen and Zhang 2012) hashes every shingle once and keeps the minimum
hash per bin. Empty bins are filled from non-empty ones by optimal densification (Shrivastava 2017).
Only the low bits of each bin are stored, and the estimate is corrected for the resulting random
collisions (Li and König 2010).
"""

from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.columns import ColumnOrName
from viewledger.llm.batches import Columns, compute_arrow_columns, utf8
from viewledger.llm.ragged import Ragged
from viewledger.llm.words import SHINGLE_WORDS, mix64, hash_shingles

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """A fingerprint format. Only fingerprints of the same format can be compared.

    The default takes 128 bytes, and its estimates have a standard error of at most 0.035.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill 64-bit words"
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """The packed bins of a text as an `array<bigint>`, never null.

        Case in A-Z and the kind of white space do not matter. A text with fewer words than a
        shingle is one shingle. Null, empty and blank texts share a fingerprint unlike any other.
        """
        columns = compute_arrow_columns(
            utf8(text), self._compute, "fingerprint array<bigint>"
        )
        return columns["fingerprint"]

    def similarity(self, first: ColumnOrName, second: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints. Null if either is null."""
        low_bit_mask = int(
            np.uint64(sum(1 << offset for offset in range(0, 64, self.bits))).view(
                np.int64
            )
        )

        def count_mismatches(left: Column, right: Column) -> Column:
            shifted = [
                F.shiftrightunsigned(left.bitwiseXOR(right), shift)
                for shift in range(self.bits)
            ]
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        mismatches = F.aggregate(
            F.zip_with(first, second, count_mismatches), F.lit(0), lambda a, b: a + b
        )
        estimate = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def _compute(self, texts: Ragged) -> Columns:
        minima = _densify(self._bin_minima(hash_shingles(texts, self.shingle_words)))
        # Salt by bin so that bins densified from the same hash do not all collide together.
        low_bits = mix64(minima, np.arange(1, self.bins + 1)) & np.uint64(
            (1 << self.bits) - 1
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = np.bitwise_or.reduce(
            low_bits.reshape(-1, len(shifts)) << shifts, axis=1
        )
        lengths = np.full(len(texts), self.bins // len(shifts))
        return {
            "fingerprint": Ragged.from_lengths(
                packed.view(np.int64), lengths
            ).to_lists()
        }

    def _bin_minima(self, hashes: Ragged) -> np.ndarray:
        minima = np.full((len(hashes), self.bins), _EMPTY_BIN, np.uint64)
        bins = ((hashes.values >> 32) * np.uint64(self.bins) >> 32).view(np.int64)
        np.minimum.at(
            minima.ravel(), hashes.row_of_value * self.bins + bins, hashes.values >> 1
        )
        minima[hashes.lengths == 0] = 0
        return minima


def with_fingerprints(documents: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add a `fingerprint` column (see `MinHash.fingerprint`) without a shuffle."""
    return documents.withColumn("fingerprint", minhash.fingerprint("text"))


def compare_revisions(revisions: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Estimate the similarity of each row's `text` and `edited_text` without a shuffle.

    Adds `fingerprint`, `edited_fingerprint` and their similarity `near_edited`, replacing existing
    columns with those names. Null and blank texts match each other and nothing else.
    """
    edited_fingerprint = minhash.fingerprint("edited_text")
    fingerprinted = revisions.withColumns(
        {
            "fingerprint": minhash.fingerprint("text"),
            "edited_fingerprint": edited_fingerprint,
        }
    )
    return fingerprinted.withColumn(
        "near_edited", minhash.similarity("fingerprint", "edited_fingerprint")
    )


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    digits = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(digits, ""))


def _densify(minima: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its own random probe sequence."""
    filled = minima != _EMPTY_BIN
    sequences = _probe_sequences(minima.shape[1])
    rows, bins = np.nonzero(~filled)
    offset = 0
    while len(rows):
        width = max(min(offset, _PROBE_BATCH_SIZE // len(rows)), 1)
        probes = sequences[bins, offset : offset + width]
        hits = filled[rows[:, None], probes]
        found = hits.any(axis=1)
        source_bins = probes[found, hits[found].argmax(axis=1)]
        minima[rows[found], bins[found]] = minima[rows[found], source_bins]
        rows = rows[~found]
        bins = bins[~found]
        offset = offset + width
    return minima


@cache
def _probe_sequences(bins: int) -> np.ndarray:
    """Return a matrix whose row `i` is bin `i`'s pseudorandom probe order, shared by all texts."""
    sort_keys = mix64(np.arange(bins * bins, dtype=np.uint64), 1)
    return np.argsort(sort_keys.reshape(bins, bins), axis=1)
