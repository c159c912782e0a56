"""Fuzzy matching of license texts and notices anywhere in a document.

A vectorized prefilter finds candidate windows that contain enough of a template's words. Each
window is then aligned with the template using patience alignment. Coverage is the fraction of
template words that align. Matching ignores case, punctuation, comment markers and line breaks.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from viewledger.llm import patience
from viewledger.llm.batches import Columns, compute_arrow_columns, utf8
from viewledger.llm.characters import character_offsets
from viewledger.llm.license_templates import TEMPLATES, LicenseTemplate
from viewledger.llm.patience import Pair
from viewledger.llm.ragged import Ragged
from viewledger.llm.words import Spans, split_terms

_OUTPUT_SCHEMA = (
    "license string, category string, coverage double, "
    "matches array<struct<license string, category string, coverage double, start int, end int>>"
)
# Fewer aligned words than this after a template's opening are treated as a spurious match, since
# many sentences begin with "The software is".
_MIN_CONTINUATION = 4


def with_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    allowed_insertions: int = 8,
) -> DataFrame:
    """Add the licenses detected in each row's text. Does not shuffle.

    `matches` is ordered by position, with zero-based, end-exclusive code point offsets. A match
    may contain at most as many inserted words as aligned words. For templates with key words, that
    limit is at least `allowed_insertions`. Overlaps are resolved by the highest score (aligned
    words minus missing and inserted words), with ties going to the earlier template.
    `license`, `category` and `coverage` describe the best match by the same ranking. They are null,
    null and 0 when nothing matches, including for null and empty texts.

    A match must cover `min_coverage` of either the full template or its opening. `coverage` is
    always relative to the full template, so it can be below `min_coverage` for a truncated copy.
    """
    scanner = _LicenseScanner(templates, min_coverage, allowed_insertions)
    return documents.withColumns(
        compute_arrow_columns(utf8("text"), scanner.scan, _OUTPUT_SCHEMA)
    )


class _Match(NamedTuple):
    """A template match. Sorts best first; `first` and `last` are word indices within the batch."""

    penalty: int
    template: int
    first: int
    last: int
    coverage: float


class _Pattern:
    """A template encoded as word IDs. Every match contains at least one of its seed words.

    A match must cover enough of `opening`, which may be the whole template, and can end anywhere
    after it.
    """

    def __init__(
        self,
        word_ids: np.ndarray,
        opening: np.ndarray,
        keys: np.ndarray,
        word_lengths: np.ndarray,
        min_coverage: float,
        allowed_insertions: int,
    ):
        self.words = word_ids.tolist()
        self.keys = set(keys.tolist())
        self.opening = opening.tolist()
        if not self.words or not self.keys <= set(self.words):
            raise ValueError(
                "a template needs words, and its key words must be among them"
            )
        if self.words[: len(opening)] != self.opening or not self.keys <= set(
            self.opening
        ):
            raise ValueError(
                "an opening must begin its template and hold the key words"
            )
        self.needed = math.ceil(round(min_coverage * len(opening), 9))
        self.uses = np.bincount(opening, minlength=len(word_lengths))
        self.is_own = self.uses > 0
        self.insertions = allowed_insertions if self.keys else 0
        # Upper bound on inserted words, so the widest window never truncates a match.
        self.slack = max(len(word_ids), self.insertions)

        # Seed on the longest words, which tend to be rare. One key word suffices because all are
        # required. Without key words, use one more seed than the number of words a match may omit.
        candidates, num_seeds = (
            (keys, 1) if len(keys) else (opening, len(opening) - self.needed + 1)
        )
        self.seeds = candidates[
            np.argsort(-word_lengths[candidates], kind="stable")[:num_seeds]
        ]
        self.before, self.after = np.zeros((2, len(word_lengths)), np.int64)
        np.maximum.at(self.before, opening, np.arange(len(opening)))
        np.maximum.at(self.after, opening, len(word_ids) - np.arange(len(opening)))

    def windows(
        self, word_ids: Ragged, known_positions: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (row, seed, start, end) for each candidate window with enough template words."""
        hits = known_positions[self.is_own[word_ids.values[known_positions]]]
        seeds = hits[np.isin(word_ids.values[hits], self.seeds)]
        rows = np.searchsorted(word_ids.offsets, seeds, "right") - 1
        before = self.before[word_ids.values[seeds]]
        after = self.after[word_ids.values[seeds]]
        starts = np.maximum(seeds - before - self.slack, word_ids.offsets[rows])
        ends = np.minimum(seeds + after + self.slack, word_ids.offsets[rows + 1])
        has_enough_hits = (
            np.searchsorted(hits, ends) - np.searchsorted(hits, starts) >= self.needed
        )
        return zip(
            *(
                column[has_enough_hits].tolist()
                for column in (rows, seeds, starts, ends)
            )
        )

    def alignments(
        self, text: np.ndarray, seed: int, start: int, end: int
    ) -> Iterator[list[Pair]]:
        """Yield alignments that span the seed, widening the window until an exact match is found.

        Narrow windows are tried first because they exclude words from neighbouring notices.
        """
        if not self._has_enough(text[start:end]):
            return
        for low, high in self._widening(text[seed], seed, start, end):
            if not self._has_enough(text[low:high]):
                continue
            pairs = patience.align(text[low:high].tolist(), self.words)
            for run in self._runs(
                [(low + text_pos, template_pos) for text_pos, template_pos in pairs]
            ):
                if run[0][0] <= seed <= run[-1][0]:
                    yield run
                    if len(run) == len(self.words) and not _count_insertions(run):
                        return

    def _widening(
        self, word_id: int, seed: int, start: int, end: int
    ) -> Iterator[tuple[int, int]]:
        """Yield expanding windows, from one that just fits the opening up to [start, end)."""
        suffix_length = len(self.words) - len(self.opening)
        left = seed - int(self.before[word_id])
        right = seed + int(self.after[word_id]) - suffix_length
        margin, window = 0, None
        while window != (start, end):
            window = max(left - margin, start), min(right + margin, end)
            yield window
            margin += max(len(self.opening) // 3, margin // 2, 1)

    def _has_enough(self, window: np.ndarray) -> bool:
        """Check that the window has all key words and enough multiset overlap with the opening."""
        word_counts = np.bincount(window[window >= 0], minlength=len(self.uses))
        return (
            np.minimum(word_counts, self.uses).sum() >= self.needed
            and word_counts[list(self.keys)].all()
        )

    def _runs(self, pairs: list[Pair]) -> Iterator[list[Pair]]:
        """Yield alignment slices that qualify as matches, with and without outliers at the ends."""
        gaps = [i for i in range(1, len(pairs)) if pairs[i][0] > pairs[i - 1][0] + 1]
        opening_end = sum(template_pos < len(self.opening) for _, template_pos in pairs)
        for start, stop in combinations(sorted({0, *gaps, opening_end, len(pairs)}), 2):
            is_spurious = opening_end < stop < opening_end + _MIN_CONTINUATION
            if min(stop, opening_end) - start >= self.needed and not is_spurious:
                run = pairs[start:stop]
                within_insertion_limit = _count_insertions(run) <= max(
                    len(run), self.insertions
                )
                if within_insertion_limit and self.keys <= {
                    self.words[template_pos] for _, template_pos in run
                }:
                    yield run

    def match(self, template_index: int, pairs: list[Pair]) -> _Match:
        num_missing = max(len(self.opening), pairs[-1][1] + 1) - len(pairs)
        penalty = num_missing + _count_insertions(pairs) - len(pairs)
        return _Match(
            penalty,
            template_index,
            pairs[0][0],
            pairs[-1][0],
            len(pairs) / len(self.words),
        )


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_coverage: float,
        allowed_insertions: int,
    ):
        if not 0 < min_coverage <= 1:
            raise ValueError("min_coverage must be above 0 and at most 1")
        self._templates = list(templates)
        terms = split_terms(
            Ragged.from_bytes([template.text.encode() for template in templates])
        )
        keys = split_terms(
            Ragged.from_bytes([template.key_words.encode() for template in templates])
        )
        openings = split_terms(
            Ragged.from_bytes([template.opening.encode() for template in templates])
        )
        hashes, first_indices = np.unique(terms.hashes.values, return_index=True)
        self._vocabulary = pd.Index(hashes)
        encoded_templates = zip(*map(self._numbered, (terms, openings, keys)))
        word_lengths = terms.lengths[first_indices]
        self._patterns = [
            (
                template_index,
                _Pattern(
                    word_ids,
                    prefix,
                    key_words,
                    word_lengths,
                    min_coverage,
                    allowed_insertions,
                ),
            )
            for template_index, (word_ids, opening, key_words) in enumerate(
                encoded_templates
            )
            for prefix in ([word_ids, opening] if len(opening) else [word_ids])
        ]

    def scan(self, texts: Ragged) -> Columns:
        terms = split_terms(texts)
        candidates_by_row = defaultdict(list)
        for row, match in self._matches(self._numbered(terms)):
            candidates_by_row[row].append(match)
        matches = [[] for _ in range(len(texts))]
        best_matches = [{"license": None, "category": None, "coverage": 0.0}] * len(
            texts
        )
        for row, candidates in candidates_by_row.items():
            records = self._describe(_drop_overlapping_matches(candidates), terms, row)
            matches[row] = sorted(records, key=lambda record: record["start"])
            best_matches[row] = records[0]
        names = ("license", "category", "coverage")
        summary = {name: [record[name] for record in best_matches] for name in names}
        return {**summary, "matches": matches}

    def _numbered(self, terms: Spans) -> Ragged:
        """Map each term to its ID in the template vocabulary, or -1 if it is out of vocabulary."""
        return terms.hashes.with_values(
            self._vocabulary.get_indexer(terms.hashes.values)
        )

    def _matches(self, word_ids: Ragged) -> Iterator[tuple[int, _Match]]:
        known_positions = np.flatnonzero(word_ids.values >= 0)
        word_counts = np.bincount(
            word_ids.values[known_positions], minlength=len(self._vocabulary)
        )
        for template_index, pattern in self._patterns:
            if not word_counts[pattern.seeds].any():
                continue
            last_match_end = 0
            for row, seed, start, end in pattern.windows(word_ids, known_positions):
                if seed < last_match_end:
                    continue
                runs = pattern.alignments(
                    word_ids.values, seed, max(start, last_match_end), end
                )
                if matches := {pattern.match(template_index, run) for run in runs}:
                    yield from ((row, match) for match in matches)
                    last_match_end = min(matches).last + 1

    def _describe(self, matches: list[_Match], terms: Spans, row: int) -> list[dict]:
        text = terms.texts[row]
        row_offset = terms.texts.offsets[row]
        byte_spans = np.array(
            [(terms.starts[match.first], terms.ends[match.last]) for match in matches]
        )
        single_text = Ragged(text, np.array([0, len(text)]))
        offsets = character_offsets(
            single_text, np.zeros_like(byte_spans), byte_spans - row_offset
        ).tolist()
        return [
            {
                "license": self._templates[match.template].license,
                "category": self._templates[match.template].category,
                "coverage": match.coverage,
                "start": start,
                "end": end,
            }
            for match, (start, end) in zip(matches, offsets)
        ]


def _count_insertions(pairs: list[Pair]) -> int:
    return pairs[-1][0] + 1 - pairs[0][0] - len(pairs)


def _drop_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    """Greedily select non-overlapping matches and return them from best to worst."""
    selected, covered_positions = [], set()
    for match in sorted(matches):
        positions = range(match.first, match.last + 1)
        if covered_positions.isdisjoint(positions):
            covered_positions.update(positions)
            selected.append(match)
    return selected
