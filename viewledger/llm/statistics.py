"""Language-agnostic text statistics: counts and ratios that describe writing style."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.batches import Columns, compute_arrow_columns, utf8
from viewledger.llm.characters import (
    LETTER,
    NUMBER,
    UPPER,
    byte_flags,
    is_character_start,
)
from viewledger.llm.ragged import Ragged, concat_ranges
from viewledger.llm.words import (
    SHINGLE_WORDS,
    Spans,
    is_word_byte,
    mix64,
    hash_word_windows,
)

COUNTS = {
    "n_words": "words, separated by ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that occur more than once",
    "n_lines": "lines with a word",
    "n_letters": "letters",
    "n_capitals": "upper-case letters",
    "n_digits": "digits and other numerals",
    "n_punctuation": "code points in words that are neither letters nor numerals",
    "n_distinct_words": "different words, counted anew every 100 words",
    "n_echo_words": "words that equal the word before",
    "n_letterless_words": "words without a letter",
}

# Maps each ratio to its (numerator, denominator) columns.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "lines_per_word": ("n_lines", "n_words"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "capital_share": ("n_capitals", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
}
# Count distinct words per segment, because a whole text's type-token ratio falls with its length.
_SEGMENT_WORDS = 100
_IS_SYMBOL = bytes(value in b"#*$%&|<>" for value in range(256))


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add the `COUNTS` columns without a shuffle. All counts are 0 for null and blank texts."""
    schema = ", ".join(f"{name} bigint" for name in COUNTS)
    return documents.withColumns(compute_arrow_columns(utf8("text"), _count, schema))


def features() -> dict[str, Column]:
    """Return the model feature columns: the word count and the ratios, treating 0 / 0 as 0."""
    ratios = {
        name: F.col(num) / F.greatest(den, F.lit(1))
        for name, (num, den) in _RATIOS.items()
    }
    return {"n_words": F.col("n_words").cast("double"), **ratios}


def _count(texts: Ragged) -> Columns:
    data = texts.values
    in_word = is_word_byte(data)
    is_char_start = is_character_start(data)
    flags = byte_flags(data) * is_char_start
    is_letter = flags & LETTER > 0
    word_spans = Spans.of_runs(texts, in_word)
    line_spans = Spans.of_runs(texts, data != ord("\n"))
    words = word_spans.hashes
    lines = line_spans.hashes.where(line_spans.contain(in_word))
    scoped_hashes = _scope_hashes_by_text(words).to_numpy()
    return {
        "n_words": words.lengths,
        "word_chars": texts.sums(in_word & is_char_start),
        "n_symbols": texts.sums(
            np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool)
        ),
        "n_dup_lines": lines.lengths - lines.as_sets().lengths,
        "n_repeat_words": words.sums(_repeated_window_mask(words)),
        "n_lines": lines.lengths,
        "n_letters": texts.sums(is_letter),
        "n_capitals": texts.sums(flags & UPPER > 0),
        "n_digits": texts.sums(flags & NUMBER > 0),
        "n_punctuation": texts.sums(
            in_word & is_char_start & (flags & (LETTER | NUMBER) == 0)
        ),
        "n_distinct_words": _count_distinct_per_segment(words),
        "n_echo_words": words.sums(
            np.diff(scoped_hashes, prepend=~scoped_hashes[:1]) == 0
        ),
        "n_letterless_words": words.sums(~word_spans.contain(is_letter)),
    }


def _scope_hashes_by_text(hashes: Ragged) -> pd.Index:
    """Salt each hash with its row index so that hashes match only within the same text."""
    return pd.Index(mix64(hashes.values, hashes.row_of_value))


def _count_distinct_per_segment(words: Ragged) -> np.ndarray:
    n_segments = -(-words.lengths // _SEGMENT_WORDS)
    segment_indices = concat_ranges(np.zeros_like(n_segments), n_segments)
    starts = (
        np.repeat(words.offsets[:-1], n_segments) + segment_indices * _SEGMENT_WORDS
    )
    counts = (
        Ragged(words.values, np.append(starts, len(words.values))).as_sets().lengths
    )
    return Ragged.from_lengths(counts, n_segments).sums(counts)


def _repeated_window_mask(words: Ragged) -> np.ndarray:
    windows = hash_word_windows(words, SHINGLE_WORDS)
    repeated = np.flatnonzero(_scope_hashes_by_text(windows).duplicated(keep=False))
    window_starts = (
        repeated + (words.offsets - windows.offsets)[windows.row_of_value[repeated]]
    )
    mask = np.zeros(len(words.values), bool)
    mask[window_starts[:, None] + np.arange(SHINGLE_WORDS)] = True
    return mask
