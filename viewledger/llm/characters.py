"""Vectorized Unicode property lookups on batches of valid UTF-8, without decoding to strings."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from viewledger.llm.ragged import Ragged

# Character class bit flags. Punctuation, symbols, marks and control characters have none set.
LETTER, NUMBER, SPACE, UPPER = 1, 2, 4, 8

_CHAR_CLASS_PATTERNS = {
    LETTER: r"\p{L}",
    NUMBER: r"\p{N}",
    SPACE: r"\s",
    UPPER: r"\p{Lu}",
}
_NUM_CODE_POINTS = 0x110000


def byte_flags(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class flags of the character it belongs to."""
    table = _flags_by_code_point()
    flags = np.frombuffer(bytearray(data).translate(table[:256].tobytes()), np.uint8)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = (data[starts] & (0x7F >> width)).astype(np.int64)
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        flags[starts[:, None] + np.arange(width)] = table[code_points][:, None]
    return flags


def is_character_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def character_offsets(
    texts: Ragged, rows: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Convert byte positions in a batch to code point offsets within the given rows."""
    continuations = np.flatnonzero(~is_character_start(texts.values))
    row_starts = texts.offsets[rows]
    skipped = np.searchsorted(continuations, positions) - np.searchsorted(
        continuations, row_starts
    )
    return positions - row_starts - skipped


def lower_ascii(texts: Ragged) -> Ragged:
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return texts.with_values(texts.values + is_upper * np.uint8(ord("a") - ord("A")))


def lower_unicode(texts: Ragged) -> Ragged:
    """Lowercase each character individually, preserving code point offsets."""
    return Ragged.from_binary(pc.utf8_lower(texts.to_binary().view(pa.large_string())))


@cache
def _flags_by_code_point() -> np.ndarray:
    """Build the flag table with the tokenizer's regex engine, as Unicode versions vary by engine."""
    code_points = np.arange(_NUM_CODE_POINTS, dtype="<u4")
    all_chars = (
        code_points[(code_points < 0xD800) | (code_points > 0xDFFF)]
        .tobytes()
        .decode("utf-32-le")
    )
    ranks = {bytes([value]): value for value in range(256)}
    table = np.zeros(_NUM_CODE_POINTS, np.uint8)
    for flag, pattern in _CHAR_CLASS_PATTERNS.items():
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        matched_chars = bytes(encoding.encode_ordinary(all_chars)).decode()
        table[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] |= flag
    return table
