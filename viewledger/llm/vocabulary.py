"""Byte-level BPE vocabularies loaded from published tokenizer files."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd

from viewledger.llm.ragged import Ragged, lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

_NO_MERGE = np.iinfo(np.int32).max
# Limit the batch size: a merge step uses about 50 times the memory of its input sequences.
_MERGE_BYTES = 1 << 18


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """BPE tokens and ranked merge rules, small enough (a few megabytes) to ship with a job.

    A pair always ranks after the merges that produce its left and right tokens, so all
    occurrences of a sequence's lowest-ranked pair can be merged in one step.
    """

    tokens: Ragged
    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    special_tokens: tuple[bytes, ...] = ()

    def merge(self, pieces: Ragged) -> Ragged:
        """Encode non-empty byte sequences as token ids using vectorised BPE merges.

        Each step merges the lowest-ranked pair of every sequence and removes finished sequences
        from the working arrays. A sequence takes one step per distinct merge.
        """
        return Ragged.stack(
            [self._merge_together(batch) for batch in pieces.slices(_MERGE_BYTES)]
        )

    def _merge_together(self, pieces: Ragged) -> Ragged:
        symbols = self.byte_ids[pieces.values]
        lengths = pieces.lengths
        rows = np.arange(len(pieces))
        ranks = np.empty(len(symbols), np.int32)
        changed = np.ones(len(symbols), bool)
        finished = [Ragged.from_lengths(symbols[:0], lengths[:0])]
        finished_rows = [rows[:0]]
        while len(rows):
            offsets = lengths_to_offsets(lengths)
            stale_idx = np.flatnonzero(changed[:-1] | changed[1:])
            ranks[stale_idx] = self._ranks(symbols[stale_idx], symbols[stale_idx + 1])
            ranks[offsets[1:] - 1] = _NO_MERGE

            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = min_ranks != _NO_MERGE
            keep_mask = target_ranks != _NO_MERGE
            finished.append(
                Ragged.from_lengths(symbols[~keep_mask], lengths[~is_active])
            )
            finished_rows.append(rows[~is_active])

            merge_idx = _drop_overlapping_merges(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[merge_idx] = self.merged_ids[ranks[merge_idx]]
            changed = np.zeros(len(symbols), bool)
            changed[merge_idx], keep_mask[merge_idx + 1] = True, False
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            changed = changed[keep_idx]
            lengths = (lengths - np.diff(np.searchsorted(merge_idx, offsets)))[
                is_active
            ]
            rows = rows[is_active]
        return Ragged.stack(finished).take(
            np.argsort(np.concatenate(finished_rows), kind="stable")
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_idx = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return self.pair_ranks[pair_idx]


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("pass the tokenizer folder, or name it in TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def read_rank_file(path: str) -> Vocabulary:
    """Read a tiktoken file. Each line holds a Base64 token and its rank, which is also its id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    token_to_id = {base64.b64decode(token): int(rank) for token, rank in lines}

    def precedes_rank(subtoken: bytes, rank: int) -> bool:
        return len(subtoken) == 1 or token_to_id.get(subtoken, rank) < rank

    merges = [
        (token[:split_idx], token[split_idx:], rank)
        for token, rank in token_to_id.items()
        for split_idx in range(1, len(token))
        if precedes_rank(token[:split_idx], rank)
        and precedes_rank(token[split_idx:], rank)
    ]
    vocabulary = _build_vocabulary(token_to_id, merges)
    # If every token is reachable through these merges, the omitted pairs are never adjacent.
    if (
        vocabulary.merge(Ragged.from_bytes(list(filter(None, token_to_id)))).lengths
        != 1
    ).any():
        raise ValueError(
            f"{path} has tokens that tokens of lower rank do not merge into"
        )
    return vocabulary


def read_tokenizer_json(path: str) -> Vocabulary:
    """Read a plain byte-level BPE tokenizer in the format of the `tokenizers` library."""
    config = json.loads(Path(path).read_text("utf-8"))
    if not _is_plain_byte_bpe(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    byte_decoder = _unicode_to_byte_map()

    def to_bytes(token: str) -> bytes:
        return token.translate(byte_decoder).encode("latin-1")

    model = config["model"]
    special_tokens = [token["content"] for token in config["added_tokens"]]
    token_to_id = {
        to_bytes(token): idx
        for token, idx in model["vocab"].items()
        if token not in special_tokens
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [
        (to_bytes(left), to_bytes(right), rank)
        for rank, (left, right) in enumerate(pairs)
    ]
    merge_ranks = {left + right: rank for left, right, rank in merges}
    if any(
        merge_ranks.get(subtoken, -1) >= rank
        for *pair, rank in merges
        for subtoken in pair
    ):
        raise ValueError(f"{path} has merges that rank before those of their halves")
    return _build_vocabulary(
        token_to_id, merges, tuple(token.encode() for token in special_tokens)
    )


def _build_vocabulary(
    token_to_id: dict[bytes, int],
    merges: list[tuple[bytes, bytes, int]],
    special_tokens: tuple[bytes, ...] = (),
) -> Vocabulary:
    id_to_token = {idx: token for token, idx in token_to_id.items()}
    ranks = [rank for _, _, rank in merges]
    merged_ids = np.zeros(max(ranks, default=0) + 1, TOKEN_ID_DTYPE)
    merged_ids[ranks] = [token_to_id[left + right] for left, right, _ in merges]
    return Vocabulary(
        tokens=Ragged.from_bytes(
            [id_to_token.get(idx, b"") for idx in range(max(id_to_token) + 1)]
        ),
        byte_ids=np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], TOKEN_ID_DTYPE
        ),
        pairs=pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right, _ in merges],
            dtype="int64",
        ),
        # Unknown pairs get index -1, which selects the trailing sentinel.
        pair_ranks=np.array([*ranks, _NO_MERGE], np.int32),
        merged_ids=merged_ids,
        special_tokens=special_tokens,
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["normalizer"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def _unicode_to_byte_map() -> dict[int, int]:
    """Map code points from U+0100 to the bytes they encode: space and non-printable Latin-1."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, 0x100))


def _drop_overlapping_merges(merge_idx: np.ndarray) -> np.ndarray:
    """Keep every other merge position, from the left, in each adjacent run such as "aaaa"."""
    is_adjacent = np.diff(merge_idx, prepend=-2) == 1
    if not is_adjacent.any():
        return merge_idx
    run_starts = np.maximum.accumulate(np.where(is_adjacent, 0, merge_idx))
    return merge_idx[(merge_idx - run_starts) % 2 == 0]
