"""Small test corpora and pure Python reference implementations of the corpus operators."""

import base64
import random
import re
from functools import cache
from pathlib import Path

import tiktoken
from pyspark.sql import functions as F

from tests.support import make_df
from viewledger.llm.pretokens import SPLIT_PATTERN
from viewledger.llm.ragged import Ragged
from viewledger.llm.vocabulary import get_tokenizer_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

_SYLLABLES = "ba ke mi no ru sa te vi lo da fé gö hu ji pa".split()


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def row(doc_id, text, source="a") -> tuple:
    return doc_id, text, None, source, None if text is None else len(text)


# Covers nulls in every column; empty, blank and very long texts; and duplicate texts and rows.
EDGE_CASE_ROWS = [
    row(1, None),
    row(2, ""),
    row(3, " \t\r\n\x0b\x0c"),
    row(4, "one"),
    row(5, generate_text(60_000, 5), "b"),
    row(6, generate_text(40, 6), None),
    row(7, generate_text(40, 7)),
    row(7, generate_text(40, 7)),
    row(-8, generate_text(40, 7), "B"),
    row(None, generate_text(30, 9)),
    row(2**62, "İß 漢字 é 🙂\x00 it's <|endoftext|> \n"),
    row(12, "z" * 20_001),
]


def documents(spark, rows):
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_extra_columns(df, *names):
    """Append a column with the literal value "extra" for each given name."""
    return df.select("*", *[F.lit("extra").alias(name) for name in names])


def batch(texts) -> Ragged:
    return Ragged.from_bytes([(text or "").encode() for text in texts])


def split_on_whitespace(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text, width=5) -> set[tuple]:
    words = split_on_whitespace((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.randrange(50)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


@cache
def library_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
