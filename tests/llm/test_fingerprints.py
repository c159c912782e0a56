import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    jaccard,
    get_physical_plan,
    generate_text,
    shingle_set,
    with_extra_columns,
)
from tests.support import make_df, values
from viewledger.llm.fingerprints import (
    MinHash,
    as_hex,
    compare_revisions,
    with_fingerprints,
)


def estimate_similarities(spark, pairs, minhash=MinHash()) -> np.ndarray:
    df = with_extra_columns(
        make_df(spark, "text string, edited_text string", pairs), "near_edited"
    )
    return np.array(values(compare_revisions(df, minhash), "near_edited"))


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(1024, 1), MinHash(256, 16)], ids=str
)
@pytest.mark.parametrize("words", [12, 150, 2000])
def test_estimates_are_unbiased_regardless_of_empty_bins(spark, minhash, words):
    rng = random.Random(words)
    texts = [generate_text(words, seed) for seed in range(150)]
    pairs = [
        (text, apply_random_edits(text, rng.randint(1, words // 6), rng))
        for text in texts
    ]
    exact_similarities = [jaccard(shingle_set(a), shingle_set(b)) for a, b in pairs]
    errors = estimate_similarities(spark, pairs, minhash) - exact_similarities
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.045


def test_unrelated_short_texts_do_not_match_after_densification(spark):
    assert (
        estimate_similarities(spark, [(f"a{n}", f"b{n}") for n in range(300)]).max()
        < 0.1
    )


def test_similarity_of_normalized_empty_and_extended_texts(spark):
    long_text = generate_text(30_000, 1)
    extended_text = f"{long_text} {generate_text(30_000, 2)}"
    pairs = [
        ("A b\tc", "a  B\nc "),
        (None, " "),
        ("", "word"),
        (long_text, extended_text),
    ]
    same, both_empty, one_empty, extended = estimate_similarities(spark, pairs)
    assert (same, both_empty) == (1, 1) and one_empty < 0.1 and 0.4 < extended < 0.6


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    result_df = with_fingerprints(
        with_extra_columns(odd_documents, "fingerprint", "a.b")
    )
    assert result_df.columns == [*odd_documents.columns, "fingerprint", "a.b"]
    assert "Exchange" not in get_physical_plan(result_df)
    rows = values(result_df.select("doc_id", as_hex("fingerprint").alias("hex")))
    assert [len(hex_digest) for _, hex_digest in rows] == [256] * len(EDGE_CASE_ROWS)
    by_id = dict(rows)
    assert by_id[1] == by_id[2] == by_id[3] != by_id[4] and by_id[7] == by_id[-8]
    assert with_fingerprints(no_documents).collect() == []


def test_similarity_is_null_for_null_fingerprint(odd_documents):
    similarity = MinHash().similarity("fingerprint", F.lit(None).cast("array<bigint>"))
    assert with_fingerprints(odd_documents).select(similarity).first()[0] is None


def test_rejects_fingerprint_size_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        MinHash(bins=10)
