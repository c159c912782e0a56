import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    row,
    with_extra_columns,
)
from tests.support import make_df, read_rows, values
from viewledger.llm import jobs
from viewledger.llm.crf import Terms, forward_backward, train_tagger
from viewledger.llm.ragged import Ragged
from viewledger.llm.toxicity import drop_toxic, train_toxicity, with_toxicity

# Made-up insults.
INSULTS = ["grobnik", "zlörp", "wuxface", "wuxhead", "wuxbag"]


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(80, seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        row(100 + n, generate_text(80, n) if n % 8 else make_toxic_text(n))
        for n in range(320)
    ]
    labels = [(100 + n, None, int(n % 8 == 0)) for n in range(320)]
    edge_case_labels = [
        (1, 0, 0),
        (2, 0, 1),
        (4, 0, None),
        (None, 0, 1),
        *[(7, 0, 0)] * 2,
        (99, 0, 1),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows + EDGE_CASE_ROWS), "label", "toxic", "draw"
    )
    return train_toxicity(
        docs_df, make_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


@given(
    st.lists(st.lists(st.floats(-9, 9), max_size=6), min_size=1, max_size=3),
    st.floats(-6, 6),
)
def test_marginals_match_brute_force_enumeration(chains, coupling):
    unary_marginals, pairwise_marginals = [], []
    for scores in filter(None, chains):
        tags = np.array(list(product((0, 1), repeat=len(scores))))
        positive_pairs = tags * np.pad(tags[:, 1:], ((0, 0), (0, 1)))
        weights = np.exp(tags @ scores + coupling * positive_pairs.sum(axis=1))
        unary_marginals += list(weights @ tags / weights.sum())
        pairwise_marginals += list(weights @ positive_pairs / weights.sum())
    scores = Ragged.from_lengths(
        np.array(sum(chains, []), float), list(map(len, chains))
    )
    assert np.allclose(
        forward_backward(scores, coupling),
        [unary_marginals, pairwise_marginals],
        atol=1e-7,
    )


def test_tagger_learns_from_last_text_in_large_sample():
    lengths = [16_000] * 410
    features = np.array([[1], [2]], np.uint64)
    term_ids = np.zeros(sum(lengths), np.int64)
    term_ids[-16_000::10] = 1
    tagger = train_tagger(
        Terms(Ragged.from_lengths(term_ids, lengths), features), term_ids == 1
    )
    [weight] = tagger.weights
    assert weight > 1


def test_detects_toxic_spans_at_end_of_short_and_long_texts(spark, model):
    suffix = f"🙂 ZLÖRP, {generate_text(9, 901)} Grobnik! ba wuxbag"
    texts = [f"{generate_text(n_words, 900)} {suffix}" for n_words in (20, 30_000)]
    for doc in with_toxicity(
        documents(spark, [row(1, text) for text in texts]), model
    ).collect():
        span_texts = [doc.text[span.start : span.end] for span in doc.spans]
        assert span_texts == ["ZLÖRP", "Grobnik", "wuxbag"]
        assert doc.score > 0.5


def test_drops_unseen_toxic_documents(spark, model):
    rows = [
        row(n, make_toxic_text(n) if n % 2 else generate_text(80, n))
        for n in range(1000, 1100)
    ]
    filtered_df = drop_toxic(documents(spark, rows), model)
    assert values(filtered_df, "doc_id") == list(range(1000, 1100, 2))


def test_learns_toxic_phrase_of_benign_words_from_annotated_spans(spark):
    phrase, rows, labels = "soggy old turnip", [], []
    for n in range(200):
        prefix = generate_text(12, n) + " é "
        middle = (
            phrase
            if n % 4 == 0
            else f"soggy {generate_text(3, n)} old {generate_text(3, -n)} turnip"
        )
        rows.append(row(n, f"{prefix}{middle} {generate_text(12, n + 500)}"))
        labels.append(
            (
                n,
                int(n % 4 == 0),
                None if n % 4 else [(len(prefix), len(prefix + phrase))],
            )
        )
    schema = "doc_id bigint, toxic int, spans array<struct<start int, end int>>"
    model = train_toxicity(
        documents(spark, rows), spark.createDataFrame(labels, schema)
    )
    test_rows = [
        row(1, f"ba ke {phrase} mi"),
        row(2, "ba soggy ke mi old no ru turnip sa"),
    ]
    toxic, non_toxic = with_toxicity(documents(spark, test_rows), model).collect()
    assert [toxic.text[span.start : span.end] for span in toxic.spans] == [phrase]
    assert non_toxic.spans == [] and non_toxic.score < 0.3 < toxic.score


def test_toxicity_handles_edge_cases(odd_documents, no_documents, model):
    docs_df = with_extra_columns(odd_documents, "score", "spans")
    scored = with_toxicity(docs_df, model).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= doc.score < 0.3 for doc in scored
    )
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()
    assert with_toxicity(no_documents, model).collect() == []


def test_model_trained_on_empty_data_drops_no_rows(spark, odd_documents, no_documents):
    model = train_toxicity(no_documents, make_df(spark, LABELS_SCHEMA, []))
    assert drop_toxic(odd_documents, model).count() == len(EDGE_CASE_ROWS)


def test_text_over_byte_limit_is_excluded_from_training_but_scored(spark):
    rows = [
        row(n, generate_text(80, n) if n % 8 else make_toxic_text(n))
        for n in range(160)
    ]
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, None, int(n % 8 == 0)) for n in range(-8, 160)]
    )
    oversized_df = documents(
        spark, [row(-8, f"{generate_text(20_000, 1)} {make_toxic_text(1)}")]
    )
    model_with_oversized, baseline_model = (
        train_toxicity(docs_df, labels, max_bytes=200_000)
        for docs_df in (
            documents(spark, rows).union(oversized_df).repartition(3),
            documents(spark, rows),
        )
    )
    assert model_with_oversized.curve.tolist() == baseline_model.curve.tolist()
    assert drop_toxic(oversized_df, model_with_oversized).isEmpty()


def test_held_out_accuracy(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = {doc["doc_id"]: doc["toxic"] for doc in read_rows(folder, "labels")}
    scored = jobs.toxicity_scores(spark, folder).where("held_out").collect()
    outcomes = [
        (labels[doc.doc_id], doc.predicted) for doc in scored if doc.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        outcomes.count((1, 0)) < 0.06 * true_positives
        and outcomes.count((0, 1)) < 0.06 * true_positives
    )
