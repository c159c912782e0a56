"""Tests for text statistics and the quality rules and classifier trained on them."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    row,
    with_extra_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows, make_df, read_rows, values
from viewledger.llm import jobs
from viewledger.llm.decision_lists import Condition, Rule, learn_rules
from viewledger.llm.labels import get_binary_labels, sample_labelled_documents
from viewledger.llm.quality_classifier import (
    FourierFeatureMap,
    isotonic_regression,
    train_quality_classifier,
    with_quality_scores,
)
from viewledger.llm.quality_rules import (
    drop_low_quality,
    learn_quality_rules,
    with_quality_verdicts,
)
from viewledger.llm.statistics import COUNTS, with_statistics

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
UPPERCASE_RULE = Rule((Condition("capital_share", True, 0.5),))


def expected_base_counts(text) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated = {start + offset for start in starts for offset in range(5)}
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Return documents (every fifth in uppercase) and labels, both with edge-case rows added."""
    rows = [
        row(100 + n, generate_text(50, n) if n % 5 else generate_text(50, n).upper())
        for n in range(200)
    ]
    labels = [(100 + n, int(n % 5 > 0), None) for n in range(100)]
    labels += [(1, 0, 0), (4, None, 0), (None, 0, 0), (7, 1, 0), (7, 0, 0), (99, 0, 0)]
    docs_df = with_extra_columns(
        documents(spark, rows + EDGE_CASE_ROWS), "label", "quality", "vector", "score"
    )
    return docs_df, make_df(spark, LABELS_SCHEMA, labels)


def test_base_counts_match_reference_implementation(spark):
    rng = np.random.default_rng(1)
    fragments = ["a ", "a ", "a ", "b ", "A ", "\n", "\n", "\r\n", " ", "é#", "<", " "]
    texts = ["".join(rng.choice(fragments, rng.integers(40))) for _ in range(1500)]
    rows = [row(n, text) for n, text in enumerate(texts)] + EDGE_CASE_ROWS
    stats_df = with_statistics(documents(spark, rows))
    assert values(stats_df, *BASE_COUNT_COLUMNS) == [
        expected_base_counts(doc[1]) for doc in rows
    ]


def test_additional_count_columns(spark):
    stats_df = with_statistics(
        documents(spark, [row(1, "Éa 12 x x\n\n-- x"), row(2, "x")])
    )
    other_columns = [name for name in COUNTS if name not in BASE_COUNT_COLUMNS]
    assert values(stats_df, *other_columns) == [
        (2, 5, 1, 2, 2, 4, 1, 2),
        (1, 1, 0, 0, 0, 1, 0, 0),
    ]


def test_distinct_word_ratio_is_stable_across_text_lengths(spark):
    stats_df = with_statistics(
        documents(spark, [row(n, generate_text(n, 1)) for n in (500, 50_000)])
    )
    short_ratio, long_ratio = (
        doc.n_distinct_words / doc.n_words for doc in stats_df.collect()
    )
    assert long_ratio == pytest.approx(short_ratio, abs=0.05)


def test_sequential_covering_recovers_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    x_train, x_test = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))

    def true_labels(x):
        return (x["a"] > 0.8) | ((x["b"] <= 0.3) & (x["c"] > 0.6))

    rules = learn_rules(x_train, true_labels(x_train) ^ (rng.random(4000) < 0.02))
    predicted = np.any([rule.holds(x_test) for rule in rules], axis=0)
    assert (predicted == true_labels(x_test)).mean() > 0.99
    assert len(rules) <= 4 and sum(len(rule.conditions) for rule in rules) <= 10
    assert learn_rules(x_train, rng.random(4000) < 0.2) == []


def test_first_matching_rule_sets_rejection_reason(spark):
    repeated_ngram = "a b c d e " * 2
    texts = [
        generate_text(9, 1).upper(),
        generate_text(10, 1),
        generate_text(10, 1).upper(),
    ]
    texts += [
        repeated_ngram + generate_text(40, 1),
        repeated_ngram + generate_text(39, 1),
    ]
    verdicts_df = with_quality_verdicts(
        documents(spark, [row(1, text) for text in texts]), [UPPERCASE_RULE]
    )
    assert values(verdicts_df, "base_failed", "kept", "rejected_by") == [
        (True, False, "n_words < 10"),
        (False, True, None),
        (False, False, "capital_share > 0.5"),
        (False, True, None),
        (True, False, "repeated_word_share > 0.2"),
    ]
    assert get_physical_plan(verdicts_df).count("evaluate(") == 1


def test_drop_low_quality_handles_edge_cases(odd_documents, no_documents):
    docs_df = with_extra_columns(odd_documents, "kept", "n_words", "row", "a.b")
    filtered_df = drop_low_quality(docs_df, [UPPERCASE_RULE])
    assert filtered_df.collect() == [
        doc for doc in docs_df.collect() if len(split_on_whitespace(doc.text)) >= 10
    ]
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and get_physical_plan(filtered_df).count("evaluate(") == 1
    )
    assert drop_low_quality(no_documents, [UPPERCASE_RULE]).collect() == []


def test_samples_are_bounded_and_independent_of_partitioning(examples):
    docs_df, labels = examples
    labels = get_binary_labels(labels, "quality")
    sample = sample_labelled_documents(docs_df, labels, (5, 30)).collect()
    assert Counter(doc.label for doc in sample) == {0: 5, 1: 30}
    assert_same_rows(
        sample_labelled_documents(docs_df.repartition(3), labels, (5, 30)), sample
    )


def test_rules_and_classifier_handle_edge_cases_and_generalise(examples):
    docs_df, labels = examples
    stats_df = with_statistics(docs_df)
    scored_df = with_quality_scores(
        stats_df, train_quality_classifier(stats_df, labels)
    )
    rows = with_quality_verdicts(
        scored_df, learn_quality_rules(docs_df, labels)
    ).collect()
    assert len(rows) == docs_df.count() and all(0 <= doc.score <= 1 for doc in rows)
    for doc in rows[100:200]:
        assert doc.kept == (doc.score >= 0.5) == (doc.doc_id % 5 > 0)


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(6, 1, 0), (7, 1, 0)], 1.0)])
def test_training_with_empty_or_single_class_labels(
    spark, odd_documents, no_documents, labels, score
):
    labels = make_df(spark, LABELS_SCHEMA, labels)
    stats_df = with_statistics(odd_documents)
    assert learn_quality_rules(odd_documents, labels) == []
    model = train_quality_classifier(stats_df, labels)
    assert set(values(with_quality_scores(stats_df, model), "score")) == {score}
    assert with_quality_scores(with_statistics(no_documents), model).collect() == []


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatureMap(np.zeros(3), np.ones(3), rng.normal(size=(3, 5000)))(
        points
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.05


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(5, 9)), min_size=1, max_size=9)
)
def test_isotonic_regression_matches_max_min_formula(bins):
    totals, counts = np.array(bins).T

    def mean(first, last):
        return totals[first : last + 1].sum() / counts[first : last + 1].sum()

    indices = range(len(bins))
    expected = [
        max(
            min(mean(first, last) for last in indices[i:]) for first in indices[: i + 1]
        )
        for i in indices
    ]
    assert np.allclose(isotonic_regression(totals, counts), expected)


def test_quality_jobs_match_reference_counts_and_labels(spark, sample_dir):
    labels = {doc["doc_id"]: doc["quality"] for doc in read_rows(sample_dir, "labels")}
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")}
    verdicts = jobs.quality_verdicts(spark, sample_dir).collect()
    expected = {doc_id: expected_base_counts(text) for doc_id, text in texts.items()}
    assert {doc.doc_id: doc[1:6] for doc in verdicts} == expected
    eval_rows = [
        doc for doc in verdicts if doc.doc_id in labels and not doc.base_failed
    ]
    assert np.mean([doc.kept == labels[doc.doc_id] for doc in eval_rows]) > 0.98

    scored = jobs.quality_scores(spark, sample_dir).where("held_out").collect()
    errors = [doc.score - labels[doc.doc_id] for doc in scored if doc.doc_id in labels]
    assert len(errors) > 100 and np.mean(np.square(errors)) < 0.02
