"""Filter out low-quality documents using interpretable rules.

Two base rules always apply: a document is rejected if it has fewer than 10 words, or if more than
20% of its words are in repeated 5-grams. Additional rules are learned from labelled documents as a
decision list, which is evaluated as a single ordered CASE expression over the text statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.decision_lists import Rule, learn_rules
from viewledger.llm.labels import get_binary_labels, sample_labelled_documents
from viewledger.llm.statistics import features, with_statistics

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_bad: int = 5_000,
    max_good: int = 20_000,
) -> list[Rule]:
    """Learn rules that reject documents whose `quality` in `labels` is 0.

    Collects statistics to the driver for at most `max_bad` bad and `max_good` good documents.
    Null labels are ignored and rows are deduplicated. Returns no rules unless both classes are
    present.
    """
    sample = sample_labelled_documents(
        documents, get_binary_labels(labels, "quality"), (max_bad, max_good)
    )
    feature_exprs = features()
    columns = [expr.alias(name) for name, expr in feature_exprs.items()]
    table = (
        with_statistics(sample)
        .select("draw", "label", *columns)
        .toArrow()
        .sort_by("draw")
    )
    is_bad = table["label"].to_numpy() == 0
    return learn_rules({name: table[name].to_numpy() for name in feature_exprs}, is_bad)


def rejection_reason(rules: Sequence[Rule]) -> Column:
    """Return a column describing the first rule a row's statistics match, or null if none does."""
    reason = F.when(_is_too_short(), f"n_words < {MIN_WORDS}")
    reason = reason.when(
        _is_too_repetitive(), f"repeated_word_share > {MAX_REPEATED_PERCENT / 100}"
    )
    feature_exprs = features()
    for rule in rules:
        reason = reason.when(rule.holds(feature_exprs), str(rule))
    return reason


def with_quality_verdicts(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the text statistics, `base_failed`, `kept` and `rejected_by` to every row.

    Null, empty and blank texts have no words, so they fail the base rules.
    """
    reason = rejection_reason(rules)
    quality_cols = {
        "base_failed": _is_too_short() | _is_too_repetitive(),
        "kept": reason.isNull(),
        "rejected_by": reason,
    }
    return with_statistics(documents).withColumns(quality_cols)


def drop_low_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Drop rows rejected by any rule, preserving the original columns."""
    flagged_df = with_quality_verdicts(
        documents.select("text", F.struct("*").alias("row")), rules
    )
    return flagged_df.where("kept").select("row.*")


def _is_too_short() -> Column:
    return F.col("n_words") < MIN_WORDS


def _is_too_repetitive() -> Column:
    return 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
