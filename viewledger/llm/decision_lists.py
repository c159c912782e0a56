"""Decision list learning by sequential covering (IREP: Fürnkranz and Widmer 1994).

Each threshold rule is grown on two thirds of the uncovered rows using FOIL information gain, and
pruned on the remaining third. Rules predict the positive class; unmatched rows are negative.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np

# Minimum precision of a rule on the rows it covers.
_MIN_PRECISION = 0.7
# Number of grow/prune folds. Learning stops after this many consecutive splits yield no rule.
_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def learn_rules(features: Mapping[str, np.ndarray], labels: np.ndarray) -> list[Rule]:
    """Learn an ordered list of rules covering the positive rows; empty if a class is missing."""
    rules, failures = [], 0
    uncovered = np.ones(len(labels), bool)
    while failures < _FOLDS and (uncovered & labels).any():
        prune_mask = _select_fold(uncovered & labels, failures) | _select_fold(
            uncovered & ~labels, failures
        )
        conditions = _grow_rule(features, labels, uncovered & ~prune_mask)
        rule = (
            _prune_rule(conditions, features, labels, prune_mask)
            if conditions
            else None
        )
        if rule and _should_keep_rule(rule, features, labels, uncovered):
            rules.append(rule)
            uncovered = uncovered & ~rule.holds(features)
            failures = 0
        else:
            failures += 1
    return rules


def _should_keep_rule(
    rule: Rule, features: Mapping[str, np.ndarray], labels: np.ndarray, mask: np.ndarray
) -> bool:
    """Return whether a rule meets the precision threshold and reduces total description length."""
    covered_labels = labels[mask & rule.holds(features)]
    if covered_labels.mean() < _MIN_PRECISION:
        return False
    bits_saved = covered_labels.sum() * np.log2(
        covered_labels.mean() / labels[mask].mean()
    )
    return bits_saved > len(rule.conditions) * np.log2(
        len(features) * np.count_nonzero(mask)
    )


def _select_fold(mask: np.ndarray, fold: int) -> np.ndarray:
    return mask & (np.cumsum(mask) % _FOLDS == fold)


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until no negatives are covered or no gain remains."""
    conditions = []
    while (mask & labels).any() and (mask & ~labels).any():
        splits = [
            _find_best_split(name, features[name][mask], labels[mask])
            for name in features
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        mask = mask & condition.holds(features)
    return conditions


def _find_best_split(
    feature_name: str, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the gain, margin and condition for a feature's best threshold.

    Candidate thresholds are midpoints between consecutive distinct values. The margin is that gap
    divided by the feature's standard deviation, and breaks ties between features with equal gain.
    """
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, 0.0, None
    rows_below = np.cumsum(np.bincount(value_indices))[:-1]
    positives_below = np.cumsum(np.bincount(value_indices, labels))[:-1]
    num_covered = np.stack([rows_below, len(values) - rows_below])
    true_positives = np.stack([positives_below, labels.sum() - positives_below])
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / num_covered / labels.mean()
    )
    above, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    low, high = unique_values[split_idx : split_idx + 2]
    condition = Condition(feature_name, bool(above), float((low + high) / 2))
    return round(gains[above, split_idx], 9), (high - low) / values.std(), condition


def _prune_rule(
    conditions: list[Condition],
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    mask: np.ndarray,
) -> Rule:
    """Return the shortest rule prefix with the best score on the held-out pruning set."""

    def score(rule: Rule) -> int:
        covered = mask & rule.holds(features)
        return np.count_nonzero(covered & labels) - np.count_nonzero(covered & ~labels)

    return max(
        (Rule(tuple(conditions[: end + 1])) for end in range(len(conditions))),
        key=score,
    )
