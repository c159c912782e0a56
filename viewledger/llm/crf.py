"""A binary linear-chain conditional random field (CRF), vectorized over batches of texts.

The score of a tag sequence is the sum of its tagged terms' scores, plus a transition weight
(`coupling`) for each adjacent tagged pair. A term's score is a bias plus its feature weights. The
features are the term itself and its proper prefixes of 3 to 8 bytes, which let the model
generalize to unseen inflections and compounds.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from viewledger.llm.ragged import Ragged
from viewledger.llm.words import LOW_BYTE_MASKS, Spans, mix64

_STEM_BYTE_LENGTHS = np.arange(3, 9)
NO_FEATURE = np.uint64(0)

# Relative convergence tolerance for message passing.
_TOLERANCE = 1e-9
_MAX_LOG_ODDS = 60.0

_TRAINING_STEPS = 400
_MIN_EPOCHS = 2
_TERMS_PER_STEP = 16_000
_LEARNING_RATE = 1.0
_PRIOR_VARIANCE = 50.0


@dataclass(frozen=True, eq=False)
class Terms:
    """Texts encoded as rows of term IDs, with a row of feature hashes per distinct term."""

    numbers: Ragged
    features: np.ndarray

    @classmethod
    def of(cls, spans: Spans) -> "Terms":
        term_ids, hashes = pd.factorize(spans.hashes.values)
        span_idx = np.empty(len(hashes), np.int64)
        span_idx[term_ids] = np.arange(len(term_ids))
        stems = mix64(
            spans.heads[span_idx, None] & LOW_BYTE_MASKS[_STEM_BYTE_LENGTHS],
            -_STEM_BYTE_LENGTHS,
        )
        stems[spans.lengths[span_idx, None] <= _STEM_BYTE_LENGTHS] = NO_FEATURE
        return cls(spans.hashes.with_values(term_ids), np.column_stack([hashes, stems]))

    def followed_by(self, other: "Terms") -> "Terms":
        """Concatenate with `other`, remapping its term IDs into a shared vocabulary."""
        term_ids = pd.Index(self.features[:, 0]).get_indexer(other.features[:, 0])
        unseen = np.flatnonzero(term_ids < 0)
        term_ids[unseen] = len(self.features) + np.arange(len(unseen))
        remapped = other.numbers.with_values(term_ids[other.numbers.values])
        features = np.concatenate([self.features, other.features[unseen]])
        return Terms(Ragged.stack([self.numbers, remapped]), features)


@dataclass(frozen=True, eq=False)
class CrfTagger:
    features: pd.Index
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, terms: Terms) -> Ragged:
        """Return the marginal probability that each term is tagged, given its full text."""
        scores = self.bias + np.append(self.weights, 0)[
            _lookup_feature_indices(self.features, terms)
        ].sum(axis=1)
        probs = [
            forward_backward(chunk.with_values(scores[chunk.values]), self.coupling)[0]
            for chunk in terms.numbers.slices(_TERMS_PER_STEP)
        ]
        return terms.numbers.with_values(np.concatenate(probs))


def forward_backward(scores: Ragged, coupling: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals P(i is tagged) and P(i and i + 1 are tagged) for each position i."""
    odds = np.exp(np.clip(scores.values, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    pair_potential = np.exp(coupling)
    has_previous = np.ones(len(odds) + 1, bool)
    has_previous[scores.offsets] = False
    forward = _compute_forward_messages(odds, pair_potential, has_previous)
    backward = _compute_forward_messages(
        odds[::-1], pair_potential, has_previous[::-1]
    )[::-1]

    fwd_odds = odds * forward
    bwd_odds = odds * backward
    joint = fwd_odds[:-1] * bwd_odds[1:] * pair_potential
    pair_probs = np.zeros(len(odds))
    pair_probs[:-1] = (
        has_previous[1:-1] * joint / (1 + fwd_odds[:-1] + bwd_odds[1:] + joint)
    )
    marginal_odds = fwd_odds * backward
    return marginal_odds / (1 + marginal_odds), pair_probs


def train_tagger(terms: Terms, is_tagged: np.ndarray) -> CrfTagger:
    """Train a CRF with AdaGrad, maximizing the likelihood of the tags under a Gaussian prior.

    Only features that occur in tagged terms are used. Training runs for at least two epochs.
    """
    tagged_features = np.unique(
        terms.features[np.unique(terms.numbers.values[is_tagged])]
    )
    features = pd.Index(tagged_features[tagged_features != NO_FEATURE])
    feature_indices = _lookup_feature_indices(features, terms)
    has_known_feature = (feature_indices < len(features)).any(axis=1)
    batches = zip(
        terms.numbers.slices(_TERMS_PER_STEP),
        terms.numbers.with_values(is_tagged).slices(_TERMS_PER_STEP),
    )
    batches = [
        (term_ids, tags.values, _count_adjacent_tagged_pairs(tags))
        for term_ids, tags in batches
    ]

    # Parameter layout: feature weights, a constant 0 for unknown features, bias, coupling.
    prior_mean = np.zeros(len(features) + 3)
    prior_mean[-2] = np.log((is_tagged.sum() + 1e-6) / (len(is_tagged) + 1))
    parameters = prior_mean.copy()
    squared_grad_sum = np.full(len(prior_mean), 1e-2)
    num_steps = max(_TRAINING_STEPS, _MIN_EPOCHS * len(batches))
    for step in range(num_steps if len(features) else 0):
        term_ids, tags, observed_pairs = batches[step % len(batches)]
        active_positions = np.flatnonzero(has_known_feature[term_ids.values])
        active_features = feature_indices[term_ids.values[active_positions]]
        scores = np.full(len(tags), parameters[-2])
        scores[active_positions] += parameters[active_features].sum(axis=1)
        probs, pair_probs = forward_backward(
            term_ids.with_values(scores), parameters[-1]
        )

        residuals = tags - probs
        gradient = (prior_mean - parameters) / (_PRIOR_VARIANCE * len(batches))
        np.add.at(gradient, active_features, residuals[active_positions, None])
        gradient[-3] = 0
        gradient[-2:] += residuals.sum(), observed_pairs - pair_probs.sum()
        squared_grad_sum += gradient**2
        parameters += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return CrfTagger(
        features, parameters[:-3], float(parameters[-2]), float(parameters[-1])
    )


def _lookup_feature_indices(features: pd.Index, terms: Terms) -> np.ndarray:
    """Return the indices of each term's features. Unknown features map to `len(features)`."""
    indices = features.get_indexer(terms.features.ravel()) % (len(features) + 1)
    return indices.reshape(terms.features.shape)


def _count_adjacent_tagged_pairs(tags: Ragged) -> int:
    same_text = tags.row_of_value[1:] == tags.row_of_value[:-1]
    return np.count_nonzero(tags.values[1:] & tags.values[:-1] & same_text)


def _compute_forward_messages(
    odds: np.ndarray, pair_potential: float, has_previous: np.ndarray
) -> np.ndarray:
    """Compute forward messages: the factor by which earlier positions scale each position's odds.

    All positions are updated at once, then recomputed wherever the preceding message changed.
    Influence decays geometrically along the chain, so texts of any length converge in a few passes.
    """

    def compute_message(belief: np.ndarray) -> np.ndarray:
        return (1 + pair_potential * belief) / (1 + belief)

    messages = np.ones(len(odds))
    messages[1:] = np.where(has_previous[1:-1], compute_message(odds[:-1]), 1)
    changed = np.flatnonzero(np.abs(messages - 1) > _TOLERANCE)
    while len(changed := changed[has_previous[changed + 1]]):
        updated = compute_message(odds[changed] * messages[changed])
        unconverged = np.abs(updated - messages[changed + 1]) > _TOLERANCE * updated
        messages[changed + 1] = updated
        changed = changed[unconverged] + 1
    return messages
