"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on term-level labels, which span annotations provide directly. With only
document-level labels, a term is labelled toxic if it occurs in a toxic document and has a cue: a
word or stem that rarely occurs elsewhere. There is no built-in word list.

A document's evidence is the sum of its terms' squared marginals, so that a few high-probability
terms outweigh the background noise of a long text. A logistic regression on evidence and length,
fitted to the document labels, calibrates it to a probability.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.batches import SLICE_BYTES, Columns, compute_arrow_columns, utf8
from viewledger.llm.characters import character_offsets
from viewledger.llm.crf import NO_FEATURE, CrfTagger, Terms, train_tagger
from viewledger.llm.labels import get_binary_labels, sample_labelled_documents
from viewledger.llm.ragged import Ragged
from viewledger.llm.words import Spans, split_terms
from viewledger.sources.files import materialize

TOXICITY_THRESHOLD = 0.3

_OUTPUT_SCHEMA = (
    "score double, spans array<struct<start int, end int, probability double>>"
)
# Ratio of a cue's frequency in toxic text to its frequency in clean text.
_CUE_LIFT = 150
_CUE_PASSES = 3
_EXPLAINING_TERMS = 2
# Words are bursty by topic and language, so cap the occurrences counted per document.
_USES_PER_DOCUMENT = 4
# Prior means of the calibration intercept and the evidence and length coefficients.
_CALIBRATION_PRIOR_MEAN = np.array([-3.0, 4.0, 0.0])
_CALIBRATION_PRIOR_PRECISION = np.array([0.3, 0.3, 3.0])
_TYPICAL_TERMS = 250


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    tagger: CrfTagger
    curve: np.ndarray

    def assess(self, texts: Ragged) -> Columns:
        terms = split_terms(texts)
        marginals = self.tagger.marginals(Terms.of(terms))
        scores = _sigmoid(_calibration_features(marginals) @ self.curve)
        return {"score": scores, "spans": _extract_spans(terms, marginals)}


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_clean: int = 4_000,
    max_toxic: int = 1_000,
    max_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Train a toxicity model on the documents whose `toxic` value in `labels` is 0 or 1.

    If `labels` has a `spans` column, an array of `start` and `end` code point offsets, it defines
    the toxic spans. The model is fitted on a sample of at most `max_clean` clean and `max_toxic`
    toxic whole texts, with the `max_bytes` budget split in the same proportion. Null labels are
    ignored and duplicate rows count once. Without toxic examples, the model flags nothing as toxic.
    """
    span_columns = ["spans"] if "spans" in labels.columns else []
    limits = (max_clean, max_toxic)
    sample = sample_labelled_documents(
        documents, get_binary_labels(labels, "toxic", *span_columns), limits
    )
    table = _collect_within_byte_limits(
        sample, [max_bytes * limit // max(sum(limits), 1) for limit in limits]
    )
    is_toxic = table["label"].to_numpy() == 1
    terms, tags = _label_terms(table, is_toxic)
    tagger = train_tagger(terms, tags)
    return ToxicityModel(
        tagger,
        _fit_calibration(_calibration_features(tagger.marginals(terms)), is_toxic),
    )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `spans` to every row.

    A span is a run of terms with a toxicity probability above 0.5. It has zero-based, end-exclusive
    code point offsets and the terms' mean `probability`. Null and empty texts get no spans and a
    low baseline score. Scoring uses only the `text` column and does not shuffle.
    """
    return documents.withColumns(_toxicity_columns(model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    return documents.where(_toxicity_columns(model)["score"] < threshold)


def _toxicity_columns(model: ToxicityModel) -> dict[str, Column]:
    return compute_arrow_columns(utf8("text"), model.assess, _OUTPUT_SCHEMA)


def _collect_within_byte_limits(sample: DataFrame, byte_limits: list[int]) -> pa.Table:
    """Collect rows in `draw` order, skipping any that exceed their label's remaining budget."""
    materialized = materialize(sample.withColumn("text", utf8("text")))
    remaining_bytes = list(byte_limits)
    skipped_ids = []
    sizes = materialized.select("draw", "doc_id", "label", F.octet_length("text"))
    for _, doc_id, label, size in sorted(sizes.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
        else:
            skipped_ids.append(doc_id)
    if skipped_ids:
        materialized = materialized.where(
            f"doc_id NOT IN ({', '.join(map(str, skipped_ids))})"
        )
    return materialized.toArrow().sort_by("draw")


def _label_terms(table: pa.Table, is_toxic: np.ndarray) -> tuple[Terms, np.ndarray]:
    texts = Ragged.from_binary(table["text"])
    parts = (Terms.of(split_terms(part)) for part in texts.slices(SLICE_BYTES))
    terms = reduce(Terms.followed_by, parts)
    if "spans" in table.column_names:
        return terms, _passage_term_mask(split_terms(texts), table["spans"].to_pylist())
    return terms, _cue_term_mask(terms, is_toxic)


def _passage_term_mask(
    terms: Spans, annotations: list[list[dict] | None]
) -> np.ndarray:
    """Return a mask of the terms that start inside one of their document's annotated spans."""
    starts = character_offsets(terms.texts, terms.hashes.row_of_value, terms.starts)
    tags = terms.hashes.with_values(np.zeros(len(starts), bool))
    for doc_tags, term_starts, doc_spans in zip(
        tags, tags.with_values(starts), annotations
    ):
        for span in filter(None, doc_spans or []):
            start, end = span["start"] or 0, span["end"] or 0
            doc_tags[(term_starts >= start) & (term_starts < end)] = True
    return tags.values


def _cue_term_mask(terms: Terms, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the terms that occur in a toxic document and have a cue feature.

    Each pass searches only the toxic documents not yet explained by earlier cues, which makes
    rarer cues detectable.
    """
    term_ids = terms.numbers.values
    lengths = terms.numbers.lengths
    in_toxic_doc = np.repeat(is_toxic, lengths)
    is_first = _unique_context_mask(terms, is_toxic)
    clean_counts = np.bincount(
        term_ids[is_first & ~in_toxic_doc], minlength=len(terms.features)
    )
    tags = np.zeros_like(in_toxic_doc)
    for _ in range(_CUE_PASSES):
        is_unexplained = is_toxic & (terms.numbers.sums(tags) < _EXPLAINING_TERMS)
        candidates = terms.numbers.where(is_first & np.repeat(is_unexplained, lengths))
        if not (len(candidates.values) and clean_counts.any()):
            break
        has_cue = np.any(
            [
                _detect_cues(column, candidates, clean_counts)
                for column in terms.features.T
            ],
            axis=0,
        )
        tags |= in_toxic_doc & has_cue[term_ids]
    return tags


def _unique_context_mask(terms: Terms, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of each term's first occurrence per label and pair of neighbours.

    This prevents duplicated text from adding evidence.
    """
    term_ids = terms.numbers.values
    context_keys = np.repeat(is_toxic.astype(np.int64), terms.numbers.lengths)
    for shift in (-1, 0, 1):
        context_keys *= len(terms.features) | 1
        context_keys += np.roll(term_ids, shift)
    is_first = np.zeros(len(term_ids), bool)
    is_first[np.unique(context_keys, return_index=True)[1]] = True
    return is_first


def _detect_cues(
    features: np.ndarray, candidates: Ragged, clean_counts: np.ndarray
) -> np.ndarray:
    """Return whether each term's value in one feature column is a cue.

    A cue must occur in multiple documents, and its likelihood ratio must exceed the number of
    terms tested, to correct for multiple comparisons.
    """
    codes, uniques = pd.factorize(features)
    doc_feature_keys = candidates.row_of_value * len(uniques) + codes[candidates.values]
    doc_feature_keys, counts = np.unique(doc_feature_keys, return_counts=True)
    doc_counts, capped_counts = (
        np.bincount(
            doc_feature_keys % len(uniques), np.minimum(counts, cap), len(uniques)
        )
        for cap in (1, _USES_PER_DOCUMENT)
    )
    llr = _cue_log_likelihood_ratio(
        capped_counts,
        np.bincount(codes, clean_counts),
        len(candidates.values) / clean_counts.sum(),
    )
    is_cue = (llr > np.log(len(features))) & (doc_counts > 1) & (uniques != NO_FEATURE)
    return is_cue[codes]


def _cue_log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_odds: float
) -> np.ndarray:
    """Return the log-likelihood ratio of a cue versus a neutral word, given per-label counts."""
    log_normalizer = np.log((1 + _CUE_LIFT * base_odds) / (1 + base_odds))
    return (
        toxic_counts * np.log(_CUE_LIFT)
        - (toxic_counts + clean_counts) * log_normalizer
    )


def _calibration_features(marginals: Ragged) -> np.ndarray:
    log_evidence = np.log1p(marginals.sums(marginals.values**2))
    log_length = np.log1p(marginals.lengths / _TYPICAL_TERMS)
    return np.column_stack([np.ones(len(marginals)), log_evidence, log_length])


def _fit_calibration(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior, using norm-clipped Newton steps."""
    weights = _CALIBRATION_PRIOR_MEAN.copy()
    for _ in range(50):
        fitted = _sigmoid(features @ weights)
        gradient = features.T @ (is_toxic - fitted) + _CALIBRATION_PRIOR_PRECISION * (
            _CALIBRATION_PRIOR_MEAN - weights
        )
        hessian = (features.T * fitted * (1 - fitted)) @ features + np.diag(
            _CALIBRATION_PRIOR_PRECISION
        )
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(np.linalg.norm(step), 1)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _extract_spans(terms: Spans, marginals: Ragged) -> pa.Array:
    runs = Spans.of_runs(marginals, marginals.values > 0.5)
    span_marginals = Ragged.from_ranges(marginals.values, runs.starts, runs.ends)
    rows = np.searchsorted(marginals.offsets, runs.starts, "right") - 1
    byte_offsets = np.stack([terms.starts[runs.starts], terms.ends[runs.ends - 1]])
    starts, ends = character_offsets(terms.texts, rows, byte_offsets)
    probabilities = span_marginals.sums(span_marginals.values) / span_marginals.lengths
    field_names = ["start", "end", "probability"]
    spans = pa.StructArray.from_arrays([starts, ends, probabilities], field_names)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(runs.starts, marginals.offsets), spans
    )
