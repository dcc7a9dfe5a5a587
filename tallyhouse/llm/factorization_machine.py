"""A second-order factorization machine over sets of hashed terms (Rendle, 2010).

The log odds of a document are `bias + sum(w[i] x[i]) + sum(<v[i], v[j]> x[i] x[j] for i < j)`. The
pairwise interactions are computed in linear time, as half of `|sum(v x)|^2 - sum(|v x|^2)`.

The feature value `x` of a term is `1 / sqrt(number of terms)` plus the term's salience: the
strength of its association with one class. This keeps long texts from diluting a few
discriminative terms.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import lengths_to_offsets, concat_ranges

_BATCH, _MIN_STEPS, _RATE = 32, 1000, 0.08
_WEIGHT_DECAY, _FACTOR_DECAY = 0.001, 0.01

# Initialise salient terms near the weight implied by their counts alone.
_INITIAL_WEIGHT_SCALE = 2.0


class TermSets(NamedTuple):
    """The distinct terms of each document, stored as a flat array with per-document offsets."""

    terms: np.ndarray
    offsets: np.ndarray

    def take(self, doc_indices: np.ndarray) -> "TermSets":
        """Return the term sets of the documents at the given indices."""
        sizes = self.offsets[doc_indices + 1] - self.offsets[doc_indices]
        return TermSets(
            self.terms[concat_ranges(self.offsets[doc_indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-term values within each document."""
        sums = np.zeros((len(self.offsets) - 1, *values.shape[1:]), values.dtype)
        non_empty = np.flatnonzero(np.diff(self.offsets))
        sums[non_empty] = np.add.reduceat(values, self.offsets[non_empty])
        return sums

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each document's value once for each of its terms."""
        return np.repeat(values, np.diff(self.offsets), axis=0)


class FactorizationMachine(NamedTuple):
    """Model parameters. Per-term arrays are aligned with `vocabulary`, the sorted term hashes."""

    vocabulary: np.ndarray
    salience: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: np.ndarray

    def known(self, hashed_terms: TermSets) -> TermSets:
        """Map term hashes to vocabulary indices, dropping out-of-vocabulary terms."""
        indices = pc.index_in(pa.array(hashed_terms.terms), pa.array(self.vocabulary))
        n_known = hashed_terms.sums(np.asarray(indices.is_valid()).astype(np.int32))
        return TermSets(indices.drop_null().to_numpy(), lengths_to_offsets(n_known))

    def chances(self, hashed_terms: TermSets) -> np.ndarray:
        """Predict the probability of label 1 for each document."""
        return self.forward(self.known(hashed_terms))[0]

    def forward(
        self, term_sets: TermSets
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities, each term's `x` and `v x`, and each document's sum of `v x`."""
        length_norms = (
            np.maximum(np.diff(term_sets.offsets), 1).astype(np.float32) ** -0.5
        )
        values = self.salience[term_sets.terms] + term_sets.spread(length_norms)
        vectors = self.factors.take(term_sets.terms, axis=0) * values[:, None]
        vector_sums = term_sets.sums(vectors)
        term_scores = (
            self.weights[term_sets.terms] * values
            - np.einsum("ij,ij->i", vectors, vectors) / 2
        )
        log_odds = (
            self.bias + term_sets.sums(term_scores) + (vector_sums**2).sum(axis=1) / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2, values, vectors, vector_sums


def fit_factorization_machine(
    hashed_terms: TermSets,
    labels: np.ndarray,
    n_factors: int,
    epochs: int,
    min_docs: int = 2,
) -> FactorizationMachine:
    """Fit the model by minimising log loss with stochastic gradient descent, using a fixed seed.

    Terms in fewer than `min_docs` documents are excluded. With no factors the model is linear.
    """
    rng = np.random.default_rng(0)
    vocabulary, doc_freqs = np.unique(hashed_terms.terms, return_counts=True)
    n_positive = labels.sum()
    has_both_labels = 0 < n_positive < len(labels)
    vocabulary = vocabulary[(doc_freqs >= min_docs) & has_both_labels]
    model = FactorizationMachine(
        vocabulary,
        salience=np.zeros(len(vocabulary), np.float32),
        weights=np.zeros(len(vocabulary), np.float32),
        factors=0.02 * rng.standard_normal((len(vocabulary), n_factors), np.float32),
        bias=np.log([(n_positive + 1) / (len(labels) - n_positive + 2)]),
    )
    if has_both_labels:
        term_sets = model.known(hashed_terms)
        polarity = _compute_term_polarity(term_sets, labels, len(vocabulary))
        model.salience[:], model.weights[:] = np.abs(
            polarity
        ), _INITIAL_WEIGHT_SCALE * np.sign(polarity)
        n_steps = max(_MIN_STEPS, epochs * len(labels) // _BATCH)
        for step in range(n_steps):
            batch = rng.integers(len(labels), size=_BATCH)
            _apply_sgd_step(
                model,
                term_sets.take(batch),
                labels[batch],
                _RATE * (1 - step / n_steps),
            )
    return model


def _compute_term_polarity(
    term_sets: TermSets, labels: np.ndarray, n_terms: int
) -> np.ndarray:
    """Score each term in [-3, 3] by its class log ratio, weighted by G-test significance."""
    is_positive = term_sets.spread(labels.astype(bool))
    pos_counts, neg_counts = (
        np.bincount(term_sets.terms[mask], minlength=n_terms)
        for mask in (is_positive, ~is_positive)
    )
    prior = labels.mean()
    log_ratio = np.log((pos_counts + prior) / prior) - np.log(
        (neg_counts + 1 - prior) / (1 - prior)
    )
    total_counts = pos_counts + neg_counts
    g_statistic = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / (total_counts * expected_rate))
        for observed, expected_rate in ((pos_counts, prior), (neg_counts, 1 - prior))
    )
    noise_threshold = 2 * np.log(n_terms + 1)
    confidence = np.clip(2 * g_statistic / noise_threshold - 1, 0, 1)
    return np.sign(log_ratio) * confidence * np.clip((np.abs(log_ratio) - 2) / 2, 0, 3)


def _apply_sgd_step(
    model: FactorizationMachine,
    term_sets: TermSets,
    labels: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one SGD update in place, with weight decay on the terms in the batch."""
    probabilities, values, vectors, vector_sums = model.forward(term_sets)
    errors = (probabilities - labels).astype(np.float32)
    term_grads = term_sets.spread(errors) * values
    weight_grads = (
        term_grads + _WEIGHT_DECAY * values**2 * model.weights[term_sets.terms]
    )
    factor_grads = term_grads[:, None] * (term_sets.spread(vector_sums) - vectors)
    factor_grads = (factor_grads + _FACTOR_DECAY * values[:, None] * vectors).clip(
        -1, 1
    )
    n_factors = model.factors.shape[1]
    flat_indices = term_sets.terms[:, None] * n_factors + np.arange(n_factors)
    np.subtract.at(
        model.factors.reshape(-1),
        flat_indices.ravel(),
        learning_rate * factor_grads.ravel(),
    )
    np.subtract.at(model.weights, term_sets.terms, learning_rate * weight_grads)
    model.bias[:] -= learning_rate * errors.sum()
