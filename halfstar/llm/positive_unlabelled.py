"""A linear classifier trained by positive-unlabelled (PU) learning (Kiryo et al., 2017).

With class prior p, the risk on negatives is estimated as the risk on unlabelled examples minus p
times the risk on positives. A flexible model can drive this estimate below zero by overfitting the
positives, so it is clamped at zero, and any step where it is negative does gradient ascent on it.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.batches import flatten_lists
from halfstar.llm.words import mix64
from halfstar.operators.partial_sums import sum_over_batches

STEPS = 400
LEARNING_RATE = 0.1
# Adam's decay rates for the first and second moments of the gradient.
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99
# L1 penalty per unit of weight, as a fraction of the cost of misclassifying one positive example.
WEIGHT_PENALTY = 0.03
# Fraction of features dropped per step, so that a predictive feature learns to suffice on its own.
DROPOUT = 0.25


@dataclass(frozen=True)
class Examples:
    """Sparse binary examples in COO format: example ``rows[i]`` has feature ``features[i]``.

    ``counts`` holds sample weights: the number of identical examples that each one represents.
    """

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    counts: np.ndarray | int = 1

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> "Examples":
        """Build examples from a table with a list column ``features`` and a count column ``n``."""
        offsets, features = flatten_lists(table["features"])
        rows = np.repeat(np.arange(len(table)), np.diff(offsets))
        return cls(len(table), rows, features, table["n"].to_numpy())

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each example's sigmoid score from 0 to 1. The last weight is the bias."""
        margins = weights[-1] + np.bincount(
            self.rows, weights[self.features], self.n_rows
        )
        return (1 + np.tanh(margins / 2)) / 2

    def totals(self, weights: np.ndarray, step: int | None) -> np.ndarray:
        """Return the example count, the score sum, and its gradient with dropout for ``step``."""
        counts = np.broadcast_to(self.counts, self.n_rows)
        examples = self if step is None else self._dropped_out(step)
        scores = examples.scores(weights)
        margin_grads = counts * scores * (1 - scores)
        feature_grads = np.bincount(
            examples.features, margin_grads[examples.rows], len(weights) - 1
        )
        return np.hstack(
            [
                counts.sum(),
                counts @ self.scores(weights),
                feature_grads,
                margin_grads.sum(),
            ]
        )

    def _dropped_out(self, step: int) -> "Examples":
        keep_mask = mix64(self._seeds + step) >= int(DROPOUT * 2**64)
        return Examples(self.n_rows, self.rows[keep_mask], self.features[keep_mask])

    @cached_property
    def _seeds(self) -> np.ndarray:
        """A hash of each feature and its example's feature set, so dropout is batch-independent."""
        feature_hashes = mix64(self.features.astype(np.uint64) + 1)
        row_hashes = np.zeros(self.n_rows, np.uint64)
        np.add.at(row_hashes, self.rows, feature_hashes)
        return mix64(row_hashes)[self.rows] + feature_hashes


@dataclass(frozen=True)
class DistributedExamples:
    """Examples kept on the cluster, in a DataFrame with the schema :meth:`Examples.of` expects."""

    table: DataFrame

    def totals(self, weights: np.ndarray, step: int | None) -> np.ndarray:
        """Compute :meth:`Examples.totals` in one pass over the table."""
        return sum_over_batches(
            self.table,
            lambda batch: Examples.of(batch).totals(weights, step),
            2 + len(weights),
        )


def risk_gradient(
    positives: Examples | DistributedExamples,
    unlabelled: Examples | DistributedExamples,
    weights: np.ndarray,
    prior: float,
    step: int | None = None,
) -> np.ndarray:
    """Return the gradient of the PU risk, with the non-negative correction.

    If the estimated risk on negatives is below zero, return that term's negated gradient instead.
    The loss for labelling an example negative is its score.
    """
    positive_totals, unlabelled_totals = (
        examples.totals(weights, step) for examples in (positives, unlabelled)
    )
    positive_term = prior * positive_totals[1:] / positive_totals[0]
    negative_term = unlabelled_totals[1:] / unlabelled_totals[0] - positive_term
    return (
        negative_term[1:] - positive_term[1:]
        if negative_term[0] >= 0
        else -negative_term[1:]
    )


def fit_weights(
    positives: Examples | DistributedExamples,
    unlabelled: Examples | DistributedExamples,
    n_features: int,
    prior: float,
) -> np.ndarray:
    """Fit the feature weights and bias by minimising the non-negative risk with full-batch Adam.

    Feature weights are non-negative, so harmless text can never outweigh a toxic passage. The bias
    is non-positive, so a text without features scores at most 0.5 regardless of the prior.
    """
    weights = np.append(np.ones(n_features), bias_from_prior(prior))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    n_positives = positives.totals(weights, None)[0]
    for step in range(1, STEPS + 1):
        gradient = risk_gradient(positives, unlabelled, weights, prior, step)
        gradient[:-1] += WEIGHT_PENALTY * prior / n_positives
        first_moment = MEAN_DECAY * first_moment + (1 - MEAN_DECAY) * gradient
        second_moment = SQUARE_DECAY * second_moment + (1 - SQUARE_DECAY) * gradient**2
        gradient_rms = np.sqrt(second_moment / (1 - SQUARE_DECAY**step)) + 1e-12
        weights -= LEARNING_RATE * first_moment / (1 - MEAN_DECAY**step) / gradient_rms
        weights[:-1], weights[-1] = np.maximum(weights[:-1], 0), min(weights[-1], 0)
    return weights


def bias_from_prior(prior: float) -> float:
    """Return the bias of a prior-only model: the log-odds of the prior, capped at zero."""
    return min(np.log(prior / (1 - prior)), 0)
