"""Entropy balancing: find the sampling rates closest to 1 that meet target word counts.

Minimising the word-weighted KL divergence of the mix from the corpus gives every document the
exponentially tilted rate ``min(max_rate, exp(source multiplier + stratum multiplier))``. The
multipliers minimise a convex dual. The number of sources is unbounded, so source multipliers are
solved locally on the executors. Stratum multipliers use Newton steps, computed by conjugate
gradients from distributed Hessian-vector products, so the full Hessian is never materialized.
"""

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from halfstar.llm.batches import flatten_lists, list_array
from halfstar.operators.partial_sums import sum_over_batches

# Ridge penalty on stratum multipliers. Relaxes stratum targets that conflict with source targets.
SOFTNESS = 0.02
# Newton's method stops when no stratum's gradient exceeds this fraction of its target word count.
TOLERANCE = 1e-3
MAX_STEP = 2.0
# Conjugate gradient tolerance for each Newton step, as the residual relative to the gradient.
STEP_TOLERANCE = 0.03


class _SourceStrata:
    """Per-stratum word counts for a batch of sources, and rates that meet each source's target."""

    def __init__(
        self,
        strata: np.ndarray,
        multipliers: np.ndarray,
        max_rate: float,
        batch: pa.RecordBatch,
    ) -> None:
        self.offsets, stratum_keys = flatten_lists(batch["strata"])
        self.source = np.repeat(np.arange(len(batch)), np.diff(self.offsets))
        self.stratum = np.searchsorted(strata, stratum_keys)
        self.tilts = multipliers
        word_counts = flatten_lists(batch["words"])[1]
        weights = np.exp(multipliers)[self.stratum]
        # Newton's method for each source's scale factor. Each step caps another rate or is exact.
        is_capped = np.zeros(len(word_counts), bool)
        while True:
            remaining = batch["target"].to_numpy() - self._by_source(
                max_rate * word_counts * is_capped
            )
            factors = _safe_divide(
                remaining.clip(min=0),
                self._by_source(word_counts * weights * ~is_capped),
            )
            self.rates = np.where(is_capped, max_rate, factors[self.source] * weights)
            if (self.rates <= max_rate).all():
                break
            is_capped |= self.rates > max_rate
        self.taken = word_counts * self.rates
        self.free = self.taken * ~is_capped

    def dual_terms(self) -> np.ndarray:
        """Return the batch's dual objective term, then sampled and uncapped words per stratum."""
        log_rates = np.log(np.where(self.rates > 0, self.rates, 1))
        objective = self.taken @ (self.tilts[self.stratum] - log_rates)
        return np.concatenate(
            [[objective], self._by_stratum(self.taken), self._by_stratum(self.free)]
        )

    def hessian_times(self, direction: np.ndarray) -> np.ndarray:
        """Return the Hessian-vector product.

        This is the rate of change in sampled words per stratum as the multipliers move along
        ``direction``.
        """
        deltas = direction[self.stratum]
        means = _safe_divide(
            self._by_source(self.free * deltas), self._by_source(self.free)
        )
        return self._by_stratum(self.free * (deltas - means[self.source]))

    def _by_source(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.source, values, len(self.offsets) - 1)

    def _by_stratum(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.stratum, values, len(self.tilts))


def with_rates(
    sources_df: DataFrame,
    strata: np.ndarray,
    stratum_targets: np.ndarray,
    max_rate: float,
) -> DataFrame:
    """Add a ``rates`` column with each source's sampling rate per stratum.

    Each row of ``sources_df`` has a ``target`` word count, a subset of the sorted ``strata``, and
    their word counts in ``words``. Any target up to ``max_rate`` times the source's word count is
    met exactly.
    """
    columns = ["target", "strata", "words"]
    multipliers = _solve_stratum_multipliers(
        sources_df.select(columns), strata, stratum_targets, max_rate
    )

    def compute_rates(
        targets: pa.Array, source_strata: pa.Array, word_counts: pa.Array
    ) -> pa.Array:
        solution = _SourceStrata(
            strata,
            multipliers,
            max_rate,
            pa.record_batch([targets, source_strata, word_counts], columns),
        )
        return list_array(solution.offsets, solution.rates)

    return sources_df.withColumn(
        "rates", arrow_udf(compute_rates, "array<double>")(*columns)
    )


def _solve_stratum_multipliers(
    sources_df: DataFrame, strata: np.ndarray, targets: np.ndarray, max_rate: float
) -> np.ndarray:
    """Solve for the stratum multipliers with damped Newton steps.

    Each dual evaluation or Hessian-vector product takes one pass over the sources.
    """
    scale = np.maximum(targets, 1.0)
    n_strata = len(strata)
    ridge = SOFTNESS * scale

    def sum_terms(
        x: np.ndarray, terms_fn: Callable[[_SourceStrata], np.ndarray], size: int
    ) -> np.ndarray:
        return sum_over_batches(
            sources_df,
            lambda batch: terms_fn(_SourceStrata(strata, x, max_rate, batch)),
            size,
        )

    def evaluate_dual(x: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = sum_terms(x, _SourceStrata.dual_terms, 1 + 2 * n_strata)
        (objective,), sampled, uncapped = np.split(sums, [1, 1 + n_strata])
        return (
            objective - targets @ x + ridge @ x**2 / 2,
            sampled - targets + ridge * x,
            uncapped + ridge,
        )

    def apply_hessian(x: np.ndarray, direction: np.ndarray) -> np.ndarray:
        return ridge * direction + sum_terms(
            x, lambda solution: solution.hessian_times(direction), n_strata
        )

    multipliers = np.zeros(n_strata)
    objective, gradient, diagonal = evaluate_dual(multipliers)
    while (np.abs(gradient) > TOLERANCE * scale).any():
        step = _newton_step(
            functools.partial(apply_hessian, multipliers), diagonal, gradient
        )
        step *= min(1, MAX_STEP / np.abs(step).max())
        while (trial := evaluate_dual(multipliers - step))[
            0
        ] > objective + 1e-12 * scale.sum():
            step /= 2
        multipliers, (objective, gradient, diagonal) = multipliers - step, trial
    return multipliers


def _newton_step(
    apply_hessian: Callable[[np.ndarray], np.ndarray],
    diagonal: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Compute the step by conjugate gradients, preconditioned by a bound on the Hessian diagonal."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > STEP_TOLERANCE**2 * initial_norm_sq:
        hessian_product = apply_hessian(direction)
        step_size = norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        norm_sq, previous_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / previous_norm_sq * direction
    return step


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
    )
