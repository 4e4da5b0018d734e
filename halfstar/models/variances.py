"""Estimate regularisation penalties from variance components, without grid search or a test set.

If movie and user effects are normally distributed, the optimal penalty for each effect type is the
noise variance divided by the effect variance. Variational EM estimates the three variances jointly
with the effects::

    variance = noise_variance / (n + penalty)                        per effect
    penalty = noise_variance / mean(effect ** 2 + variance)          per effect type
    noise_variance = mean(residual ** 2 + both effects' variances)   over all ratings

These updates converge slowly when most users have few ratings. This module therefore uses MacKay's
form, which has the same fixed points, with Anderson acceleration (Anderson, 1965): each iteration
starts from the combination of recent iterates that minimises the fixed-point residual. An iteration
is one backfitting pass over the ratings.
"""

import logging
import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from halfstar.functions.sql import array, aliased_columns, number
from halfstar.models.bias import BiasModel
from halfstar.models.recipes import Recipe
from halfstar.models.sweeps import BackfitContext, sweeping
from halfstar.sources.scratch import WriteResult, materialize, drop_scratch_tables

LOG = logging.getLogger(__name__)

TOLERANCE = 1e-4
MAX_ITERATIONS = 100
ANDERSON_DEPTH = 5
# Maximum distance that Anderson extrapolation may move a log penalty from the latest iterate.
MAX_EXTRAPOLATION_STEP = 1.0
# A penalty that reaches either bound indicates that a variance is collapsing to zero.
LOG_PENALTY_RANGE = (math.log(1e-6), math.log(1e9))
EPSILON = 1e-300


@dataclass(frozen=True)
class VarianceFit:
    """A model fitted with the estimated penalties, and its convergence diagnostics.

    ``settled`` is false if the iteration limit was reached before convergence, or if the noise,
    movie or user variance is zero, so that some penalty is not positive and finite.
    """

    model: BiasModel
    noise_variance: float
    rounds: int
    settled: bool

    def effects(self) -> DataFrame:
        """Return each effect with its posterior ``variance``, ``penalty`` and ``noise_variance``."""
        noise_sql = number(self.noise_variance)
        movies, users = (
            table.frame.select(
                *aliased_columns(
                    effect=f"'{name}'",
                    entity_id=f"{entity}_id",
                    n=f"{entity}_n",
                    value=name,
                    variance=f"{noise_sql} / ({entity}_n + {number(penalty)})",
                    penalty=number(penalty),
                    noise_variance=noise_sql,
                )
            )
            for table, name, (entity, penalty) in zip(
                (self.model.movies, self.model.users),
                ("b_i", "b_u"),
                self.model.recipe.by_effect.items(),
                strict=True,
            )
        )
        return movies.union(users)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``pred`` and its standard deviation ``pred_sd``, which is largest for unseen ids."""
        penalties = self.model.recipe.by_effect.items()
        variance_ratios = (
            f"1 / (coalesce({e}_n, 0) + {number(penalty)})" for e, penalty in penalties
        )
        stddev_sql = (
            f"sqrt({number(self.noise_variance)} * (1 + {' + '.join(variance_ratios)}))"
        )
        scored = self.model.predict(df, unknown_as_zero=True)
        return scored.select(*df.columns, "pred", *aliased_columns(pred_sd=stddev_sql))


def estimate_penalties(
    ratings: DataFrame, tolerance: float = TOLERANCE, max_rounds: int = MAX_ITERATIONS
) -> VarianceFit:
    """Jointly fit movie and user effects and their penalties.

    The fit has converged when another iteration would change no effect by more than ``tolerance``
    in absolute terms, and no penalty by more than ``tolerance`` in relative terms.
    """
    with sweeping(ratings, movie_penalty=1) as context:
        history_columns = dict.fromkeys(
            ("refits", "moves"), "CAST(array() AS ARRAY<DOUBLE>)"
        )
        movies = materialize(
            context.start.movies.frame.select("*", *aliased_columns(**history_columns))
        )
        log_penalties, noise_variance, history = np.zeros(2), 1.0, []
        n_iterations, within_tolerance = 0, False
        while movies.rows:
            refitted = _refit_effects(
                context, movies, np.exp(log_penalties), len(history) + 1
            )
            drop_scratch_tables(movies)
            movies, n_iterations = refitted, n_iterations + 1
            noise_variance, next_log_penalties = _update_variances(
                refitted.figures, context.start.n_ratings, noise_variance
            )
            within_tolerance = (
                max(
                    _compute_max_change(refitted.figures),
                    *np.abs(next_log_penalties - log_penalties),
                )
                <= tolerance
            )
            if within_tolerance or n_iterations >= max_rounds:
                break
            history = [
                (next_log_penalties, next_log_penalties - log_penalties),
                *history,
            ]
            weights = _compute_anderson_weights(refitted.figures["products"], history)
            log_penalties = (weights @ [iterate for iterate, _ in history]).clip(
                *LOG_PENALTY_RANGE
            )
            b_i = " + ".join(
                f"{number(weight)} * refits[{k}]" for k, weight in enumerate(weights)
            )
            extrapolated = refitted.frame.select(
                "movie_id", "movie_n", *history_columns, *aliased_columns(b_i=b_i)
            )
            movies, history = (
                replace(refitted, frame=extrapolated),
                history[: ANDERSON_DEPTH - 1],
            )
        l_i, l_u = np.exp(log_penalties)
        users = materialize(context.to_users(movies, context.residual, l_u))
    converged = bool(
        within_tolerance
        and not np.isclose(log_penalties[:, None], LOG_PENALTY_RANGE, 0, 0.01).any()
    )
    LOG.info(
        "Penalties %.4g and %.4g after %d rounds; settled: %s",
        l_i,
        l_u,
        n_iterations,
        converged,
    )
    movies = replace(movies, frame=movies.frame.select("movie_id", "movie_n", "b_i"))
    model = replace(
        context.start, recipe=Recipe.of(movie=l_i, user=l_u), movies=movies, users=users
    )
    return VarianceFit(model, noise_variance, n_iterations, converged)


def _refit_effects(
    context: BackfitContext,
    movies: WriteResult,
    penalties: np.ndarray,
    history_size: int,
) -> WriteResult:
    """Refit user effects given ``b_i``, then movie effects, and collect the variance statistics.

    Per-user terms are divided across the user's ratings, so they can be totalled from the per-movie
    aggregates. ``refits`` and ``moves`` hold the last ``history_size`` iterations, newest first.
    """
    l_i, l_u = map(number, penalties)
    residual_sql = f"(rating - {number(context.start.mean)} - b_u)"
    movie_sums = context.there_and_back(
        movies,
        context.residual,
        penalties[1],
        excess=f"sum({residual_sql})",
        squares=f"sum({residual_sql} * {residual_sql})",
        user_squares="sum(b_u * b_u / user_n)",
        user_freedom=f"sum(1 / (user_n + {l_u}))",
    )
    refit_sql = f"excess / (movie_n + {l_i})"
    inner_products = (
        f"sum(movie_n * moves[{a}] * moves[{b}]) / {number(context.start.n_ratings)}"
        for a, b in product(range(history_size), repeat=2)
    )
    return materialize(
        movie_sums.selectExpr(
            "* EXCEPT (refits, moves, echo)",
            f"slice(array_prepend(refits, {refit_sql}), 1, {history_size}) AS refits",
            f"slice(array_prepend(moves, {refit_sql} - b_i), 1, {history_size}) AS moves",
        ),
        errors="sum(squares - 2 * b_i * excess + movie_n * b_i * b_i)",
        squares="array(sum(refits[0] * refits[0]), sum(user_squares))",
        freedom=f"array(sum(movie_n / (movie_n + {l_i})), sum(user_freedom))",
        squares_before="sum(b_i * b_i)",
        largest_move="max(abs(moves[0]))",
        products=array(inner_products),
    )


def _update_variances(
    metrics: dict, n_ratings: int, noise_variance: float
) -> tuple[float, np.ndarray]:
    """Return the updated noise variance and log penalties.

    Each effect has ``n / (n + penalty)`` effective degrees of freedom, which count towards the
    variance estimate for its effect type. The squared errors take the residual degrees of freedom.
    """
    sum_squares = np.array(metrics["squares"])
    dof = np.array(metrics["freedom"])
    sse = max(metrics["errors"], EPSILON)
    residual_dof = n_ratings - dof.sum()
    noise_variance = (
        sse / residual_dof
        if residual_dof >= 1
        else (sse + noise_variance * dof.sum()) / n_ratings
    )
    log_penalties = np.log(noise_variance * dof) - np.log(sum_squares.clip(EPSILON))
    return float(noise_variance), np.where(sum_squares > 0, log_penalties, np.inf).clip(
        *LOG_PENALTY_RANGE
    )


def _compute_max_change(metrics: dict) -> float:
    """Return the largest movie effect change or, if greater, the relative sum-of-squares change."""
    before = metrics["squares_before"]
    after = metrics["squares"][0]
    return max(metrics["largest_move"], abs(after - before) / max(before, TOLERANCE**2))


def _compute_anderson_weights(
    inner_products: list[float], history: list[tuple]
) -> np.ndarray:
    """Return weights for recent iterates that sum to 1 and minimise their combined residual."""
    log_penalties, residuals = map(np.array, zip(*history, strict=True))
    gram = np.reshape(inner_products, (len(residuals), -1)) + residuals @ residuals.T
    weights = np.linalg.solve(
        gram + np.diag(1e-8 * gram.diagonal() + EPSILON), np.ones(len(residuals))
    )
    latest_weights = np.eye(len(residuals))[0]
    step = weights / weights.sum() - latest_weights
    return latest_weights + step * min(
        1, MAX_EXTRAPOLATION_STEP / max(np.abs(step @ log_penalties).max(), EPSILON)
    )
