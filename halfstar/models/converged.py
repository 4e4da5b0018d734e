"""Fit movie and user effects jointly until convergence.

The two sets of equations form one linear system. Alternating updates converge slowly, especially
when a user and a movie share most of their rows. Instead, the user effects are eliminated and the
movie effects are solved by preconditioned conjugate gradient, with one pass over the ratings per
iteration.
"""

import logging
import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from halfstar.functions.sql import number
from halfstar.models.bias import BiasModel
from halfstar.models.recipes import BASELINE, Recipe
from halfstar.models.sweeps import BackfitContext, sweeping
from halfstar.sources.scratch import (
    SizedTable,
    WriteResult,
    materialize,
    drop_scratch_tables,
)

LOG = logging.getLogger(__name__)

TOLERANCE = 5e-5
# A fit has stalled after this many consecutive iterations without improvement.
MAX_STALLED_ITERATIONS = 50


@dataclass(frozen=True)
class ConvergedFit:
    """The fitted model, its iteration count and the largest update another refit would make."""

    model: BiasModel
    sweeps: int
    largest_move: float


def fit_converged(
    ratings: DataFrame, recipe: Recipe = BASELINE, tolerance: float = TOLERANCE
) -> ConvergedFit:
    """Fit both effects jointly until a refit would change none by more than ``tolerance``.

    Raises ``ArithmeticError`` if the fit stalls, so unconverged effects are never returned.
    """
    if set(recipe.effects) != {"movie", "user"}:
        raise ValueError(
            f"Exactly a movie and a user effect are needed, not {recipe.effects}"
        )
    movie_penalty = recipe.by_effect["movie"]
    user_penalty = recipe.by_effect["user"]
    with sweeping(ratings, movie_penalty) as backfit:
        state = materialize(
            backfit.there_and_back(
                backfit.start.movies, backfit.residual, user_penalty
            ).selectExpr(
                "movie_id",
                "movie_n",
                f"movie_n + {number(movie_penalty)} AS weight",
                "b_i",
                "-echo AS defect",
                "0D AS direction",
            )
        )
        movies, iterations, max_delta = _run_conjugate_gradient(
            backfit, state, user_penalty, tolerance
        )
        users = materialize(backfit.to_users(movies, backfit.residual, user_penalty))
    LOG.info("Effects settled after %d sweeps, to within %.2g", iterations, max_delta)
    model = replace(backfit.start, recipe=recipe, movies=movies, users=users)
    return ConvergedFit(model, iterations, max_delta)


def _run_conjugate_gradient(
    backfit: BackfitContext, state: WriteResult, user_penalty: float, tolerance: float
) -> tuple[SizedTable, int, float]:
    """Solve for movie effects by conjugate gradient. A refit would add ``defect / weight`` to b_i."""
    static_columns = ["movie_id", "movie_n", "weight"]
    iterations, prev_sq_norm = 1, None
    best_delta, best_iteration = math.inf, 0
    while True:
        sq_norm, max_delta = state.frame.selectExpr(
            "sum(defect * defect / weight)", "coalesce(max(abs(defect / weight)), 0D)"
        ).collect()[0]
        if max_delta <= tolerance:
            effects = state.frame.select("movie_id", "movie_n", "b_i")
            return SizedTable(effects, state.n_bytes), iterations, max_delta
        if max_delta < best_delta:
            best_delta, best_iteration = max_delta, iterations
        elif iterations - best_iteration >= MAX_STALLED_ITERATIONS:
            raise ArithmeticError(
                f"The effects stalled {best_delta:.2g} away after {iterations} sweeps"
            )
        beta = number(sq_norm / prev_sq_norm if prev_sq_norm else 0.0)
        directions = state.frame.selectExpr(
            *static_columns,
            "b_i",
            "defect",
            f"defect / weight + {beta} * direction AS direction",
        )
        matvec = backfit.there_and_back(
            SizedTable(directions, state.n_bytes),
            "direction",
            user_penalty,
            "direction",
        )
        matvec = materialize(
            matvec.selectExpr("*", "weight * direction - echo AS response"),
            curvature="sum(direction * response)",
        )
        step_size = number(sq_norm / matvec.figures["curvature"])
        updated = matvec.frame.selectExpr(
            *static_columns,
            f"b_i + {step_size} * direction AS b_i",
            f"defect - {step_size} * response AS defect",
            "direction",
        )
        drop_scratch_tables(state)
        state = replace(matvec, frame=updated)
        iterations = iterations + 1
        prev_sq_norm = sq_norm
