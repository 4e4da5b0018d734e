"""Leave-one-out cross-validation of a full grid at roughly the cost of one fit.

Five-fold cross-validation trains on 80% of the data, so it overestimates the error and depends on a
seed. Here each user-movie pair is held out in turn, along with its duplicates to prevent leakage.
No refitting is needed: the pair's terms are subtracted from its movie, user and user-genre sums,
and the user's other movies do not depend on it. Every effect therefore exactly matches a fit
without the pair; only the global mean is held fixed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfstar.functions.sql import aliased_columns, number, struct
from halfstar.models.errors import recipe_errors, compute_row_errors
from halfstar.models.recipes import FINAL, FINAL_GRID, Recipe
from halfstar.models.sums import FITTED, Sums, compute_sums
from halfstar.operators.feed import PAIR
from halfstar.operators.skew import lookup
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize


def score_leave_one_out(
    ratings: DataFrame,
    recipes: Sequence[Recipe] = FINAL_GRID,
    genres: DataFrame | None = None,
) -> DataFrame:
    """Return the index (``setting``), penalties, ``n_tested`` and ``rmse`` per recipe in a family.

    A row is tested if its movie was rated by another user and its user rated another movie.
    """
    sums, rows = _with_leave_one_out_sums(ratings, recipes, genres)
    return recipe_errors(sums, rows.filter(FITTED), dict(enumerate(recipes))).drop(
        "trial"
    )


def predict_leave_one_out(
    ratings: DataFrame, recipe: Recipe = FINAL, genres: DataFrame | None = None
) -> DataFrame:
    """Add ``pred`` and ``residual``, computed with each row's user-movie pair held out.

    Both are null for untestable rows. Unlike training residuals, these are not optimistically
    biased for rare users and movies, so a downstream model can train on them.
    """
    sums, rows = _with_leave_one_out_sums(ratings, [recipe], genres)
    columns = aliased_columns(
        pred=f"if({FITTED}, rating - error, NULL)", residual="rating - pred"
    )
    return compute_row_errors(sums, rows, recipe).select(*ratings.columns, *columns)


def _with_leave_one_out_sums(
    ratings: DataFrame, recipes: Sequence[Recipe], genres: DataFrame | None
) -> tuple[Sums, DataFrame]:
    """Return the sums, and each row with ``led``, ``trailed`` and any ``cells`` excluding its pair."""
    if any("genre" in recipe.effects for recipe in recipes):
        raise ValueError(
            "A shared genre effect depends on all users, so it needs a refit per pair"
        )
    pairs = ratings.groupBy(*PAIR).agg(
        *aliased_columns(n_repeats="count(*)", pair_total="sum(rating)")
    )
    sums, duplicate_pairs = run_concurrently(
        ratings.sparkSession,
        lambda: compute_sums(ratings, recipes, genres),
        lambda: materialize(pairs.filter("n_repeats > 1")),
    )
    with_pair_counts = lookup(ratings, duplicate_pairs, PAIR)
    attached = sums.attach(
        with_pair_counts, hot_users=sums.hot_users, hot_movies=sums.hot_movies
    )

    pair_sums = {
        "n": "coalesce(n_repeats, 1)",
        "excess": "coalesce(pair_total, rating) - own_n * led.mu",
    }
    for index, penalty in enumerate(map(number, sums.leading_penalties)):
        pair_sums[f"excess_{index}"] = (
            f"own_excess - own_n * led.excess / (led.n + {penalty})"
        )
    pair_residuals = {
        name: f"own_{name}" for name in pair_sums if name.startswith("excess_")
    }
    leave_one_out_sums = {
        "led": struct(**_subtract_pair_sums("led", excess="own_excess"), mu="led.mu"),
        "trailed": struct(**_subtract_pair_sums("trailed", **pair_residuals)),
    }
    if "cells" in attached.columns:
        pair_terms = {"weight": "own_n", **pair_residuals}
        genre_terms = {
            name: f"{term} / size(genre_set)" for name, term in pair_terms.items()
        }
        leave_one_out_sums["cells"] = (
            f"transform(cells, cell -> {struct(**_subtract_pair_sums('cell', **genre_terms))})"
        )
    with_pair_sums = attached.select(
        "*",
        *aliased_columns(**{f"own_{name}": term for name, term in pair_sums.items()}),
    )
    return sums, with_pair_sums.select(
        *ratings.columns, "trial", *aliased_columns(**leave_one_out_sums)
    )


def _subtract_pair_sums(group: str, **own: str) -> dict[str, str]:
    """Build SQL for a group's sums minus the held-out pair's. ``n`` is null if no rows remain."""
    remaining_sums = {name: f"{group}.{name} - {term}" for name, term in own.items()}
    return {"n": f"nullif({group}.n - own_n, 0)", **remaining_sums}
