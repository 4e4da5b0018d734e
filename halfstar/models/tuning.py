"""Batch evaluation of recipes for hyperparameter tuning.

All recipes in a family share one set of sums and one pass over the test rows, so a grid search
costs little more than a single fit. Only test rows whose user and movie both occur in the training
set are scored.
"""

import functools
import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from halfstar.functions.sql import array, aliased_columns
from halfstar.models.errors import recipe_errors
from halfstar.models.recipes import Recipe, get_penalty_columns
from halfstar.models.sums import FITTED, Sums, compute_sums, compute_shared_genre_parts
from halfstar.operators.skew import lookup, with_hot_users
from halfstar.session import run_concurrently

# More training sets per pass would make the aggregates too wide for whole-stage codegen.
SETS_PER_PASS = 12


def score_recipes(
    train: DataFrame,
    test: DataFrame,
    recipes: Sequence[Recipe],
    genres: DataFrame | None = None,
) -> DataFrame:
    """Return one row per recipe: its index (``setting``), penalties, ``n_tested`` and ``rmse``."""
    families = {}
    for index, recipe in enumerate(recipes):
        families.setdefault((recipe.user_first, "genre" in recipe.effects), {})[
            index
        ] = recipe
    scorers = [
        functools.partial(_score_family, train, test, family, genres)
        for family in families.values()
    ]
    scores = run_concurrently(train.sparkSession, *scorers)
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), scores
    )


def score_trials(
    ratings: DataFrame,
    split_col: str,
    trials: Mapping[int, str],
    recipes: Sequence[Recipe],
    genres: DataFrame | None = None,
) -> DataFrame:
    """Score one family of recipes on several splits of the same ratings, using shared scans.

    ``trials`` maps each ``split_col`` value, which identifies a test set, to the filter for its
    training rows. Returns the output of :func:`score_recipes` for each of those values.
    """
    batch_scores = []
    for split_ids in itertools.batched(trials, SETS_PER_PASS):
        batch = {split_id: trials[split_id] for split_id in split_ids}
        sums, joined = attach_trials(ratings, split_col, batch, recipes, genres)
        errors = recipe_errors(sums, joined, dict(enumerate(recipes)), len(split_ids))
        batch_scores.append(
            errors.selectExpr(
                f"{array(map(str, split_ids))}[trial] AS {split_col}", "*"
            )
        )
    return functools.reduce(DataFrame.unionByName, batch_scores).drop("trial")


def attach_trials(
    ratings: DataFrame,
    split_col: str,
    trials: Mapping[int, str],
    recipes: Sequence[Recipe],
    genres: DataFrame | None,
) -> tuple[Sums, DataFrame]:
    """Return the sums for a batch of trials, and each trial's test rows joined to its sums."""
    if any("genre" in recipe.effects for recipe in recipes):
        raise ValueError("Shared genre effects must be scored one split at a time")
    sums = compute_sums(ratings, recipes, genres, list(trials.values()))
    cases = " ".join(
        f"WHEN {split_id} THEN {index}" for index, split_id in enumerate(trials)
    )
    test = ratings.filter(f"{split_col} IN ({', '.join(map(str, trials))})")
    joined = sums.attach(
        test, f"CASE {split_col} {cases} END", sums.hot_users, sums.hot_movies
    )
    return sums, joined.filter(FITTED)


def mark_best(scores: DataFrame) -> DataFrame:
    """Flag the lowest RMSE as ``is_best``, breaking ties by lowest penalty, last column first."""
    penalty_cols = get_penalty_columns(scores.columns)
    sort_key = f"struct({', '.join(['rmse', *reversed(penalty_cols)])})"
    best_sql = f"min({sort_key}) FILTER (WHERE rmse IS NOT NULL)"
    return (
        scores.agg(*aliased_columns(settings="collect_list(struct(*))", best=best_sql))
        .selectExpr("inline(settings)", "best")
        .selectExpr(*scores.columns, f"{sort_key} <=> best AS is_best")
    )


def find_best_recipe(
    train: DataFrame,
    test: DataFrame,
    recipes: Sequence[Recipe],
    genres: DataFrame | None = None,
) -> Recipe | None:
    """Return the recipe selected by :func:`mark_best`, or None if no test row can be scored."""
    best = (
        mark_best(score_recipes(train, test, recipes, genres)).filter("is_best").first()
    )
    return best and recipes[best.setting]


def _score_family(
    train: DataFrame,
    test: DataFrame,
    family: Mapping[int, Recipe],
    genres: DataFrame | None,
) -> DataFrame:
    recipes = list(family.values())
    sums, hot_users = with_hot_users(
        lambda: compute_sums(train, recipes, genres, only_for=test), test
    )
    if has_shared_genre_effect := "genre" in recipes[0].effects:
        sums = sums.materialized()
    joined = sums.attach(test, hot_users=hot_users).filter(FITTED)
    if has_shared_genre_effect:
        joined = lookup(
            joined, compute_shared_genre_parts(sums, train, recipes), ["genre_set"]
        )
    return recipe_errors(sums, joined, family).drop("trial")
