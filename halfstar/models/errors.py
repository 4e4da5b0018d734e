"""Compute test errors for a family of recipes in one pass over rows joined with their sums."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from halfstar.functions.arrays import sum_over_indexes
from halfstar.functions.sql import array, aliased_columns, number, struct
from halfstar.functions.stars import clamp
from halfstar.models.recipes import Recipe, get_penalty_columns
from halfstar.models.sums import Sums


class SumsLayout(NamedTuple):
    """Metadata needed to score rows that were saved with their sums attached."""

    leading_penalties: list[float]
    most_genres: int


def recipe_errors(
    sums: Sums | SumsLayout,
    attached: DataFrame,
    family: Mapping[int, Recipe],
    n_trials: int = 1,
) -> DataFrame:
    """Return the penalties, ``n_tested`` and ``rmse`` per ``trial`` and recipe key (``setting``).

    Recipes are passed as data rather than code, so one small compiled loop scores a row under all
    of them and feeds the aggregation directly. The exploded rows are never stored or shuffled.
    """
    totals = (
        _score_rows(sums, attached, _settings_sql(sums, family))
        .groupBy("trial", "recipe.index")
        .agg(*aliased_columns(n="count(*)", squares="sum(error * error)"))
    )
    trial_grid = attached.sparkSession.sql(
        f"SELECT explode(sequence(0, {n_trials - 1})) AS trial"
    ).selectExpr(
        "trial", f"posexplode({_recipe_columns_sql(family)}) AS (index, names)"
    )
    return trial_grid.join(totals, ["trial", "index"], "left").selectExpr(
        "trial", "names.*", "coalesce(n, 0) AS n_tested", "sqrt(squares / n) AS rmse"
    )


def compute_row_errors(
    sums: Sums | SumsLayout, attached: DataFrame, recipe: Recipe
) -> DataFrame:
    """Add an ``error`` column (rating minus prediction) for a single recipe."""
    return _score_rows(sums, attached, _settings_sql(sums, {0: recipe})).select(
        *attached.columns, "error"
    )


def _score_rows(
    sums: Sums | SumsLayout, attached: DataFrame, settings: str
) -> DataFrame:
    """Compute the ``error`` per row and ``recipe``, exploding by leading penalty first."""
    genre_part = (
        "genre_parts[recipe.index]" if "genre_parts" in attached.columns else "0D"
    )
    if "cells" in attached.columns:
        genre_part = sum_over_indexes(
            "cell_ns",
            lambda i: f"(get(cell_excesses, {i}) - second * get(cell_weights, {i})) "
            f"/ (get(cell_ns, {i}) + recipe.penalty_2)",
            sums.most_genres,
        )
    return (
        attached.selectExpr(
            "*", f"inline({_unpack_sums_sql(sums, 'cells' in attached.columns)})"
        )
        .selectExpr("*", f"explode({settings}[leading]) AS recipe")
        .selectExpr(
            "*",
            "coalesce(leading_excess / (leading_n + recipe.penalty_0), 0D) AS first",
            "coalesce(trailing_excess / (trailing_n + recipe.penalty_1), 0D) AS second",
            f"mu + first + second + coalesce({genre_part}, 0D) AS score",
            f"rating - if(recipe.clamped, {clamp('score')}, score) AS error",
        )
    )


def _unpack_sums_sql(sums: Sums | SumsLayout, has_genre_sums: bool) -> str:
    """Build SQL that flattens a row's sum structs per leading penalty, before the inner loop."""
    variants = []
    for index in range(max(len(sums.leading_penalties), 1)):
        fields = {
            "mu": "led.mu",
            "leading_n": "led.n",
            "leading_excess": "led.excess",
            "trailing_n": "trailed.n",
            "trailing_excess": (
                f"trailed.excess_{index}" if sums.leading_penalties else "0D"
            ),
        }
        if has_genre_sums:
            fields["cell_ns"], fields["cell_weights"] = "cells.n", "cells.weight"
            fields["cell_excesses"] = f"cells.excess_{index}"
        variants.append(struct(leading=index, **fields))
    return array(variants)


def _settings_sql(sums: Sums | SumsLayout, family: Mapping[int, Recipe]) -> str:
    """Build a SQL recipe array per leading penalty. Missing effects get a null penalty and add 0."""
    groups = [[] for _ in sums.leading_penalties or [None]]
    for index, recipe in enumerate(family.values()):
        penalties = dict(enumerate(recipe.penalties))
        leading_index = (
            sums.leading_penalties.index(penalties[0]) if len(penalties) > 1 else 0
        )
        fields = {
            f"penalty_{stage}": number(penalties.get(stage)) for stage in range(3)
        }
        groups[leading_index].append(
            struct(index=index, clamped=recipe.clamped, **fields)
        )
    return array(map(array, groups))


def _recipe_columns_sql(family: Mapping[int, Recipe]) -> str:
    """Build SQL for the columns that identify each recipe in a score table."""
    columns = get_penalty_columns(
        name for recipe in family.values() for name in recipe.columns
    )
    return array(
        struct(
            setting=setting,
            **{name: number(recipe.columns.get(name)) for name in columns},
        )
        for setting, recipe in family.items()
    )
