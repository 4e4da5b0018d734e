"""Jobs that tune regularization penalties on the holdout set or by cross-validation.

``grid`` overrides the candidate penalties, and ``split_dir`` points to a saved three-way split to
use as input. Its validation set is never used for tuning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.sql import array, number, struct
from halfstar.models import contest, cross_validation, search, tuning, variances
from halfstar.models.leave_one_out import predict_leave_one_out, score_leave_one_out
from halfstar.models.recipes import (
    FINAL,
    FINAL_GRID,
    TUNING_GRIDS,
    Grid,
    Penalties,
    Recipe,
    override_grid_ranges,
)
from halfstar.models.store import save_model
from halfstar.operators import splits
from halfstar.plans import splitting
from halfstar.plans.inputs import (
    resolve_recipe,
    load_development_set,
    genres,
    held_out,
    load_history,
    load_split_rows,
)
from halfstar.sources.scratch import (
    new_scratch_path,
    scratch_scope,
    create_scratch_table,
)
from halfstar.sources.versions import new_version


def tune_movie(
    spark: SparkSession, data_dir: str, grid: Grid = None, split_dir: str | None = None
) -> DataFrame:
    """Grid search the movie model over integer penalties from 0 to 10."""
    return _tune(
        spark, data_dir, override_grid_ranges(TUNING_GRIDS["movie"], grid), split_dir
    )


def tune_user(
    spark: SparkSession, data_dir: str, grid: Grid = None, split_dir: str | None = None
) -> DataFrame:
    """Grid search the user model over integer penalties from 0 to 20."""
    return _tune(
        spark, data_dir, override_grid_ranges(TUNING_GRIDS["user"], grid), split_dir
    )


def tune_movie_user(
    spark: SparkSession, data_dir: str, grid: Grid = None, split_dir: str | None = None
) -> DataFrame:
    """Grid search the movie-then-user model over 25 penalty combinations."""
    return _tune(
        spark,
        data_dir,
        override_grid_ranges(TUNING_GRIDS["movie_user"], grid),
        split_dir,
    )


def tune_user_movie(
    spark: SparkSession, data_dir: str, grid: Grid = None, split_dir: str | None = None
) -> DataFrame:
    """Grid search the user-then-movie model over 40 penalty combinations."""
    return _tune(
        spark,
        data_dir,
        override_grid_ranges(TUNING_GRIDS["user_movie"], grid),
        split_dir,
    )


def tune_genre(
    spark: SparkSession, data_dir: str, grid: Grid = None, split_dir: str | None = None
) -> DataFrame:
    """Grid search the model with global genre effects over 27 penalty combinations."""
    return _tune(
        spark, data_dir, override_grid_ranges(TUNING_GRIDS["genre"], grid), split_dir
    )


def tune_user_genre(
    spark: SparkSession, data_dir: str, grid: Grid = None, split_dir: str | None = None
) -> DataFrame:
    """Grid search the final model over 27 penalty combinations."""
    return _tune(
        spark,
        data_dir,
        override_grid_ranges(TUNING_GRIDS["user_genre"], grid),
        split_dir,
    )


def penalty_local_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the final model's penalties by local search until the test RMSE stops improving."""
    train = load_history(spark, data_dir)
    test = held_out(spark, data_dir)
    search_history = search.local_search(train, test, FINAL, genres(spark, data_dir))
    steps = array(
        struct(
            step=str(step),
            **{name: number(penalty) for name, penalty in recipe.columns.items()},
            rmse=number(rmse),
        )
        for step, (recipe, rmse) in enumerate(search_history)
    )
    return spark.sql(f"SELECT inline({steps})")


def estimated_penalties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Estimate movie and user penalties from variance components, with each effect's uncertainty.

    The iteration count and convergence flag are attached as metadata to the ``penalty`` column and
    to the model, which is saved for other jobs to load through ``model_dir``.
    """
    model_dir = f"{output_dir or new_scratch_path(spark)}/model"
    with scratch_scope(spark):
        result = variances.estimate_penalties(
            load_development_set(spark, data_dir, split_dir)
        )
        convergence = {"rounds": result.rounds, "settled": result.settled}
        saved_model = save_model(
            spark, result.model, model_dir, noise=result.noise_variance, **convergence
        )
    return (
        replace(result, model=saved_model)
        .effects()
        .withMetadata("penalty", convergence)
    )


def leave_one_out_penalties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Tune all three penalties by leave-one-out cross-validation over user-movie pairs.

    The best combination is saved for other jobs to load through ``choice_dir``.
    """
    ratings = load_development_set(spark, data_dir, split_dir)
    movie_genres = genres(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    recipes = override_grid_ranges(FINAL_GRID, grid)
    with scratch_scope(spark), new_version(spark, f"{output_dir}/choice") as version:
        scores = score_leave_one_out(ratings, recipes, movie_genres).drop("setting")
        cross_validation.write_choice(tuning.mark_best(scores), recipes, version)
    return version.read("scores")


def leave_one_out_residuals(
    spark: SparkSession,
    data_dir: str,
    penalties: Penalties = None,
    choice_dir: str | None = None,
) -> DataFrame:
    """Predict each historical rating from all other user-movie pairs to identify outliers."""
    recipe = resolve_recipe(spark, penalties, choice_dir)
    return predict_leave_one_out(
        load_history(spark, data_dir).drop("ts"), recipe, genres(spark, data_dir)
    )


def cross_validate_folds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 1,
    grid: Grid = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Score the final model's 27 penalty combinations on each of five random folds (resumable)."""
    ratings = load_development_set(spark, data_dir, split_dir)
    movie_genres = genres(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    recipes = override_grid_ranges(FINAL_GRID, grid)
    return cross_validation.cross_validate(
        ratings, movie_genres, output_dir, recipes, seed=seed
    )


def cv_best_parameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 1,
    grid: Grid = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Average each combination's RMSE over the five folds, and save the best for the final fit."""
    ratings = load_development_set(spark, data_dir, split_dir)
    movie_genres = genres(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    recipes = override_grid_ranges(FINAL_GRID, grid)
    return cross_validation.choose_penalties(
        ratings, movie_genres, output_dir, recipes, seed=seed
    ).scores


def cross_validate_time_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the 27 combinations on five time-based folds, which keep user sessions together."""
    fold_ratings = splits.mark_testable(
        splits.time_folds(load_history(spark, data_dir)), "fold"
    )
    fold_ratings = create_scratch_table(fold_ratings.drop("ts", "position"))
    folds = range(1, splits.N_FOLDS + 1)
    scores = cross_validation.score_folds(
        fold_ratings, folds, FINAL_GRID, genres(spark, data_dir)
    )
    return scores.drop("setting")


def select_model_on_own_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 1,
    models: Mapping[str, Grid] | None = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Tune six bias models on a three-way split of the history, then refit and validate the best.

    ``models`` maps the name of each candidate model to its optional grid overrides.
    """
    output_dir, models = output_dir or new_scratch_path(spark), models or dict.fromkeys(
        TUNING_GRIDS
    )
    grids = {
        name: override_grid_ranges(TUNING_GRIDS[name], grid)
        for name, grid in models.items()
    }
    if not split_dir:
        split_dir = f"{output_dir}/split"
        splitting.three_way_split(spark, data_dir, split_dir, seed)
    tables = (
        load_split_rows(spark, split_dir, name)
        for name in ("train", "test", "validation")
    )
    with scratch_scope(spark):
        return contest.select_model(*tables, genres(spark, data_dir), grids, output_dir)


def _tune(
    spark: SparkSession, data_dir: str, recipes: Sequence[Recipe], split_dir: str | None
) -> DataFrame:
    train = load_history(spark, data_dir, split_dir)
    test = held_out(spark, data_dir, split_dir)
    movie_genres = genres(spark, data_dir) if recipes[0].uses_genres else None
    return tuning.mark_best(
        tuning.score_recipes(train, test, recipes, movie_genres).drop("setting")
    )
