"""Shared helpers for loading job inputs: datasets, models and predictions."""

import functools

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import BiasModel, fit, fit_and_predict
from halfstar.models.cross_validation import load_tuning_result
from halfstar.models.recipes import FINAL, Penalties, Recipe
from halfstar.models.store import load_model, load_or_fit
from halfstar.operators.catalogue import movie_genres
from halfstar.sources.tables import RATING_COLUMNS, read_table, read_valid_ratings
from halfstar.sources.versions import require_version


def load_history(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Load the valid training ratings, or the ``train`` rows of a saved split."""
    if split_dir:
        return load_split_rows(spark, split_dir, "train")
    return read_valid_ratings(spark, data_dir, "ratings")


def held_out(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Load the valid held-out ratings, or the ``test`` rows of a saved split."""
    if split_dir:
        return load_split_rows(spark, split_dir, "test")
    return read_valid_ratings(spark, data_dir, "eval_ratings")


def load_development_set(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Load a final model's training data: the history, or a split without its validation rows."""
    return (
        load_split_rows(spark, split_dir, "train", "test")
        if split_dir
        else load_history(spark, data_dir)
    )


def resolve_recipe(
    spark: SparkSession, penalties: Penalties, choice_dir: str | None
) -> Recipe:
    """Return the tuned recipe in ``choice_dir``, or ``FINAL``, with any ``penalties`` overrides."""
    recipe = load_tuning_result(spark, choice_dir).recipe if choice_dir else FINAL
    return recipe.with_penalties(penalties)


def load_split_rows(
    spark: SparkSession, split_dir: str, *split_names: str
) -> DataFrame:
    """Load and union the named splits that the ``three_way_split`` job wrote to ``split_dir``."""
    version = require_version(spark, split_dir)
    return functools.reduce(DataFrame.union, map(version.read, split_names)).select(
        *RATING_COLUMNS
    )


def genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the genres of each movie in the catalogue."""
    return movie_genres(read_table(spark, data_dir, "movies"))


def fit_history(
    spark: SparkSession, data_dir: str, recipe: Recipe = FINAL
) -> BiasModel:
    """Fit a recipe on the full rating history."""
    genre_labels = genres(spark, data_dir) if recipe.uses_genres else None
    return fit(load_history(spark, data_dir), recipe, genre_labels)


def chosen_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    choice_dir: str | None = None,
) -> BiasModel:
    """Load the model from ``model_dir`` if given; otherwise fit the final or tuned recipe."""
    if model_dir:
        return load_model(spark, f"{model_dir}/model")
    return fit_history(spark, data_dir, resolve_recipe(spark, None, choice_dir))


def load_or_fit_final_model(
    spark: SparkSession, data_dir: str, output_dir: str
) -> BiasModel:
    """Load the final model from ``output_dir/model``, fitting and saving it on the first run."""
    return load_or_fit(
        spark, f"{output_dir}/model", lambda: fit_history(spark, data_dir)
    )


def predict_held_out(
    spark: SparkSession,
    data_dir: str,
    recipe: Recipe = FINAL,
    split_dir: str | None = None,
) -> DataFrame:
    """Predict every held-out rating; the prediction is null for an unseen user or movie."""
    genre_labels = genres(spark, data_dir) if recipe.uses_genres else None
    train = load_history(spark, data_dir, split_dir)
    test = held_out(spark, data_dir, split_dir)
    return fit_and_predict(train, test, recipe, genre_labels)


def predict_testable(
    spark: SparkSession, data_dir: str, recipe: Recipe = FINAL
) -> DataFrame:
    """Predict the held-out ratings whose user and movie both appear in the training data."""
    return predict_held_out(spark, data_dir, recipe).filter(
        "movie_n > 0 AND user_n > 0"
    )


def predict_testable_with_chosen_model(
    spark: SparkSession, data_dir: str, model_dir: str | None, choice_dir: str | None
) -> DataFrame:
    """Predict as in :func:`predict_testable`, using the model from :func:`chosen_model`."""
    if not model_dir:
        return predict_testable(
            spark, data_dir, resolve_recipe(spark, None, choice_dir)
        )
    predictions = chosen_model(spark, data_dir, model_dir).predict(
        held_out(spark, data_dir)
    )
    return predictions.filter("movie_n > 0 AND user_n > 0")
