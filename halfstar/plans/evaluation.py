"""Model evaluation jobs.

Jobs that evaluate the final model accept overrides: ``model_dir`` points to a model saved by
``fit_final_model``, and ``choice_dir`` to penalties saved by ``cv_best_parameters`` for fitting one.
"""

import functools

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.sql import array, aliased_columns, number
from halfstar.functions.stars import clamp
from halfstar.models import calendar, cross_validation, tuning
from halfstar.models.bias import fit, fit_and_predict
from halfstar.models.diagnosis import write_diagnosis
from halfstar.models.recipes import (
    BASELINE,
    FINAL,
    FINAL_GRID,
    MODEL_SERIES,
    TARGET_RMSE,
    Penalties,
)
from halfstar.models.recommend import recommend
from halfstar.models.store import save_model
from halfstar.operators import duplicates, metrics, profiles, splits
from halfstar.operators.metrics import SQUARED_ERROR
from halfstar.operators.skew import lookup, with_hot_users
from halfstar.plans.inputs import (
    chosen_model,
    resolve_recipe,
    load_development_set,
    fit_history,
    genres,
    held_out,
    load_history,
    load_split_rows,
    predict_testable,
    predict_testable_with_chosen_model,
)
from halfstar.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    create_scratch_table,
)
from halfstar.sources.tables import read_table, read_valid_ratings
from halfstar.sources.versions import new_version


def validation_rmse(
    spark: SparkSession,
    data_dir: str,
    penalties: Penalties = None,
    choice_dir: str | None = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Compute the final model's RMSE on the holdout set and compare it with the target.

    Holdout ratings of cold-start users and movies are moved to training instead of being dropped.
    ``choice_dir`` points to the penalties saved by ``cv_best_parameters``. If ``split_dir`` is set,
    that split's validation rows are used as the holdout set.
    """
    ratings = load_development_set(spark, data_dir, split_dir)
    holdout = (
        load_split_rows(spark, split_dir, "validation")
        if split_dir
        else held_out(spark, data_dir)
    )
    recipe = resolve_recipe(spark, penalties, choice_dir)
    candidates = materialize(
        splits.mark_known(holdout, ratings), n_known="count_if(known)"
    )
    train = ratings.unionByName(candidates.frame.filter("NOT known").drop("known"))
    validation = candidates.frame.filter("known")
    movie_genres = genres(spark, data_dir)
    model, hot_users = with_hot_users(
        lambda: fit(train, recipe, movie_genres, validation), validation
    )
    return metrics.rmse(model.predict(validation, hot_users=hot_users)).selectExpr(
        f"{number(model.n_ratings)} AS n_fitted",
        f"{number(candidates.rows - candidates.figures['n_known'])} AS n_returned",
        "n_tested AS n_validation",
        "rmse",
        f"rmse < {number(TARGET_RMSE)} AS meets_target",
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of all eight bias models on the same test set."""
    train = load_history(spark, data_dir)
    test = held_out(spark, data_dir)
    scores = tuning.score_recipes(
        train, test, list(MODEL_SERIES.values()), genres(spark, data_dir)
    )
    model_names = array(f"'{name}'" for name in MODEL_SERIES)
    return scores.selectExpr(f"{model_names}[setting] AS model", "n_tested", "rmse")


def model_diagnostics(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    choice_dir: str | None = None,
) -> DataFrame:
    """Return the final model's training and test predictions, with the RMSE of each split."""
    datasets = {
        "train": load_history(spark, data_dir),
        "test": held_out(spark, data_dir),
    }
    train, test = (
        rows.selectExpr("*", f"'{name}' AS split") for name, rows in datasets.items()
    )
    rows = train.unionByName(test)
    resolve_model = functools.partial(
        chosen_model, spark, data_dir, model_dir, choice_dir
    )
    model, hot_users = with_hot_users(resolve_model, rows)
    predictions = model.predict(rows, hot_users=hot_users)
    materialized = materialize(
        predictions.filter("movie_n > 0 AND user_n > 0").select(
            "split", "user_id", "movie_id", "rating", "pred"
        ),
        **{
            name: f"sqrt(avg(if(split = '{name}', {SQUARED_ERROR}, NULL)))"
            for name in datasets
        },
    )
    train_rmse, test_rmse = (number(materialized.figures[name]) for name in datasets)
    split_rmse = f"if(split = 'train', {train_rmse}, {test_rmse})"
    return materialized.frame.selectExpr("*", f"{split_rmse} AS split_rmse")


def diagnose_stored_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    choice_dir: str | None = None,
    penalties: Penalties = None,
) -> DataFrame:
    """Evaluate a saved model on training, test and later ratings, and write its recommendations.

    Without ``model_dir``, first fits and saves a model using ``penalties`` or ``choice_dir``,
    falling back to a grid search on the test set. Later ratings are the deduplicated feed events.
    Writes the returned summary, ``predictions``, ``errors_by_support`` and ``suggestions`` to
    ``output_dir/diagnosis``, all computed from the reloaded model.
    """
    output_dir = output_dir or new_scratch_path(spark)
    train = load_history(spark, data_dir)
    test = held_out(spark, data_dir)
    if not model_dir:
        with scratch_scope(spark):
            recipe, movie_genres = resolve_recipe(spark, penalties, choice_dir), genres(
                spark, data_dir
            )
            if not (penalties or choice_dir):
                recipe = (
                    tuning.find_best_recipe(train, test, FINAL_GRID, movie_genres)
                    or recipe
                )
            save_model(spark, fit(train, recipe, movie_genres), f"{output_dir}/model")
    model = chosen_model(spark, data_dir, model_dir or output_dir)
    feed_ratings = (
        read_valid_ratings(spark, data_dir, "rating_feed")
        .drop("ts", "received_at")
        .distinct()
    )
    with scratch_scope(spark), new_version(spark, f"{output_dir}/diagnosis") as version:
        write_diagnosis(
            version, model, {"train": train, "test": test, "later": feed_ratings}
        )
        version.write(
            suggestions=recommend(model, train, read_table(spark, data_dir, "movies"))
        )
    return version.read("summary")


def prediction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far and how often unclamped predictions fall outside the star scale."""
    return metrics.compute_prediction_range(
        predict_testable(spark, data_dir, MODEL_SERIES["movie_user"])
    )


def error_by_support(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    choice_dir: str | None = None,
) -> DataFrame:
    """Compute the final model's error by user and movie support (training rating count)."""
    return metrics.compute_error_by_support(
        predict_testable_with_chosen_model(spark, data_dir, model_dir, choice_dir)
    )


def high_rating_sensitivity(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    choice_dir: str | None = None,
) -> DataFrame:
    """Compute the final model's sensitivity for ratings of 4.5 stars or more at each threshold."""
    return metrics.compute_high_rating_sensitivity(
        predict_testable_with_chosen_model(spark, data_dir, model_dir, choice_dir)
    )


def ranking_quality(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    choice_dir: str | None = None,
) -> DataFrame:
    """Compute precision and recall for each user's top 1, 5 and 10 predictions."""
    return metrics.compute_ranking_metrics(
        predict_testable_with_chosen_model(spark, data_dir, model_dir, choice_dir)
    )


def rmse_bootstrap_interval(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Compute the final model's test RMSE with a 95% bootstrap confidence interval."""
    return metrics.compute_bootstrap_interval(
        predict_testable(spark, data_dir), seed=seed
    )


def genre_taste_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether per-user genre effects significantly reduce the final model's error."""
    without_genres = f"{clamp('score - genre_part')} AS base_pred"
    return metrics.compute_paired_gain(
        predict_testable(spark, data_dir).selectExpr("*", without_genres)
    )


def duplicate_merge_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the final model's RMSE on the same test set before and after movie deduplication."""
    tables = (read_table(spark, data_dir, name) for name in ("movies", "ratings"))
    merge_decisions = create_scratch_table(duplicates.resolve_duplicates(*tables))
    predictions_before = predict_testable(spark, data_dir).selectExpr(
        "user_id", "movie_id", "rating", "pred AS before"
    )
    rows = create_scratch_table(
        duplicates.mark_duplicates(predictions_before, merge_decisions)
    )
    train, test = (
        duplicates.remap_to_canonical_ids(df, merge_decisions)
        for df in (load_history(spark, data_dir), rows)
    )
    predictions_after = fit_and_predict(train, test, FINAL, genres(spark, data_dir))
    rmse_columns = aliased_columns(
        rmse_before="sqrt(avg(pow(rating - before, 2)))", rmse_after=metrics.RMSE
    )
    return predictions_after.groupBy("is_duplicate").agg(
        *aliased_columns(n_tested="count(*)"), *rmse_columns
    )


def learning_curve(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Compute the final model's error when trained on 20% to 100% of the history, in 20% steps.

    The last step shows how much cross-validation overestimates the full model's error.
    """
    ratings_with_folds = splits.random_folds(load_history(spark, data_dir), seed=seed)
    test = held_out(spark, data_dir)
    movie_genres = genres(spark, data_dir)
    return cross_validation.compute_learning_curve(
        ratings_with_folds, splits.N_FOLDS, test, FINAL, movie_genres
    )


def half_star_rounding_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unrounded predictions with those rounded to each user's half- or whole-star steps."""
    holdout = held_out(spark, data_dir)
    model, hot_users = with_hot_users(
        lambda: fit_history(spark, data_dir, BASELINE), holdout
    )
    half_star_usage = profiles.compute_half_star_usage(load_history(spark, data_dir))
    half_star_usage = half_star_usage.selectExpr("user_id", "n_half > 0 AS uses_halves")
    predictions = model.predict(holdout, hot_users=hot_users).filter("pred IS NOT NULL")
    return metrics.compute_rounding_gain(
        lookup(predictions, half_star_usage, ["user_id"], hot=hot_users)
    )


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean residual by month, season, weekday and weekend."""
    return calendar.compute_calendar_effects(load_history(spark, data_dir))


def compare_calendar_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test error with and without month and weekend effects."""
    return calendar.compare_calendar_models(
        load_history(spark, data_dir), held_out(spark, data_dir)
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a movie and user bias model on each year, training on all earlier years."""
    return cross_validation.run_yearly_backtest(load_history(spark, data_dir))
