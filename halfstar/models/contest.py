"""Bias model selection on a single train/test/validation split."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit

from halfstar.functions.sql import aliased_columns, number
from halfstar.models.bias import fit, fit_and_predict
from halfstar.models.recipes import PENALTY_COLUMNS, Recipe
from halfstar.models.store import save_model
from halfstar.models.tuning import score_recipes
from halfstar.operators.metrics import RMSE
from halfstar.session import run_concurrently
from halfstar.sources.scratch import WriteResult
from halfstar.sources.versions import Version, new_version, publish_version


def select_model(
    train: DataFrame,
    test: DataFrame,
    validation: DataFrame,
    genres: DataFrame,
    grids: Mapping[str, Sequence[Recipe]],
    output_dir: str,
) -> DataFrame:
    """Score each grid on ``test``, refit the best recipe on train + test and score ``validation``.

    Writes ``scores``, ``model`` and ``predictions`` under ``output_dir``. If there are no test
    rows, the first setting is selected. Returns all rows with their ``split``, the selected
    ``model`` and its penalties, plus ``pred`` and ``split_rmse`` for held-out rows.
    """
    spark = train.sparkSession
    names, recipes = zip(
        *((name, recipe) for name, grid in grids.items() for recipe in grid)
    )
    is_best = (
        "row_number() OVER (PARTITION BY model ORDER BY rmse NULLS LAST, setting) = 1"
    )
    scores = (
        score_recipes(train, test, recipes, genres)
        .withColumn("model", lit(list(names))[col("setting")])
        .withColumn("is_best", expr(is_best))
    )
    saved_scores = publish_version(spark, f"{output_dir}/scores", scores=scores).read(
        "scores"
    )
    best_index = saved_scores.orderBy(asc_nulls_last("rmse"), "setting").first().setting
    name = names[best_index]
    recipe = recipes[best_index]

    def write_predictions(
        version: Version, split: str, predictions: DataFrame
    ) -> WriteResult:
        return version.write_measured(
            split, predictions.select(*train.columns, "pred"), rmse=RMSE
        )

    def refit_and_predict() -> DataFrame:
        model = fit(train.unionByName(test), recipe, genres)
        return save_model(spark, model, f"{output_dir}/model", name=name).predict(
            validation
        )

    with new_version(spark, f"{output_dir}/predictions") as version:
        test_result, validation_result = run_concurrently(
            spark,
            lambda: write_predictions(
                version, "test", fit_and_predict(train, test, recipe, genres)
            ),
            lambda: write_predictions(version, "validation", refit_and_predict()),
        )
    rows = train.withColumn("split", lit("train"))
    for split, result in (("test", test_result), ("validation", validation_result)):
        split_columns = aliased_columns(
            split=f"'{split}'", split_rmse=number(result.figures["rmse"])
        )
        rows = rows.unionByName(
            result.frame.select("*", *split_columns), allowMissingColumns=True
        )
    penalties = {
        column: number(recipe.columns.get(column))
        for column in PENALTY_COLUMNS.values()
    }
    model_columns = [lit(name).alias("model"), *aliased_columns(**penalties)]
    return rows.select(*train.columns, "split", *model_columns, "pred", "split_rmse")
