"""Cross-validation and backtesting: score the same recipes on multiple splits of the ratings."""

import functools
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.dates import utc_date
from halfstar.functions.sql import array, aliased_columns, number
from halfstar.models.errors import SumsLayout, recipe_errors
from halfstar.models.recipes import BASELINE, FINAL_GRID, Recipe, get_penalty_columns
from halfstar.models.sums import attach_colocated_sums, compute_sums
from halfstar.models.tuning import SETS_PER_PASS, attach_trials, mark_best, score_trials
from halfstar.operators.splits import N_FOLDS, mark_known, mark_testable, random_folds
from halfstar.session import run_concurrently
from halfstar.sources.scratch import create_scratch_table
from halfstar.sources.versions import (
    Version,
    fingerprint_input_files,
    pin_settings,
    require_version,
    run_once,
)


@dataclass(frozen=True)
class TuningResult:
    """The recipe with the lowest cross-validated ``rmse``, and every recipe's mean ``scores``."""

    recipe: Recipe
    rmse: float | None
    scores: DataFrame


def score_folds(
    fold_ratings: DataFrame,
    folds: Sequence[int],
    recipes: Sequence[Recipe] = FINAL_GRID,
    genres: DataFrame | None = None,
) -> DataFrame:
    """Score the recipes on each fold, given ratings with ``fold`` and ``testable`` columns.

    A fold's testable rows are held out. Training uses the rest, including its untestable rows.
    """
    return score_trials(*_build_fold_trials(fold_ratings, folds), recipes, genres)


def cross_validate(
    ratings: DataFrame,
    genres: DataFrame | None,
    output_dir: str,
    recipes: Sequence[Recipe] = FINAL_GRID,
    n_folds: int = N_FOLDS,
    seed: int = 1,
) -> DataFrame:
    """Score every recipe on the testable rows of the same random folds, resuming any earlier run.

    Three stages are checkpointed under ``output_dir``: ``folds`` (rows with their fold assignment),
    ``sums`` (rows with the sums computed in scans shared across folds) and ``scores`` (one per
    fold). A restart skips committed stages and fails if an input file has changed.
    User-genre sums are larger than the underlying ratings, so unless a user is a hot key, the
    ratings are bucketed by user and each fold computes those sums itself.

    Returns ``fold``, the penalties, ``fold_rows``, ``n_tested`` and ``rmse``.
    """
    spark = ratings.sparkSession
    folds = range(1, n_folds + 1)
    inputs = fingerprint_input_files(ratings, *([] if genres is None else [genres]))
    pin_settings(
        spark,
        output_dir,
        inputs=inputs,
        recipes=repr(recipes),
        folds=n_folds,
        seed=seed,
    )

    def write_folds(version: Version) -> None:
        fold_ratings = mark_testable(random_folds(ratings, n_folds, seed), "fold")
        sizes = array(f"count(if(fold = {fold}, 1, NULL))" for fold in folds)
        version.note.update(
            version.write_measured("ratings", fold_ratings, sizes=sizes).figures
        )

    folds_version = run_once(spark, f"{output_dir}/folds", write_folds)

    def write_sums(batch: Sequence[int], version: Version) -> None:
        sums, attached = attach_trials(
            *_build_fold_trials(folds_version.read("ratings"), batch), recipes, genres
        )
        if sums.by_user:
            rows, n_buckets = sums.by_user
            version.write_bucketed("by_user", rows, "user_id", n_buckets)
            version.note["sets"] = dict(
                zip(map(str, batch), enumerate(sums.means), strict=True)
            )
        else:
            required_columns = sorted(
                {"rating", "led", "trailed", "cells"}.intersection(attached.columns)
            )
            version.write_parts(
                "tests", attached.select(*required_columns, "fold"), "fold", []
            )
        version.note["layout"] = SumsLayout(sums.leading_penalties, sums.most_genres)

    def read_test_rows(sums_version: Version, fold: int) -> DataFrame:
        metadata = sums_version.note
        is_test = f"fold = {fold}"
        if "sets" not in metadata:
            return sums_version.read("tests").filter(is_test)
        rows = sums_version.read_bucketed("by_user")
        return attach_colocated_sums(
            rows, is_test, *metadata["sets"][str(fold)], *metadata["layout"]
        )

    def write_scores(sums_version: Version, fold: int, version: Version) -> None:
        test_rows = read_test_rows(sums_version, fold).selectExpr("*", "0 AS trial")
        errors = recipe_errors(
            SumsLayout(*sums_version.note["layout"]),
            test_rows,
            dict(enumerate(recipes)),
        )
        size = f"{number(folds_version.note['sizes'][fold - 1])} AS fold_rows"
        columns = (f"{fold} AS fold", *recipes[0].columns, size, "n_tested", "rmse")
        version.write(scores=errors.selectExpr(*columns))

    def score_fold(sums_version: Version, fold: int) -> DataFrame:
        write_fold_scores = functools.partial(write_scores, sums_version, fold)
        return run_once(
            spark, f"{output_dir}/scores/fold_{fold}", write_fold_scores
        ).read("scores")

    scores = []
    for batch in itertools.batched(folds, SETS_PER_PASS):
        write_batch_sums = functools.partial(write_sums, batch)
        sums_version = run_once(
            spark, f"{output_dir}/sums/from_fold_{batch[0]}", write_batch_sums
        )
        scores += run_concurrently(
            spark,
            *(functools.partial(score_fold, sums_version, fold) for fold in batch),
        )
    return functools.reduce(DataFrame.union, scores)


def average_fold_scores(fold_scores: DataFrame) -> DataFrame:
    """Return each setting's unweighted mean ``rmse`` across folds, with an ``is_best`` flag."""
    penalties = get_penalty_columns(fold_scores.columns)
    # Sum in a deterministic order so equal settings tie exactly and reruns select the same one.
    total = (
        "aggregate(sort_array(collect_list(rmse)), 0D, (so_far, next) -> so_far + next)"
    )
    means = fold_scores.groupBy(*penalties).agg(
        *aliased_columns(rmse=f"try_divide({total}, count(rmse))")
    )
    return mark_best(means)


def choose_penalties(
    ratings: DataFrame,
    genres: DataFrame | None,
    output_dir: str,
    recipes: Sequence[Recipe] = FINAL_GRID,
    seed: int = 1,
) -> TuningResult:
    """Cross-validate, and save the best recipe and the mean scores under ``output_dir/choice``.

    If no rows are testable, the first recipe is selected and ``rmse`` is None.
    """
    fold_scores = cross_validate(ratings, genres, output_dir, recipes, seed=seed)
    write_result = functools.partial(
        write_choice, average_fold_scores(fold_scores), recipes
    )
    run_once(ratings.sparkSession, f"{output_dir}/choice", write_result)
    return load_tuning_result(ratings.sparkSession, output_dir)


def write_choice(
    scores: DataFrame, recipes: Sequence[Recipe], version: Version
) -> None:
    """Write a grid's ``scores`` and record the ``is_best`` recipe, falling back to the first."""
    version.write(scores=scores)
    recipe, rmse = recipes[0], None
    if best := version.read("scores").filter("is_best").first():
        penalties = {name: best[name] for name in recipe.columns}
        recipe, rmse = (
            next(candidate for candidate in recipes if candidate.columns == penalties),
            best.rmse,
        )
    version.note.update(recipe=recipe.as_keywords(), rmse=rmse)


def load_tuning_result(spark: SparkSession, output_dir: str) -> TuningResult:
    """Load the result that :func:`choose_penalties` saved in ``output_dir``."""
    version = require_version(spark, f"{output_dir}/choice")
    return TuningResult(
        Recipe.of(**version.note["recipe"]),
        version.note["rmse"],
        version.read("scores"),
    )


def compute_learning_curve(
    fold_ratings: DataFrame,
    n_folds: int,
    test: DataFrame,
    recipe: Recipe,
    genres: DataFrame | None,
) -> DataFrame:
    """Return the test RMSE after training on fold 1, on folds 1 and 2, and so on up to all folds.

    Every step is scored on the test rows that the final step can predict. Effects missing from a
    smaller training set default to 0.
    """
    rows = create_scratch_table(mark_known(test, fold_ratings).filter("known"))
    train_filters = [f"fold <= {fold}" for fold in range(1, n_folds + 1)]
    sums = compute_sums(fold_ratings, [recipe], genres, train_filters, only_for=rows)
    attached = sums.attach(rows, f"explode(sequence(0, {n_folds - 1}))")
    return recipe_errors(sums, attached, {0: recipe}, n_folds).selectExpr(
        f"(trial + 1) / {n_folds} AS share",
        f"{array(map(number, sums.n_ratings))}[trial] AS n_fitted",
        "n_tested",
        "rmse",
    )


def run_yearly_backtest(ratings: DataFrame, recipe: Recipe = BASELINE) -> DataFrame:
    """Score each UTC year's ratings with the recipe fitted on all earlier years."""
    with_year = ratings.filter("ts IS NOT NULL").selectExpr(
        "user_id", "movie_id", "rating", f"year({utc_date()}) AS rating_year"
    )
    year_counts = dict(sorted(with_year.groupBy("rating_year").count().collect()))
    schema = "rating_year INT, n_fitted BIGINT, n_ratings BIGINT, n_tested BIGINT, rmse DOUBLE"
    if not year_counts:
        return ratings.sparkSession.createDataFrame([], schema)

    def build_year_lookup_sql(values: Sequence[int]) -> str:
        pairs = zip(year_counts, values, strict=False)
        return f"map({', '.join(f'{year}, {number(n)}' for year, n in pairs)})[rating_year]"

    trials = {year: f"rating_year < {year}" for year in year_counts}
    return score_trials(with_year, "rating_year", trials, [recipe]).selectExpr(
        "rating_year",
        f"{build_year_lookup_sql([0, *itertools.accumulate(year_counts.values())])} AS n_fitted",
        f"{build_year_lookup_sql(list(year_counts.values()))} AS n_ratings",
        "n_tested",
        "rmse",
    )


def _build_fold_trials(
    fold_ratings: DataFrame, folds: Sequence[int]
) -> tuple[DataFrame, str, dict[int, str]]:
    """Return the rows, the fold column name and each fold's training filter."""
    rows = fold_ratings.selectExpr(
        "user_id", "movie_id", "rating", "if(testable, fold, 0) AS fold"
    )
    return rows, "fold", {fold: f"fold != {fold}" for fold in folds}
