"""Tests for penalty tuning: grid search, local search and cross-validation."""

import shutil

import pytest

from halfstar import Recipe, choose_penalties, load_model, mark_best, penalty_grid, rmse
from halfstar.models import cross_validation, search, tuning
from halfstar.operators.splits import random_folds
from halfstar.plans import (
    evaluation,
    evaluation_sql,
    selection,
)
from halfstar.plans.inputs import load_history
from halfstar.plans.inputs_sql import (
    GENRE_BRIDGE_CTE,
    FINAL_PENALTIES,
    INPUT_CTES,
    build_bias_model_ctes,
    clamped,
    known_in_sql,
)
from halfstar.plans.selection_sql import build_fold_scores_sql, grid_scores_sql
from halfstar.sources.tables import RATING_COLUMNS, RATING_SCHEMA
from halfstar.sources.versions import require_version
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    query_duckdb,
    collect_sorted_rows,
)


def test_mark_best_breaks_ties_by_lowest_last_penalty(spark):
    rows = [(1, 1, None), (1, 3, 0.8), (3, 2, 0.8), (2, 2, 0.8), (2, 1, 0.9)]
    scores = mark_best(
        make_dataframe(spark, rows, "l_i DOUBLE, l_u DOUBLE, rmse DOUBLE")
    )
    assert collect_sorted_rows(scores.where("is_best IS NOT false")) == [
        (2, 2, 0.8, True)
    ]


def test_local_search_follows_steepest_descent(spark, small_dir, monkeypatch):
    monkeypatch.setattr(search, "REACH", 2)
    current, expected = (5, 10, 3), []
    while True:
        grid = [
            sorted({max(penalty - 1, 0), penalty, penalty + 1}) for penalty in current
        ]
        scores = query_duckdb(
            small_dir, grid_scores_sql(movie=grid[0], user=grid[1], user_genre=grid[2])
        )
        errors = {
            (r["l_i"], r["l_u"], r["l_g_u"]): r["rmse"] for r in scores.to_pylist()
        }
        expected.append(
            (len(expected), *current, pytest.approx(errors[current], abs=1e-9))
        )
        neighbours = [
            p
            for p in errors
            if sum(abs(a - b) for a, b in zip(p, current, strict=True)) == 1
        ]
        best = min(neighbours, key=errors.get)
        if errors[current] - errors[best] <= 1e-4:
            break
        current = best
    assert len(expected) > 1
    assert (
        collect_sorted_rows(selection.penalty_local_search(spark, small_dir))
        == expected
    )


def test_cv_scores_and_best_parameters_match_sql_on_saved_folds(
    spark, odd_dir, tmp_path
):
    output_dir = str(tmp_path)
    scores = selection.cross_validate_folds(spark, odd_dir, output_dir)
    folds = require_version(spark, f"{output_dir}/folds").read("ratings")
    assert_same_rows(folds.select(*RATING_COLUMNS), load_history(spark, odd_dir))
    expected = query_duckdb(
        odd_dir,
        f"WITH {GENRE_BRIDGE_CTE} {build_fold_scores_sql('folds')}",
        folds=folds,
    )
    assert_same_rows(scores.drop("fold_rows"), expected)
    fold_sizes = folds.groupBy("fold").count()
    assert collect_sorted_rows(
        scores.select("fold", "fold_rows").distinct()
    ) == collect_sorted_rows(fold_sizes)

    mean_rmse_sql = """
        SELECT l_i, l_u, l_g_u, avg(s.rmse) AS rmse,
               avg(s.rmse) = min(avg(s.rmse)) OVER () AS is_best
        FROM scores s GROUP BY l_i, l_u, l_g_u
    """
    mean_scores = selection.cv_best_parameters(spark, odd_dir, output_dir)
    assert_same_rows(mean_scores, query_duckdb(odd_dir, mean_rmse_sql, scores=expected))
    stored = cross_validation.load_tuning_result(spark, output_dir)
    assert collect_sorted_rows(mean_scores.where("is_best")) == [
        (*stored.recipe.penalties, stored.rmse, True)
    ]


def test_restart_scores_only_unfinished_folds(spark, small_dir, tmp_path, monkeypatch):
    original_recipe_errors = cross_validation.recipe_errors
    calls = []
    data_dir = tmp_path / "a [site]"
    output_dir = f"{tmp_path}/out"
    shutil.copytree(small_dir, data_dir, copy_function=shutil.copyfile)

    def fail_once_on_third_fold(layout, test_df, family):
        calls.append(fold := test_df.first().fold)
        if fold == 3 and calls.count(3) == 1:
            raise InterruptedError
        return original_recipe_errors(layout, test_df, family)

    def run_cross_validation(**options):
        return selection.cross_validate_folds(
            spark, f"{tmp_path}/a*", output_dir, **options
        )

    monkeypatch.setattr(cross_validation, "recipe_errors", fail_once_on_third_fold)
    with pytest.raises(InterruptedError):
        run_cross_validation()
    monkeypatch.delattr(cross_validation, "attach_trials")
    resumed_scores = run_cross_validation()
    assert sorted(calls[:5]) + calls[5:] == [1, 2, 3, 4, 5, 3]
    folds = require_version(spark, f"{output_dir}/folds").read("ratings")
    expected = query_duckdb(
        small_dir,
        f"WITH {GENRE_BRIDGE_CTE} {build_fold_scores_sql('folds')}",
        folds=folds,
    )
    assert_same_rows(resumed_scores.drop("fold_rows"), expected)
    with pytest.raises(ValueError, match="other settings"):
        run_cross_validation(seed=2)
    shutil.copyfile(data_dir / "eval_ratings.parquet", data_dir / "ratings.parquet")
    with pytest.raises(ValueError, match="other settings or inputs"):
        run_cross_validation()


def test_rmse_is_null_when_folds_have_only_cold_start_rows(spark, tmp_path):
    cold_start_df = make_dataframe(
        spark, [(n, n, 3.0, None) for n in range(4)], RATING_SCHEMA
    )
    result = choose_penalties(
        cold_start_df, None, str(tmp_path), penalty_grid(movie=[2, 1])
    )
    assert (result.recipe, result.rmse) == (Recipe.of(movie=2), None)
    assert collect_sorted_rows(result.scores) == [(1, None, False), (2, None, False)]


def test_learning_curve_matches_separate_fits(spark, odd_dir):
    folds = random_folds(load_history(spark, odd_dir)).toArrow()
    prediction_sql = clamped(
        "mu + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(genre_sum, 0)"
    )
    curve_sql = " UNION ALL ".join(f"""FROM (
            WITH part AS (FROM folds WHERE fold <= {step}),
            {build_bias_model_ctes(train="part", **FINAL_PENALTIES)}
            SELECT {step} / 5 AS share, max(n_fitted) AS n_fitted, count(*) AS n_tested,
                   sqrt(avg((rating - {prediction_sql}) ^ 2)) AS rmse
            FROM predicted WHERE {known_in_sql("history")}
        )""" for step in range(1, 6))
    expected = query_duckdb(odd_dir, f"WITH {INPUT_CTES} {curve_sql}", folds=folds)
    assert_same_rows(evaluation.learning_curve(spark, odd_dir), expected)


def test_multi_pass_backtest_matches_sql(spark, small_dir, monkeypatch):
    monkeypatch.setattr(tuning, "SETS_PER_PASS", 7)
    result = evaluation.yearly_backtest(spark, small_dir)
    assert_matches_sql(result, evaluation_sql.YEARLY_BACKTEST, small_dir)


def test_best_model_is_refitted_and_validated(spark, odd_dir, tmp_path):
    result = selection.select_model_on_own_split(spark, odd_dir, str(tmp_path))
    assert_same_rows(result.select(*RATING_COLUMNS), load_history(spark, odd_dir))
    scores = require_version(spark, f"{tmp_path}/scores").read("scores").toPandas()
    assert len(scores) == 151 and scores.is_best.sum() == 6
    recipe = load_model(spark, f"{tmp_path}/model").recipe
    penalties = {effect: [penalty] for effect, penalty in recipe.by_effect.items()}
    rating_cols = "user_id, movie_id, rating"
    for split, training_splits in [
        ("test", "'train'"),
        ("validation", "'train', 'test'"),
    ]:
        expected_sql = f"""WITH {GENRE_BRIDGE_CTE},
            history AS (SELECT {rating_cols} FROM result WHERE split IN ({training_splits})),
            held_out AS (SELECT {rating_cols} FROM result WHERE split = '{split}'),
            {build_bias_model_ctes(clamp=recipe.clamped, **penalties)}
            SELECT {rating_cols}, pred, sqrt(avg((rating - pred) ^ 2) OVER ()) AS split_rmse
            FROM tested"""
        actual = result.where(f"split = '{split}'").select(
            *rating_cols.split(", "), "pred", "split_rmse"
        )
        assert_same_rows(actual, query_duckdb(odd_dir, expected_sql, result=result))
    best_model_row = result.where("split = 'test'").first()
    assert best_model_row.split_rmse == pytest.approx(scores.rmse.min())
    assert best_model_row.model == scores.model[scores.rmse.idxmin()]
