"""Tests that leave-one-out predictions and scores match refitting without each user-movie pair."""

import random
from collections import defaultdict

import numpy as np
import pytest

from halfstar.models.cross_validation import load_tuning_result
from halfstar.models.leave_one_out import predict_leave_one_out, score_leave_one_out
from halfstar.models.recipes import MODEL_SERIES, Recipe, penalty_grid
from halfstar.plans import selection
from tests.support import make_dataframe

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
GENRES_SCHEMA = "movie_id BIGINT, genre_set ARRAY<STRING>"
GENRES = {
    0: ["A"],
    1: ["A", "B"],
    2: ["B", "C", "A"],
    3: [],
    4: None,
    5: ["D"],
    50: ["A"],
}
RNG = random.Random(7)
ROWS = [(RNG.randrange(9), RNG.randrange(7), RNG.randint(1, 10) / 2) for _ in range(60)]
# Edge cases: a pair with a third of all rows, a user with one movie and a movie with one user.
ROWS += [(0, 1, 5.0)] * 32 + [(20, 0, 1.0), (20, 0, 2.0), (1, 30, 4.0)]


def predict_by_refitting(recipe, user, movie):
    """Predict a user-movie pair by refitting without it, keeping the global mean of all rows."""
    global_mean = np.mean([rating for *_, rating in ROWS])
    residuals = [
        (u, m, rating - global_mean) for u, m, rating in ROWS if (u, m) != (user, movie)
    ]
    if user not in {u for u, _, _ in residuals} or movie not in {
        m for _, m, _ in residuals
    }:
        return None
    prediction = global_mean
    for effect, penalty in recipe.by_effect.items():

        def get_group_keys(u, m):
            user_genre_keys = [(u, genre) for genre in GENRES.get(m) or []]
            return {"movie": [m], "user": [u], "user_genre": user_genre_keys}[effect]

        shares_by_group = defaultdict(list)
        for u, m, residual in residuals:
            for group in get_group_keys(u, m):
                shares_by_group[group].append(residual / len(get_group_keys(u, m)))
        biases = {
            group: sum(shares) / (len(shares) + penalty)
            for group, shares in shares_by_group.items()
        }
        residuals = [
            (u, m, residual - sum(biases[g] for g in get_group_keys(u, m)))
            for u, m, residual in residuals
        ]
        prediction += sum(biases.get(group, 0) for group in get_group_keys(user, movie))
    return float(np.clip(prediction, 0.5, 5)) if recipe.clamped else prediction


def make_inputs(spark, rows=ROWS):
    return make_dataframe(spark, rows, RATINGS_SCHEMA), make_dataframe(
        spark, GENRES.items(), GENRES_SCHEMA
    )


def test_predictions_match_refitting_without_each_pair(spark, as_if_huge):
    (ratings, genres), recipe = make_inputs(spark), Recipe.of(
        movie=2, user=1, user_genre=0
    )
    predictions = predict_leave_one_out(ratings, recipe, genres).collect()
    assert sorted(row[:3] for row in predictions) == sorted(ROWS)
    assert sum(row.residual is None for row in predictions) == 3
    for user, movie, rating, pred, residual in predictions:
        assert pred == pytest.approx(predict_by_refitting(recipe, user, movie))
        assert pred is None or residual == pytest.approx(rating - pred)


@pytest.mark.parametrize(
    "recipes",
    [
        penalty_grid(movie=[0, 4], user=[0, 3], user_genre=[0, 2]),
        penalty_grid(user=[1, 5], movie=[2], clamped=False),
        penalty_grid(movie=[0, 3]),
    ],
)
def test_penalty_grid_scores_match_separate_fits(spark, recipes):
    ratings, genres = make_inputs(spark)
    scores = sorted(score_leave_one_out(ratings, recipes, genres).collect())
    for recipe, row in zip(recipes, scores, strict=True):
        errors = [
            r - pred
            for u, m, r in ROWS
            if (pred := predict_by_refitting(recipe, u, m)) is not None
        ]
        assert row.n_tested == len(errors)
        assert row.rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))))


def test_saved_tuning_result_is_reusable_by_other_jobs(spark, small_dir, tmp_path):
    grid = {"movie": [4], "user": [5, 500], "user_genre": [2]}
    scores = selection.leave_one_out_penalties(spark, small_dir, str(tmp_path), grid)
    tuning_result = load_tuning_result(spark, str(tmp_path))
    assert scores.count() == 2 and tuning_result.recipe.penalties == (4, 5, 2)
    residuals = selection.leave_one_out_residuals(
        spark, small_dir, choice_dir=str(tmp_path)
    )
    assert residuals.selectExpr("avg(pow(residual, 2))").first()[0] == pytest.approx(
        tuning_result.rmse**2
    )


def test_handles_empty_input_and_rejects_shared_genre_effects(spark):
    ratings, genres = make_inputs(spark, [])
    (row,) = score_leave_one_out(
        ratings, [MODEL_SERIES["user_genre"]], genres
    ).collect()
    assert (row.n_tested, row.rmse) == (0, None)
    with pytest.raises(ValueError, match="shared genre"):
        score_leave_one_out(ratings, [MODEL_SERIES["genre"]], genres)
