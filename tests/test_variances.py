"""Test penalty estimation against plain fixed-point iteration and known synthetic variances."""

import numpy as np
import pandas as pd
import pytest

from halfstar.models.variances import estimate_penalties
from halfstar.plans import selection
from halfstar.plans.inputs import load_history
from tests.support import make_dataframe

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"


class ReferenceUpdates:
    def __init__(self, ratings: pd.DataFrame):
        self.movie, self.user = (
            np.unique_inverse(ratings[c])[1] for c in ("movie_id", "user_id")
        )
        self.left = (ratings.rating - ratings.rating.mean()).to_numpy()
        self.n_i, self.n_u = np.bincount(self.movie), np.bincount(self.user)

    def once(self, b_i, b_u, l_i, l_u, noise_variance):
        v_i = noise_variance / (self.n_i + l_i)
        v_u = noise_variance / (self.n_u + l_u)
        squared_errors = (self.left - b_i[self.movie] - b_u[self.user]) ** 2
        return (
            np.bincount(self.movie, self.left - b_u[self.user]) / (self.n_i + l_i),
            np.bincount(self.user, self.left - b_i[self.movie]) / (self.n_u + l_u),
            noise_variance / np.mean(b_i**2 + v_i),
            noise_variance / np.mean(b_u**2 + v_u),
            np.mean(squared_errors + v_i[self.movie] + v_u[self.user]),
        )

    def assert_solved_by(self, effects: pd.DataFrame):
        (_, movies), (_, users) = effects.sort_values("entity_id").groupby("effect")
        assert (movies.n.tolist(), users.n.tolist()) == (
            self.n_i.tolist(),
            self.n_u.tolist(),
        )
        expected_variance = effects.noise_variance / (effects.n + effects.penalty)
        np.testing.assert_allclose(effects.variance, expected_variance)
        penalties = [
            penalty.item()
            for penalty in map(np.unique, (movies.penalty, users.penalty))
        ]
        state = (
            movies.value.values,
            users.value.values,
            *penalties,
            effects.noise_variance[0],
        )
        next_state = self.once(*state)
        np.testing.assert_allclose(
            np.hstack(next_state[:2]), np.hstack(state[:2]), atol=2e-4
        )
        np.testing.assert_allclose(next_state[2:], state[2:], rtol=3e-4)
        reference_state = (0.0 * self.n_i, 0.0 * self.n_u, 1, 1, 1)
        for _ in range(3_000):
            reference_state = self.once(*reference_state)
        np.testing.assert_allclose(state[2:], reference_state[2:], rtol=5e-3)


def generate_ratings(n_rows, hot_share=0.0):
    rng = np.random.default_rng(2)
    users, movies = (
        rng.integers(n_rows // rows_per_id, size=n_rows) for rows_per_id in (8, 20)
    )
    users[: int(hot_share * n_rows)] = 0
    movies[int(hot_share * n_rows / 2) : int(1.5 * hot_share * n_rows)] = 0
    effects = rng.normal(0, 0.4, n_rows)[movies] + rng.normal(0, 0.2, n_rows)[users]
    ratings = 3 + effects + rng.normal(0, 0.4, n_rows)
    return pd.DataFrame({"user_id": users << 33, "movie_id": movies, "rating": ratings})


def test_estimated_penalties_converge_to_reference_solution(spark, odd_dir):
    effects = selection.estimated_penalties(spark, odd_dir)
    metadata = effects.schema["penalty"].metadata
    assert metadata["settled"] and metadata["rounds"] < 20
    ReferenceUpdates(load_history(spark, odd_dir).toPandas()).assert_solved_by(
        effects.toPandas()
    )


def test_converges_with_overlapping_hot_user_and_movie_keys(spark, as_if_huge):
    ratings = generate_ratings(1_500, hot_share=1 / 3)
    result = estimate_penalties(
        make_dataframe(spark, ratings.itertuples(index=False), RATINGS_SCHEMA)
    )
    assert result.settled
    ReferenceUpdates(ratings).assert_solved_by(result.effects().toPandas())


def test_recovers_true_variances_with_calibrated_prediction_intervals(spark):
    rows = list(generate_ratings(44_000).itertuples(index=False))
    result = estimate_penalties(
        make_dataframe(spark, rows[:40_000], RATINGS_SCHEMA), tolerance=1e-3
    )
    assert result.model.recipe.penalties == pytest.approx((1, 4), rel=0.12)
    assert result.noise_variance == pytest.approx(0.16, rel=0.03)
    predictions = result.predict(
        make_dataframe(spark, [*rows[40_000:], (-1, -1, 3.0)], RATINGS_SCHEMA)
    ).toPandas()
    in_interval = (
        predictions.rating - predictions.pred
    ).abs() < 1.96 * predictions.pred_sd
    assert in_interval.mean() == pytest.approx(0.95, abs=0.015)
    assert predictions.user_id[predictions.pred_sd.idxmax()] == -1


@pytest.mark.parametrize(
    "rows", [[], [(1, 1, 4.0)], [(n % 3, n % 4, 2.0) for n in range(12)]]
)
def test_zero_variance_ratings_do_not_converge_but_preserve_row_counts(spark, rows):
    result = estimate_penalties(make_dataframe(spark, rows, RATINGS_SCHEMA))
    assert not result.settled and result.rounds < 5
    assert sum(row.n for row in result.effects().collect()) == 2 * len(rows)


def test_reports_non_convergence_at_max_rounds(spark, small_dir):
    result = estimate_penalties(load_history(spark, small_dir), max_rounds=2)
    assert (result.rounds, result.settled) == (2, False)
