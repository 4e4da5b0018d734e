"""Tests for models with no closed-form solution, evaluated by accuracy on held-out ratings."""

import numpy as np
import pandas as pd
import pytest

from halfstar import fit
from halfstar.models import segments
from halfstar.plans import modelling
from halfstar.plans.inputs_sql import BASELINE_MODEL_CTES, FINAL_MODEL_CTES
from tests.support import assert_same_rows, query_duckdb


def compute_rmse(predictions: pd.DataFrame) -> float:
    return np.sqrt(((predictions.rating - predictions.pred) ** 2).mean())


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize(("tables", "most"), [("small_dir", 1.0), ("medium_dir", 0.98)])
def test_latent_factor_model_outperforms_baseline(spark, request, tables, most):
    data_dir = request.getfixturevalue(tables)
    result = modelling.latent_factor_model(spark, data_dir).toArrow()
    baseline_sql = (
        f"WITH {BASELINE_MODEL_CTES} SELECT user_id, movie_id, rating, pred FROM tested"
    )
    baseline = query_duckdb(data_dir, baseline_sql)
    assert_same_rows(result.drop("pred"), baseline.drop("pred"))
    predictions = result.to_pandas()
    assert predictions.pred.between(0.5, 5).all()
    assert predictions.groupby(["user_id", "movie_id"]).pred.nunique().max() == 1
    assert compute_rmse(predictions) < most * compute_rmse(baseline.to_pandas())


def test_regressor_scores_all_rows_and_outperforms_baseline(spark, odd_dir):
    result = modelling.context_rating_regressor(spark, odd_dir).toArrow()
    fallback_expr = "least(5, greatest(0.5, mu + coalesce(b_i, 0) + coalesce(b_u, 0)))"
    columns = f"user_id, movie_id, rating, ts, {fallback_expr} AS pred"
    baseline = query_duckdb(
        odd_dir, f"WITH {BASELINE_MODEL_CTES} SELECT {columns} FROM predicted"
    )
    assert_same_rows(result.drop("pred"), baseline.drop("pred"))
    assert result.to_pandas().pred.between(0.5, 5).all()
    assert compute_rmse(result.to_pandas()) < compute_rmse(baseline.to_pandas())


def test_classifier_exceeds_baseline_auc_and_is_calibrated(spark, medium_dir):
    result = modelling.high_rating_classifier(spark, medium_dir).toArrow()
    columns = "user_id, movie_id, rating >= 4.5 AS is_high, pred"
    baseline = query_duckdb(
        medium_dir, f"WITH {BASELINE_MODEL_CTES} SELECT {columns} FROM tested"
    )
    assert_same_rows(result.drop("probability"), baseline.drop("pred"))
    predictions = result.to_pandas()
    baseline_predictions = baseline.to_pandas()
    assert predictions.probability.between(0, 1).all()
    auc = area_under_curve(predictions.probability, predictions.is_high)
    assert auc > area_under_curve(
        baseline_predictions.pred, baseline_predictions.is_high
    )
    assert abs(predictions.probability.mean() - predictions.is_high.mean()) < 0.02
    assert (
        (predictions.probability - predictions.is_high) ** 2
    ).mean() < 0.9 * predictions.is_high.var()


def test_clusters_are_compact_and_centroid_distances_are_exact(spark, medium_dir):
    assignments = modelling.user_taste_clusters(spark, medium_dir).toArrow().to_pandas()
    assignments = assignments.set_index("user_id").sort_index()
    active_users_sql = (
        "SELECT * FROM b_g_u JOIN b_u USING (user_id, setting) WHERE user_n > 50"
    )
    genre_effects = query_duckdb(
        medium_dir, f"WITH {FINAL_MODEL_CTES} {active_users_sql}"
    ).to_pandas()
    assert assignments.n_ratings.to_dict() == dict(
        zip(genre_effects.user_id, genre_effects.user_n, strict=True)
    )
    features = genre_effects.pivot(
        index="user_id", columns="genre", values="b_g_u"
    ).fillna(0)
    centroids = features.groupby(assignments.cluster).mean()
    assert list(centroids.index) == list(range(8))
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.cluster],
    )
    assert (distances.argmin(axis=1) == assignments.cluster).mean() > 0.97
    assert (assignments.distance**2).sum() < 0.85 * (
        (features - features.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_handles_high_cardinality_genres(spark):
    ratings = spark.range(12_000).selectExpr(
        "id % 60 AS user_id",
        "id AS movie_id",
        "if(id % 2 = id DIV 60 % 2, 5D, 1D) AS rating",
    )
    genres_expr = (
        "array(string(movie_id DIV 60 % 2 = 0), string(movie_id)) AS genre_set"
    )
    model = fit(ratings, genres=ratings.selectExpr("movie_id", genres_expr))
    rows = segments.cluster_users_by_genre(model, n_segments=2).collect()
    assert len(rows) == 60 and {row.cluster for row in rows} == {0, 1}
    assert len({(row.user_id % 2, row.cluster) for row in rows}) == 2
