"""Jobs that fit a model on the rating history and predict the held-out ratings.

The bias model jobs accept ``penalties`` overrides and a ``split_dir`` with a saved train/test split.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.stars import is_high
from halfstar.models import converged, factors, learners, neighbours, ordinal, segments
from halfstar.models.bias import fit_and_predict
from halfstar.models.recipes import FINAL, MODEL_SERIES, Penalties
from halfstar.operators.catalogue import movie_decade_genres
from halfstar.operators.metrics import get_liked_pairs
from halfstar.operators.walks import walk_neighbours
from halfstar.plans.inputs import fit_history, held_out, load_history, predict_held_out
from halfstar.sources.tables import read_table

RATED = ("user_id", "movie_id", "rating")


def model_global_mean(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Predict the global mean rating for every row, as a baseline for the other models."""
    predictions = predict_held_out(
        spark, data_dir, MODEL_SERIES["global_mean"], split_dir
    )
    return predictions.selectExpr(*RATED, "pred", "rating - pred AS residual")


def model_movie(
    spark: SparkSession,
    data_dir: str,
    penalties: Penalties = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Predict from the global mean and a movie effect."""
    return _predict(spark, data_dir, "movie", penalties, split_dir).select(
        *RATED, "pred"
    )


def model_user(
    spark: SparkSession,
    data_dir: str,
    penalties: Penalties = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Predict from the global mean and a user effect."""
    return _predict(spark, data_dir, "user", penalties, split_dir).select(
        *RATED, "pred"
    )


def model_movie_user(
    spark: SparkSession,
    data_dir: str,
    penalties: Penalties = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Predict from movie then user effects; predictions may fall outside the rating scale."""
    return _predict(spark, data_dir, "movie_user", penalties, split_dir).select(
        *RATED, "pred"
    )


def model_movie_user_clamped(
    spark: SparkSession,
    data_dir: str,
    penalties: Penalties = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Predict from movie and user effects, clamp to the rating scale and flag the clamped rows."""
    predictions = _predict(spark, data_dir, "movie_user_clamped", penalties, split_dir)
    return predictions.selectExpr(*RATED, "pred", "pred != score AS was_clamped")


def model_user_movie(
    spark: SparkSession,
    data_dir: str,
    penalties: Penalties = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Predict from user and movie effects, fitting the user effect first."""
    return _predict(spark, data_dir, "user_movie", penalties, split_dir).select(
        *RATED, "pred"
    )


def model_genre(
    spark: SparkSession,
    data_dir: str,
    penalties: Penalties = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Predict from movie, user and global genre effects."""
    predictions = _predict(spark, data_dir, "genre", penalties, split_dir)
    return predictions.select(*RATED, "genre_part", "pred")


def model_user_genre(
    spark: SparkSession,
    data_dir: str,
    penalties: Penalties = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Predict with the final model (per-user genre effects) and include its bias terms."""
    predictions = _predict(spark, data_dir, "user_genre", penalties, split_dir)
    return predictions.select(*RATED, "b_i", "b_u", "genre_part", "pred")


def model_user_decade_genre(
    spark: SparkSession,
    data_dir: str,
    penalties: Penalties = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Predict with per-user effects for each combination of genre and release decade."""
    decade_genres = movie_decade_genres(read_table(spark, data_dir, "movies"))
    train = load_history(spark, data_dir, split_dir)
    test = held_out(spark, data_dir, split_dir)
    predictions = fit_and_predict(
        train, test, FINAL.with_penalties(penalties), decade_genres
    )
    return predictions.select(*RATED, "pred")


def converged_bias_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the movie and user effects jointly, so the result is independent of fitting order.

    The job fails if they do not converge. The ``value`` column's metadata holds the iteration count.
    """
    result = converged.fit_converged(load_history(spark, data_dir))
    movie_effects = result.model.movies.frame.selectExpr(
        "'b_i'", "movie_id", "movie_n", "b_i"
    )
    user_effects = result.model.users.frame.selectExpr(
        "'b_u'", "user_id", "user_n", "b_u"
    )
    effects = movie_effects.union(user_effects).toDF(
        "effect", "entity_id", "n", "value"
    )
    return effects.withMetadata("value", {"sweeps": result.sweeps, "settled": True})


def movie_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each movie's 20 nearest neighbours by cosine similarity of rating residuals."""
    return neighbours.fit_neighbours(load_history(spark, data_dir)).neighbours


def walk_based_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each liked movie's ten nearest neighbours by random walks on the graph of user likes."""
    return walk_neighbours(get_liked_pairs(load_history(spark, data_dir)))


def similar_movie_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from the biases and the user's ratings of the movie's nearest neighbours."""
    model = neighbours.fit_neighbours(load_history(spark, data_dir))
    return model.predict(held_out(spark, data_dir).select(*RATED))


def latent_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from the biases and latent factors for known users and movies."""
    model = factors.fit_factors(load_history(spark, data_dir))
    return model.predict(held_out(spark, data_dir).select(*RATED)).filter(
        "pred IS NOT NULL"
    )


def context_rating_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from preference, release year and calendar features, including cold-start rows."""
    model = learners.fit_regressor(
        load_history(spark, data_dir), read_table(spark, data_dir, "movies")
    )
    return model.predict(held_out(spark, data_dir))


def high_rating_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of 4.5 stars or more for known users and movies."""
    model = learners.fit_classifier(
        load_history(spark, data_dir), read_table(spark, data_dir, "movies")
    )
    predictions = model.predict(held_out(spark, data_dir)).filter("known")
    return predictions.selectExpr(
        "user_id", "movie_id", f"{is_high()} AS is_high", "probability"
    )


def ordinal_star_model(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Predict the probability of each star value for known users and movies."""
    train = load_history(spark, data_dir, split_dir)
    test = held_out(spark, data_dir, split_dir)
    model = ordinal.fit_ordinal(train, read_table(spark, data_dir, "movies"))
    return model.predict(test.select(*RATED)).filter("known").drop("known")


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the active users into eight segments by genre preference."""
    return segments.cluster_users_by_genre(fit_history(spark, data_dir))


def _predict(
    spark: SparkSession,
    data_dir: str,
    name: str,
    penalties: Penalties,
    split_dir: str | None,
) -> DataFrame:
    recipe = MODEL_SERIES[name].with_penalties(penalties)
    return predict_held_out(spark, data_dir, recipe, split_dir)
