"""Fit a bias model and generate predictions."""

import functools
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfstar.functions.arrays import sum_over_indexes
from halfstar.functions.sql import number, struct
from halfstar.functions.stars import clamp
from halfstar.models.recipes import FINAL, Recipe
from halfstar.models.sums import Sums, compute_sums, compute_shared_genre_parts
from halfstar.operators.skew import (
    HotKeys,
    can_broadcast,
    lookup,
    lookup_movie_and_user,
    with_hot_users,
)
from halfstar.sources.scratch import SizedTable, materialize


@dataclass(frozen=True)
class BucketedUsers:
    """A saved model's users with ``user_bucket``, and the SQL that maps a user ID to its bucket."""

    frame: DataFrame
    rule: str


@dataclass(frozen=True)
class BiasModel:
    """The global mean and effect tables of a fitted recipe. Unused effects have no table.

    ``movies`` has ``movie_id``, ``movie_n`` and ``b_i``; a genre model adds the ``genre_set`` or
    the sum of its effects, ``shared_part``. ``users`` has ``user_id``, ``user_n`` and ``b_u``.
    User-genre effects are nested in its ``tastes`` map, from genre to (n, b_g_u), so scoring needs
    no explode or re-aggregation. ``most_genres`` is the size of the largest ``genre_set``.
    A saved model's users are partitioned by ``user_bucket`` into ``n_user_buckets`` directories.
    """

    recipe: Recipe
    mean: float | None
    n_ratings: int
    movies: SizedTable | None
    users: SizedTable | None
    most_genres: int = 0
    n_user_buckets: int = 0
    user_folders: BucketedUsers | None = None

    def narrowed_to(self, rows: DataFrame) -> "BiasModel":
        """Prune a saved model to what a batch of rows needs, without shuffling the model.

        Only the partitions containing the batch's users are read. If the batch has too many IDs to
        broadcast, joining against the full model is worthwhile, so it is returned unchanged.
        """
        if not self.user_folders:
            return self
        buckets = f"collect_set({self.user_folders.rule})"
        ids = materialize(
            rows.select("user_id", "movie_id").distinct(), buckets=buckets
        )
        if not can_broadcast(ids):
            return self
        partition_filter = col("user_bucket").isin(ids.figures["buckets"])
        pruned_users = self.user_folders.frame.filter(partition_filter)
        users = materialize(lookup(pruned_users, ids, ["user_id"], "left_semi"))
        movies = self.movies
        if movies and not can_broadcast(movies):
            movies = materialize(lookup(movies.frame, ids, ["movie_id"], "left_semi"))
        return replace(self, movies=movies, users=users)

    def predict(
        self,
        rows: DataFrame,
        unknown_as_zero: bool = False,
        hot_users: HotKeys | None = None,
    ) -> DataFrame:
        """Add the effects, ``genre_part``, the unclamped ``score`` and ``pred`` to every row.

        The score is null for a user or movie unseen in training, unless ``unknown_as_zero`` is set.
        """
        effects = self.recipe.effects
        if self.movies and self.users:
            rows = lookup_movie_and_user(
                rows, self.movies, self.users, hot_users, None, "movie_n"
            )
        elif effects:
            rows = lookup(rows, self.movies or self.users, [f"{effects[0]}_id"])
        terms = [{"movie": "b_i", "user": "b_u"}[effect] for effect in effects[:2]]
        if unknown_as_zero:
            terms = [f"coalesce({term}, 0D)" for term in terms]
        genre_part = "coalesce(shared_part, 0D)" if "genre" in effects else "0D"
        if "user_genre" in effects:
            genre_part = sum_over_indexes(
                "genre_set", lambda i: f"tastes[genre_set[{i}]].b_g_u", self.most_genres
            )
        return rows.selectExpr(
            "*",
            f"{genre_part} AS genre_part",
            f"{' + '.join([number(self.mean), *terms])} + genre_part AS score",
            f"{clamp('score') if self.recipe.clamped else 'score'} AS pred",
        ).drop("genre_set", "tastes", "shared_part", "user_bucket")

    def estimates(self) -> DataFrame:
        """Return the global mean and every effect of a user-genre model, one per row."""
        if "user_genre" not in self.recipe.effects:
            raise ValueError(
                "Only a model with personal genre effects has all three effect tables"
            )
        movies = self.movies.frame
        users = self.users.frame
        tables = [
            movies.sparkSession.range(1, numPartitions=1).selectExpr(
                "'mu' AS effect",
                f"{number(self.n_ratings)} AS n",
                f"{number(self.mean)} AS value",
            ),
            movies.selectExpr(
                "'b_i' AS effect", "movie_id", "movie_n AS n", "b_i AS value"
            ),
            users.selectExpr(
                "'b_u' AS effect", "user_id", "user_n AS n", "b_u AS value"
            ),
            users.selectExpr("user_id", "explode(tastes) AS (genre, taste)").selectExpr(
                "'b_g_u' AS effect",
                "user_id",
                "genre",
                "taste.n",
                "taste.b_g_u AS value",
            ),
        ]
        unioned = functools.reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tables
        )
        return unioned.filter("n > 0").select(
            "effect", "user_id", "movie_id", "genre", "n", "value"
        )


def fit(
    ratings: DataFrame,
    recipe: Recipe = FINAL,
    genres: DataFrame | None = None,
    only_for: DataFrame | None = None,
) -> BiasModel:
    """Fit a recipe on ratings that lie on the star scale.

    Genre effects require ``genres``, with one row per ``movie_id`` and a ``genre_set`` array. With
    ``only_for``, the model still trains on all ratings but may omit users absent from those rows.
    """
    sums = compute_sums(ratings, [recipe], genres, only_for=only_for)
    if "genre" in recipe.effects:
        sums = sums.materialized()
    tables = dict(zip(recipe.effects, _build_effect_tables(sums, recipe), strict=False))
    if "genre" in recipe.effects:
        genre_parts = compute_shared_genre_parts(sums, ratings, [recipe])
        movie_effects = lookup(
            tables["movie"].frame, genre_parts, ["genre_set"]
        ).selectExpr(
            "* EXCEPT (genre_set, genre_parts)", "genre_parts[0] AS shared_part"
        )
        tables["movie"] = SizedTable(movie_effects, sums.leading.n_bytes)
    movies = tables.get("movie")
    users = tables.get("user")
    return BiasModel(
        recipe, sums.means[0], sums.n_ratings[0], movies, users, sums.most_genres
    )


def fit_and_predict(
    ratings: DataFrame,
    rows: DataFrame,
    recipe: Recipe = FINAL,
    genres: DataFrame | None = None,
    unknown_as_zero: bool = False,
) -> DataFrame:
    """Fit a temporary model and predict ``rows``, skipping the work for all other users."""
    if "user" not in recipe.effects[1:]:
        return fit(ratings, recipe).predict(rows, unknown_as_zero)
    model, hot_users = with_hot_users(
        lambda: fit(ratings, recipe, genres, only_for=rows), rows
    )
    return model.predict(rows, unknown_as_zero, hot_users)


def fit_with_residuals(
    ratings: DataFrame, recipe: Recipe
) -> tuple[BiasModel, DataFrame]:
    """Return a fitted movie and user model and its training rows with an unclamped ``residual``."""
    model, hot_users = with_hot_users(lambda: fit(ratings, recipe), ratings)
    predictions = model.predict(ratings, hot_users=hot_users)
    return model, predictions.selectExpr("*", "rating - score AS residual")


def _build_effect_tables(sums: Sums, recipe: Recipe) -> list[SizedTable]:
    """Build a recipe's movie and user effect tables, in fitting order."""
    sources = [
        (sums.leading, "leading_sums", "led"),
        (sums.trailing, "trailing_sums", "trailed"),
    ]
    tables = []
    for effect, term, (table, sums_column, alias) in zip(
        recipe.effects, sums.effect_terms(recipe), sources, strict=False
    ):
        columns = [f"{effect}_id", f"{alias}.n AS {effect}_n"]
        columns.append(f"{term} AS {'b_i' if effect == 'movie' else 'b_u'}")
        if effect == "movie" and recipe.uses_genres:
            columns.append("genre_set")
        elif "user_genre" in recipe.effects:
            columns.append(_user_genre_effects_sql(sums, recipe))
        df = table.frame.selectExpr("*", f"{sums_column}[0] AS {alias}").selectExpr(
            *columns
        )
        tables.append(SizedTable(df, table.n_bytes))
    return tables


def _user_genre_effects_sql(sums: Sums, recipe: Recipe) -> str:
    b_u = sums.effect_terms(recipe)[1]
    residual = f"cell[0].{sums.excess_field(recipe)} - {b_u} * cell[0].weight"
    genre_effect = struct(
        n="cell[0].n",
        b_g_u=f"({residual}) / (cell[0].n + {number(recipe.penalties[2])})",
    )
    return f"transform_values(genre_sums, (name, cell) -> {genre_effect}) AS tastes"
