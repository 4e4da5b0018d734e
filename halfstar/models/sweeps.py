"""Cached ratings for backfitting sweeps, which propagate values from movies to users and back."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfstar.functions.sql import aliased_columns, number
from halfstar.models.bias import BiasModel, fit
from halfstar.models.recipes import Recipe
from halfstar.operators.skew import (
    HotKeys,
    find_hot_keys,
    lookup,
    lookup_popular,
    with_hot_users,
)
from halfstar.session import task_slots
from halfstar.sources.scratch import SizedTable, select_numeric_columns

# Each task shuffles one partial sum per movie in every sweep, so use large tasks.
RATINGS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class BackfitContext:
    """The cached ratings, their hot keys, and the initial movie effect model (``start``)."""

    rows: DataFrame
    hot_users: HotKeys
    hot_movies: HotKeys
    start: BiasModel
    n_movies: int

    @property
    def residual(self) -> str:
        """SQL for a rating's residual after subtracting the mean and the movie effect."""
        return f"(rating - {number(self.start.mean)} - b_i)"

    def to_users(
        self, movies: SizedTable, expr: str, penalty: float, movie_col: str = "b_i"
    ) -> DataFrame:
        """Compute each user's rating count (``user_n``) and regularized mean of ``expr`` (``b_u``).

        Of the solver state columns in ``movies``, only ``movie_col`` is joined to the ratings.
        """
        b_u = f"sum({expr}) / (count(*) + {number(penalty)})"
        projected = select_numeric_columns(
            movies.frame, self.n_movies, "movie_id", "movie_n", movie_col
        )
        joined = lookup_popular(
            self.rows, projected, "movie_id", "movie_n", self.hot_movies
        )
        return joined.groupBy("user_id").agg(
            *aliased_columns(user_n="count(*)", b_u=b_u)
        )

    def there_and_back(
        self,
        movies: SizedTable,
        expr: str,
        penalty: float,
        movie_col: str = "b_i",
        **aggs: str,
    ) -> DataFrame:
        """Return the movies with ``echo``, the sum of ``b_u`` over their ratings, and ``aggs``."""
        users = self.to_users(movies, expr, penalty, movie_col)
        by_movie = lookup(self.rows, users, ["user_id"], hot=self.hot_users).groupBy(
            "movie_id"
        )
        return by_movie.agg(*aliased_columns(echo="sum(b_u)", **aggs)).join(
            movies.frame, "movie_id"
        )


@contextmanager
def sweeping(ratings: DataFrame, movie_penalty: float) -> Iterator[BackfitContext]:
    """Cache the ratings within the context. Without hot users, a sweep shuffles only movie sums."""
    rows = ratings.select("user_id", "movie_id", "rating")
    model, hot_users = with_hot_users(
        lambda: fit(rows, Recipe.of(movie=movie_penalty)), rows
    )
    if not hot_users:
        slots = task_slots(rows.sparkSession)
        n_partitions = slots * max(
            1, math.ceil(model.n_ratings / (slots * RATINGS_PER_TASK))
        )
        rows = rows.repartition(n_partitions, "user_id").sortWithinPartitions("user_id")
    hot_movies = find_hot_keys(model.movies.frame, ["movie_id"], "movie_n")
    try:
        yield BackfitContext(
            rows.persist(), hot_users, hot_movies, model, model.movies.frame.count()
        )
    finally:
        rows.unpersist()
