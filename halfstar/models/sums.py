"""Sufficient statistics for a family of bias models, computed in two scans of the ratings.

The *leading* effect is fitted first and the *trailing* effect second. An *excess* is the sum of a
group's residuals. Three properties keep the computation cheap:

* The leading excess is independent of the penalties, and the trailing excess depends only on the
  leading penalty.
* A user's genre effect is ``(excess - b_u * weight) / (n + penalty)``, where ``weight`` sums 1/k.
  It therefore needs neither a third scan nor a join of the ratings to the user effects.
* Overlapping training sets, as in k-fold cross-validation, only add columns to the same aggregates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from halfstar.functions.arrays import map_elements
from halfstar.functions.sql import array, aliased_columns, number, struct
from halfstar.models.recipes import Recipe
from halfstar.operators.skew import (
    HotKeys,
    can_broadcast,
    find_hot_keys,
    lookup,
    lookup_movie_and_user,
    lookup_popular,
    with_hot_users,
)
from halfstar.session import memory_bound_partitions
from halfstar.sources.scratch import (
    WORD_BYTES,
    SizedTable,
    WriteResult,
    create_bucketed_table,
    materialize,
    select_numeric_columns,
)

# Predicate on rows joined to their sums: both the user and the movie occur in the training set.
FITTED = "led.n IS NOT NULL AND trailed.n IS NOT NULL"
LEADING_COUNTS = "array_max(leading_sums.n)"
# Each training set widens the user-genre aggregates. Above this many sets, tasks get fewer rows.
SETS_PER_FULL_TASK = 2


@dataclass(frozen=True)
class Sums:
    """Counts and excesses per movie and per user, as arrays with one element per training set.

    ``leading`` contains ``leading_sums`` of (n, excess, mu) and, optionally, ``genre_set``.
    ``trailing`` contains ``trailing_sums`` of (n, excess_0, ...), one excess per leading penalty.
    For per-user genre effects it also contains ``genre_sums``, which maps each genre the user rated
    to (n, weight, excess_0, ...). A group with no rows in a training set has a null n.
    ``hot_users`` and ``hot_movies`` are the hot keys of the training data, if they were computed.
    If the rows were repartitioned by user, ``by_user`` holds them and their partition count.
    """

    user_first: bool
    leading_penalties: list[float]
    n_ratings: list[int]
    means: list[float | None]
    leading: WriteResult
    trailing: SizedTable
    hot_users: HotKeys | None
    hot_movies: HotKeys | None
    by_user: tuple[DataFrame, int] | None = None

    @property
    def most_genres(self) -> int:
        """The size of the largest ``genre_set``."""
        return self.leading.figures.get("most_genres") or 0

    @property
    def trailing_buckets(self) -> tuple[str, int]:
        """The bucketing key and bucket count for the trailing table."""
        n_buckets = memory_bound_partitions(
            self.leading.frame.sparkSession, max(self.n_ratings)
        )
        return "movie_id" if self.user_first else "user_id", n_buckets

    def attach(
        self,
        rows: DataFrame,
        trial: str = "0",
        hot_users: HotKeys | None = None,
        hot_movies: HotKeys | None = None,
    ) -> DataFrame:
        """Join the sums of training set ``trial``: ``led``, ``trailed`` and optional ``cells``."""
        tables = (
            (self.trailing, self.leading)
            if self.user_first
            else (self.leading, self.trailing)
        )
        array_indices = {} if self.user_first else {"leading_sums": "trial"}
        leading_sql = "leading_sums" if array_indices else "leading_sums[trial]"
        trial_exprs = [f"{leading_sql} AS led", "trailing_sums[trial] AS trailed"]
        if "genre_sums" in self.trailing.frame.columns:
            cells = map_elements(
                "genre_set", lambda g: f"genre_sums[{g}][trial]", self.most_genres
            )
            trial_exprs.append(f"{cells} AS cells")
        rows = rows.selectExpr("*", f"{trial} AS trial")
        counts = None if self.user_first else LEADING_COUNTS
        joined = lookup_movie_and_user(
            rows, *tables, hot_users, hot_movies, counts, array_indices
        )
        passthrough_cols = [
            column for column in joined.columns if not column.endswith("_sums")
        ]
        return joined.selectExpr(*passthrough_cols, *trial_exprs)

    def materialized(self) -> "Sums":
        """Return a copy with the trailing table materialized, for plans that read it repeatedly."""
        return replace(self, trailing=materialize(self.trailing.frame))

    def bucketed(self) -> "Sums":
        """Like :meth:`materialized`, but bucket a trailing table too wide to shuffle per join."""
        key, n_buckets = self.trailing_buckets
        partitioned = self.trailing.frame.repartition(n_buckets, key)
        return replace(
            self,
            trailing=SizedTable(
                create_bucketed_table(partitioned, key, n_buckets), None
            ),
        )

    def excess_field(self, recipe: Recipe) -> str:
        """Return the name of the excess field for a recipe's leading penalty."""
        return f"excess_{self.leading_penalties.index(recipe.penalties[0])}"

    def effect_terms(self, recipe: Recipe) -> list[str]:
        """Build SQL over ``led`` and ``trailed`` for movie and user effects, in fitting order."""
        terms = []
        if recipe.effects:
            terms.append(f"led.excess / (led.n + {number(recipe.penalties[0])})")
        if len(recipe.effects) > 1:
            excess = f"trailed.{self.excess_field(recipe)}"
            terms.append(f"{excess} / (trailed.n + {number(recipe.penalties[1])})")
        return terms

    def bias_score(self, recipe: Recipe) -> str:
        """Build SQL for the global mean plus a recipe's movie and user effects."""
        return " + ".join(["led.mu", *self.effect_terms(recipe)])


def compute_sums(
    ratings: DataFrame,
    recipes: Sequence[Recipe],
    genres: DataFrame | None = None,
    train_filters: Sequence[str] = ("true",),
    only_for: DataFrame | None = None,
) -> Sums:
    """Compute the sums per training set filter, for recipes that share a leading effect.

    ``genres`` has one row per ``movie_id`` with the array ``genre_set``; any other columns are
    passed through. If ``only_for`` is given, users that do not appear in it may be omitted. The
    first scan runs eagerly and the second is lazy.
    """
    if len({recipe.user_first for recipe in recipes}) != 1:
        raise ValueError("The recipes must agree on the effect that is fitted first")
    if not any(recipe.uses_genres for recipe in recipes):
        genres = None
    elif genres is None:
        raise ValueError("Genre effects need the movies' genres")
    user_first = recipes[0].user_first
    leading_key, trailing_key = (
        ("user_id", "movie_id") if user_first else ("movie_id", "user_id")
    )
    penalties = sorted(
        {recipe.penalties[0] for recipe in recipes if len(recipe.effects) > 1}
    )
    set_ids = range(len(train_filters))

    def compute_totals() -> WriteResult:
        return _aggregate_leading_totals(ratings, leading_key, train_filters, genres)

    if any("user_genre" in recipe.effects for recipe in recipes):
        totals, hot_users = with_hot_users(compute_totals, ratings)
    else:
        totals, hot_users = compute_totals(), None

    counts = [totals.figures[f"n_{s}"] or 0 for s in set_ids]
    means = [
        totals.figures[f"total_{s}"] / counts[s] if counts[s] else None for s in set_ids
    ]
    leading = _centre_totals(totals, means)
    residuals = [_residuals_sql(s, penalties) for s in set_ids]
    max_count = f"greatest(0, {', '.join(f'n_{s}' for s in set_ids)})"
    hot_leading = (
        None
        if can_broadcast(leading)
        else find_hot_keys(totals.frame, [leading_key], max_count)
    )
    # Raw counts and totals are half the size of the centred sums, so derive those after the join.
    centred_sql = f"{_leading_sums_sql(means)} AS leading_sums"
    by_user = None
    if hot_users is not None:
        n_weighted_rows = max(counts) * math.ceil(len(set_ids) / SETS_PER_FULL_TASK)
        n_partitions = memory_bound_partitions(ratings.sparkSession, n_weighted_rows)
        rows = _join_movies_and_partition_by_user(
            ratings, totals, max_count, hot_users, hot_leading, n_partitions, only_for
        )
        by_user = (
            None if hot_users else (rows.drop("movie_id", "n_missing"), n_partitions)
        )
        trailing = _aggregate_user_genre_sums(
            rows.selectExpr("*", centred_sql), train_filters, residuals
        )
    else:
        rows = ratings
        if penalties:
            columns = (f"{name}_{s}" for s in set_ids for name in ("n", "total"))
            projected = select_numeric_columns(
                totals.frame, totals.rows, leading_key, *columns
            )
            joined = lookup_popular(
                ratings, projected, leading_key, max_count, hot_leading
            )
            rows = joined.selectExpr("*", centred_sql)
        trailing = _aggregate_trailing_sums(
            rows, trailing_key, train_filters, residuals
        )
    hot_keys = (hot_leading, None) if user_first else (hot_users, hot_leading)
    tables = (leading, SizedTable(trailing, None))
    return Sums(user_first, penalties, counts, means, *tables, *hot_keys, by_user)


def attach_colocated_sums(
    by_user: DataFrame,
    test_filter: str,
    set_id: int,
    mean: float | None,
    penalties: Sequence[float],
    most_genres: int,
) -> DataFrame:
    """Join the test rows of ``Sums.by_user`` to the sums of the training set of all other rows.

    The rows already include their movie totals, so there is no shuffle as long as they are still
    partitioned by user.
    """
    set_totals = {f"{name}_0": by_user[f"{name}_{set_id}"] for name in ("n", "total")}
    rows = by_user.withColumns(set_totals).selectExpr(
        "*", f"{_leading_sums_sql([mean])} AS leading_sums"
    )
    user_sums = _aggregate_user_genre_sums(
        rows.filter(f"NOT ({test_filter})"), ["true"], [_residuals_sql(0, penalties)]
    )
    cells = map_elements(
        "genre_set", lambda genre: f"genre_sums[{genre}][0]", most_genres
    )
    return (
        rows.filter(test_filter)
        .join(user_sums.hint("merge"), "user_id")
        .select(
            "*",
            *aliased_columns(
                led="leading_sums[0]", trailed="trailing_sums[0]", cells=cells
            ),
        )
        .filter(FITTED)
    )


def compute_shared_genre_parts(
    sums: Sums, ratings: DataFrame, recipes: Sequence[Recipe]
) -> SizedTable:
    """Compute ``genre_parts``, the total genre effect of each ``genre_set`` under each recipe.

    Residuals are aggregated per movie before exploding the genres, so ratings are not duplicated.
    The residual after the movie effect comes from the movie sums, so ratings join only to users.
    """
    scores = [sums.bias_score(recipe) for recipe in recipes]
    terms = {
        scores.index(s): sums.effect_terms(r)
        for s, r in zip(scores, recipes, strict=True)
    }
    users = sums.trailing.frame.selectExpr("user_id", "inline(trailing_sums)")
    pairs = ratings.select("user_id", "movie_id")
    user_effect_sums = (
        lookup_popular(pairs, replace(sums.trailing, frame=users), "user_id", "n")
        .selectExpr("movie_id", f"struct({', '.join(users.columns[1:])}) AS trailed")
        .groupBy("movie_id")
        .agg(
            *aliased_columns(
                **{f"users_{i}": f"sum({b_u})" for i, (_, b_u) in terms.items()}
            )
        )
    )
    residuals = {
        f"left_{i}": f"led.excess - led.n * {b_i} - users_{i}"
        for i, (b_i, _) in terms.items()
    }
    by_movie = (
        sums.leading.frame.join(user_effect_sums, "movie_id")
        .selectExpr("*", "leading_sums[0] AS led")
        .select("genre_set", "led.n", *aliased_columns(**residuals))
    )
    exploded = by_movie.selectExpr(
        "*", "size(genre_set) AS k", "explode(genre_set) AS genre"
    )
    effects = array(
        f"sum(left_{scores.index(score)} / k) / (sum(n) + {number(recipe.penalties[2])})"
        for score, recipe in zip(scores, recipes, strict=True)
    )
    by_genre = exploded.groupBy("genre").agg(*aliased_columns(effects=effects))
    genre_sets = sums.leading.frame.select("genre_set").distinct()
    exploded_sets = genre_sets.selectExpr("genre_set", "explode(genre_set) AS genre")
    return materialize(
        lookup(exploded_sets, materialize(by_genre), ["genre"], "inner")
        .groupBy("genre_set")
        .agg(
            *aliased_columns(
                genre_parts=array(f"sum(effects[{i}])" for i in range(len(recipes)))
            )
        )
    )


def _aggregate_leading_totals(
    ratings: DataFrame, key: str, train_filters: Sequence[str], genres: DataFrame | None
) -> WriteResult:
    sums = {
        "n_missing": "count(*) - count(if(abs(rating) < double('infinity'), 1, NULL))"
    }
    for s, condition in enumerate(train_filters):
        sums[f"n_{s}"] = f"count(*) FILTER (WHERE {condition})"
        sums[f"total_{s}"] = f"sum(rating) FILTER (WHERE {condition})"
    totals = ratings.groupBy(key).agg(*aliased_columns(**sums))
    metrics = {name: f"sum({name})" for name in sums}
    if genres is not None:
        totals = totals.join(genres, "movie_id", "full")
        metrics["most_genres"] = "max(array_size(genre_set))"
    result = materialize(totals, **metrics)
    if n_missing := result.figures["n_missing"]:
        raise ValueError(
            f"{n_missing} ratings are null or not finite; filter them out first"
        )
    return result


def _leading_sums_sql(means: Sequence[float | None]) -> str:
    return array(
        struct(
            n=f"nullif(n_{s}, 0)",
            excess=f"total_{s} - n_{s} * {number(mu)}",
            mu=number(mu),
        )
        for s, mu in enumerate(means)
    )


def _centre_totals(totals: WriteResult, means: Sequence[float | None]) -> WriteResult:
    passthrough_cols = [
        column for column in totals.frame.columns if column not in totals.figures
    ]
    return replace(
        totals,
        frame=totals.frame.selectExpr(
            *passthrough_cols, f"{_leading_sums_sql(means)} AS leading_sums"
        ),
        n_bytes=totals.n_bytes + totals.rows * WORD_BYTES * 3 * (len(means) + 1),
    )


def _residuals_sql(set_id: int, penalties: Sequence[float]) -> dict[str, str]:
    """Build SQL for a rating's residual after the mean and leading effect, per leading penalty."""
    sums = f"leading_sums[{set_id}]"
    return {
        f"excess_{index}": f"(rating - {sums}.mu - {sums}.excess / ({sums}.n + {number(penalty)}))"
        for index, penalty in enumerate(penalties)
    }


def _join_movies_and_partition_by_user(
    ratings: DataFrame,
    movies: SizedTable,
    counts: str,
    hot_users: HotKeys,
    hot_movies: HotKeys | None,
    n_partitions: int,
    only_for: DataFrame | None,
) -> DataFrame:
    """Join the ratings to the movies and repartition by user, unless there are hot users.

    That single shuffle is reused by both aggregations and the scoring join. With hot users the
    repartition is skipped, so partial aggregation reduces the rows before they are shuffled.
    """

    def partition_by_user(rows: DataFrame) -> DataFrame:
        rows = rows.repartition(n_partitions, "user_id")
        if only_for is None:
            return rows
        target_users = only_for.select("user_id").distinct()
        # Spark would push a semi join below the repartition, causing a second shuffle.
        return lookup(rows, target_users, ["user_id"], "inner", hot_users)

    if hot_users:
        return lookup_popular(ratings, movies, "movie_id", counts, hot_movies)
    return lookup_popular(
        ratings, movies, "movie_id", counts, hot_movies, partition_by_user
    )


def _aggregate_trailing_sums(
    rows: DataFrame,
    key: str,
    train_filters: Sequence[str],
    residuals: Sequence[dict[str, str]],
) -> DataFrame:
    sums = array(
        struct(
            n=f"sum(1) FILTER (WHERE {condition})",
            **{
                name: f"sum({expr}) FILTER (WHERE {condition})"
                for name, expr in exprs.items()
            },
        )
        for condition, exprs in zip(train_filters, residuals, strict=True)
    )
    return rows.groupBy(key).agg(*aliased_columns(trailing_sums=sums))


def _aggregate_user_genre_sums(
    rows: DataFrame, train_filters: Sequence[str], residuals: Sequence[dict[str, str]]
) -> DataFrame:
    """Aggregate by user and genre, then roll up by user. Each row's genre weights sum to 1.

    Movies without genres get a null genre, which counts towards the user's totals but is excluded
    from the map. A user's map has at most one entry per genre, regardless of their rating count.
    """
    exploded = rows.selectExpr(
        "*",
        "1D / greatest(size(genre_set), 1) AS share",
        "posexplode_outer(genre_set) AS (nth, genre)",
    )
    genre_aggs, user_sums, genre_sums = {}, [], []
    for s, (condition, exprs) in enumerate(zip(train_filters, residuals, strict=True)):
        terms = {
            "n": "1",
            "weight": "share",
            **{name: f"{exprs[name]} * share" for name in exprs},
        }
        for name, expr in {**terms, "rows": "if(nth > 0, 0, 1)"}.items():
            genre_aggs[f"{name}_{s}"] = f"sum({expr}) FILTER (WHERE {condition})"
        user_sums.append(
            struct(n=f"sum(rows_{s})", **{name: f"sum({name}_{s})" for name in exprs})
        )
        genre_sums.append(struct(**{name: f"{name}_{s}" for name in terms}))
    entries = f"collect_list(struct(genre, {array(genre_sums)})) FILTER (WHERE genre IS NOT NULL)"
    return (
        exploded.groupBy("user_id", "genre")
        .agg(*aliased_columns(**genre_aggs))
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                trailing_sums=array(user_sums),
                genre_sums=f"map_from_entries({entries})",
            )
        )
    )
