"""Data profiling tables for a rating history. Input rows are not deduplicated.

Every table uses map-side partial aggregation or salts its hot keys, so a movie or user with a
large share of the rows does not cause skew.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from halfstar.functions.dates import utc_date
from halfstar.functions.sql import bucket, aliased_columns
from halfstar.functions.stars import is_half_star, on_scale
from halfstar.functions.titles import release_year
from halfstar.operators.catalogue import movie_genres
from halfstar.operators.skew import lookup_popular, with_hot_users
from halfstar.session import memory_bound_partitions
from halfstar.sources.scratch import materialize

# A user-day or session is bulk entry above BULK_THRESHOLD ratings, and live below LIVE_THRESHOLD.
BULK_THRESHOLD = 10
LIVE_THRESHOLD = 4
# Means are reported only for movies and users whose rating count exceeds these thresholds.
MOVIE_SUPPORT = 2000
USER_SUPPORT = 50
N_PREVIEW_IDS = 20


def count_entities(ratings: DataFrame) -> DataFrame:
    """Return one row with ``n_ratings`` and exact distinct counts ``n_movies`` and ``n_users``."""
    return ratings.selectExpr(
        "count(*) AS n_ratings",
        "count(DISTINCT movie_id) AS n_movies",
        "count(DISTINCT user_id) AS n_users",
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Count rows per finite rating value, including values outside the rating scale."""
    finite_ratings = ratings.filter("abs(rating) < double('infinity')")
    return finite_ratings.groupBy("rating").agg(*aliased_columns(n_ratings="count(*)"))


def compute_movie_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate by movie: ``n_ratings``, exact ``n_users``, and count and sum of valid ratings."""
    return _compute_totals(ratings, "movie_id", n_users="count(DISTINCT user_id)")


def compute_user_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate by user: ``n_ratings``, exact ``n_movies``, and count and sum of valid ratings."""
    return _compute_totals(ratings, "user_id", n_movies="count(DISTINCT movie_id)")


def select_activity_counts(totals: DataFrame) -> DataFrame:
    """Select the id, row count and distinct count from movie or user totals."""
    return totals.drop("n_usable", "total")


def preview_activity(ratings: DataFrame, n_ids: int = N_PREVIEW_IDS) -> DataFrame:
    """Return rating counts for the lowest ``n_ids`` movie ids and the lowest ``n_ids`` user ids."""
    movie_counts, user_counts = (
        ratings.groupBy(f"{entity}_id")
        .count()
        .orderBy(f"{entity}_id")
        .limit(n_ids)
        .selectExpr(
            f"'{entity}' AS entity", f"{entity}_id AS entity_id", "count AS n_ratings"
        )
        for entity in ("movie", "user")
    )
    return movie_counts.unionByName(user_counts)


def compute_mean_deviation(totals: DataFrame, support: int) -> DataFrame:
    """Compute mean minus global mean for movies or users with over ``support`` valid ratings."""
    global_mean = totals.selectExpr("try_divide(sum(total), sum(n_usable))").scalar()
    return (
        totals.filter(f"n_usable > {support}")
        .selectExpr(
            totals.columns[0], "n_usable AS n_ratings", "total / n_usable AS avg_rating"
        )
        .withColumn("deviation", col("avg_rating") - global_mean)
    )


def aggregate_by_release_year(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the count of all ratings and the mean of valid ratings per release year."""
    return _group_by_release_year(movie_totals, movies).agg(
        *aliased_columns(
            n_ratings="sum(n_ratings)",
            avg_rating="try_divide(sum(total), sum(n_usable))",
        )
    )


def average_movie_means_by_release_year(
    movie_totals: DataFrame, movies: DataFrame
) -> DataFrame:
    """Average movie means per release year, unweighted by popularity, with the standard error."""
    return _group_by_release_year(movie_totals.filter("n_usable > 0"), movies).agg(
        *aliased_columns(
            n_movies="count(*)",
            avg_movie_rating="avg(total / n_usable)",
            standard_error="stddev(total / n_usable) / sqrt(count(*))",
        )
    )


def profile_genre_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute counts and the mean of valid ratings per genre (null for movies without a genre)."""
    valid_ratings = ratings.filter(on_scale())
    by_movie = valid_ratings.groupBy("movie_id").agg(
        *aliased_columns(n="count(*)", total="sum(rating)")
    )
    with_genres = by_movie.join(movie_genres(movies), "movie_id", "left")
    movie_totals, hot_users = with_hot_users(
        lambda: materialize(with_genres, n="coalesce(sum(n), 0)"), valid_ratings
    )
    genre_movies = movie_totals.frame.selectExpr(
        "explode_outer(genre_set) AS genre", "n", "total"
    )
    n_partitions = memory_bound_partitions(
        ratings.sparkSession, movie_totals.figures["n"]
    )

    # Each task holds its users' genres in memory, so limit the ratings per partition.
    def repartition_by_user(frame: DataFrame) -> DataFrame:
        salt_cols = (
            [expr(bucket(hot_users.n_pieces, "movie_id", "origin"))]
            if hot_users
            else []
        )
        return frame.repartition(n_partitions, "user_id", *salt_cols)

    pairs = valid_ratings.selectExpr(
        "user_id", "movie_id", "spark_partition_id() AS origin"
    )
    joined = lookup_popular(
        pairs, movie_totals, "movie_id", "n", move=repartition_by_user
    )
    genre_users = joined.selectExpr(
        "explode_outer(genre_set) AS genre", "user_id"
    ).distinct()
    metrics = aliased_columns(
        n_ratings="sum(n)",
        n_users="count(user_id)",
        n_movies="count(n)",
        avg_rating="sum(total) / sum(n)",
    )
    return (
        genre_movies.unionByName(genre_users, allowMissingColumns=True)
        .groupBy("genre")
        .agg(*metrics)
    )


def compute_half_star_usage(ratings: DataFrame) -> DataFrame:
    """Compute the count and fraction of each user's valid ratings that are half stars."""
    return (
        ratings.filter(on_scale())
        .groupBy("user_id")
        .agg(
            *aliased_columns(n_ratings="count(*)", n_half=f"count_if({is_half_star()})")
        )
        .selectExpr("*", "n_half / n_ratings AS half_share")
    )


def aggregate_user_days(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings``, ``first_ts`` and ``last_ts`` per user and UTC ``rating_date``."""
    return (
        ratings.filter("ts IS NOT NULL")
        .groupBy("user_id", *aliased_columns(rating_date=utc_date()))
        .agg(
            *aliased_columns(
                n_ratings="count(*)", first_ts="min(ts)", last_ts="max(ts)"
            )
        )
    )


def bulk_days(days: DataFrame, above: int = BULK_THRESHOLD) -> DataFrame:
    """Return user-days with too many ratings for the movies to have been watched that day."""
    return days.filter(f"n_ratings > {above}").select(
        "user_id", "rating_date", "n_ratings"
    )


def compute_live_totals(days: DataFrame, threshold: int = LIVE_THRESHOLD) -> DataFrame:
    """Count ratings on live user-days (few enough to be rated as watched) and on all others."""
    return days.groupBy(*aliased_columns(lively_rated=f"n_ratings < {threshold}")).agg(
        *aliased_columns(total="sum(n_ratings)", n_user_days="count(*)")
    )


def summarise_user_timing(days: DataFrame) -> DataFrame:
    """Summarise each user's active period from user-days, flagging single-day users."""
    return days.groupBy("user_id").agg(
        *aliased_columns(
            first_rated_at="timestamp_seconds(min(first_ts))",
            last_rated_at="timestamp_seconds(max(last_ts))",
            n_days="count(*)",
            busiest_day_ratings="max(n_ratings)",
            single_date="count(*) = 1",
        )
    )


def _compute_totals(ratings: DataFrame, key: str, **distinct_counts: str) -> DataFrame:
    """Aggregate ratings by ``key``. Spark prunes the expensive distinct count when it is unused."""
    valid_rating = f"if({on_scale()}, rating, NULL)"
    valid_aggs = aliased_columns(
        n_usable=f"count({valid_rating})", total=f"sum({valid_rating})"
    )
    return ratings.groupBy(key).agg(
        *aliased_columns(n_ratings="count(*)", **distinct_counts), *valid_aggs
    )


def _group_by_release_year(movie_totals: DataFrame, movies: DataFrame) -> GroupedData:
    years = movies.selectExpr("movie_id", f"{release_year()} AS movie_year")
    return movie_totals.join(years, "movie_id", "left").groupBy("movie_year")
