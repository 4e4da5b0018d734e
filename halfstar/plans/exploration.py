"""Data profiling and data quality jobs for the rating history."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import (
    catalogue,
    feed,
    profiles,
    quality,
    report,
    similar_users,
    sketches,
)
from halfstar.operators.change_points import detect_rating_periods
from halfstar.operators.lockstep import MIN_EVENTS, MIN_USERS, find_lockstep_groups
from halfstar.operators.sequences import (
    MAX_PATTERN_LENGTH,
    MIN_SHARE,
    mine_session_patterns,
)
from halfstar.plans.inputs import load_history
from halfstar.sources.tables import read_table
from halfstar.sources.versions import publish_version


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings and the distinct movies and users."""
    return profiles.count_entities(read_table(spark, data_dir, "ratings"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per star value."""
    return profiles.rating_histogram(read_table(spark, data_dir, "ratings"))


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings and distinct users per movie."""
    return profiles.select_activity_counts(
        profiles.compute_movie_totals(read_table(spark, data_dir, "ratings"))
    )


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings and distinct movies per user."""
    return profiles.select_activity_counts(
        profiles.compute_user_totals(read_table(spark, data_dir, "ratings"))
    )


def activity_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview activity skew using rating counts for the 20 lowest movie IDs and user IDs."""
    return profiles.preview_activity(read_table(spark, data_dir, "ratings"))


def movie_mean_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean rating of each frequently rated movie with the global mean."""
    totals = profiles.compute_movie_totals(read_table(spark, data_dir, "ratings"))
    return profiles.compute_mean_deviation(totals, profiles.MOVIE_SUPPORT)


def user_mean_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean rating of each active user with the global mean."""
    totals = profiles.compute_user_totals(read_table(spark, data_dir, "ratings"))
    return profiles.compute_mean_deviation(totals, profiles.USER_SUPPORT)


def ratings_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and average the ratings by the release year parsed from the movie title."""
    ratings, movies = _read_ratings_and_movies(spark, data_dir)
    return profiles.aggregate_by_release_year(
        profiles.compute_movie_totals(ratings), movies
    )


def movie_means_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the movie means by release year, with a standard error to highlight small samples."""
    ratings, movies = _read_ratings_and_movies(spark, data_dir)
    return profiles.average_movie_means_by_release_year(
        profiles.compute_movie_totals(ratings), movies
    )


def genre_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating, user and movie counts and the mean rating per genre."""
    return profiles.profile_genre_ratings(*_read_ratings_and_movies(spark, data_dir))


def half_star_habit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of half-star ratings per user."""
    return profiles.compute_half_star_usage(read_table(spark, data_dir, "ratings"))


def bulk_rating_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the user-days with more than ten ratings."""
    return profiles.bulk_days(
        profiles.aggregate_user_days(read_table(spark, data_dir, "ratings"))
    )


def live_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings on live user-days (at most three ratings) and on all other user-days."""
    return profiles.compute_live_totals(
        profiles.aggregate_user_days(read_table(spark, data_dir, "ratings"))
    )


def user_rating_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last rating time, active day count and peak daily count."""
    return profiles.summarise_user_timing(
        profiles.aggregate_user_days(read_table(spark, data_dir, "ratings"))
    )


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the history, using session size to distinguish live ratings from bulk entry."""
    spans = feed.rating_spans(read_table(spark, data_dir, "ratings"))
    return feed.with_sitting_kind(feed.merge_sittings(spans))


def sitting_sequence_patterns(
    spark: SparkSession,
    data_dir: str,
    min_share: float = MIN_SHARE,
    max_length: int = MAX_PATTERN_LENGTH,
) -> DataFrame:
    """Mine frequent sequential patterns of movies rated within a session."""
    ratings = read_table(spark, data_dir, "ratings")
    return mine_session_patterns(ratings, min_share, max_length=max_length).selectExpr(
        "array_join(movie_ids, '>') AS pattern",
        "size(movie_ids) AS length",
        "* EXCEPT (movie_ids)",
    )


def lockstep_rating_groups(
    spark: SparkSession,
    data_dir: str,
    min_users: int = MIN_USERS,
    min_events: int = MIN_EVENTS,
) -> DataFrame:
    """Find groups of users who repeatedly rate the same movies on the same days."""
    return find_lockstep_groups(
        read_table(spark, data_dir, "ratings"), min_users, min_events
    )


def movie_rating_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each movie's history into periods at the change points in its mean rating."""
    return detect_rating_periods(load_history(spark, data_dir))


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid ratings, missing timestamps, ratings of unknown movies and duplicates."""
    return quality.run_quality_checks(*_read_ratings_and_movies(spark, data_dir))


def ratings_missing_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows of the wide export that have no match in the history."""
    export = read_table(spark, data_dir, "wide_ratings")
    return quality.find_missing_rows(export, read_table(spark, data_dir, "ratings"))


def co_rated_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a user's ratings of a title if they rated it more than once and it has several IDs."""
    ratings, movies = _read_ratings_and_movies(spark, data_dir)
    return quality.find_co_rated_duplicate_titles(
        ratings, catalogue.find_duplicate_titles(movies)
    )


def approx_distinct_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts per month, per year and overall."""
    return sketches.estimate_distinct_counts(read_table(spark, data_dir, "ratings"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the rating counts per movie, per user and per user-day."""
    return sketches.estimate_activity_quantiles(read_table(spark, data_dir, "ratings"))


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movies that account for more than 0.5% of all ratings."""
    return sketches.find_most_rated_movies(read_table(spark, data_dir, "ratings"))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of active users who have at least half of their movies in common."""
    return similar_users.find_similar_users(load_history(spark, data_dir))


def explore_ratings_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all profile tables in one commit and return one row of summary metrics."""
    ratings, movies = _read_ratings_and_movies(spark, data_dir)
    version = publish_version(
        spark, output_dir, **report.build_profile_tables(ratings, movies)
    )
    return report.compute_summary_metrics(version, movies)


def _read_ratings_and_movies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
