"""Full data profiling report for a rating history."""

from pyspark.sql import DataFrame

from halfstar.functions.stars import on_scale
from halfstar.operators import catalogue, profiles, quality
from halfstar.session import run_concurrently
from halfstar.sources.scratch import create_scratch_table
from halfstar.sources.versions import Version

SUMMARY_METRICS = (
    "n_rows",
    "n_users",
    "n_movies",
    "n_valid",
    "mean_rating",
    "min_rating",
    "max_rating",
    "n_single_rater_movies",
    "n_shared_titles",
    "n_genres",
    "n_bulk_days",
    "n_live_ratings",
)


def build_profile_tables(ratings: DataFrame, movies: DataFrame) -> dict[str, DataFrame]:
    """Build all profile tables, keyed by name. Most derive from three materialized aggregates."""

    def build_title_tables() -> dict[str, DataFrame]:
        duplicates = catalogue.find_duplicate_titles(movies)
        return {
            "duplicate_titles": duplicates.drop("first_id"),
            "co_rated_duplicate_titles": quality.find_co_rated_duplicate_titles(
                ratings, duplicates
            ),
        }

    by_movie, by_user, user_days, title_tables = run_concurrently(
        ratings.sparkSession,
        lambda: create_scratch_table(profiles.compute_movie_totals(ratings)),
        lambda: create_scratch_table(profiles.compute_user_totals(ratings)),
        lambda: create_scratch_table(
            profiles.aggregate_user_days(ratings).drop("first_ts", "last_ts")
        ),
        build_title_tables,
    )
    return {
        "rating_histogram": profiles.rating_histogram(ratings),
        "ratings_per_movie": profiles.select_activity_counts(by_movie),
        "ratings_per_user": profiles.select_activity_counts(by_user),
        "movie_mean_deviation": profiles.compute_mean_deviation(
            by_movie, profiles.MOVIE_SUPPORT
        ),
        "user_mean_deviation": profiles.compute_mean_deviation(
            by_user, profiles.USER_SUPPORT
        ),
        "ratings_by_release_year": profiles.aggregate_by_release_year(by_movie, movies),
        "bulk_rating_days": profiles.bulk_days(user_days),
        "live_rating_totals": profiles.compute_live_totals(user_days),
        **title_tables,
    }


def compute_summary_metrics(tables: Version, movies: DataFrame) -> DataFrame:
    """Compute one row of metrics from the saved profile tables without rescanning the ratings."""
    per_movie = tables.read("ratings_per_movie")
    valid_histogram = tables.read("rating_histogram").filter(on_scale())
    rated_movies = movies.join(per_movie, "movie_id", "left_semi")
    duplicate_titles = (
        rated_movies.filter("title IS NOT NULL")
        .groupBy("title")
        .count()
        .filter("count > 1")
    )
    summaries = [
        per_movie.selectExpr(
            "coalesce(sum(n_ratings), 0) AS n_rows",
            "count(*) AS n_movies",
            "count_if(n_users = 1) AS n_single_rater_movies",
        ),
        tables.read("ratings_per_user").selectExpr("count(*) AS n_users"),
        valid_histogram.selectExpr(
            "coalesce(sum(n_ratings), 0) AS n_valid",
            "sum(rating * n_ratings) / sum(n_ratings) AS mean_rating",
            "min(rating) AS min_rating",
            "max(rating) AS max_rating",
        ),
        duplicate_titles.selectExpr("count(*) AS n_shared_titles"),
        catalogue.build_genre_vocabulary(rated_movies).selectExpr(
            "count(*) AS n_genres"
        ),
        tables.read("bulk_rating_days").selectExpr("count(*) AS n_bulk_days"),
        tables.read("live_rating_totals").selectExpr(
            "coalesce(sum(total) FILTER (WHERE lively_rated), 0) AS n_live_ratings"
        ),
    ]
    subqueries = {
        f"part_{i}": summary.selectExpr("struct(*)").scalar()
        for i, summary in enumerate(summaries)
    }
    combined = tables.spark.range(1, numPartitions=1).withColumns(subqueries)
    return combined.select(*(f"{name}.*" for name in subqueries)).select(
        *SUMMARY_METRICS
    )
