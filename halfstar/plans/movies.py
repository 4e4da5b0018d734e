"""Jobs that profile and clean the movie catalogue."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import catalogue, duplicates
from halfstar.sources.tables import RATING_COLUMNS, read_table
from halfstar.sources.versions import new_version, publish_version


def genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie and genre, with the movie's genre count."""
    return catalogue.build_genre_bridge(read_table(spark, data_dir, "movies"))


def genre_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each genre list into eight positional columns."""
    return catalogue.split_genre_columns(read_table(spark, data_dir, "movies"))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per distinct genre name, including misspelled names."""
    return catalogue.build_genre_vocabulary(read_table(spark, data_dir, "movies"))


def most_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie with the most genres."""
    return catalogue.most_genres(read_table(spark, data_dir, "movies"))


def movies_without_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that are marked as having no genres."""
    return catalogue.find_movies_without_genres(read_table(spark, data_dir, "movies"))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies whose exact title appears under more than one ID."""
    return catalogue.find_duplicate_titles(read_table(spark, data_dir, "movies")).drop(
        "first_id"
    )


def near_duplicate_titles(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Return possible duplicates: title pairs within an edit distance of ``max_edits``."""
    return catalogue.find_near_duplicate_titles(
        read_table(spark, data_dir, "movies"), max_edits
    )


def normalize_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the wide export into ``ratings`` and ``movies`` tables, and return ``movies``."""
    wide_ratings = read_table(spark, data_dir, "wide_ratings")
    ratings = wide_ratings.select(*RATING_COLUMNS)
    movie_versions = catalogue.count_movie_versions(wide_ratings)
    return publish_version(
        spark, output_dir, ratings=ratings, movies=movie_versions
    ).read("movies")


def resolve_duplicate_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate movies and write ``decisions``, ``movies`` and ``ratings``.

    Returns one decision, with supporting evidence, for each ID that shares its title with another.
    """
    movies = read_table(spark, data_dir, "movies")
    ratings = read_table(spark, data_dir, "ratings")
    with new_version(spark, output_dir) as version:
        version.write(decisions=duplicates.resolve_duplicates(movies, ratings))
        decisions = version.read("decisions")
        version.write(
            movies=duplicates.drop_merged(movies, decisions),
            ratings=duplicates.remap_to_canonical_ids(ratings, decisions),
        )
    return decisions
