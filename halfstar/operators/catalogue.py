"""Movie catalogue transformations: genre parsing, duplicate titles and joins to ratings."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from halfstar.functions.sql import aliased_columns
from halfstar.functions.titles import (
    GENRE_SEPARATOR,
    NO_GENRES_MARKER,
    normalize_title,
    split_genres,
    genre_set,
    release_decade,
    release_year,
)
from halfstar.operators.edit_join import find_similar_strings
from halfstar.operators.skew import lookup
from halfstar.sources.scratch import materialize, measure_size, create_scratch_table

N_GENRE_COLUMNS = 8


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return each ``movie_id`` with ``genre_set``, the array of distinct genres the models use."""
    return movies.selectExpr("movie_id", f"{genre_set()} AS genre_set")


def movie_decade_genres(movies: DataFrame) -> DataFrame:
    """Like :func:`movie_genres`, with every genre prefixed by the movie's release decade."""
    label_sql = f"concat(decade, '{GENRE_SEPARATOR}', name)"
    return movies.selectExpr("*", f"{release_decade()} AS decade").selectExpr(
        "movie_id", f"transform({genre_set()}, name -> {label_sql}) AS genre_set"
    )


def build_genre_bridge(movies: DataFrame) -> DataFrame:
    """Return one row per movie and ``genre``, with the movie's ``n_genres``."""
    return movie_genres(movies).selectExpr(
        "movie_id", "explode(genre_set) AS genre", "size(genre_set) AS n_genres"
    )


def split_genre_columns(
    movies: DataFrame, n_columns: int = N_GENRE_COLUMNS
) -> DataFrame:
    """Split each genre list into ``gen1``, ``gen2``, etc., counting overflow in ``n_dropped``."""
    return movies.selectExpr("movie_id", f"{split_genres()} AS pieces").selectExpr(
        "movie_id",
        *(f"get(pieces, {index}) AS gen{index + 1}" for index in range(n_columns)),
        f"greatest(size(pieces) - {n_columns}, 0) AS n_dropped",
    )


def build_genre_vocabulary(movies: DataFrame) -> DataFrame:
    """Return each distinct ``genre`` with its movie count."""
    return (
        build_genre_bridge(movies)
        .groupBy("genre")
        .agg(*aliased_columns(n_movies="count(*)"))
    )


def most_genres(movies: DataFrame) -> DataFrame:
    """Return the title with the longest genre list, counting empty and duplicate entries."""
    return (
        movies.filter("genres IS NOT NULL")
        .selectExpr("title", "genres", f"size({split_genres()}) AS n_genres")
        .orderBy(desc("n_genres"), asc_nulls_last("title"), "genres")
        .limit(1)
    )


def find_movies_without_genres(movies: DataFrame) -> DataFrame:
    """Return the movies whose genre list contains ``NO_GENRES_MARKER``."""
    return movies.filter(f"contains(genres, '{NO_GENRES_MARKER}')")


def find_duplicate_titles(movies: DataFrame) -> DataFrame:
    """Return movies sharing an exact title, with id count ``id_amount`` and min id ``first_id``."""
    duplicate_titles = (
        movies.filter("title IS NOT NULL")
        .groupBy("title")
        .agg(*aliased_columns(id_amount="count(*)", first_id="min(movie_id)"))
        .filter("id_amount > 1")
    )
    return lookup(movies, materialize(duplicate_titles), ["title"], "inner").select(
        *movies.columns, "id_amount", "first_id"
    )


def with_movie_details(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join all ``movies`` columns onto the ratings, with nulls for unmatched movies."""
    detail_columns = [column for column in movies.columns if column != "movie_id"]
    return lookup(ratings, measure_size(movies), ["movie_id"]).select(
        *ratings.columns, *detail_columns
    )


def count_movie_versions(export_df: DataFrame) -> DataFrame:
    """Return an export's distinct (id, title, genres) rows with ``n_ratings`` and ``n_versions``."""
    rating_counts = export_df.groupBy("movie_id", "title", "genres").agg(
        *aliased_columns(n_ratings="count(*)")
    )
    versions = create_scratch_table(rating_counts)
    version_counts = versions.groupBy("movie_id").agg(
        *aliased_columns(n_versions="count(*)")
    )
    return lookup(versions, version_counts, ["movie_id"])


def find_near_duplicate_titles(movies: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return pairs of distinct titles within edit distance ``max_edits`` after normalisation.

    Each side has a ``title``, its smallest ``movie_id`` and its ``n_movies``; the second side's
    columns are prefixed with ``other_``. Titles that normalise to the same text are paired, at
    ``distance`` 0, only with the variant that has the smallest id, which represents them in all
    other pairs. Null and blank titles never match.
    """
    title_variants = create_scratch_table(
        movies.groupBy("title")
        .agg(*aliased_columns(movie_id="min(movie_id)", n_movies="count(*)"))
        .select(
            *aliased_columns(
                text=normalize_title(), side="struct(movie_id, title, n_movies)"
            )
        )
        .filter("text <> ''")
    )
    canonical_titles = materialize(
        title_variants.groupBy("text").agg(*aliased_columns(side="min(side)"))
    )
    other_titles = replace(
        canonical_titles, frame=canonical_titles.frame.toDF("other_text", "other")
    )
    fuzzy_matches = find_similar_strings(canonical_titles.frame, max_edits)
    exact_matches = title_variants.selectExpr("text", "side AS other", "0 AS distance")
    pairs = exact_matches.unionByName(
        lookup(fuzzy_matches, other_titles, ["other_text"]).drop("other_text")
    )
    return (
        lookup(pairs, canonical_titles, ["text"])
        .filter("side <> other")
        .selectExpr(
            "side.*",
            *(
                f"other.{name} AS other_{name}"
                for name in ("movie_id", "title", "n_movies")
            ),
            "distance",
            f"{release_year('side.title')} = {release_year('other.title')} AS same_year",
        )
    )
