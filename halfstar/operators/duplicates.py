"""Entity resolution for catalogue ids that refer to the same movie.

Ids are duplicate candidates when their titles match after normalising case, whitespace, Unicode
form and article position. A matching title alone is weak evidence, so genres are compared too, as
are the ratings of users who rated both ids.

Two ids can only merge if they share a genre or a rater, so these serve as blocking keys within each
title. Block members are compared with the block's leaders, its most-rated ids. Merged ids are then
removed and new leaders are selected from the rest, until no block has two members.
"""

import functools
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from halfstar.functions.sql import aliased_columns, number
from halfstar.functions.stars import on_scale
from halfstar.functions.titles import (
    NO_GENRES_MARKER,
    normalize_title,
    split_genres,
    release_year,
)
from halfstar.operators.skew import lookup
from halfstar.sources.scratch import (
    WriteResult,
    materialize,
    measure_size,
    create_scratch_table,
)

# Rating evidence requires at least this many shared raters. A mean absolute rating difference of
# at most CONFIRMING_GAP confirms a match, and one above REFUTING_GAP rejects it.
MIN_SHARED_RATERS = 3
CONFIRMING_GAP = 0.75
REFUTING_GAP = 1.0
# Minimum Jaccard similarity of the genres for a match that shared raters have not confirmed.
MIN_GENRE_OVERLAP = 0.5
# Initial number of leaders per block; doubles with each iteration.
FIRST_LEADERS = 4

EVIDENCE = (
    "compared_with",
    "genre_overlap",
    "n_shared_raters",
    "rating_gap",
    "verdict",
)
MERGE = ("movie_id", "canonical_id")
MERGING_VERDICTS = ("raters_agree", "genres_agree")
VERDICT = f"""CASE
    WHEN n_shared_raters >= {MIN_SHARED_RATERS} AND rating_gap > {number(REFUTING_GAP)}
        THEN 'raters_differ'
    WHEN n_shared_raters >= {MIN_SHARED_RATERS} AND rating_gap <= {number(CONFIRMING_GAP)}
        AND coalesce(genre_overlap, 1) > 0 THEN 'raters_agree'
    WHEN genre_overlap < {number(MIN_GENRE_OVERLAP)} THEN 'genres_differ'
    WHEN genre_overlap IS NOT NULL AND has_year THEN 'genres_agree'
    ELSE 'too_little_evidence'
END"""


def resolve_duplicates(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the match evidence, ``verdict`` and ``canonical_id`` for each id with a shared title.

    The evidence comes from the most-rated matching id, falling back to the title's leader. An id is
    never assigned a canonical id that their shared raters rejected as a match.
    """
    candidates = _find_duplicate_candidates(movies, ratings)
    comparisons = _compare_candidates(candidates, ratings)
    rejected_pairs = comparisons.filter("verdict = 'raters_differ'").select(
        "movie_id", "compared_with"
    )
    while True:
        decisions = _with_canonical_ids(_select_best_matches(candidates, comparisons))
        invalid_merges = decisions.join(
            rejected_pairs.toDF(*MERGE), list(MERGE), "left_semi"
        )
        conflicts = materialize(invalid_merges.select("movie_id", "compared_with"))
        if not conflicts.rows:
            return decisions.select(
                "movie_id", "title", "n_ratings", *EVIDENCE, "canonical_id"
            )
        comparisons = comparisons.join(
            conflicts.frame, ["movie_id", "compared_with"], "left_anti"
        )


def remap_to_canonical_ids(ratings: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return all ratings, with each merged ``movie_id`` replaced by its ``canonical_id``."""
    joined = lookup(ratings, measure_size(_get_merge_mapping(decisions)), ["movie_id"])
    return joined.withColumn("movie_id", coalesce("canonical_id", "movie_id")).select(
        *ratings.columns
    )


def mark_duplicates(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add ``is_duplicate``, which is true for merged ids and the canonical ids they map to."""
    duplicate_ids = _get_merge_mapping(decisions).selectExpr(
        "explode(array(movie_id, canonical_id)) AS movie_id"
    )
    flags = materialize(
        duplicate_ids.distinct().selectExpr("*", "true AS is_duplicate")
    )
    return lookup(rows, flags, ["movie_id"]).fillna({"is_duplicate": False})


def drop_merged(movies: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the catalogue ids that were merged into another id."""
    return movies.join(_get_merge_mapping(decisions), "movie_id", "left_anti")


def _get_merge_mapping(decisions: DataFrame) -> DataFrame:
    return decisions.filter("canonical_id != movie_id").select(*MERGE)


def _find_duplicate_candidates(movies: DataFrame, ratings: DataFrame) -> WriteResult:
    """Return the movies that share a normalised title, with their rating counts."""
    genres_sql = f"transform({split_genres()}, name -> lower(trim(name)))"
    normalized_movies = create_scratch_table(
        movies.selectExpr(
            "movie_id",
            "title",
            f"{normalize_title()} AS name",
            f"sort_array(array_except({genres_sql}, array('', '({NO_GENRES_MARKER})'))) AS genres",
        )
    ).filter("name != ''")
    duplicate_titles = materialize(
        normalized_movies.groupBy("name").count().filter("count > 1")
    )
    rating_counts = ratings.groupBy("movie_id").agg(
        *aliased_columns(n_ratings="count(*)")
    )
    return materialize(
        lookup(normalized_movies, duplicate_titles, ["name"], "left_semi")
        .join(rating_counts, "movie_id", "left")
        .fillna({"n_ratings": 0})
        .selectExpr("*", f"{release_year('name')} IS NOT NULL AS has_year")
    )


def _compare_candidates(namesakes: WriteResult, ratings: DataFrame) -> DataFrame:
    """Compare candidates with their block leaders (``compared_with``) and return each verdict."""
    avg_ratings = materialize(
        lookup(ratings.filter(on_scale()), namesakes, ["movie_id"], "left_semi")
        .groupBy("user_id", "movie_id")
        .agg(*aliased_columns(rating="avg(rating)"))
    )
    ranked = namesakes.frame.selectExpr(
        "*", "struct(-n_ratings AS fame, movie_id) AS rank"
    )
    with_min_ratings = replace(
        namesakes, frame=ranked.filter(f"n_ratings >= {MIN_SHARED_RATERS}")
    )
    by_rater = lookup(avg_ratings.frame, with_min_ratings, ["movie_id"], "inner")
    with_metadata = ranked.filter("has_year AND size(genres) > 0")
    by_genre = with_metadata.selectExpr("*", "explode(genres) AS genre")
    members = (
        by_rater.selectExpr("movie_id", "rank", "xxhash64(name, user_id) AS block")
        .union(by_genre.selectExpr("movie_id", "rank", "xxhash64(name, genre)"))
        .union(with_metadata.selectExpr("movie_id", "rank", "xxhash64(genres, name)"))
    )
    title_pairs = _pair_with_block_leaders(
        ranked.selectExpr("movie_id", "rank", "xxhash64(name) AS block"), 1
    )
    results, n_leaders = [], FIRST_LEADERS
    while True:
        pairs = _pair_with_block_leaders(members, n_leaders)
        results.append(
            _compare(
                pairs if results else pairs.union(title_pairs), namesakes, avg_ratings
            )
        )
        merged_ids = (
            results[-1]
            .frame.filter(f"verdict IN {MERGING_VERDICTS}")
            .select("movie_id")
        )
        non_leaders = pairs.filter(f"place = {n_leaders}").select(
            "movie_id", "rank", "block"
        )
        unmatched = materialize(
            lookup(non_leaders, measure_size(merged_ids), ["movie_id"], "left_anti")
        )
        if not unmatched.rows:
            return functools.reduce(
                DataFrame.union, (result.frame for result in results)
            )
        members = unmatched.frame
        n_leaders = 2 * n_leaders


def _pair_with_block_leaders(members: DataFrame, n_leaders: int) -> DataFrame:
    """Pair each member with every higher-ranked block ``leader`` and that leader's ``place``."""
    leaders = materialize(
        members.selectExpr(
            "*", "row_number() OVER (PARTITION BY block ORDER BY rank) AS place"
        )
        .filter(f"place <= {n_leaders}")
        .selectExpr("block", "place", "rank AS leader")
    )
    return lookup(members, leaders, ["block"], "inner").filter("leader < rank")


def _compare(
    pairs: DataFrame, namesakes: WriteResult, opinions: WriteResult
) -> WriteResult:
    """Compute the match evidence and verdict for each distinct (id, leader) pair."""
    leader_genres = namesakes.frame.selectExpr(
        "movie_id AS compared_with", "genres AS other_genres"
    )
    distinct_pairs = materialize(
        pairs.selectExpr(
            "movie_id", "leader", "leader.movie_id AS compared_with"
        ).distinct()
    )
    leader_ratings = replace(
        opinions, frame=opinions.frame.toDF("user_id", "compared_with", "other")
    )
    candidate_ratings = lookup(opinions.frame, distinct_pairs, ["movie_id"], "inner")
    rater_stats = (
        lookup(candidate_ratings, leader_ratings, ["user_id", "compared_with"], "inner")
        .groupBy("movie_id", "compared_with")
        .agg(
            *aliased_columns(
                n_shared_raters="count(*)", rating_gap="avg(abs(rating - other))"
            )
        )
    )
    genre_columns = "genres, other_genres"
    jaccard_sql = (
        f"size(array_intersect({genre_columns})) / size(array_union({genre_columns}))"
    )
    jaccard_sql = (
        f"if(size(genres) > 0 AND size(other_genres) > 0, {jaccard_sql}, NULL)"
    )
    return materialize(
        lookup(
            distinct_pairs.frame,
            replace(namesakes, frame=leader_genres),
            ["compared_with"],
        )
        .join(namesakes.frame, "movie_id")
        .join(rater_stats, ["movie_id", "compared_with"], "left")
        .fillna({"n_shared_raters": 0})
        .selectExpr("*", f"{jaccard_sql} AS genre_overlap", f"{VERDICT} AS verdict")
        .select("movie_id", "leader", *EVIDENCE)
    )


def _select_best_matches(namesakes: WriteResult, comparisons: DataFrame) -> DataFrame:
    """Select the best comparison for each id and set ``canonical_id`` to its merge target."""
    is_match_sql = f"verdict IN {MERGING_VERDICTS}"
    best_match_sql = (
        f"min_by(struct({', '.join(EVIDENCE)}), struct(NOT {is_match_sql}, leader))"
    )
    best_matches = (
        comparisons.groupBy("movie_id")
        .agg(*aliased_columns(best=best_match_sql))
        .select("movie_id", "best.*")
    )
    return (
        namesakes.frame.join(best_matches, "movie_id", "left")
        .fillna({"verdict": "leader"})
        .selectExpr("*", f"if({is_match_sql}, compared_with, movie_id) AS canonical_id")
    )


def _with_canonical_ids(decisions: DataFrame) -> DataFrame:
    """Resolve transitive merges so that each ``canonical_id`` is the root of its chain."""
    resolved = materialize(
        decisions.selectExpr("*", "true AS moved"), n_moved="count_if(moved)"
    )
    while resolved.figures["n_moved"]:
        parents = resolved.frame.selectExpr(
            "movie_id AS canonical_id", "canonical_id AS above"
        )
        joined = lookup(
            resolved.frame, replace(resolved, frame=parents), ["canonical_id"]
        )
        updates = {"moved": expr("above != canonical_id"), "canonical_id": col("above")}
        resolved = materialize(
            joined.withColumns(updates).drop("above"), n_moved="count_if(moved)"
        )
    return resolved.frame
