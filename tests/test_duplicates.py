"""Tests for deduplicating catalogue movie IDs and remapping their ratings."""

import pyarrow.parquet as pq

from halfstar.operators import duplicates
from halfstar.operators.quality import find_co_ratings
from halfstar.plans import evaluation
from halfstar.plans.inputs_sql import (
    FINAL_PENALTIES,
    INPUT_CTES,
    RMSE,
    build_bias_model_ctes,
    known_in_sql,
)
from halfstar.plans.movies import resolve_duplicate_movies
from halfstar.sources.tables import RATING_SCHEMA, SCHEMAS
from halfstar.sources.versions import require_version
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    query_duckdb,
    collect_sorted_rows,
)

# Synthetic movies: (ID, title, genres, rating per user, expected verdict, expected canonical ID).
CASES = [
    (1, "Café Nord, The (2001)", "Farce|Heist", [4, 4, 2, 2, 5, 1], "leader", 1),
    (2, " the CAFÉ  NORD (2001)", "heist|Farce ", [], "genres_agree", 1),
    (3, "Café Nord (2001)", "Farce|Fable|Satire", [4, 4.5, 2], "raters_agree", 1),
    (4, "Café Nord (2001)", "Satire|Fable|Farce", [3], "genres_agree", 1),
    (5, "Café Nord (2001)", "Farce|Heist", [1, 1, 5], "raters_differ", 5),
    (6, "Café Nord (2001)", "Chronicle", [4, 4, 2], "genres_differ", 6),
    (7, "Café Nord (2001)", "(no genres listed)", [4], "too_little_evidence", 7),
    (8, "Undated", "Farce", [], "leader", 8),
    (9, "Undated", "Farce", [], "too_little_evidence", 9),
    (21, "Night (2005)", "Comedy", [1] * 30, "leader", 21),
    (22, "Night (2005)", "Horror|Thriller", [4] * 10, "raters_differ", 22),
    (23, "Night (2005)", "Horror|Thriller|Mystery", [4] * 10, "raters_agree", 22),
    (31, "Dawn (1990)", "Fable", [5] * 6, "leader", 31),
    (32, "Dawn (1990)", "Fable", [4.5] * 5, "raters_agree", 31),
    (33, "Dawn (1990)", "Fable", [3.5] * 4, "raters_differ", 33),
]
UNRELATED = [
    (10, "Café Nord (1953)", "Farce"),
    (11, None, "a"),
    (12, None, "a"),
    (13, "", "a"),
]


def test_merges_confirmed_duplicates_and_preserves_ratings(spark, tmp_path):
    movies = [case[:3] for case in CASES] + UNRELATED
    ratings = [
        (user, case[0], r, None) for case in CASES for user, r in enumerate(case[3])
    ]
    ratings += [(50, 4, None, 1), (50, 999, 3.0, 1)]
    for name, rows in [("movies", movies), ("ratings", ratings)]:
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), tmp_path / f"{name}.parquet"
        )

    decisions = resolve_duplicate_movies(spark, str(tmp_path), f"{tmp_path}/out")
    verdicts = decisions.select("movie_id", "verdict", "canonical_id")
    assert collect_sorted_rows(verdicts) == [(case[0], *case[4:]) for case in CASES]
    version = require_version(spark, f"{tmp_path}/out")
    canonical_ids = {case[0]: case[5] for case in CASES}
    merged_ids = {movie for movie, target in canonical_ids.items() if movie != target}
    remapped_ratings = [
        (user, canonical_ids.get(movie, movie), r, ts) for user, movie, r, ts in ratings
    ]
    assert collect_sorted_rows(version.read("ratings")) == collect_sorted_rows(
        make_dataframe(spark, remapped_ratings, RATING_SCHEMA)
    )
    assert collect_sorted_rows(version.read("movies")) == sorted(
        m for m in movies if m[0] not in merged_ids
    )


def test_large_title_group_avoids_all_pairs_comparison(spark, monkeypatch):
    original_compare = duplicates._compare
    comparison_counts = []

    def compare_spy(*args):
        comparisons = original_compare(*args)
        comparison_counts.append(comparisons.rows)
        return comparisons

    monkeypatch.setattr(duplicates, "_compare", compare_spy)
    genres_expr = (
        "concat('Drama|a', id DIV 300, '|b', id DIV 300, '|own', id) AS genres"
    )
    movies = spark.range(3_000).selectExpr(
        "id AS movie_id", "'Home (2000)' AS title", genres_expr
    )
    decisions = duplicates.resolve_duplicates(
        movies, make_dataframe(spark, [], RATING_SCHEMA)
    )
    expected = [(movie, movie - movie % 300) for movie in range(3_000)]
    assert collect_sorted_rows(decisions.select("movie_id", "canonical_id")) == expected
    assert sum(comparison_counts) < 10 * 3_000


def test_find_co_ratings_accepts_arbitrary_movie_groups(spark):
    pairs = [(1, 10), (1, 20), (1, 30), (2, 10), (2, 30), (3, 20), (3, 20)]
    ratings = make_dataframe(spark, pairs, "user_id BIGINT, movie_id BIGINT")
    candidates = make_dataframe(
        spark, [(10, "remake"), (20, "remake")], "movie_id BIGINT, list STRING"
    )
    actual = find_co_ratings(ratings, candidates, "list").select(
        "user_id", "movie_id", "n_ratings", "n_ids"
    )
    assert collect_sorted_rows(actual) == [
        (1, 10, 2, 2),
        (1, 20, 2, 2),
        (3, 20, 2, 1),
        (3, 20, 2, 1),
    ]


def test_merge_gain_matches_reference_fits_before_and_after_merge(spark, medium_dir):
    decisions = resolve_duplicate_movies(spark, medium_dir).toArrow()
    films_cte = """films AS (
        SELECT movie_id, canonical_id, count(*) OVER (PARTITION BY canonical_id) > 1 AS several
        FROM decisions)"""
    result = evaluation.duplicate_merge_gain(spark, medium_dir).toArrow()
    assert result.num_rows == 2
    for column, key in [("rmse_before", "movie_id"), ("rmse_after", "canonical_id")]:
        remap_sql = f"SELECT * REPLACE (coalesce({key}, movie_id) AS movie_id) FROM"
        expected_sql = f"""WITH {INPUT_CTES}, {films_cte},
            train AS ({remap_sql} history LEFT JOIN films USING (movie_id)),
            test AS ({remap_sql} held_out LEFT JOIN films USING (movie_id) WHERE {known_in_sql("history")}),
            {build_bias_model_ctes(train="train", rows="test", **FINAL_PENALTIES)}
            SELECT several IS TRUE AS is_duplicate, count(*) AS n_tested, {RMSE} AS {column}
            FROM tested GROUP BY ALL"""
        actual = result.select(["is_duplicate", "n_tested", column])
        assert_same_rows(
            actual, query_duckdb(medium_dir, expected_sql, decisions=decisions)
        )
