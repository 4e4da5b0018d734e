"""Tests that similar movies, similar users and recommendations match brute force on all code paths."""

import math
import re

import pyarrow.parquet as pq
import pytest

from halfstar import fit
from halfstar.operators import similar_users
from halfstar.plans import exploration, modelling, modelling_sql
from halfstar.plans.inputs import load_history
from halfstar.plans.inputs_sql import HISTORY_CTE
from halfstar.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    physical_plan,
    query_duckdb,
    collect_sorted_rows,
    settings,
)

SIMILAR_USERS_SQL = f"""
    WITH {HISTORY_CTE},
    sets AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS size
        FROM (SELECT DISTINCT user_id, movie_id FROM history) QUALIFY size >= 20
    )
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
           n_common / (max(a.size + b.size) - n_common) AS jaccard
    FROM sets a JOIN sets b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id HAVING jaccard >= 0.5
"""


def test_hot_user_candidate_pairs_are_salted_across_partitions(spark, as_if_huge):
    user_movies = spark.range(3_000).selectExpr(
        "id DIV 3 AS user_id", "id % 3 AS movie_id"
    )
    candidate_pairs = spark.range(1, 1_000).selectExpr(
        "0L user_a", "id user_b", "3L size_a", "3L size_b"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        joined_df = similar_users._with_movie_chunks(
            materialize(candidate_pairs), user_movies
        )
        partition_counts = (
            joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert re.search(
        r"hashpartitioning\(user_a#\w+, chunk_a#\w+, _salt", physical_plan(joined_df)
    )
    assert (
        sum(n for _, n in partition_counts) == 999
        and max(n for _, n in partition_counts) < 200
    )


def test_neighbour_predictions_without_broadcasts(spark, odd_dir, as_if_huge):
    result = modelling.similar_movie_predictions(spark, odd_dir)
    assert_matches_sql(result, modelling_sql.SIMILAR_MOVIE_PREDICTIONS, odd_dir)


@pytest.mark.parametrize("limit", [500, 16])
def test_similar_users_have_exact_scores_and_high_recall(
    spark, odd_dir, monkeypatch, limit
):
    monkeypatch.setattr(similar_users, "USERS_PER_TILE", limit // 5)
    monkeypatch.setattr(similar_users, "MOVIES_PER_CHUNK", limit)
    actual = collect_sorted_rows(exploration.approx_similar_users(spark, odd_dir))
    expected = {
        tuple(row.values())
        for row in query_duckdb(odd_dir, SIMILAR_USERS_SQL).to_pylist()
    }
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected) > 100
