"""A sweep avoids shuffling the ratings, regardless of the size of the per-movie solver state."""

import pytest

from halfstar.models.sweeps import sweeping
from halfstar.operators import skew
from halfstar.sources.scratch import materialize
from tests.support import assert_same_rows, physical_plan, query_duckdb

USER_EFFECTS_SQL = """
    SELECT user_id, count(*) AS user_n,
           sum(rating - (SELECT avg(rating) FROM r) - b_i) / (count(*) + 5) AS b_u
    FROM r JOIN m USING (movie_id) GROUP BY user_id
"""


@pytest.fixture
def ratings(spark):
    movie_id_expr = "bigint(100 * pow(pmod(hash(id), 1000) / 1000, 3)) AS movie_id"
    return spark.range(3_000).selectExpr(
        "id % 211 AS user_id", movie_id_expr, "1D + id % 5 AS rating"
    )


def test_solver_history_is_excluded_from_ratings_join(ratings, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 4_000)
    with sweeping(ratings, 4) as sweep:
        movies = materialize(
            sweep.start.movies.frame.selectExpr("*", "array_repeat(b_i, 10) past")
        )
        user_effects = sweep.to_users(movies, sweep.residual, 5)
        assert not skew.can_broadcast(movies) and "SortMergeJoin" not in physical_plan(
            user_effects
        )
        assert_same_rows(
            user_effects,
            query_duckdb(tmp_path, USER_EFFECTS_SQL, r=ratings, m=movies.frame),
        )


def test_popular_movies_are_broadcast_when_full_table_exceeds_threshold(
    ratings, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 2_000)
    with sweeping(ratings, 4) as sweep:
        user_effects = sweep.to_users(sweep.start.movies, sweep.residual, 5)
        assert "BroadcastHashJoin" in physical_plan(user_effects)
        assert_same_rows(
            user_effects,
            query_duckdb(
                tmp_path, USER_EFFECTS_SQL, r=ratings, m=sweep.start.movies.frame
            ),
        )
