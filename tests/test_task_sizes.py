"""In-memory stages scale their task count with row count, even with few default partitions."""

import re

import pytest

from halfstar import session
from halfstar.operators import profiles, similar_users
from tests.support import make_dataframe, physical_plan, collect_sorted_rows


@pytest.fixture
def ratings(spark, monkeypatch):
    """Return ratings for 20 user pairs sharing 25 movies each, plus 1,000 users rating movie 0."""
    monkeypatch.setattr(session, "MOST_ROWS_PER_TASK", 200)
    return spark.range(2_000).selectExpr(
        "if(id < 1000, id DIV 25, id) AS user_id",
        "if(id < 1000, id % 500, 0) AS movie_id",
        "3D AS rating",
    )


def test_signature_and_bucket_partitions_scale_with_active_users(ratings, monkeypatch):
    original_materialize = similar_users.materialize
    plans = []

    def materialize_spy(df, **metrics):
        plans.append(physical_plan(df))
        return original_materialize(df, **metrics)

    monkeypatch.setattr(similar_users, "materialize", materialize_spy)
    similar_pairs = similar_users.find_similar_users(ratings)
    assert collect_sorted_rows(similar_pairs) == [
        (user, user + 20, 25, 1.0) for user in range(20)
    ]
    assert re.search(r"hashpartitioning\(user_id#\w+, 5\)", "".join(plans))
    assert set(
        re.findall(r"hashpartitioning\(bucket#[^)]*, (\d+)\)", "".join(plans))
    ) == {"6"}


def test_genre_user_counts_use_bounded_partitions(spark, ratings):
    movies = make_dataframe(
        spark, [(0, "A|B"), (1, "A")], "movie_id BIGINT, genres STRING"
    )
    profile = profiles.profile_genre_ratings(ratings, movies)
    partition_counts = re.findall(
        r"hashpartitioning\([^)]*user_id#\w+, (\d+)", physical_plan(profile)
    )
    assert partition_counts == ["10"]
    expected = {
        ("A", 1004, 1002, 2, 3.0),
        ("B", 1002, 1002, 1, 3.0),
        (None, 996, 40, 498, 3.0),
    }
    assert set(map(tuple, profile.collect())) == expected
