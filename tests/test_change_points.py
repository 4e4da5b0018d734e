"""Tests for change point detection against an unpruned search and synthetic mean shifts."""

from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.operators.change_points import find_change_points, detect_rating_periods
from halfstar.plans import exploration
from halfstar.plans.exploration_sql import MOVIE_RATING_CHANGE_POINTS
from halfstar.plans.inputs_sql import HISTORY_CTE, RATING_DATE
from halfstar.sources.tables import RATING_SCHEMA
from tests.support import (
    assert_same_rows,
    make_dataframe,
    query_duckdb,
    collect_sorted_rows,
)


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 10**6), st.integers(1, 40), st.floats(0.1, 20))
def test_pruned_search_matches_unpruned_search(seed, n_days, penalty):
    rng = np.random.default_rng(seed)
    means = np.repeat(rng.normal(3, 1, 8), 5)[:n_days]
    daily_ratings = [rng.normal(mean, 1, rng.integers(1, 6)) for mean in means]
    best = [(-penalty, [0])]
    for end in range(1, n_days + 1):
        segments = (np.concatenate(daily_ratings[start:end]) for start in range(end))
        costs = (penalty + len(segment) * segment.var() for segment in segments)
        best.append(
            min(
                (cost + segment_cost, [*boundaries, end])
                for (cost, boundaries), segment_cost in zip(best, costs)
            )
        )
    counts, totals = np.array(
        [(len(ratings), ratings.sum()) for ratings in daily_ratings]
    ).T
    assert find_change_points(counts, totals, penalty) == best[-1][1]


def test_detects_injected_shifts_and_rarely_splits_stationary_series(spark):
    ratings = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id % 199 + 1) AS movie_id",
        "(id DIV 200 - 50) * 86400 + id % 200 AS ts",
        "3 + randn(1) - int(movie_id = 0 AND ts BETWEEN 0 AND 100 * 86400 - 1) AS rating",
    )
    periods = collect_sorted_rows(detect_rating_periods(ratings))
    start_dates = [date(1970, 1, 1) + timedelta(days) for days in (-50, 0, 100)]
    assert [row[:3] for row in periods[:3]] == [
        (0, n, day) for n, day in enumerate(start_dates, 1)
    ]
    assert [row[-1] for row in periods[:3]] == pytest.approx([None, -1, 1], abs=0.05)
    assert len(periods[3:]) <= 199 + 4


def test_multiple_change_points_match_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(5)
    movie_ids = rng.integers(6, size=3_000)
    days = rng.integers(100, size=3_000)
    rating_values = rng.uniform(1.5, 4, (6, 5))[movie_ids, days // 20] + rng.uniform(
        -1, 1, 3_000
    )
    rows = zip(
        range(3_000),
        movie_ids.tolist(),
        rating_values.tolist(),
        (86_400 * days).tolist(),
        strict=True,
    )
    ratings = make_dataframe(spark, rows, RATING_SCHEMA)
    expected = query_duckdb(tmp_path, MOVIE_RATING_CHANGE_POINTS, ratings=ratings)
    assert max(expected["period"].to_pylist()) >= 4
    assert_same_rows(detect_rating_periods(ratings), expected)


def test_periods_cover_each_timestamped_rating_exactly_once(spark, odd_dir):
    periods = exploration.movie_rating_change_points(spark, odd_dir).toArrow()
    period_stats_sql = f"""WITH {HISTORY_CTE}
        SELECT h.movie_id, period, count(*) AS n_ratings, avg(rating) AS mean_rating
        FROM history h LEFT JOIN periods p
            ON h.movie_id = p.movie_id AND {RATING_DATE} BETWEEN first_day AND last_day
        WHERE ts IS NOT NULL GROUP BY ALL"""
    expected = query_duckdb(odd_dir, period_stats_sql, periods=periods)
    assert_same_rows(periods.select(expected.column_names), expected)


@pytest.mark.parametrize("n_rows", [0, 1, 50])
def test_constant_ratings_form_single_period(spark, n_rows):
    ratings = make_dataframe(
        spark, [(n, 1, 3.7, n * 50_000) for n in range(n_rows)], RATING_SCHEMA
    )
    assert [row.n_ratings for row in detect_rating_periods(ratings).collect()] == [
        n_rows
    ][:n_rows]
