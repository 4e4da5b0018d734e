"""Detect change points in movie mean ratings with PELT (Killick, Fearnhead and Eckley, 2012).

Each movie's history is segmented into periods that minimise the within-period squared error plus a
penalty per change point. Ratings are pre-aggregated by day, so the series length is bounded by the
number of days even for popular movies. The dynamic programme is exact, and prunes candidate start
points that can no longer be optimal.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from halfstar.functions.dates import utc_date
from halfstar.functions.sql import aliased_columns, number
from halfstar.session import compute_bound_partitions, register_module_by_value
from halfstar.sources.scratch import materialize

register_module_by_value(__name__)

# A change point must reduce the squared error by this factor * within-movie variance * ln(n),
# where n is the movie's rating count.
PENALTY_FACTOR = 3.0
# Lower bound on n in the penalty, so that movies with few ratings are not split too readily.
MIN_RATINGS = 100


def detect_rating_periods(
    ratings: DataFrame, penalty_factor: float = PENALTY_FACTOR
) -> DataFrame:
    """Return one row per movie and ``period``, with ``first_day``, ``last_day`` and ``n_ratings``.

    Periods are numbered from 1. ``shift`` is the change in ``mean_rating`` from the previous
    period. Days are in UTC, and rows with a null timestamp are excluded.
    """
    aggregates = aliased_columns(
        n="count(*)", total="sum(rating)", squares="sum(rating * rating)"
    )
    daily_stats = materialize(
        ratings.filter("ts IS NOT NULL")
        .groupBy("movie_id", *aliased_columns(day=utc_date()))
        .agg(*aggregates)
    )
    variance = _compute_pooled_variance(daily_stats.frame)
    penalty_sql = (
        f"{number(penalty_factor * variance)} * ln(greatest(sum(n), {MIN_RATINGS}))"
    )
    series = (
        daily_stats.frame.repartition(
            compute_bound_partitions(ratings.sparkSession, daily_stats.rows), "movie_id"
        )
        .groupBy("movie_id")
        .agg(
            *aliased_columns(
                days="sort_array(collect_list(struct(day, n, total)))",
                penalty=penalty_sql,
            )
        )
    )
    boundaries = arrow_udf(_find_change_points_batch, "array<int>")(
        "days.n", "days.total", "penalty"
    )
    segment_sql = "slice(days, cuts[i] + 1, cuts[i + 1] - cuts[i])"
    segments_sql = f"transform(sequence(0, size(cuts) - 2), i -> {segment_sql})"
    return (
        series.withColumn("cuts", boundaries)
        .selectExpr("movie_id", f"posexplode({segments_sql}) AS (nth, days)")
        .selectExpr(
            "movie_id",
            "nth + 1 AS period",
            "days[0].day AS first_day",
            "element_at(days, -1).day AS last_day",
            "aggregate(days.n, 0L, (sum, n) -> sum + n) AS n_ratings",
            "aggregate(days.total, 0D, (sum, total) -> sum + total) / n_ratings AS mean_rating",
        )
        .selectExpr(
            "*",
            "mean_rating - lag(mean_rating) OVER (PARTITION BY movie_id ORDER BY period) shift",
        )
    )


def find_change_points(
    counts: np.ndarray, totals: np.ndarray, penalty: float
) -> list[int]:
    """Return the start index of each optimal segment, followed by the series length."""
    centred = totals - counts * (totals.sum() / counts.sum())
    if (centred**2 / counts).sum() <= penalty:
        return [0, len(counts)]
    cum_counts, cum_sums = (
        np.append(0, np.cumsum(values)) for values in (counts, centred)
    )
    min_cost = np.zeros(len(cum_counts))
    last_start = np.zeros(len(cum_counts), int)
    starts = np.zeros(1, int)
    for end in range(1, len(cum_counts)):
        explained = (cum_sums[end] - cum_sums[starts]) ** 2 / (
            cum_counts[end] - cum_counts[starts]
        )
        costs = min_cost[starts] - explained
        best_index = costs.argmin()
        min_cost[end], last_start[end] = costs[best_index] + penalty, starts[best_index]
        starts = np.append(starts[costs <= min_cost[end]], end)
    boundaries = [len(counts)]
    while boundaries[-1]:
        boundaries.append(int(last_start[boundaries[-1]]))
    return boundaries[::-1]


def _find_change_points_batch(
    counts: pa.Array, totals: pa.Array, penalties: pa.Array
) -> pa.Array:
    boundaries = [
        find_change_points(n.values.to_numpy(), total.values.to_numpy(), penalty)
        for n, total, penalty in zip(counts, totals, penalties.to_pylist(), strict=True)
    ]
    return pa.array(boundaries, pa.list_(pa.int32()))


def _compute_pooled_variance(daily_stats: DataFrame) -> float:
    """Return the pooled variance, floored so that rounding errors cannot create change points."""
    aggregates = aliased_columns(
        errors="sum(squares) - pow(sum(total), 2) / sum(n)", freedom="sum(n) - 1"
    )
    variance_sql = "greatest(try_divide(sum(errors), sum(freedom)), 1e-9)"
    return (
        daily_stats.groupBy("movie_id")
        .agg(*aggregates)
        .selectExpr(variance_sql)
        .first()[0]
    )
