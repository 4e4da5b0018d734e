"""Fast statistics over large rating histories, using mergeable sketches and aggregates."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfstar.functions.dates import utc_date
from halfstar.functions.sql import array, aliased_columns, number
from halfstar.operators.profiles import aggregate_user_days

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
SKETCH_BITS = 14
ACTIVITY_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
# A quantile's rank error is at most the number of groups divided by this value.
QUANTILE_ACCURACY = 5_000
HEAVY_HITTER_SHARE = 0.005


def estimate_distinct_counts(ratings: DataFrame) -> DataFrame:
    """Estimate distinct user and movie counts per UTC month, per year and overall.

    Builds HyperLogLog sketches once per month and unions them for the yearly and overall counts.
    """
    monthly_sketches = (
        ratings.filter("ts IS NOT NULL")
        .groupBy(
            *aliased_columns(year=f"year({utc_date()})", month=f"month({utc_date()})")
        )
        .agg(
            *aliased_columns(
                n="count(*)",
                users=f"hll_sketch_agg(user_id, {SKETCH_BITS})",
                movies=f"hll_sketch_agg(movie_id, {SKETCH_BITS})",
            )
        )
    )
    periods_sql = "array(format_string('%04d-%02d', year, month), format_string('%04d', year), 'all')"
    return (
        monthly_sketches.selectExpr(
            f"explode({periods_sql}) AS period", "n", "users", "movies"
        )
        .groupBy("period")
        .agg(
            *aliased_columns(
                n_ratings="sum(n)",
                approx_users="hll_sketch_estimate(hll_union_agg(users))",
                approx_movies="hll_sketch_estimate(hll_union_agg(movies))",
            )
        )
    )


def estimate_activity_quantiles(
    ratings: DataFrame, probabilities: Sequence[float] = ACTIVITY_QUANTILES
) -> DataFrame:
    """Estimate quantiles of the rating count per movie, per user and per user-day."""
    counts_by_entity = {
        "movie": ratings.groupBy("movie_id").agg(
            *aliased_columns(n_ratings="count(*)")
        ),
        "user": ratings.groupBy("user_id").agg(*aliased_columns(n_ratings="count(*)")),
        "user_day": aggregate_user_days(ratings),
    }
    group_sizes = functools.reduce(
        DataFrame.unionByName,
        [
            frame.selectExpr(f"'{entity}' AS entity", "n_ratings")
            for entity, frame in counts_by_entity.items()
        ],
    )
    probabilities_sql = array(number(float(p)) for p in probabilities)
    quantiles_sql = (
        f"percentile_approx(n_ratings, {probabilities_sql}, {QUANTILE_ACCURACY})"
    )
    return (
        group_sizes.groupBy("entity")
        .agg(*aliased_columns(n_groups="count(*)", quantiles=quantiles_sql))
        .selectExpr("entity", "n_groups", "posexplode(quantiles) AS (nth, n_ratings)")
        .selectExpr("entity", f"{probabilities_sql}[nth] AS p", "n_groups", "n_ratings")
    )


def find_most_rated_movies(
    ratings: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return movies with more than ``share`` of all ratings, with their counts and ``n_total``.

    Partial counts per movie are mergeable like a frequent-items sketch, but are exact.
    """
    return (
        ratings.groupBy("movie_id")
        .agg(*aliased_columns(approx_ratings="count(*)"))
        .withColumn("n_total", ratings.selectExpr("count(*)").scalar())
        .filter(f"approx_ratings > {number(share)} * n_total")
    )
