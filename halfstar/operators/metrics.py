"""Evaluation metrics for DataFrames with ``rating`` and ``pred`` columns."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfstar.functions.sql import array, aliased_columns, number, struct
from halfstar.functions.stars import (
    MAX_RATING,
    MIN_RATING,
    STARS,
    is_high,
    round_to_step,
)
from halfstar.operators.sampling import (
    RANDOM_KEY_BOUNDS,
    number_duplicate_rows,
    random_key_sql,
)
from halfstar.sources.scratch import materialize, create_scratch_table

SQUARED_ERROR = "pow(rating - pred, 2)"
# Null if any prediction is missing; a plain average would silently skip those rows.
RMSE = f"if(count(pred) = count(*), sqrt(avg({SQUARED_ERROR})), NULL)"

LIST_LENGTHS = (1, 5, 10)
Z_95 = 1.96
N_RESAMPLES = 200
# Cap on a row's Poisson bootstrap weight. The probability of reaching it is below 1e-13.
MAX_DRAWS = 16


def rmse(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_tested`` and the root mean squared error, overall or per group."""
    return predictions.groupBy(*group_cols).agg(
        *aliased_columns(n_tested="count(*)", rmse=RMSE)
    )


def compute_prediction_range(predictions: DataFrame) -> DataFrame:
    """Return the min and max prediction, with the counts below and above the rating scale."""
    bounds = [
        struct(
            bound="'minimum'",
            value="min(pred)",
            n_outside=f"count_if(pred < {MIN_RATING}D)",
        ),
        struct(
            bound="'maximum'",
            value="max(pred)",
            n_outside=f"count_if(pred > {MAX_RATING}D)",
        ),
    ]
    return (
        predictions.agg(*aliased_columns(bounds=array(bounds)))
        .selectExpr("inline(bounds)")
        .selectExpr(
            "*", "concat(bound, ': ', format_number(value, '0.000000')) AS label"
        )
    )


def compute_error_by_support(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute error metrics grouped by the order of magnitude of ``user_n`` and ``movie_n``."""
    bands = {
        f"{entity}_band": f"CAST(rpad('1', length(string({entity}_n)), '0') AS BIGINT)"
        for entity in ("user", "movie")
    }
    return predictions.groupBy(*group_cols, *aliased_columns(**bands)).agg(
        *aliased_columns(
            n_tested="count(*)", mean_error="avg(rating - pred)", rmse=RMSE
        )
    )


def compute_high_rating_sensitivity(
    predictions: DataFrame, cutoffs: Sequence[float] = STARS
) -> DataFrame:
    """Compute confusion matrix counts and rates, classifying ``pred >= cutoff`` as high."""
    confusion_counts = array(
        struct(
            cutoff=cutoff,
            tp=f"count_if(high AND pred >= {cutoff})",
            fp=f"count_if(NOT high AND pred >= {cutoff})",
            tn=f"count_if(NOT high AND pred < {cutoff})",
            fn=f"count_if(high AND pred < {cutoff})",
        )
        for cutoff in map(number, map(float, cutoffs))
    )
    return (
        predictions.selectExpr("pred", f"{is_high()} AS high")
        .agg(*aliased_columns(counts=confusion_counts))
        .selectExpr("inline(counts)")
        .selectExpr(
            "*",
            "try_divide(tp, tp + fn) AS sensitivity",
            "try_divide(tn, tn + fp) AS specificity",
            "try_divide(tp, tp + fp) AS ppv",
        )
    )


def compute_ranking_metrics(
    predictions: DataFrame,
    k_values: Sequence[int] = LIST_LENGTHS,
    group_cols: Sequence[str] = (),
    is_materialized: bool = False,
) -> DataFrame:
    """Compute mean precision@k and recall@k over users with at least one high rating.

    The rank filter lets each task keep only its local top rows per user before the shuffle.
    The predictions are read twice, so they are materialized first unless ``is_materialized``.
    """
    user_keys = [*group_cols, "user_id"]
    scored = predictions.select(*user_keys, "movie_id", "rating", "pred")
    if not is_materialized:
        scored = create_scratch_table(scored)
    window = f"PARTITION BY {', '.join(user_keys)} ORDER BY round(pred, 6) DESC, movie_id, rating"
    top_k_hits = (
        scored.selectExpr("*", f"row_number() OVER ({window}) AS place")
        .filter(f"place <= {max(k_values)}")
        .groupBy(user_keys)
        .agg(
            *aliased_columns(
                **{
                    f"top_{k}": f"count_if({is_high()} AND place <= {k})"
                    for k in k_values
                }
            )
        )
    )
    relevant_counts = (
        scored.filter(is_high())
        .groupBy(user_keys)
        .agg(*aliased_columns(n_hits="count(*)"))
    )
    means = array(
        struct(
            top_n=str(k),
            n_users="count(*)",
            mean_precision=f"avg(top_{k} / {k})",
            mean_recall=f"avg(top_{k} / n_hits)",
        )
        for k in k_values
    )
    metrics = (
        relevant_counts.join(top_k_hits, user_keys)
        .groupBy(*group_cols)
        .agg(*aliased_columns(means=means))
    )
    return metrics.selectExpr(*group_cols, "inline(means)")


def get_liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``movie_id``) pairs with a high rating."""
    return ratings.filter(is_high()).select("user_id", "movie_id").distinct()


def mark_hits(recommendations: DataFrame, liked_pairs: DataFrame) -> DataFrame:
    """Add ``is_hit``, true for recommendations in ``liked_pairs``, which must be distinct."""
    joined = recommendations.join(
        liked_pairs.selectExpr("*", "true AS is_hit"), ["user_id", "movie_id"], "left"
    )
    return joined.selectExpr(*recommendations.columns, "is_hit IS TRUE AS is_hit")


def compute_precision_at_k(
    recommendations: DataFrame, n_users: int, k: int
) -> DataFrame:
    """Count the ``is_hit`` rows and compute precision@k as ``n_hits / (n_users * k)``."""
    return recommendations.selectExpr(
        f"{number(n_users)} AS n_users",
        "count_if(is_hit) AS n_hits",
        f"try_divide(count_if(is_hit), {number(n_users * k)}) AS precision",
    )


def compute_hit_gain(recommendations: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the gain in hit count over ``baseline`` and its standard error.

    The comparison is paired by user, and users are assumed to be independent.
    """
    signed_hits = recommendations.selectExpr("user_id", "int(is_hit) AS n").union(
        baseline.selectExpr("user_id", "-int(is_hit)")
    )
    by_user = (
        signed_hits.filter("n <> 0")
        .groupBy("user_id")
        .agg(*aliased_columns(n="sum(n)"))
    )
    return by_user.select(
        *aliased_columns(gain="coalesce(sum(n), 0)", se="sqrt(coalesce(sum(n * n), 0))")
    )


def compute_rounding_gain(predictions: DataFrame) -> DataFrame:
    """Compare RMSE before and after rounding to half stars if ``uses_halves``, else whole stars."""
    rounded = round_to_step("pred", "if(uses_halves, 0.5D, 1D)")
    return predictions.groupBy("uses_halves").agg(
        *aliased_columns(
            n_tested="count(*)",
            rmse=RMSE,
            rounded_rmse=f"sqrt(avg(pow(rating - {rounded}, 2)))",
            n_exact=f"count_if(rating = {rounded})",
        )
    )


def compute_paired_gain(predictions: DataFrame) -> DataFrame:
    """Compute the paired RMSE improvement of ``pred`` over ``base_pred`` and its significance.

    Errors are correlated within a user, so the standard error is clustered by user.
    """
    squared_error_sums = aliased_columns(
        new=f"sum({SQUARED_ERROR})", old="sum(pow(rating - base_pred, 2))"
    )
    by_user = predictions.groupBy("user_id").agg(
        *aliased_columns(n="double(count(*))"), *squared_error_sums
    )
    mse_reduction = "sum(old - new) / sum(n)"
    residual_sum_squares = (
        f"sum(pow(old - new, 2)) - 2 * {mse_reduction} * sum(n * (old - new)) "
        f"+ pow({mse_reduction}, 2) * sum(n * n)"
    )
    return by_user.selectExpr(
        "CAST(coalesce(sum(n), 0) AS BIGINT) AS n_tested",
        "sqrt(sum(old) / sum(n)) AS base_rmse",
        "sqrt(sum(new) / sum(n)) AS rmse",
        "base_rmse - rmse AS gain",
        f"try_divide(sqrt(abs({residual_sum_squares})) / sum(n), base_rmse + rmse) AS standard_error",
        f"abs(gain) > {Z_95}D * standard_error AS is_significant",
    )


def compute_bootstrap_interval(
    predictions: DataFrame,
    n_resamples: int = N_RESAMPLES,
    confidence_level: float = 0.95,
    seed: int = 1,
) -> DataFrame:
    """Compute the exact ``rmse`` and its Poisson bootstrap bounds, ``rmse_low`` and ``rmse_high``.

    Each row gets a Poisson(1) weight per resample, derived from a hash of the row. This needs no
    coordination between rows, so each task pre-aggregates to one pair of sums per resample.
    """
    scored = predictions.selectExpr(
        "user_id", "movie_id", "rating", f"{SQUARED_ERROR} AS square"
    )
    materialized = materialize(scored, rmse="sqrt(avg(square))")
    row_key = random_key_sql(
        ["user_id", "movie_id", "rating", "copy"], "bootstrap", seed
    )
    poisson_cdf = itertools.accumulate(
        math.exp(-1) / math.factorial(k) for k in range(MAX_DRAWS)
    )
    when_clauses = " ".join(
        f"WHEN luck < {number(int(probability * RANDOM_KEY_BOUNDS[1]))} THEN {draws}"
        for draws, probability in enumerate(poisson_cdf)
    )
    tail_probability = (1 - confidence_level) / 2
    return (
        number_duplicate_rows(materialized.frame)
        .selectExpr("square", f"{row_key} AS row_key")
        .selectExpr("*", f"explode(sequence(1, {n_resamples})) AS resample")
        .selectExpr("*", "shiftrightunsigned(xxhash64(row_key, resample), 1) AS luck")
        .selectExpr(
            "resample", "square", f"CASE {when_clauses} ELSE {MAX_DRAWS} END AS draws"
        )
        .groupBy("resample")
        .agg(
            *aliased_columns(error="sqrt(try_divide(sum(draws * square), sum(draws)))")
        )
        .selectExpr(
            f"{number(materialized.rows)} AS n_tested",
            f"{number(materialized.figures['rmse'])} AS rmse",
            f"percentile(error, {number(tail_probability)}) AS rmse_low",
            f"percentile(error, {number(1 - tail_probability)}) AS rmse_high",
        )
    )
