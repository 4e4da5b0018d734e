"""Data quality checks for the assumptions the models make about a rating history."""

from pyspark.sql import DataFrame

from halfstar.functions.sql import array, aliased_columns, struct
from halfstar.functions.stars import on_scale
from halfstar.operators.skew import can_broadcast, lookup
from halfstar.sources.scratch import materialize, measure_size, create_scratch_table
from halfstar.sources.tables import RATING_COLUMNS

ROW_CHECKS = {
    "missing_rating": "rating IS NULL OR isnan(rating)",
    "off_scale": f"NOT isnan(rating) AND NOT {on_scale()}",
    "not_half_star": f"{on_scale()} AND 2 * rating != rint(2 * rating)",
    "missing_ts": "ts IS NULL",
}


def run_quality_checks(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per check, with ``n_failed`` and its ``share`` of all rows.

    A single scan is aggregated by distinct row, then by user-movie pair, then by movie. The row
    count at each level gives the number of duplicates in the previous one.
    """
    distinct_rows = ratings.groupBy(*RATING_COLUMNS).agg(
        *aliased_columns(n_rows="count(*)")
    )
    failure_counts = {
        name: f"sum(if({condition}, n_rows, 0))"
        for name, condition in ROW_CHECKS.items()
    }
    by_pair = distinct_rows.groupBy("user_id", "movie_id").agg(
        *aliased_columns(n_rows="sum(n_rows)", n_distinct="count(*)", **failure_counts)
    )
    sum_exprs = {name: f"sum({name})" for name in ["n_rows", "n_distinct", *ROW_CHECKS]}
    by_movie = by_pair.groupBy("movie_id").agg(
        *aliased_columns(n_pairs="count(*)", **sum_exprs)
    )
    checks = {
        **{name: f"sum({name})" for name in ROW_CHECKS},
        "unlisted_movie": "sum(if(listed, 0, n_rows))",
        "repeated_row": "sum(n_rows - n_distinct)",
        "repeated_pair": "sum(n_rows - n_pairs)",
    }
    results = array(
        struct(check_name=f"'{name}'", n_failed=f"coalesce({count_expr}, 0)")
        for name, count_expr in checks.items()
    )
    return (
        by_movie.join(
            movies.selectExpr("movie_id", "true AS listed"), "movie_id", "left"
        )
        .agg(*aliased_columns(results=results, n_total="sum(n_rows)"))
        .selectExpr("inline(results)", "n_total")
        .selectExpr("check_name", "n_failed", "try_divide(n_failed, n_total) AS share")
    )


def find_missing_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return ``source`` rows not in ``target``, using a null-safe anti join on common columns."""
    common_cols = [column for column in source.columns if column in target.columns]
    hash_expr = f"xxhash64({', '.join(common_cols)}) AS _digest"
    # If the source is small, use its row hashes to filter the target before the shuffle.
    source_hashes = measure_size(source.selectExpr(hash_expr))
    if (
        can_broadcast(source_hashes)
        and source.select(common_cols).dtypes == target.select(common_cols).dtypes
    ):
        target = lookup(
            target.selectExpr("*", hash_expr), source_hashes, ["_digest"], "left_semi"
        )
    # Use a struct as the join key: null fields compare equal, unlike top-level null columns.
    join_key = f"struct({', '.join(common_cols)}) AS _shared"
    target_keys = target.selectExpr(join_key).distinct()
    return lookup(
        source.selectExpr("*", join_key), target_keys, ["_shared"], "left_anti"
    ).drop("_shared")


def find_co_ratings(
    ratings: DataFrame, movie_groups: DataFrame, group_key: str
) -> DataFrame:
    """Return ratings whose user has more than one rating in the same movie group.

    ``movie_groups`` maps each ``movie_id`` to its ``group_key``. The result has the columns of
    both inputs, plus the user's ``n_ratings`` and distinct movie count ``n_ids`` in the group.
    """
    joined = create_scratch_table(
        lookup(ratings, materialize(movie_groups), ["movie_id"], "inner")
    )
    co_rating_counts = (
        joined.groupBy("user_id", group_key)
        .agg(*aliased_columns(n_ratings="count(*)", n_ids="count(DISTINCT movie_id)"))
        .filter("n_ratings > 1")
    )
    return lookup(joined, co_rating_counts, ["user_id", group_key], "inner")


def find_co_rated_duplicate_titles(
    ratings: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return ratings where a user rated the same title in ``duplicates`` more than once."""
    movie_groups = duplicates.select("movie_id", "title", "first_id")
    return find_co_ratings(ratings, movie_groups, "first_id").select(
        *ratings.columns, "title", "n_ratings", "n_ids"
    )
