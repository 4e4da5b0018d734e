"""Exact-size holdout sets and folds that are deterministic for a given dataset and seed.

Each row gets a pseudorandom key derived from its values. Splits compare it with the key at a given
rank, which avoids sorting the rows. Input ratings must be on the star scale.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from halfstar.functions.sql import array, aliased_columns, number, struct
from halfstar.functions.stars import MAX_RATING, MIN_RATING
from halfstar.operators.ordering import (
    compute_exact_quantiles,
    sort_across_partitions,
    find_values_at_ranks,
    with_positions,
)
from halfstar.operators.sampling import (
    RANDOM_KEY_BOUNDS,
    estimate_key_ranges,
    number_duplicate_rows,
    random_key_sql,
)
from halfstar.operators.skew import (
    can_broadcast,
    lookup_movie_and_user,
    mark_bloom_matches,
    with_hot_users,
)
from halfstar.session import run_concurrently
from halfstar.sources.scratch import WORD_BYTES, SizedTable, WriteResult, materialize

HOLDOUT_SHARE = 0.1
N_FOLDS = 5
# Stratum boundaries are the minimum, quartiles and maximum of the rating.
STRATUM_CUTS = (0.0, 0.25, 0.5, 0.75, 1.0)
TIME_ORDER = ("ts", "user_id", "movie_id", "rating")


def stratified_holdout(
    ratings: DataFrame, share: float = HOLDOUT_SHARE, seed: int = 1
) -> DataFrame:
    """Add ``stratum`` and ``held_out``, true for ``ceil(share * n)`` of a stratum's n rows."""
    sampled = _sample_initial_holdout(ratings, share, seed)
    return sampled.selectExpr(*ratings.columns, "stratum", "drawn AS held_out")


def split_development_validation(
    ratings: DataFrame, share: float = HOLDOUT_SHARE, seed: int = 1
) -> DataFrame:
    """Add ``drawn`` and ``split`` for a stratified holdout with no cold-start users or movies."""
    return mark_testable(
        _sample_initial_holdout(ratings, share, seed), "drawn", "drawn"
    ).selectExpr(
        *ratings.columns, "drawn", "if(testable, 'validation', 'development') AS split"
    )


def three_way_split(
    ratings: DataFrame, share: float = HOLDOUT_SHARE, seed: int = 1
) -> DataFrame:
    """Sample a validation set, then a test set from the remaining rows.

    Adds ``drawn_first``, ``drawn_second`` and ``split``.
    """
    row_id_columns = [*ratings.columns, "copy"]
    first_split = mark_testable(
        _sample_initial_holdout(ratings, share, seed), "drawn", "drawn"
    )
    first_split = materialize(
        first_split.selectExpr(
            *row_id_columns, "drawn AS drawn_first", "testable AS out"
        )
    )
    boundaries = _compute_strata_boundaries(first_split.frame.filter("NOT out"))
    key = random_key_sql(row_id_columns, "test", seed)
    second_split = mark_testable(
        _mark_stratified_sample(first_split, boundaries, key, share, "NOT out"),
        "drawn",
        "drawn",
        "NOT out",
    )
    split_sql = "CASE WHEN out THEN 'validation' WHEN testable THEN 'test' ELSE 'train' END AS split"
    return second_split.selectExpr(
        *ratings.columns, "drawn_first", "drawn AS drawn_second", split_sql
    )


def repair_holdout(train: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union both inputs with ``split`` and ``moved``, moving cold-start candidates to training."""
    labeled_candidates = mark_known(candidates, train).selectExpr(
        *train.columns, "if(known, 'holdout', 'train') AS split", "NOT known AS moved"
    )
    return train.selectExpr("*", "'train' AS split", "false AS moved").unionByName(
        labeled_candidates
    )


def mark_known(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``known``, true if a row's user and movie both occur in ``train``."""
    movies, users = (
        train.select(f"{entity}_id")
        .distinct()
        .selectExpr("*", f"true AS known_{entity}")
        for entity in ("movie", "user")
    )
    movies, hot_users = with_hot_users(lambda: materialize(movies), rows)
    return lookup_movie_and_user(
        rows, movies, SizedTable(users, None), hot_users
    ).selectExpr(*rows.columns, "(known_movie AND known_user) IS TRUE AS known")


def mark_testable(
    rows: DataFrame, part: str, candidate_filter: str = "true", row_filter: str = "true"
) -> DataFrame:
    """Add ``testable``, true if a candidate's user and movie both occur outside its own ``part``.

    Only rows matching ``row_filter`` count as occurrences. A single scan finds the cold-start users
    and movies, which occur in just one split. These are low-frequency IDs, and only they are joined.
    """
    entities_sql = array(
        [struct(is_user=True, id="user_id"), struct(is_user=False, id="movie_id")]
    )
    cold_start = materialize(
        rows.filter(row_filter)
        .selectExpr(
            f"{part} AS part",
            f"{candidate_filter} AS candidate",
            f"inline({entities_sql})",
        )
        .groupBy("is_user", "id")
        .agg(*aliased_columns(confined="min(part) = max(part) AND bool_and(candidate)"))
        .filter("confined"),
        user="count_if(is_user)",
        movie="count_if(NOT is_user)",
    )

    def get_cold_start_ids(entity: str) -> SizedTable:
        ids = cold_start.frame.filter(f"is_user = {entity == 'user'}")
        flagged = ids.selectExpr(f"id AS {entity}_id", f"confined AS lone_{entity}")
        return SizedTable(flagged, 3 * WORD_BYTES * cold_start.figures[entity])

    def add_testable_flag(frame: DataFrame) -> DataFrame:
        testable_sql = f"({candidate_filter}) AND lone_user IS NULL AND lone_movie IS NULL AS testable"
        joined = lookup_movie_and_user(
            frame, get_cold_start_ids("movie"), get_cold_start_ids("user")
        )
        return joined.selectExpr(*rows.columns, testable_sql)

    if can_broadcast(get_cold_start_ids("movie")) and can_broadcast(
        get_cold_start_ids("user")
    ):
        return add_testable_flag(rows)
    # Shuffle only candidates that match a Bloom filter; a second scan reads the remaining rows.
    marked = rows
    maybe_cold_start = f"({candidate_filter}) AND (_user OR _movie)"
    for entity in ("user", "movie"):
        marked = mark_bloom_matches(
            marked, get_cold_start_ids(entity).frame, [f"{entity}_id"], f"_{entity}"
        )
    remaining = marked.filter(f"NOT ({maybe_cold_start})").selectExpr(
        *rows.columns, f"{candidate_filter} AS testable"
    )
    return add_testable_flag(marked.filter(maybe_cold_start)).unionByName(remaining)


def random_folds(
    ratings: DataFrame, n_folds: int = N_FOLDS, seed: int = 1
) -> DataFrame:
    """Add ``fold`` with the same assignments as :func:`assign_random_folds`, without sorting."""
    numbered = materialize(number_duplicate_rows(ratings))
    key = random_key_sql(numbered.frame.columns, "fold", seed)
    estimated_ranges = estimate_key_ranges(
        (fold / n_folds for fold in range(1, n_folds)), numbered.rows
    )
    boundary_keys = find_values_at_ranks(
        numbered.frame,
        key,
        RANDOM_KEY_BOUNDS,
        lambda n: _compute_fold_boundaries(n, n_folds),
        likely=estimated_ranges,
    )
    fold_sql = _interval_number_sql("_key", sorted(boundary_keys.get(0, {}).values()))
    return numbered.frame.selectExpr("*", f"{key} AS _key").selectExpr(
        *ratings.columns, f"{fold_sql} AS fold"
    )


def assign_random_folds(
    ratings: DataFrame, n_folds: int = N_FOLDS, seed: int = 1
) -> DataFrame:
    """Add ``position`` in random order and ``fold``, splitting the rows into equal-size blocks."""
    numbered = number_duplicate_rows(ratings)
    keyed = numbered.selectExpr(
        *ratings.columns, f"{random_key_sql(numbered.columns, 'fold', seed)} AS _key"
    )
    return _cut(sort_across_partitions(keyed, ["_key"]).drop("_key"), n_folds)


def time_folds(ratings: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add ``position`` in time order and ``fold``, splitting the rows into equal-size blocks."""
    return _cut(sort_across_partitions(ratings, TIME_ORDER), n_folds)


def _cut(ordered: DataFrame, n_folds: int) -> DataFrame:
    indexed = with_positions(ordered)
    fold_sql = _interval_number_sql(
        "position", _compute_fold_boundaries(indexed.rows, n_folds)
    )
    return indexed.frame.selectExpr("*", f"{fold_sql} AS fold")


def _compute_fold_boundaries(n_rows: int, n_folds: int) -> list[int]:
    """Return the end position of every fold except the last. Earlier folds get the remainder."""
    if n_folds < 2:
        raise ValueError(f"At least two folds are needed, not {n_folds}")
    fold_size, remainder = divmod(n_rows, n_folds)
    return [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]


def _sample_initial_holdout(ratings: DataFrame, share: float, seed: int) -> DataFrame:
    if not 0 < share < 1:
        raise ValueError(f"The share to hold out must lie between 0 and 1, not {share}")
    numbered, boundaries = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(number_duplicate_rows(ratings)),
        lambda: _compute_strata_boundaries(ratings),
    )
    return _mark_stratified_sample(
        numbered,
        boundaries,
        random_key_sql(numbered.frame.columns, "holdout", seed),
        share,
    )


def _compute_strata_boundaries(ratings: DataFrame) -> list[float]:
    """Return the rating values that separate adjacent strata."""
    return sorted(
        set(
            compute_exact_quantiles(
                ratings, "rating", (MIN_RATING, MAX_RATING), STRATUM_CUTS
            )
        )
    )[1:-1]


def _mark_stratified_sample(
    rows: WriteResult,
    boundaries: Sequence[float],
    key: str,
    share: float,
    row_filter: str = "true",
) -> DataFrame:
    """Add ``stratum`` and ``drawn``, flagging each stratum's lowest keys within ``row_filter``."""
    exact_share = Fraction(str(share))
    stratified = rows.frame.selectExpr(
        "*", f"{_interval_number_sql('rating', boundaries)} AS stratum"
    )
    strata = range(1, len(boundaries) + 2)
    cutoff_keys = find_values_at_ranks(
        stratified.filter(row_filter),
        key,
        RANDOM_KEY_BOUNDS,
        lambda n_rows: [math.ceil(n_rows * exact_share)],
        group="stratum",
        groups=strata,
        likely=estimate_key_ranges([share], rows.rows),
    )
    cutoffs_sql = ", ".join(
        number(max(cutoff_keys.get(stratum, {}).values(), default=-1))
        for stratum in strata
    )
    sample_flag_sql = f"({row_filter}) AND {key} <= element_at(array({cutoffs_sql}), stratum) AS drawn"
    return stratified.selectExpr("*", sample_flag_sql)


def _interval_number_sql(value: str, ends: Sequence[float]) -> str:
    """Build SQL for the 1-based index of the right-closed interval containing ``value``."""
    return " + ".join(["1", *(f"CAST({value} > {number(end)} AS INT)" for end in ends)])
