"""Tests that jobs avoid unnecessary shuffles and writes. All ratings are synthetic."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from halfstar import session
from halfstar.functions.sql import array
from halfstar.models import cross_validation, sums
from halfstar.models.bias import fit
from halfstar.models.recipes import BASELINE, FINAL, MODEL_SERIES
from halfstar.models.store import save_model
from halfstar.operators import skew, splits
from halfstar.operators.catalogue import movie_genres
from halfstar.sources.scratch import measure_size, create_scratch_table
from halfstar.sources.versions import require_version
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    physical_plan,
    settings,
)


@pytest.fixture(scope="module")
def ratings(spark):
    """Skewed ratings: 1,500 users who rated only movie 0, 40 regular users and one hot user."""
    user_expr = (
        "CASE WHEN id < 1500 THEN 100 + id WHEN id < 2700 THEN id % 40 ELSE 50 END"
    )
    movie_expr = (
        "CASE WHEN id < 1500 THEN 0 WHEN id < 2700 THEN id % 61 ELSE id - 2700 END"
    )
    df = spark.range(3000, numPartitions=2).selectExpr(
        f"shiftleft({user_expr}, 33) AS user_id",
        f"{movie_expr} AS movie_id",
        "(1 + pmod(hash(id), 10)) / 2 AS rating",
        "1400000000 + id * 20000 AS ts",
    )
    return create_scratch_table(df)


def spy(monkeypatch, module, name):
    """Patch a function to record the positional arguments and result of each call."""
    original, calls = getattr(module, name), []

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append((args, result))
        return result

    monkeypatch.setattr(module, name, wrapper)
    return calls


@pytest.fixture(scope="module")
def movies(spark):
    genres_expr = "element_at(array('Drama', 'Drama|War', 'Comedy|War'), int(id % 3) + 1) AS genres"
    title_expr = "concat('Film (', 1950 + id % 70, ')') AS title"
    return create_scratch_table(
        spark.range(290).selectExpr("id AS movie_id", title_expr, genres_expr)
    )


def count_shuffles(df, column):
    """Count the shuffle exchanges in the physical plan whose input includes the column."""
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", explain_output.getvalue())
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in exchange_inputs)


def test_stored_model_predicts_without_shuffling_user_table(
    spark, ratings, movies, tmp_path
):
    model = fit(ratings, genres=movie_genres(movies))
    stored_model = save_model(spark, model, f"{tmp_path}/a user's model")
    with settings(spark, NO_BROADCASTS):
        predictions = stored_model.predict(ratings)
        assert count_shuffles(predictions, "rating") and not count_shuffles(
            predictions, "tastes"
        )
        actual = predictions.toArrow()
    assert_same_rows(actual, model.predict(ratings).select(predictions.columns))
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_shared_genre_effects_are_aggregated_once_per_genre_set(ratings, movies):
    recipes = [MODEL_SERIES["genre"]]
    aggregates = sums.compute_sums(
        ratings, recipes, movie_genres(movies)
    ).materialized()
    assert (
        sums.compute_shared_genre_parts(aggregates, ratings, recipes).frame.count() == 3
    )


def test_multi_fold_sums_use_narrow_rows_and_small_partitions(
    ratings, movies, monkeypatch
):
    monkeypatch.setattr(session, "MOST_ROWS_PER_TASK", 500)
    lookup_calls = spy(monkeypatch, sums, "lookup_popular")
    fold_filters = [f"ts DIV 20000 % 5 != {fold}" for fold in range(5)]
    aggregates = sums.compute_sums(ratings, [FINAL], movie_genres(movies), fold_filters)
    (((_, lookup_table, *_), _),) = lookup_calls
    assert (
        measure_size(lookup_table.frame).n_bytes
        < 0.7 * measure_size(aggregates.leading.frame).n_bytes
    )
    assert re.search(
        r"partitioning\(user_id#\d+L, 15\)", physical_plan(aggregates.trailing.frame)
    )


@pytest.mark.parametrize("hot_user", [False, True])
def test_folds_join_user_sums_without_shuffle(
    spark, ratings, movies, tmp_path, monkeypatch, hot_user
):
    hot_keys = skew.HotKeys(
        "int(user_id = shiftleft(50L, 33))", {1: 2} if hot_user else {}, False
    )
    monkeypatch.setattr(sums, "with_hot_users", lambda action, _: (action(), hot_keys))
    scoring_calls = spy(monkeypatch, cross_validation, "recipe_errors")
    genres = movie_genres(movies)
    actual = cross_validation.cross_validate(
        ratings, genres, str(tmp_path), [FINAL], n_folds=2
    )
    assert [
        count_shuffles(test_df, "user_id") for (_, test_df, _), _ in scoring_calls
    ] == [0, 0]
    assert bool(list(tmp_path.glob("sums/*/*/tests"))) == hot_user
    folds_df = require_version(spark, f"{tmp_path}/folds").read("ratings")
    expected = cross_validation.score_folds(folds_df, [1, 2], [FINAL], genres)
    assert_same_rows(actual.drop("fold_rows"), expected.drop("setting"))


def test_mark_testable_shuffles_only_potentially_untestable_rows(ratings, monkeypatch):
    folds_df = ratings.selectExpr("*", "pmod(hash(ts), 5) AS fold")
    expected = splits.mark_testable(folds_df, "fold").toArrow()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 30_000)
    lookup_calls = spy(monkeypatch, splits, "lookup_movie_and_user")
    assert_same_rows(splits.mark_testable(folds_df, "fold"), expected)
    (((shuffled_df, *_), _),) = lookup_calls
    assert shuffled_df.count() < expected["testable"].to_pylist().count(False) + 400


def test_attach_shuffles_only_sums_of_matching_training_set(ratings, monkeypatch):
    period_filters = [
        f"ts < {1_440_000_000 + period * 5_000_000}" for period in range(4)
    ]
    aggregates = sums.compute_sums(ratings, [BASELINE], None, period_filters)
    trial_expr = "pmod(hash(ts), 4)"
    columns = ("ts", "led.n", "led.excess", "trailed.excess_0")
    expected = aggregates.attach(ratings, trial_expr).select(*columns).toArrow()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 30_000)
    lookup_calls = spy(monkeypatch, skew, "lookup")
    assert_same_rows(aggregates.attach(ratings, trial_expr).select(*columns), expected)
    (user_join_input,) = (
        df for (df, _, keys), _ in lookup_calls if keys == ["user_id"]
    )
    assert dict(user_join_input.dtypes)["_rare_leading_sums"].startswith("struct")


def test_sorted_timestamps_and_positions_compress_well(spark):
    df = spark.range(100_000).selectExpr(
        "1L user_id", "1L movie_id", "3D rating", "id * 61 ts"
    )
    folds_df = splits.time_folds(df)
    assert (
        sum(Path(urlparse(uri).path).stat().st_size for uri in folds_df.inputFiles())
        < 50_000
    )
    assert (
        folds_df.filter("position = ts / 61 + 1 AND fold = ts DIV 1220000 + 1").count()
        == 100_000
    )


def test_filtering_untested_users_adds_no_shuffle(ratings, movies, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
    all_user_sums, filtered_user_sums = (
        sums.compute_sums(
            ratings, [FINAL], movie_genres(movies), only_for=test_df
        ).trailing.frame
        for test_df in (None, ratings.filter("movie_id > 0"))
    )
    assert count_shuffles(filtered_user_sums, "rating") == count_shuffles(
        all_user_sums, "rating"
    )
    assert tuple(
        filtered_user_sums.selectExpr("count(*)", "sum(trailing_sums[0].n)").first()
    ) == (41, 1500)


def test_shared_genre_effects_do_not_shuffle_ratings_of_active_users(
    ratings, movies, monkeypatch
):
    recipes = [MODEL_SERIES["genre"]]
    aggregates = sums.compute_sums(
        ratings, recipes, movie_genres(movies)
    ).materialized()

    def collect_genre_parts():
        parts_df = sums.compute_shared_genre_parts(aggregates, ratings, recipes).frame
        return parts_df.selectExpr("genre_parts[0] AS part").toArrow()

    expected = collect_genre_parts()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 20_000)
    lookup_calls = spy(monkeypatch, skew, "lookup")
    assert_same_rows(collect_genre_parts(), expected)
    assert [df.count() for (df, _, keys), _ in lookup_calls if keys == ["user_id"]] == [
        1500
    ]
