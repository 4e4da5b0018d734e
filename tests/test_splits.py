"""Samples, holdouts and folds have exact sizes, lose no rows and are independent of row order."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from halfstar.operators import sampling, splits
from halfstar.plans import splitting
from halfstar.plans.inputs import load_history
from halfstar.plans.inputs_sql import IS_USABLE
from halfstar.sources.tables import RATING_COLUMNS, RATING_SCHEMA, read_table
from halfstar.sources.versions import require_version
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    query_duckdb,
    collect_sorted_rows,
)


def assign_strata(ratings: pd.Series) -> np.ndarray:
    bin_edges = np.unique(np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1]))
    return np.maximum(np.searchsorted(bin_edges, ratings), 1)


def assert_tenth_of_each_stratum(pdf: pd.DataFrame, sampled_col: str) -> None:
    for _, stratum in pdf.groupby(assign_strata(pdf.rating)):
        assert stratum[sampled_col].sum() == math.ceil(len(stratum) / 10)


def assert_repaired(pdf: pd.DataFrame, sampled_col: str, split: str) -> None:
    train_pdf = pdf[~pdf[sampled_col]]
    seen_in_train = pdf.user_id.isin(train_pdf.user_id) & pdf.movie_id.isin(
        train_pdf.movie_id
    )
    assert (pdf[sampled_col] & ~seen_in_train).any()
    assert ((pdf.split == split) == (pdf[sampled_col] & seen_in_train)).all()


def test_duplicate_rows_are_numbered_consecutively_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 3)
    counts = {None: 2, 1: 1, 2: 3, 3: 4, 4: 9}
    df = make_dataframe(spark, [(x,) for x in Counter(counts).elements()], "x INT")
    expected = [
        (x, copy_number) for x, n in counts.items() for copy_number in range(1, n + 1)
    ]
    assert collect_sorted_rows(sampling.number_duplicate_rows(df)) == expected


def test_holdout_is_exact_deterministic_and_unbiased_for_duplicates(spark, odd_dir):
    ratings = load_history(spark, odd_dir)
    split_df = splitting.stratified_holdout(spark, odd_dir)
    assert_same_rows(split_df.select(*RATING_COLUMNS), ratings)
    pdf = split_df.toArrow().to_pandas()
    assert (pdf.stratum == assign_strata(pdf.rating)).all()
    assert_tenth_of_each_stratum(pdf, "held_out")
    assert 0.08 < pdf[pdf.duplicated(list(RATING_COLUMNS))].held_out.mean() < 0.12
    assert_same_rows(splits.stratified_holdout(ratings.repartition(7, "ts")), split_df)
    reseeded_holdout = splits.stratified_holdout(ratings, seed=2).where("held_out")
    assert reseeded_holdout.intersect(split_df).count() < 0.2 * reseeded_holdout.count()


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([3.0] * 30, {1: 3}), ([1.0, 5.0], {1: 1, 4: 1}), ([], {})],
    ids=["one value", "empty strata", "no rows"],
)
def test_holdout_handles_degenerate_ratings(spark, ratings, expected):
    df = make_dataframe(
        spark, [(1, 1, rating, None) for rating in ratings], RATING_SCHEMA
    )
    held_out = splits.stratified_holdout(df).where("held_out")
    assert dict(held_out.groupBy("stratum").count().collect()) == expected


def test_development_validation_split_is_written_without_cold_starts(
    spark, odd_dir, tmp_path
):
    result = splitting.prepare_development_validation(spark, odd_dir, str(tmp_path))
    joined_sql = (
        f"SELECT * FROM ratings LEFT JOIN movies USING (movie_id) WHERE {IS_USABLE}"
    )
    assert_matches_sql(result.drop("drawn", "split"), joined_sql, odd_dir)
    pdf = result.toArrow().to_pandas()
    assert_tenth_of_each_stratum(pdf, "drawn")
    assert_repaired(pdf, "drawn", "validation")
    unusable = require_version(spark, str(tmp_path)).read("unusable")
    assert len(pdf) + unusable.count() == read_table(spark, odd_dir, "ratings").count()


def test_three_way_split_samples_validation_then_test(spark, odd_dir, as_if_huge):
    result = splitting.three_way_split(spark, odd_dir)
    assert_same_rows(result.select(*RATING_COLUMNS), load_history(spark, odd_dir))
    pdf = result.toArrow().to_pandas()
    assert_tenth_of_each_stratum(pdf, "drawn_first")
    assert_repaired(pdf, "drawn_first", "validation")
    development_pdf = pdf[pdf.split != "validation"]
    assert_tenth_of_each_stratum(development_pdf, "drawn_second")
    assert_repaired(development_pdf, "drawn_second", "test")
    assert development_pdf.drawn_second.sum() == pdf.drawn_second.sum()


def test_folds_are_contiguous_blocks_of_randomly_ordered_rows(spark, small_dir):
    ratings = load_history(spark, small_dir)
    folds = splitting.kfold_assign(spark, small_dir)
    assert_same_rows(folds.select(*RATING_COLUMNS), ratings)
    pdf = folds.toArrow().to_pandas().sort_values("position")
    assert list(pdf.position) == list(range(1, len(pdf) + 1))
    assert pdf.fold.is_monotonic_increasing
    for column in RATING_COLUMNS:
        assert abs(pdf.position.corr(pdf[column].rank())) < 0.05
    assert_same_rows(
        splits.random_folds(ratings.repartition(7)), folds.drop("position")
    )


@pytest.mark.parametrize("cut", [splits.random_folds, splits.time_folds])
@pytest.mark.parametrize(("n_rows", "sizes"), [(11, [3, 2, 2, 2, 2]), (3, [1, 1, 1])])
def test_remainder_rows_are_assigned_to_first_folds(spark, cut, n_rows, sizes):
    folds = cut(make_dataframe(spark, [(1, 1, 3.0, None)] * n_rows, RATING_SCHEMA))
    assert collect_sorted_rows(folds.groupBy("fold").count()) == list(
        enumerate(sizes, start=1)
    )


def test_sample_is_deterministic_subset_of_source(spark, small_dir):
    sample = splitting.sample_rows(spark, small_dir)
    joined_sql = "SELECT * FROM ratings LEFT JOIN movies USING (movie_id)"
    assert (
        len(
            query_duckdb(
                small_dir, f"FROM drawn INTERSECT ALL {joined_sql}", drawn=sample
            )
        )
        == 10
    )
    shuffled = read_table(spark, small_dir, "ratings").repartition(5)
    assert_same_rows(sampling.sample_rows(shuffled, 10), sample.select(*RATING_COLUMNS))


def test_sample_weights_rows_by_duplicate_count(spark):
    df = spark.range(3000).selectExpr("if(id < 1000, -1, id) AS x")
    sample_counts = Counter(row.x for row in sampling.sample_rows(df, 300).collect())
    assert sample_counts.total() == 300
    assert 70 < sample_counts.pop(-1) < 130 and set(sample_counts.values()) == {1}


@pytest.mark.parametrize("rows", [[], [(None,), (1,), (1,)]])
def test_sample_larger_than_input_returns_all_rows(spark, rows):
    assert (
        collect_sorted_rows(
            sampling.sample_rows(make_dataframe(spark, rows, "x INT"), 10)
        )
        == rows
    )
