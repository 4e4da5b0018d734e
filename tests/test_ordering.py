"""Tests that row positions and order statistics match a full sort."""

import numpy as np
import pytest

from halfstar.operators import ordering
from halfstar.operators.running import compute_running_aggregates
from tests.support import assert_same_rows, make_dataframe, physical_plan, settings

QUANTILE_LEVELS = [0, 0.1, 0.25, 0.5, 0.99, 1]


@pytest.mark.parametrize(
    "values",
    [
        np.random.default_rng(0).uniform(0.5, 5, 3000),
        np.r_[3 + np.arange(2000) * 1e-15, 0.5, 5],
        np.repeat([1.0, 4.0], [3, 1]),
        np.array([2.5]),
    ],
    ids=["spread", "crowded", "tied", "single"],
)
def test_quantiles_are_exact(spark, values):
    df = make_dataframe(spark, [(value,) for value in values], "x DOUBLE")
    quantiles = ordering.compute_exact_quantiles(df, "x", (0.5, 5.0), QUANTILE_LEVELS)
    np.testing.assert_allclose(
        quantiles, np.quantile(values, QUANTILE_LEVELS), rtol=4e-16
    )


def test_empty_input_returns_no_quantiles(spark):
    assert (
        ordering.compute_exact_quantiles(
            make_dataframe(spark, [], "x DOUBLE"), "x", (0.5, 5.0), QUANTILE_LEVELS
        )
        == []
    )


def test_values_are_ranked_per_group_with_64_bit_precision(spark):
    max_long = 2**63 - 1
    rows = [(1, max_long - n) for n in range(50)] + [(2, n * n) for n in range(10)]
    df = make_dataframe(spark, rows, "g INT, x BIGINT")
    actual = ordering.find_values_at_ranks(
        df, "x", (0, max_long), lambda n: [n // 2], "g", [1, 2, 3]
    )
    assert actual == {1: {25: max_long - 25}, 2: {5: 16}}


@pytest.mark.parametrize("likely", [[(400.0, 600.0)], [(0.0, 9.0), (5.0, 20.0)]])
def test_range_hints_do_not_change_result(spark, likely):
    ids = spark.range(999)
    actual = ordering.find_values_at_ranks(
        ids, "id", (0, 999), lambda n: [500], likely=likely
    )
    assert actual == {0: {500: 499}}


def test_tied_rows_span_partitions_and_get_consecutive_positions(spark):
    value_expr = "CASE WHEN id % 10 = 0 THEN NULL WHEN id % 10 < 3 THEN id ELSE 500 END"
    df = spark.range(0, 2000, numPartitions=8).selectExpr(f"{value_expr} AS x")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sorted_df = ordering.sort_across_partitions(df, ["x"])
        with_partition_ids = sorted_df.selectExpr("x", "spark_partition_id() AS task")
        numbered_rows = (
            ordering.with_positions(with_partition_ids)
            .frame.orderBy("position")
            .collect()
        )
    assert [row.position for row in numbered_rows] == list(range(1, 2001))
    values = [row.x for row in df.collect()]
    assert [row.x for row in numbered_rows] == sorted(
        values, key=lambda x: (x is None, x)
    )
    assert len({row.task for row in numbered_rows if row.x == 500}) > 1


def test_hot_key_running_aggregates_carry_across_range_partitions(spark, as_if_huge):
    df = spark.range(900).selectExpr("id DIV 800 key", "id", "id n", "hash(id) least")
    window = "OVER (PARTITION BY key ORDER BY id)"
    expected = df.selectExpr(
        "key", "id", f"sum(n) {window} n", f"min(least) {window} least"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = compute_running_aggregates(df, ["key"], ["id"], n="sum", least="min")
    assert "_range" in physical_plan(actual)
    assert_same_rows(actual, expected)
