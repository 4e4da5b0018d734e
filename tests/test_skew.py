"""Tests for hot key detection, salting and the broadcast size threshold."""

import pytest

from halfstar.operators import skew
from halfstar.operators.skew import (
    BROADCAST_BYTES,
    find_hot_keys,
    lookup,
    lookup_popular,
)
from halfstar.sources.scratch import SizedTable, measure_size
from tests.support import assert_same_rows, physical_plan, settings


@pytest.fixture
def rows(spark):
    """Skewed input where a third of the rows have join key 7 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END"
    return spark.range(6000).selectExpr("id AS row_id", f"{key_expr} AS key")


@pytest.fixture
def table(spark):
    """Lookup table whose join key (INT) is narrower than that of `rows` (BIGINT)."""
    return spark.range(300).selectExpr("int(id) AS key", "id * 2 AS value")


def test_uniform_distribution_has_no_hot_keys(spark, as_if_huge):
    assert not find_hot_keys(spark.range(6000), ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_huge, rows, table, how):
    salted_df = lookup(rows, table, ["key"], how)
    assert "_salt" in physical_plan(salted_df)
    assert_same_rows(salted_df, rows.join(table, "key", how))


@pytest.mark.parametrize("identical", [False, True])
def test_hot_key_is_split_across_partitions(spark, as_if_huge, rows, table, identical):
    if identical:
        rows = rows.drop("row_id").coalesce(1)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        joined_df = lookup(rows, table, ["key"]).selectExpr(
            "spark_partition_id() AS task"
        )
        assert max(n for _, n in joined_df.groupBy("task").count().collect()) < 6000 / 6


@pytest.mark.parametrize(
    ("n_bytes", "broadcast"),
    [(BROADCAST_BYTES, True), (BROADCAST_BYTES + 1, False), (None, False)],
)
def test_broadcast_requires_known_size_within_threshold(
    rows, table, n_bytes, broadcast
):
    assert (
        "Broadcast" in physical_plan(lookup(rows, SizedTable(table, n_bytes), ["key"]))
    ) == broadcast


def test_only_rows_with_rare_keys_use_shuffle_join(rows, table, monkeypatch):
    sized_table = measure_size(table)
    shuffled_keys = set()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", sized_table.n_bytes - 1)

    def record_keys_and_repartition(df):
        shuffled_keys.update(key for (key,) in df.dropna().select("key").collect())
        return df.repartition("row_id")

    joined_df = lookup_popular(
        rows, sized_table, "key", "value", move=record_keys_and_repartition
    )
    assert_same_rows(joined_df, rows.join(table, "key", "left"))
    assert 150 <= len(shuffled_keys) < 170 and shuffled_keys == set(
        range(len(shuffled_keys))
    )
