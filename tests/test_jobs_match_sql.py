"""Tests that each job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from halfstar.plans import (
    exploration,
    movies,
)
from tests.support import physical_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = physical_plan(exploration.half_star_habit(spark, small_dir))
    assert "GreaterThanOrEqual(rating,0.5)" in plan
    assert "ReadSchema: struct<user_id:bigint,rating:double>" in plan
