"""Tests that job results are unchanged when only popular movies fit in a broadcast."""

import pytest

from halfstar.operators import skew
from halfstar.plans import modelling, modelling_sql, selection, selection_sql
from tests.support import assert_matches_sql


@pytest.fixture
def splits(monkeypatch):
    """Force tables with counts just over the broadcast threshold and record split tables' columns."""
    original_split = skew._split_by_popularity
    split_table_columns = []

    def split_with_lower_threshold(table, counts):
        if counts is None:
            return original_split(table, counts)
        with monkeypatch.context() as patch:
            patch.setattr(
                skew,
                "BROADCAST_BYTES",
                skew.measure_bytes_by_group(table.frame, "true")[True] - 1,
            )
            parts = original_split(skew.SizedTable(table.frame, 2**40), counts)
        if all(part is not None for part in parts):
            split_table_columns.append(table.frame.columns)
        return parts

    monkeypatch.setattr(skew, "_split_by_popularity", split_with_lower_threshold)
    return split_table_columns


def test_cross_validation_matches_sql_with_partial_broadcast(spark, small_dir, splits):
    result = selection.cross_validate_time_blocks(spark, small_dir)
    assert_matches_sql(result, selection_sql.CROSS_VALIDATE_TIME_BLOCKS, small_dir)
    assert len(splits) == 2


def test_shared_genre_model_matches_sql_with_partial_broadcast(spark, odd_dir, splits):
    assert_matches_sql(
        modelling.model_genre(spark, odd_dir), modelling_sql.MODEL_GENRE, odd_dir
    )
    assert len(splits) == 3
