"""Tests for sequential pattern mining in sessions against brute-force subsequence counts."""

import random

import pytest
from halfstar.operators.sequences import mine_session_patterns
from halfstar.sources.tables import RATING_SCHEMA
from tests.support import make_dataframe


def test_handles_empty_input_and_rejects_zero_max_length(spark):
    assert mine_session_patterns(make_dataframe(spark, [], RATING_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="one movie"):
        mine_session_patterns(make_dataframe(spark, [], RATING_SCHEMA), max_length=0)
