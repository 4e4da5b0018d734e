"""Tests for diagnosing and using stored models without refitting."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from halfstar.plans import evaluation
from halfstar.plans.inputs_sql import INPUT_CTES, build_bias_model_ctes
from tests.support import collect_sorted_rows

OTHER_MODEL = (
    f"{INPUT_CTES}, {build_bias_model_ctes(movie=[1], user=[2], user_genre=[8])}"
)


def test_empty_datasets_are_reported_with_default_penalties(spark, small_dir, tmp_path):
    for name in ("ratings", "movies"):
        shutil.copyfile(
            Path(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet"
        )
    for name in ("eval_ratings", "rating_feed"):
        empty_table = pq.read_schema(f"{small_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    later_row, test_row, train_row = collect_sorted_rows(
        evaluation.diagnose_stored_model(spark, str(tmp_path))
    )
    assert later_row[1:] == test_row[1:] == (5, 10, 3, 0, 0, None, None, None)
    assert train_row[4] == train_row[5] > 0
