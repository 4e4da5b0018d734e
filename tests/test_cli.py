"""Tests for the command-line interface."""

import pytest

from halfstar.cli import main
from halfstar.plans.exploration_sql import SITTING_SEQUENCE_PATTERNS
from halfstar.plans.movies_sql import NORMALIZE_DIMENSION
from halfstar.sources.versions import require_version
from tests.support import assert_matches_sql


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "validation_rmse" in capsys.readouterr().out


def test_prints_result_to_stdout(spark, small_dir, capsys):
    main(["rating_histogram", small_dir])
    assert "n_ratings" in capsys.readouterr().out


def test_job_writes_output_tables_and_saves_result(spark, odd_dir, tmp_path):
    tables_dir = f"{tmp_path}/tables"
    result_dir = f"{tmp_path}/result"
    main(
        [
            "normalize_dimension",
            odd_dir,
            "--output-dir",
            tables_dir,
            "--save",
            result_dir,
        ]
    )
    assert_matches_sql(spark.read.parquet(result_dir), NORMALIZE_DIMENSION, odd_dir)
    ratings_sql = "SELECT user_id, movie_id, rating, ts FROM wide_ratings"
    assert_matches_sql(
        require_version(spark, tables_dir).read("ratings"), ratings_sql, odd_dir
    )


def test_omitted_options_use_job_defaults(spark, small_dir, tmp_path):
    main(
        [
            "sitting_sequence_patterns",
            small_dir,
            "--max-length",
            "1",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    single_item_patterns_sql = f"FROM ({SITTING_SEQUENCE_PATTERNS}) WHERE length = 1"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), single_item_patterns_sql, small_dir
    )
