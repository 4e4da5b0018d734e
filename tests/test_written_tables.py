"""Tests for the tables that jobs write to their output directories."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.plans import exploration, exploration_sql, movies_sql, splitting
from halfstar.sources.versions import require_version
from tests.support import assert_matches_sql


def test_each_report_table_matches_its_reference_sql(spark, odd_dir, tmp_path):
    exploration.explore_ratings_report(spark, odd_dir, str(tmp_path))
    report = require_version(spark, str(tmp_path))
    reference_queries = {**vars(exploration_sql), **vars(movies_sql)}
    assert len(report.note["schemas"]) == 10
    for table_name in report.note["schemas"]:
        assert_matches_sql(
            report.read(table_name), reference_queries[table_name.upper()], odd_dir
        )


def test_rejoined_ratings_are_sorted_within_and_across_files(spark, odd_dir, tmp_path):
    result = splitting.rejoin_sorted_ratings(spark, odd_dir, str(tmp_path))
    version = require_version(spark, str(tmp_path))
    part_files = sorted(Path(version.path).glob("ratings/part-*"))
    table = pa.concat_tables(map(pq.read_table, part_files))
    sort_keys = list(
        zip(table["user_id"].to_pylist(), table["movie_id"].to_pylist(), strict=True)
    )
    assert sort_keys == sorted(sort_keys) and table.column_names == result.columns
    assert table["position"].to_pylist() == list(range(1, len(table) + 1))
    assert len(sort_keys) == version.read("ratings").count() == result.count()
