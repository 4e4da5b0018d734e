"""Tests for scratch tables, versioned writes and upserts."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from halfstar.functions.sql import aliased_columns
from halfstar.operators import upserts
from halfstar.session import run_concurrently
from halfstar.sources.scratch import (
    materialize,
    measure_size,
    drop_scratch_tables,
    new_scratch_path,
    scratch_scope,
    write_measured,
)
from halfstar.sources.versions import (
    current_version,
    new_version,
    publish_version,
    require_version,
)
from tests.support import make_dataframe, collect_sorted_rows


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    table = materialize(spark.range(5), total="sum(id)")
    assert (table.rows, table.figures) == (5, {"total": 10})
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in table.frame.inputFiles())


def test_scratch_scope_drops_only_its_own_tables(spark, tmp_path):
    preexisting = materialize(spark.range(1))
    with scratch_scope(spark) as retain:
        (scoped,) = run_concurrently(spark, lambda: materialize(spark.range(2)))
        output = write_measured(scoped.frame, f"{tmp_path}/output")
        retained = retain(materialize(scoped.frame))
    drop_scratch_tables(output)
    assert retained.frame.count() == 2
    assert [Path(table.path).exists() for table in (preexisting, scoped, output)] == [
        True,
        False,
        True,
    ]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))


def test_size_estimate_counts_uncompressed_string_bytes(spark):
    nested_df = spark.range(100).selectExpr(
        "map('k', array(struct(repeat('x', 10000) AS text))) AS m"
    )
    assert (
        1_000_000
        < measure_size(nested_df).n_bytes
        == materialize(nested_df).n_bytes
        < 1_100_000
    )


def test_materialize_reports_metrics_for_empty_table(spark):
    table = materialize(spark.range(5).filter("false"), total="sum(id)")
    assert (table.rows, table.n_bytes, table.figures) == (0, 0, {"total": None})


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path)
    assert current_version(spark, path) is None
    publish_version(spark, path, ids=spark.range(2))
    with pytest.raises(InterruptedError), new_version(spark, path) as version:
        version.write(ids=spark.range(3))
        raise InterruptedError
    assert require_version(spark, path).read("ids").count() == 2
    publish_version(spark, path, ids=spark.range(4))
    assert require_version(spark, path).read("ids").count() == 4


def test_compaction_preserves_data_and_skips_large_part(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_PARTS", 2)
    table = upserts.UpsertTable(
        spark,
        str(tmp_path),
        ["key"],
        lambda df: df.groupBy("key").agg(*aliased_columns(n="sum(n)")),
    )
    rng, expected = random.Random(0), {}
    for batch_id, batch_size in enumerate([200, 3, 3, 3]):
        keys = rng.sample(range(220), batch_size)
        table.upsert(
            make_dataframe(spark, [(key, 1) for key in keys], "key INT, n BIGINT"),
            batch_id,
        )
        expected.update({key: expected.get(key, 0) + 1 for key in keys})
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert table.has_batch(3) and not table.has_batch(4)
    oldest_part, *newer_parts = require_version(spark, str(tmp_path)).note["parts"]
    assert oldest_part == "v000000001" and len(newer_parts) == 1
