"""Intermediate tables, materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss and truncates lineage. Its size can be measured during
the write, so later steps can choose a join strategy from the actual size instead of an estimate.
"""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from halfstar.functions.sql import aliased_columns
from halfstar.sources.folders import get_filesystem_and_path

WORD_BYTES = 8
# IDs and sums leave many bits unused, which the default codec compresses poorly.
COMPRESSION = "zstd"

# Paths of the scratch tables created by this process. Only these are ever deleted.
_owned_table_paths: set[str] = set()
_stage_tables: ContextVar[list[str]] = ContextVar("stage_tables")


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame and its uncompressed size in bytes (None if unknown)."""

    frame: DataFrame
    n_bytes: int | None


@dataclass(frozen=True)
class WriteResult(SizedTable):
    """A table read back from storage, with the metrics observed during the write."""

    rows: int
    figures: dict[str, Any]
    path: str


def new_scratch_path(spark: SparkSession) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``, or else a remote warehouse."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if not base_dir and urlparse(warehouse_dir).scheme not in ("", "file"):
        base_dir = warehouse_dir
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = _local_scratch_folder()
    return f"{base_dir.rstrip('/')}/halfstar-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def write_table(frame: DataFrame, path: str, *by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Partition columns (``by``) must come last."""
    writer = frame.write
    if all(
        isinstance(field.dataType, NumericType | BooleanType) for field in frame.schema
    ):
        # Parquet v2 uses delta encoding, so sorted IDs, timestamps and positions compress well.
        writer = writer.option("parquet.writer.version", "v2")
    writer.parquet(path, partitionBy=list(by) or None, compression=COMPRESSION)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_measured(
    frame: DataFrame, path: str, *by: str, **figures: str
) -> WriteResult:
    """Write a new Parquet table, computing its size and the given aggregates in the same pass."""
    observation = Observation()
    metric_columns = aliased_columns(
        _rows="count(*)", _bytes=_total_bytes_sql(frame), **figures
    )
    written_df = write_table(frame.observe(observation, *metric_columns), path, *by)
    metrics = observation.get
    return WriteResult(
        written_df, metrics.pop("_bytes"), metrics.pop("_rows"), metrics, path
    )


def write_bucketed(
    frame: DataFrame, path: str, key: str, n_buckets: int, *by: str
) -> None:
    """Write a new table bucketed by ``key``, so that joins on that key need not shuffle it.

    Each task writes one file per bucket it has rows for, so repartition by ``key`` first.
    """
    spark = frame.sparkSession
    writer = frame.write.bucketBy(n_buckets, key).option(
        "path", _qualify_path(spark, path)
    )
    with _temporary_catalog_entry(spark) as name:
        writer.saveAsTable(
            name, "parquet", partitionBy=list(by) or None, compression=COMPRESSION
        )


def read_bucketed(
    spark: SparkSession, schema: str, path: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a table written by :func:`write_bucketed`, without its partition columns."""
    location = _qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_catalog_entry(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


def create_scratch_table(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a scratch table."""
    return write_table(frame, _new_table_path(frame.sparkSession))


def create_bucketed_table(frame: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Materialize ``frame`` as a bucketed scratch table using :func:`write_bucketed`."""
    path = _new_table_path(frame.sparkSession)
    schema = frame.schema.toNullable().toDDL()
    write_bucketed(frame, path, key, n_buckets)
    return read_bucketed(frame.sparkSession, schema, path, key, n_buckets)


def materialize(frame: DataFrame, **figures: str) -> WriteResult:
    """Materialize ``frame`` as a scratch table, collecting its size and the given aggregates."""
    return write_measured(frame, _new_table_path(frame.sparkSession), **figures)


def drop_scratch_tables(*tables: WriteResult) -> None:
    """Delete tables created by :func:`materialize`. No query plan may read them afterwards."""
    for table in tables:
        _delete_if_owned(table.frame.sparkSession, table.path)


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[WriteResult], WriteResult]]:
    """Delete the scratch tables created inside the block on exit.

    Yields a function that retains a result table by moving it to the enclosing scope.
    """
    parent_paths = _stage_tables.get([])
    scope_paths = []

    def retain(table: WriteResult) -> WriteResult:
        scope_paths.remove(table.path)
        parent_paths.append(table.path)
        return table

    token = _stage_tables.set(scope_paths)
    try:
        yield retain
    finally:
        _stage_tables.reset(token)
        for path in scope_paths:
            _delete_if_owned(spark, path)


def measure_size(frame: DataFrame) -> SizedTable:
    """Measure a DataFrame's size without materializing it. It should be cheap to rescan."""
    return SizedTable(frame, frame.selectExpr(_total_bytes_sql(frame)).collect()[0][0])


def select_numeric_columns(
    frame: DataFrame, max_rows: int, *columns: str
) -> SizedTable:
    """Select the given numeric columns and estimate the projection's size from ``max_rows``."""
    return SizedTable(
        frame.select(*columns), max_rows * WORD_BYTES * (1 + len(columns))
    )


def measure_bytes_by_group(frame: DataFrame, group_expr: str) -> dict[Any, int]:
    """Return the total size in bytes for each value of a low-cardinality expression."""
    sizes = frame.groupBy(*aliased_columns(_group=group_expr)).agg(
        *aliased_columns(_bytes=_total_bytes_sql(frame))
    )
    return dict(sizes.collect())


@contextmanager
def _temporary_catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark only reads bucketing metadata from the catalog.

    The table is external, so its files and the plans that read them stay valid after it is dropped.
    """
    name = f"halfstar_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path, since the catalog resolves relative paths against the warehouse."""
    file_system, location = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(location).toString()


def _new_table_path(spark: SparkSession) -> str:
    path = new_scratch_path(spark)
    _owned_table_paths.add(path)
    _stage_tables.get([]).append(path)
    return path


def _delete_if_owned(spark: SparkSession, path: str) -> None:
    if path in _owned_table_paths:
        _owned_table_paths.remove(path)
        file_system, location = get_filesystem_and_path(spark, path)
        file_system.delete(location, True)


def _total_bytes_sql(frame: DataFrame) -> str:
    fields_sql = " + ".join(
        _value_bytes_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    return f"coalesce(sum({WORD_BYTES} + {fields_sql}), 0)"


def _value_bytes_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression for the uncompressed size of ``expr`` in bytes."""
    if isinstance(dtype, StringType | BinaryType):
        size_sql = f"octet_length({expr})"
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        size_sql = f"{WORD_BYTES}L * (2 + array_size({expr}))"
    elif isinstance(dtype, ArrayType):
        element_sql = _value_bytes_sql("element", dtype.elementType)
        size_sql = f"aggregate({expr}, {2 * WORD_BYTES}L, (so_far, element) -> so_far + {element_sql})"
    elif isinstance(dtype, MapType):
        keys_sql = _value_bytes_sql(f"map_keys({expr})", ArrayType(dtype.keyType))
        size_sql = f"{keys_sql} + {_value_bytes_sql(f'map_values({expr})', ArrayType(dtype.valueType))}"
    elif isinstance(dtype, StructType):
        size_sql = " + ".join(
            _value_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in dtype
        )
    else:
        return f"{WORD_BYTES}L"
    return f"({WORD_BYTES}L + coalesce({size_sql}, 0))"


@functools.cache
def _local_scratch_folder() -> str:
    """Return a fallback scratch directory for local mode, deleted when Python exits."""
    temp_dir = tempfile.mkdtemp(prefix="halfstar-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
