"""Versioned outputs that are replaced atomically.

Each run writes a new numbered directory and commits it with a metadata file. Readers use the latest
committed version, so reruns create no duplicates and an interrupted run leaves the previous result
intact. This module never deletes old versions. Only one job may write to a path at a time.
"""

import functools
import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.session import run_concurrently
from halfstar.sources import folders
from halfstar.sources.scratch import (
    WriteResult,
    read_bucketed,
    new_scratch_path,
    scratch_scope,
    write_bucketed,
    write_measured,
    write_table,
)

COMMIT_FILE = "_committed.json"
SETTINGS_FILE = "_settings.json"
VERSION_DIGITS = 9


@dataclass(frozen=True)
class Version:
    """A numbered directory of tables. ``note`` holds their schemas and any other metadata."""

    spark: SparkSession
    path: str
    note: dict[str, Any]

    @property
    def name(self) -> str:
        """The base name of the version directory."""
        return self.path.rsplit("/", 1)[1]

    def read(self, table: str) -> DataFrame:
        """Read a table, or a named partition, from this version."""
        if table in self.note.get("parts_of", {}):
            parent_table, partition_col = self.note["parts_of"][table]
            return self.read(parent_table).filter(col(partition_col) == table)
        return self.spark.read.schema(self.note["schemas"][table]).parquet(
            f"{self.path}/{table}"
        )

    def read_bucketed(self, table: str) -> DataFrame:
        """Read a table. If it is bucketed, enable bucketed joins and omit its partition columns."""
        if table not in self.note.get("buckets", {}):
            return self.read(table)
        schema, key, n_buckets = self.note["buckets"][table]
        return read_bucketed(self.spark, schema, f"{self.path}/{table}", key, n_buckets)

    def write(self, **tables: DataFrame) -> None:
        """Write the given tables concurrently."""
        writes = [
            functools.partial(write_table, *self._claim(*table))
            for table in tables.items()
        ]
        run_concurrently(self.spark, *writes)

    def write_parts(
        self, table: str, frame: DataFrame, partition_col: str, values: Sequence[str]
    ) -> None:
        """Write a table partitioned by its last column, with each of ``values`` readable by name."""
        write_table(*self._claim(table, frame), partition_col)
        self.note.setdefault("parts_of", {}).update(
            dict.fromkeys(values, (table, partition_col))
        )

    def write_measured(
        self, table: str, frame: DataFrame, *by: str, **metrics: str
    ) -> WriteResult:
        """Write a table, computing its size and the given aggregates in the same pass."""
        return write_measured(*self._claim(table, frame), *by, **metrics)

    def write_bucketed(
        self, table: str, frame: DataFrame, key: str, n_buckets: int, *by: str
    ) -> None:
        """Write a table bucketed by ``key``, so that joins on that key need not shuffle it."""
        write_bucketed(
            *self._claim(table, frame.repartition(n_buckets, key)), key, n_buckets, *by
        )
        schema = frame.drop(*by).schema.toNullable().toDDL()
        self.note.setdefault("buckets", {})[table] = (schema, key, n_buckets)

    def _claim(self, table: str, frame: DataFrame) -> tuple[DataFrame, str]:
        self.note["schemas"][table] = frame.schema.toNullable().toDDL()
        return frame, f"{self.path}/{table}"


def current_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version under ``path``, or None if there is none."""
    for name in _iter_versions_descending(spark, path):
        metadata = folders.read_metadata(spark, f"{path}/{name}/{COMMIT_FILE}")
        if metadata is not None:
            return Version(spark, f"{path}/{name}", metadata)
    return None


def require_version(spark: SparkSession, path: str) -> Version:
    """Return the latest committed version under ``path``, or raise ``FileNotFoundError``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"Nothing has been committed under {path}")
    return version


@contextmanager
def new_version(spark: SparkSession, path: str | None) -> Iterator[Version]:
    """Yield a new version to write to, and commit it if the block exits without an error.

    Uses a new scratch directory if ``path`` is None.
    """
    path = path or new_scratch_path(spark)
    last_number = int(next(_iter_versions_descending(spark, path), "v0")[1:])
    version = Version(
        spark, f"{path}/v{last_number + 1:0{VERSION_DIGITS}d}", {"schemas": {}}
    )
    yield version
    folders.write_metadata(spark, f"{version.path}/{COMMIT_FILE}", version.note)


def publish_version(
    spark: SparkSession, path: str | None, **tables: DataFrame
) -> Version:
    """Replace a set of tables in one commit."""
    with new_version(spark, path) as version:
        version.write(**tables)
    return version


def run_once(
    spark: SparkSession, path: str, write_fn: Callable[[Version], object]
) -> Version:
    """Run a stage of a resumable job, calling ``write_fn`` unless ``path`` already has a commit.

    Scratch tables created by ``write_fn`` are deleted afterwards.
    """
    version = current_version(spark, path)
    if version is None:
        with scratch_scope(spark), new_version(spark, path) as version:
            write_fn(version)
    return version


def pin_settings(spark: SparkSession, path: str, **settings: Any) -> None:
    """Record a resumable job's settings, raising ``ValueError`` if an earlier run's differ."""
    saved_settings = folders.read_metadata(spark, f"{path}/{SETTINGS_FILE}")
    if saved_settings is None:
        folders.write_metadata(spark, f"{path}/{SETTINGS_FILE}", settings)
    elif saved_settings != json.loads(json.dumps(settings)):
        raise ValueError(
            f"{path} holds a run with other settings or inputs; choose a new folder"
        )


def fingerprint_input_files(*frames: DataFrame) -> int | None:
    """Hash the path, size and modification time of every input file of the given DataFrames."""
    files = {unquote(name) for frame in frames for name in frame.inputFiles()}
    if not files:
        return None
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", name) for name in files]
    listing = frames[0].sparkSession.read.format("binaryFile").load(escaped_paths)
    return listing.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def _iter_versions_descending(spark: SparkSession, path: str) -> Iterator[str]:
    return folders.iter_names_descending(spark, f"{path}/v{'[0-9]' * VERSION_DIGITS}")
