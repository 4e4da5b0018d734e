"""Directory listings and small JSON metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def iter_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the names matching a glob pattern in descending order, fetching each name lazily."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().getName()


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read the JSON metadata at ``path``, or return None if the file does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_metadata(spark: SparkSession, path: str, metadata: dict[str, Any]) -> None:
    """Write new JSON metadata via a temp file and rename, so readers never see a partial write."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(metadata, indent=2).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has already stored {path}")


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
