"""File I/O for tasks, in a directory shared by all executors.

Files are content-addressed and written atomically, so task retries are idempotent. Readers use a
manifest committed by Spark and never list the directory.
"""

import uuid

import pyarrow as pa
from pyarrow import fs


def write_file(path: str, content: bytes | memoryview) -> None:
    """Write ``content`` to a temporary file, then rename it to ``path``."""
    file_system, location = _resolve_path(path)
    file_system.create_dir(location.rpartition("/")[0])
    temp_path = f"{location}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, location)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, location = _resolve_path(path)
    return file_system.open_input_file(location)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow file system and path."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
