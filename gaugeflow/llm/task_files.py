"""Direct file I/O from tasks, for binary files that Spark has no writer for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

SUPPORTED_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs")


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path.

    PyArrow reads credentials from the environment, not from the session's Hadoop configuration.
    """
    scheme, _, path = uri.partition(":")
    if scheme not in SUPPORTED_SCHEMES:
        raise ValueError(
            f"Tasks can't open {uri}; use one of the schemes {', '.join(SUPPORTED_SCHEMES)}"
        )
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temporary file, which is renamed to ``name`` on success."""
    file_system, path = resolve_uri(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")
