"""Read and write whole files on shared storage from within Spark tasks."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem

from termloom.sinks.filesystem import FileEntry


def local_path(uri: str) -> str | None:
    """Return the path of a ``file:`` URI, or None for other schemes. The path must be mounted on every node."""
    return (
        "/" + uri.removeprefix("file:").lstrip("/") if uri.startswith("file:") else None
    )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI (``file:``, ``hdfs://``, ``s3a://``, ``gs://``, etc.) to a PyArrow file system and path."""
    if path := local_path(uri):
        return LocalFileSystem(), path
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def can_open(uri: str) -> bool:
    """Return whether a file or folder exists and PyArrow has the file system and credentials to access it."""
    try:
        filesystem, path = _resolve_uri(uri)
        return filesystem.get_file_info(path).type != FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def entries_at(uri: str) -> Iterator[FileEntry]:
    """List the entries in a folder."""
    filesystem, path = _resolve_uri(uri)
    for info in filesystem.get_file_info(FileSelector(path, allow_not_found=True)):
        yield FileEntry(
            f"{uri}/{info.base_name}",
            not info.is_file,
            info.size or 0,
            (info.mtime_ns or 0) // 10**6,
        )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on completion, so failed or duplicate task attempts are safe."""
    filesystem, path = _resolve_uri(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
