"""File system operations that Spark's readers and writers do not cover."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or folder, including its size and modification time."""

    uri: str
    is_folder: bool
    n_bytes: int
    modified_ms: int


def _to_file_entries(statuses: Iterable) -> Iterator[FileEntry]:
    for status in statuses:
        yield FileEntry(
            status.getPath().toString(),
            status.isDirectory(),
            status.getLen(),
            status.getModificationTime(),
        )


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_type(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(self._path_type(path)).toString()

    def _at(self, name: str):
        return self._path_type(f"{self.uri}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._fs.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def matching(self, name: str, prefixes: Sequence[str]) -> list[str]:
        """List the paths ``len(prefixes)`` levels below a subfolder, matching one name prefix per level."""
        paths = [name]
        for prefix in prefixes:
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in self.names_in(parent)
                if name.startswith(prefix)
            ]
        return paths

    def size_of(self, name: str) -> int:
        """Return the total size of a subfolder in bytes, including nested folders."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def roots(self) -> list[FileEntry]:
        """Return the entry for this path, or all matching entries if it is a glob pattern."""
        return list(
            _to_file_entries(self._fs.globStatus(self._path_type(self.uri)) or ())
        )

    def entries_at(self, uri: str) -> Iterator[FileEntry]:
        """List the entries of a folder on the same file system."""
        return _to_file_entries(self._fs.listStatus(self._path_type(uri)))

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def move(self, source: str, target: str) -> None:
        """Rename a file or subfolder. Fails if the target already exists."""
        if self.exists(target) or not self._fs.rename(
            self._at(source), self._at(target)
        ):
            raise OSError(
                f"Cannot move {source} to {target} in {self.uri}; is another run writing there?"
            )

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
