"""File system operations missing from the DataFrame API, using the session's credentials."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

WORKING_FOLDER = r"(_temporary|_spark_metadata|_history|_uploads)\Z|\.spark-staging"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\{}\[\]*?,])", r"\\\1", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def is_working_folder(name: str) -> bool:
    """Return whether this is an internal directory of Spark or this library, e.g. for staging."""
    return bool(re.match(WORKING_FOLDER, name))


class Entry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    size: int


class Location:
    """A file or directory on a Hadoop-compatible file system. Access errors always propagate."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = self._hadoop_path(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def _hadoop_path(self, path: str):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(path)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def require(self, description: str) -> None:
        """Raise ``FileNotFoundError`` if this path does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"The {description} does not exist: {self.uri}")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted glob matches under this directory. Intended for small result sets."""
        matches = self._files.globStatus(
            self._hadoop_path(f"{escape_glob(self.uri)}/{pattern}")
        )
        return sorted(status.getPath().toString() for status in matches or ())

    def child(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def entries(self) -> Iterator[Entry]:
        """Yield this directory's entries, including hidden ones, using a paginated listing."""
        listing = self._files.listStatusIterator(self._path)
        while listing.hasNext():
            status = listing.next()
            yield Entry(
                status.getPath().getName(), status.isDirectory(), status.getLen()
            )

    def subfolders(self) -> list[str]:
        """Return the subdirectory names. Takes a single call if there are only files."""
        if self._files.getContentSummary(self._path).getDirectoryCount() <= 1:
            return []
        return [entry.name for entry in self.entries() if entry.is_folder]

    def modified_millis(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def state(self) -> tuple[int, int, int]:
        """Return this path's recursive file count, total size in bytes and modification time."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength(), self.modified_millis()

    def touch(self) -> None:
        """Create an empty file at this path if it does not exist."""
        self._files.createNewFile(self._path)

    def read_bytes(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def copy_to(self, target: Location) -> None:
        copy = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy_args = self._files, self._path, target._files, target._path
        if not copy(*copy_args, False, self._files.getConf()):
            raise OSError(f"Could not copy {self.uri} to {target.uri}")

    def write_bytes(self, content: bytes) -> None:
        """Write a small file to this path. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to(self, target: str) -> None:
        if not self._files.rename(self._path, self._hadoop_path(target)):
            raise OSError(f"Could not rename {self.uri} to {target}")
