"""Small-file access through the Hadoop file systems that the session uses for tables (HDFS, object stores, local)."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystemClient:
    """File system operations that Spark's readers and writers do not provide. None of them touches table data."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def qualified(self, location: str) -> str:
        """Return the fully qualified URI, so that equivalent paths compare equal."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        """Whether a file or directory exists at the location."""
        fs, path = self._resolve(location)
        return fs.exists(path)

    def is_file(self, location: str) -> bool:
        """Whether the location is a regular file."""
        fs, path = self._resolve(location)
        return fs.isFile(path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        fs, path = self._resolve(folder)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self, location: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def read_text(self, location: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, location: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        fs, path = self._resolve(location)
        temp_path = self._path(path.getParent(), f".{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(location)

    def folder_until_exit(self, parent: str) -> str:
        """Create a unique temporary directory that is deleted on application exit. ``parent`` is not deleted."""
        fs, path = self._resolve(f"{parent}/scratch-{uuid4().hex}")
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return path.toString()

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a unique temporary directory that is deleted on context exit. ``parent`` is not deleted."""
        fs, path = self._resolve(f"{parent}/scratch-{uuid4().hex}")
        fs.mkdirs(path)
        try:
            yield path.toString()
        finally:
            fs.delete(path, True)

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._settings), path
