"""File operations that Spark's readers and writers lack, for any Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Hadoop file system wrapper for small files and metadata operations only, not for table data."""

    def __init__(self, spark: SparkSession) -> None:
        sc = spark.sparkContext
        self._conf = sc._jsc.hadoopConfiguration()
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path

    def exists(self, path: str) -> bool:
        fs, target = self._locate(path)
        return fs.exists(target)

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        fs, target = self._locate(folder)
        if not fs.exists(target):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(target))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, folder: str) -> None:
        fs, target = self._locate(folder)
        fs.mkdirs(target)

    def read_text(self, path: str) -> str:
        fs, target = self._locate(path)
        stream = fs.open(target)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically by renaming a temporary file. Return False if the path already exists."""
        fs, target = self._locate(path)
        temp_path = self._path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not fs.exists(target) and fs.rename(temp_path, target):
            return True
        fs.delete(temp_path, False)
        if not fs.exists(target):
            raise OSError(f"Could not create {path}.")
        return False

    def rename(self, source: str, path: str) -> None:
        fs, target = self._locate(path)
        if fs.exists(target) or not fs.rename(self._path(source), target):
            raise OSError(f"Could not rename {source} to {path}.")

    def copy_file(self, source: str, path: str) -> None:
        """Copy a file, overwriting the destination if it exists. The destination must not be a folder."""
        source_fs, source_path = self._locate(source)
        fs, target = self._locate(path)
        if fs.isDirectory(target):
            raise IsADirectoryError(path)
        self._hadoop.FileUtil.copy(
            source_fs, source_path, fs, target, False, True, self._conf
        )

    def _locate(self, path: str):
        target = self._path(str(path))
        return target.getFileSystem(self._conf), target
