"""Hadoop FileSystem helpers for listing, moving and small-file I/O on any Spark file system."""

import re
import uuid
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob wildcards."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder whose files are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(root).toString().rstrip("/")

    def child(self, name: str) -> str:
        """Return the full path of an entry in the folder."""
        return f"{self.path}/{name}"

    def uri(self, name: str) -> str:
        """Return a file's URI in the format of Spark's ``_metadata.file_path`` column."""
        return self._hadoop_path(self.child(name)).toUri().toString()

    def name_of(self, path: str) -> str:
        """Convert a full path to a relative path; the inverse of :meth:`child`."""
        return path.removeprefix(f"{self.path}/")

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def has(self, name: str = "") -> bool:
        """Return whether an entry exists, or the folder itself if ``name`` is omitted."""
        return self._files.exists(self._hadoop_path(self.child(name)))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def files(self, pattern: str) -> list[str]:
        """List the files that match a glob pattern, sorted by name."""
        return sorted(
            self._name(status) for status in self._matches(pattern) if status.isFile()
        )

    def entries(self, pattern: str) -> list[str]:
        """List the files and folders that match a glob pattern, sorted by name."""
        return sorted(self._name(status) for status in self._matches(pattern))

    def move(self, name: str, destination: str) -> None:
        """Move an entry to a full path on the same file system, failing if that path exists."""
        target = self._hadoop_path(destination)
        if self._files.exists(target):
            raise FileExistsError(destination)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._hadoop_path(self.child(name)), target):
            raise OSError(f"Could not move {self.child(name)} to {destination}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, name: str, size: int) -> bytes:
        """Read at most the first ``size`` bytes of a file."""
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def copy(self, name: str, target: Self, new_name: str) -> None:
        """Copy a file to another folder, which may be on a different file system."""
        src_path, dst_path = map(
            self._hadoop_path, (self.child(name), target.child(new_name))
        )
        self._hadoop.FileUtil.copy(
            self._files, src_path, target._files, dst_path, False, self._files.getConf()
        )

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._hadoop_path(self.child(temp_name)), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self.child(name))

    def _matches(self, pattern: str) -> list[JavaObject]:
        glob_path = self._hadoop_path(f"{escape_glob_path(self.path)}/{pattern}")
        return self._files.globStatus(glob_path) or []

    def _name(self, status: JavaObject) -> str:
        return self.name_of(status.getPath().toString())
