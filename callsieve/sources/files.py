"""File utilities for any file system that Spark supports.

None of these operations delete data.
"""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class MissingTableError(FileNotFoundError):
    """Raised when a required input table, stored output or saved model is not found."""


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def folders_in(self, directory: str) -> list[str]:
        """List subdirectory names, or return an empty list if ``directory`` does not exist."""
        fs, hadoop_path = self.locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return [
            status.getPath().getName()
            for status in fs.listStatus(hadoop_path)
            if status.isDirectory()
        ]

    def names_in(self, directory: str) -> list[str]:
        """List all entry names in ``directory``, fetched as one string to avoid a JVM round trip per entry."""
        fs, hadoop_path = self.locate(directory)
        if not fs.exists(hadoop_path):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            fs.listStatus(hadoop_path)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("/\n")
        return [path.rpartition("/")[2] for path in listing.split("/\n") if path]

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        fs, temp_path = self.locate(f"{path}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, self._path_class(path)):
            raise OSError(f"Could not create {path}")
