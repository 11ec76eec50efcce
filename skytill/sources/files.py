"""File utilities for any file system supported by Spark's Hadoop client."""

from __future__ import annotations

import bisect
import uuid

from pyspark.sql import SparkSession


class Files:
    """Inspects and moves folders and writes marker files. Never deletes anything."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        fs, hadoop_path = self.locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))

    def count(self, folder: str) -> int:
        """Count the files in a folder recursively."""
        fs, hadoop_path = self.locate(folder)
        return fs.getContentSummary(hadoop_path).getFileCount()

    def last_number(self, folder: str) -> int:
        """Return the highest entry number in a folder, or 0 if empty. Entries must be numbered consecutively from 1."""
        upper_bound = 1
        while self.exists(f"{folder}/{upper_bound}"):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self.exists(f"{folder}/{number}"),
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, including the file system scheme."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute form of ``path``."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).depth()

    def first_line(self, path: str) -> str:
        """Read the first line of a small UTF-8 file."""
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            ).readLine()
        finally:
            stream.close()

    def mark(self, path: str, line: str = "") -> bool:
        """Atomically create a one-line marker file. Return True if created, or False if it already exists."""
        fs, hadoop_path = self.locate(path)
        if fs.exists(hadoop_path):
            return False
        write_path = (
            self._path(hadoop_path.getParent(), f".{uuid.uuid4().hex}")
            if line
            else hadoop_path
        )
        stream = fs.create(write_path, False)
        try:
            stream.write(bytearray(line, "utf-8"))
        finally:
            stream.close()
        if line and not fs.rename(write_path, hadoop_path):
            raise OSError(f"Could not create {path}")
        return True

    def move(self, source: str, target: str) -> None:
        """Move a file or folder within one file system. The target must not exist."""
        fs, hadoop_path = self.locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not move {source} to {target}")

    def locate(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
