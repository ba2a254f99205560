"""Small file-system operations through Spark's Hadoop FileSystem.

Paths may be any URI Spark can write (local, HDFS, object stores).  Only
metadata operations live here: existence checks, listing, renames, marker
files.  Data always moves through Spark jobs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Metadata operations on any Hadoop-compatible path."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        """Whether the path exists."""
        return bool(self._fs(p).exists(self._path(p)))

    def mkdirs(self, p: str) -> None:
        """Create the folder and its parents."""
        self._fs(p).mkdirs(self._path(p))

    def size(self, p: str) -> int:
        """Bytes of a file, or of all files below a folder."""
        return int(self._fs(p).getContentSummary(self._path(p)).getLength())

    def list_names(self, p: str) -> list[str]:
        """Names of a folder's entries; empty when it is missing."""
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs(p).listStatus(self._path(p))]

    def list_files(self, p: str, suffix: str = "") -> list[str]:
        """Full paths of a folder's files ending in ``suffix``."""
        if not self.exists(p):
            return []
        return [
            s.getPath().toString()
            for s in self._fs(p).listStatus(self._path(p))
            if s.isFile() and s.getPath().getName().endswith(suffix)
        ]

    def rename(self, src: str, dst: str) -> bool:
        """Move a file, creating the destination folder first."""
        parent = self._path(dst).getParent()
        fs = self._fs(dst)
        if parent is not None:
            fs.mkdirs(parent)
        return bool(fs.rename(self._path(src), self._path(dst)))

    def touch(self, p: str, text: str = "") -> None:
        """Create (or replace) a small marker file holding ``text``."""
        out = self._fs(p).create(self._path(p), True)
        if text:
            out.write(bytearray(text.encode("utf-8")))
        out.close()

    def qualify(self, p: str) -> str:
        """The fully qualified form of a path (scheme included)."""
        path = self._path(p)
        return path.getFileSystem(self._conf).makeQualified(path).toString()

    def delete_own(self, p: str) -> None:
        """Remove a folder this process created itself (a staging folder)."""
        self._fs(p).delete(self._path(p), True)

    def scratch(self, parent: str, label: str) -> str:
        """A new, unique folder name under ``parent`` (not yet created)."""
        return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
