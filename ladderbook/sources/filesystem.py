"""File system operations that jobs need in addition to Spark's reads and writes.

Deletion is intentionally unsupported so that no job can destroy data written by an earlier run.
"""

import re

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(str(root)).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted non-hidden names in ``directory``, or ``[]`` if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last sorted match for the glob ``pattern``, or None."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def move(self, source: str, target: str) -> None:
        """Move a file or directory; fails if ``target`` exists."""
        target_path = self._path(target)
        if self._fs.exists(target_path):
            raise FileExistsError(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_columns(self, path: str) -> list[str]:
        """Read the top-level column names from a Parquet file's footer."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(self._fs.getConf(), self._path(path))
        schema = footer.getFileMetaData().getSchema().toString()
        return re.findall(
            r"^  (?:optional|required|repeated) \S+ (\w+)", schema, re.MULTILINE
        )

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file; fails if it exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file; fails if it exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
