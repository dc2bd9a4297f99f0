"""File and directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at ``location``. Deletes only paths it has claimed."""

    def __init__(self, spark: SparkSession, location: str):
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._claimed: set[str] = set()

    @property
    def scheme(self) -> str:
        return self._system.getUri().getScheme()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        if not len(paths):
            return []
        # Fetch all paths as one "{a,b}" string to avoid several JVM calls per path.
        listing = "," + self._apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return sorted(listing.split(f",{paths[0].getParent()}/")[1:])

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def create(self, path: str, content: bytes) -> str:
        """Write a small file and return its fully qualified URI. Fails if the path exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self._system.makeQualified(self._path(path)).toUri().toString()

    def claim(self, path: str) -> str:
        """Mark a path as owned by this instance so it can be removed later. Fails if it exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self._claimed.add(path)
        return path

    def rename(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``. Fails if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
        self._claimed.discard(source)

    def remove(self, path: str) -> None:
        """Recursively delete a claimed directory."""
        if path not in self._claimed:
            raise PermissionError(f"{path} was not made by this job")
        self._system.delete(self._path(path), True)
        self._claimed.remove(path)
