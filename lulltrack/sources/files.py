"""Basic file operations for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at ``root``, using the session's config and credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        jvm = spark.sparkContext._jvm
        self._path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._util = getattr(jvm, "org.apache.hadoop.fs.FileUtil")
        self._io = getattr(jvm, "org.apache.commons.io.IOUtils")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves to the same location for every reader."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isFile()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        paths = self._util.stat2Paths(self._system.listStatus(self._path(directory)))
        return sorted(path.getName() for path in paths)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a text file. The path must not already exist."""
        parent_dir = path.rsplit("/", 1)[0]
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a small file or directory to a path that does not exist yet."""
        filesystem = self._system
        source = self._path(source)
        target = self._path(target)
        self._util.copy(
            filesystem, source, filesystem, target, False, False, filesystem.getConf()
        )

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Use only on paths created by this process."""
        self._system.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Delete a path when Spark shuts down. Use only on paths created by this process."""
        self._system.deleteOnExit(self._path(path))
