"""File and directory operations on any file system that Spark can read."""

import posixpath

from pyspark.sql import SparkSession


def join_path(base_dir: str, *segments: str) -> str:
    """Join path segments onto a directory path or URI."""
    return posixpath.join(base_dir, *segments)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        return self._hadoop.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in ``directory``, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(directory))
        ]

    def version(self, path: str) -> tuple[int, int, int]:
        """Return the modification time, size in bytes and file count of a file or directory."""
        summary = self._hadoop.getContentSummary(self._path(path))
        modified_at = self._hadoop.getFileStatus(self._path(path)).getModificationTime()
        return modified_at, summary.getLength(), summary.getFileCount()

    def touch(self, path: str) -> None:
        """Create an empty file if it does not already exist."""
        self._hadoop.createNewFile(self._path(path))

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> str:
        """Write a small file, which must not exist yet, and return its fully qualified URI."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self._hadoop.makeQualified(self._path(path)).toString()

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        # Hadoop would move the source into an existing directory instead of failing.
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def make_temporary(self, directory: str) -> None:
        """Create a temporary directory that is deleted when the application exits."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self._hadoop.mkdirs(self._path(directory))
        self._hadoop.deleteOnExit(self._path(directory))

    def remove_temporary(self, directory: str) -> None:
        """Delete a directory from :meth:`make_temporary` before exit. No-op for any other path."""
        if self._hadoop.cancelDeleteOnExit(self._path(directory)):
            self._hadoop.delete(self._path(directory), True)
