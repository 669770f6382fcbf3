"""Basic file operations on any file system that Spark can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop FileSystem for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, so that it resolves the same way on every node."""
        return self._files.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        matches = self._files.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in matches)

    def size(self, path: str) -> int:
        return self._files.getFileStatus(self._path(path)).getLen()

    def read(self, path: str) -> bytes:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        """Create a new file by writing to a temporary path and renaming, so ``path`` is never partially written."""
        temp_path = f"{path}.pending"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        destination = self._path(target)
        if self._files.exists(destination):
            raise FileExistsError(target)
        if not self._files.exists(destination.getParent()):
            self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"cannot move {source} to {target}")

    def discard(self, temp_dir: str) -> None:
        """Recursively delete a uniquely named temporary directory that the caller created in this run."""
        self._files.delete(self._path(temp_dir), True)

    def discard_at_exit(self, temp_dir: str) -> None:
        """Like `discard`, but defer deletion until the application exits."""
        self._files.deleteOnExit(self._path(temp_dir))
