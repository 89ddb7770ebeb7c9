"""File operations built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for a path. It creates files but never deletes or overwrites them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def folder_names(self, folder: str) -> list[str]:
        """Return the sorted subdirectory names, or an empty list if `folder` doesn't exist."""
        entries = self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def size(self, path: str) -> int:
        """Return the size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def stamp(self, path: str) -> str:
        """Return a fingerprint of a path's modification time, size and file count, used to detect new deliveries."""
        summary = self._fs.getContentSummary(self._path(path))
        modified_at = self._fs.getFileStatus(self._path(path)).getModificationTime()
        return f"{modified_at}/{summary.getLength()}/{summary.getFileCount()}"

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"Another job wrote {path} first")
