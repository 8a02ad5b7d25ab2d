"""Hadoop FileSystem operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on any Hadoop-compatible file system, identified by its URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def depth(self) -> int:
        """The number of path components below the file system root."""
        return self._system.makeQualified(self._path).depth()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self, hidden: bool = False) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it doesn't exist.

        Names that Spark ignores (starting with ``_`` or ``.``) are excluded unless ``hidden`` is true.
        """
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(
            name for name in entry_names if hidden or not name.startswith(("_", "."))
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def set_modified(self, mtime_ms: int) -> None:
        self._system.setTimes(self._path, mtime_ms, -1)

    def publish_as(self, target: StoragePath) -> None:
        """Publish completed output with a single rename to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not publish {self.uri} as {target.uri}")

    def hide(self) -> None:
        """Prefix the file or folder name with a dot so that Spark's readers ignore it."""
        if self.exists():
            self.publish_as(
                StoragePath(self.spark, f"{self.uri.rpartition('/')[0]}/.{self.name}")
            )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write the file atomically via a temporary file and a rename. The file must not already exist."""
        temp_path = StoragePath(
            self.spark, f"{self.uri.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.publish_as(self)


class ManagedFolder(StoragePath):
    """A new, uniquely named folder under ``parent``. This library only ever deletes these folders and their contents."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def remove_inside(self, name: str) -> None:
        self._system.delete((self / name)._path, True)


class TemporaryFolder(ManagedFolder):
    """An initially empty folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self.make_folder()
        self._system.deleteOnExit(self._path)
