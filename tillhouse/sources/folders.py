"""Hadoop file system operations that DataFrame readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. No operation deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(self._path(path))
        self.path: str = self._root.toString()

    def _child(self, name: str):
        return self._path(self._root, name)

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move_in(f"{self.path}/{temp_name}", name)

    def move_in(self, source: str, name: str) -> None:
        """Move a file or directory into this directory as ``name``, which must not already exist."""
        self._files.mkdirs(self._root)
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        if not self._files.rename(self._path(source), self._child(name)):
            raise OSError(f"Could not move {source} to {self.path}/{name}")
