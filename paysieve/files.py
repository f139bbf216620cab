"""Small-file I/O and directory listing on any file system that Spark can read."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed via the Hadoop FileSystem API. For metadata and reports, not table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self.file_system = self.hadoop_path().getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def hadoop_path(self, name: str = "") -> JavaObject:
        return self._path_class(f"{self.path}/{name}")

    def create(self, name: str = "") -> None:
        self.file_system.mkdirs(self.hadoop_path(name))

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        self.file_system.delete(self.hadoop_path(), True)

    def exists(self, name: str = "") -> bool:
        return self.file_system.exists(self.hadoop_path(name))

    def is_file(self, name: str = "") -> bool:
        return self.file_system.isFile(self.hadoop_path(name))

    def qualified(self, name: str = "") -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self.file_system.makeQualified(self.hadoop_path(name)).toString()

    def holds(self, qualified_path: str) -> bool:
        """Return whether a fully qualified path is this folder or one of its descendants."""
        return f"{qualified_path}/".startswith(f"{self.qualified().rstrip('/')}/")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        statuses = self.file_system.listStatus(self.hadoop_path())
        return sorted(status.getPath().getName() for status in statuses)

    def any_file(self, suffixes: tuple[str, ...]) -> str | None:
        """Search recursively and return the first file name with one of the suffixes, or None."""
        if self.exists():
            files = self.file_system.listFiles(self.hadoop_path(), True)
            while files.hasNext():
                name = files.next().getPath().getName()
                if name.endswith(suffixes):
                    return name
        return None

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self.hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new UTF-8 file. Fails if the file already exists."""
        self.write_bytes(name, text.encode("utf-8"))

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self.file_system.create(self.hadoop_path(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a new file atomically. Return False if it already exists."""
        temp_name = self.draft_name()
        self.write_text(temp_name, text)
        return self.reveal(temp_name, name)

    @staticmethod
    def draft_name() -> str:
        """Return a unique temporary name that Spark's readers ignore."""
        return f".draft-{uuid.uuid4().hex}"

    def reveal(self, temp_name: str, name: str) -> bool:
        """Rename a temporary path to its final name. Return False if the target already exists."""
        return not self.exists(name) and self.file_system.rename(
            self.hadoop_path(temp_name), self.hadoop_path(name)
        )
