"""Basic file operations for any file system that Spark can access."""

from __future__ import annotations

from functools import cache
from uuid import uuid4

from py4j.java_gateway import JavaClass, JVMView
from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = _get_hadoop_path_class(spark._jvm)(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if this folder does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the whole file as UTF-8. Intended for small files."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with the given text. The file must not already exist."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/_draft-{uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder, raising ``FileExistsError`` if the target exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")


class ScratchFolder(Location):
    """A uniquely named temporary folder. It holds no other data, so it is the only location that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def discard(self) -> None:
        """Recursively delete the folder and its contents."""
        self._system.delete(self._path, True)


@cache
def _get_hadoop_path_class(jvm: JVMView) -> JavaClass:
    return jvm.org.apache.hadoop.fs.Path
