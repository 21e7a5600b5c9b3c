"""File and folder operations for any file system Spark supports (HDFS, ABFS, local)."""

import uuid
from functools import cached_property
from pathlib import Path

from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed through the session's Hadoop configuration."""

    def __init__(
        self, spark: SparkSession, path: str, parent: "Location | None" = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}", parent=self)

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """The visible entries of a folder in code point order; none if it does not exist."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        if not len(entries):
            return []
        # Fetch the listing as one string, since a JVM call per entry is slow for years of batches.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        names = f",{listing}".split(f",{paths[0].getParent().toString()}/")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes, summed over all files for a folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a small text file to this folder."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: "Location") -> None:
        """Atomically rename to ``target``, failing if it already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def new_temporary_folder(self, prefix: str) -> "TemporaryFolder":
        return TemporaryFolder(self, prefix)

    def absolute(self) -> "Location":
        """Return this location with an absolute path."""
        if self._hadoop_path.isAbsolute():
            return self
        return Location(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    def mounted_path(self) -> Path | None:
        """Return the local file system path, or None if only accessible through Hadoop."""
        uri = self._file_system.makeQualified(self._hadoop_path).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    @cached_property
    def _hadoop_path(self):
        return self._java_class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        if self._parent:
            return self._parent._file_system
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)


class TemporaryFolder(Location):
    """A new, uniquely named subfolder that is deleted on application exit if not removed sooner."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(
            parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}", parent
        )
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
