"""File listing and small text file I/O on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory on a local or remote file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(path)
        self._system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._to_path(self.path))

    def is_file(self) -> bool:
        """Return whether this path is an existing regular file."""
        return self._system.isFile(self._to_path(self.path))

    def glob(self, pattern: str) -> list[str]:
        """Return the fully qualified paths under this directory that match a glob pattern."""
        statuses = self._system.globStatus(
            self._to_path(f"{escape_glob(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        # Concatenate in the JVM to avoid three Py4J round trips per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def move(self, name: str, new_name: str) -> None:
        """Rename a path under this directory, if it exists. The destination must not exist."""
        src_path, dst_path = (
            self._to_path(f"{self.path}/{child}") for child in (name, new_name)
        )
        if self._system.exists(src_path):
            self._system.mkdirs(dst_path.getParent())
            if self._system.exists(dst_path) or not self._system.rename(
                src_path, dst_path
            ):
                raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        """Read a small text file under this directory."""
        stream = self._system.open(self._to_path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file under this directory."""
        target_path = self._to_path(f"{self.path}/{name}")
        temp_path = self._to_path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, target_path):
            raise OSError(f"could not create {self.path}/{name}")
