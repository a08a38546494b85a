"""Filesystem helpers built on the Hadoop FileSystem API so that they work on any shared storage."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. No method deletes or overwrites a file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(f"{self.path}/{name}"))

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._hadoop_path(self.path))

    def mounted_path(self) -> str | None:
        """Return the local filesystem path, or None if the directory is only accessible through Hadoop."""
        uri = self._files.makeQualified(self._hadoop_path(self.path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> Iterator[str]:
        """Yield entry names in arbitrary order, or nothing if the directory does not exist."""
        dir_path = self._hadoop_path(self.path)
        if self._files.exists(dir_path):
            entries = self._files.listStatusIterator(dir_path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def pattern(self, name_glob: str) -> str:
        """Build a glob for entries matching ``name_glob``, escaping glob characters in the directory path."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path) + f"/{name_glob}"

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path(self.path))

    def move_to(self, target: Folder) -> None:
        """Move the directory to ``target``, which must not already exist."""
        self._files.mkdirs(self._hadoop_path(target.path).getParent())
        self._rename(self.path, target.path)

    def move_entry(
        self, name: str, target: Folder, new_name: str | None = None
    ) -> None:
        """Move an entry into an existing directory. Fails if the destination name already exists."""
        self._rename(f"{self.path}/{name}", f"{target.path}/{new_name or name}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if the file already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(
            self._hadoop_path(f"{self.path}/{temp_name}"), False
        )
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move_entry(temp_name, self, name)

    def _rename(self, source: str, target: str) -> None:
        destination = self._hadoop_path(target)
        if self._files.exists(destination):
            raise FileExistsError(f"{target} was written by another run")
        if not self._files.rename(self._hadoop_path(source), destination):
            raise OSError(f"{source} could not be moved to {target}")
