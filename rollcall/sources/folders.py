"""Path utilities for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable, Iterator
from functools import cached_property
from os import PathLike
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path wrapper providing file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        child = Folder(self.spark, f"{self.path}/{name}")
        child.file_system = self.file_system
        return child

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def byte_count(self) -> int:
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def create(self) -> "Folder":
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Lazily yield the names of entries matching a glob, in descending order."""
        statuses = self.file_system.globStatus((self / pattern).hadoop_path)
        for index in reversed(range(0 if statuses is None else len(statuses))):
            yield statuses[index].getPath().getName()

    def rename(self, target: "Folder") -> None:
        """Move this path to ``target``, which must not already exist."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_note(self, name: str) -> Any:
        """Parse a small JSON metadata file in this folder, or return None if it does not exist."""
        metadata_file = self / name
        return (
            json.loads(metadata_file.read_bytes()) if metadata_file.exists() else None
        )

    def read_bytes(self) -> bytes:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, name: str, value: Any) -> None:
        """Atomically write a value to a new JSON metadata file."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_file.rename(self / name)

    def decide_once(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Return the value stored as ``name``, computed on first use and kept across restarts."""
        if not (self / name).exists():
            value = compute_value()
            try:
                self.write_note(name, value)
            except OSError:
                # A concurrent job may have written the file first.
                if not (self / name).exists():
                    raise
        return self.read_note(name)
