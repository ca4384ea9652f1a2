"""Folder operations on any Hadoop-compatible file system."""

import os
import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        file_system, path = self._open()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._open()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        file_system, path = self._open()
        return file_system.getContentSummary(path).getLength()

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        file_system, path = (self / name)._open()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, name: str, content: bytes = b"") -> None:
        """Create a small file, failing if it already exists."""
        file_system, path = (self / name)._open()
        with closing(file_system.create(path, False)) as stream:
            stream.write(content)

    def publish(self, name: str, content: bytes) -> None:
        """Create a small file atomically. If two callers use the same name, one gets ``FileExistsError``."""
        temp_dir = self.new_child(f".{uuid.uuid4().hex}")
        (file_system, source), (_, target) = (temp_dir / name)._open(), (
            self / name
        )._open()
        try:
            temp_dir.create(name, content)
            if self.uri().startswith("file:"):
                # Use a hard link, because a local rename would overwrite an existing target.
                os.link(
                    *(
                        (folder / name).uri().removeprefix("file:")
                        for folder in (temp_dir, self)
                    )
                )
            elif file_system.exists(target) or not file_system.rename(source, target):
                raise (FileExistsError if file_system.exists(target) else OSError)(
                    (self / name).path
                )
        finally:
            temp_dir.remove()

    def new_child(self, name: str) -> "NewFolder":
        """Return a subfolder that does not exist yet, so the caller owns everything written to it."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        return NewFolder(self.spark, child.path)


class NewFolder(Folder):
    """A folder created by the current run. Only these folders can be deleted."""

    def remove(self) -> None:
        file_system, path = self._open()
        file_system.delete(path, True)
