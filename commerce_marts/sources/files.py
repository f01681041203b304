"""File operations that Spark's writers do not provide, built on the Hadoop FileSystem API."""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from posixpath import basename, dirname

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

MAX_CONCURRENT_MOVES = 16


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(str(location))
        self._file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._file_system.makeQualified(path).toString().rstrip("/")
        self._work_folders: set[str] = set()

    def path(self, rel_path: str) -> str:
        """Return the fully qualified path for use with Spark's readers and writers."""
        return f"{self.location}/{rel_path}"

    def exists(self, rel_path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._file_system.exists(self._resolve(rel_path))

    def names(self, rel_path: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        if not self.exists(rel_path):
            return []
        statuses = self._file_system.listStatus(self._resolve(rel_path))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def existing(self, rel_paths: Collection[str]) -> list[str]:
        """Return the paths that exist, listing each parent directory only once."""
        listings = {
            parent: set(self.names(parent)) for parent in set(map(dirname, rel_paths))
        }
        return [path for path in rel_paths if basename(path) in listings[dirname(path)]]

    def footprint(self, rel_path: str) -> tuple[int, int]:
        """Return the file count and total size in bytes of a directory."""
        if not self.exists(rel_path):
            return 0, 0
        summary = self._file_system.getContentSummary(self._resolve(rel_path))
        return summary.getFileCount(), summary.getLength()

    def create(self, rel_path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._resolve(rel_path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist, but its parent must."""
        if not self._file_system.rename(self._resolve(source), self._resolve(target)):
            raise OSError(f"Could not move {self.path(source)} to {self.path(target)}.")

    def move_all(self, source_to_target: Mapping[str, str]) -> None:
        """Move each source to its target concurrently, creating each parent directory once."""
        for parent in set(map(dirname, source_to_target.values())):
            self.create(parent)
        with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(self.move, source_to_target, source_to_target.values()))

    def touch(self, rel_path: str) -> None:
        """Set a file's modification time to the current time."""
        self._file_system.setTimes(self._resolve(rel_path), int(time.time() * 1000), -1)

    def changed_at(self, rel_path: str) -> float | None:
        """Return a path's modification time in epoch seconds, or None if it does not exist."""
        if not self.exists(rel_path):
            return None
        try:
            status = self._file_system.getFileStatus(self._resolve(rel_path))
        except Py4JJavaError:
            if self.exists(rel_path):
                raise
            return None
        return status.getModificationTime() / 1000

    def write_text(self, rel_path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._file_system.create(self._resolve(rel_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, rel_path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._resolve(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_work_folder(self, parent: str) -> str:
        """Create a uniquely named directory under ``parent`` and return its relative path."""
        rel_path = f"{parent}/{uuid.uuid4().hex}"
        self.create(rel_path)
        self._work_folders.add(rel_path)
        return rel_path

    def discard_work_folder(self, rel_path: str) -> None:
        """Delete a directory, which must come from this instance's :meth:`new_work_folder`."""
        if rel_path not in self._work_folders:
            raise ValueError(f"{rel_path} is not a work folder of this run.")
        self._work_folders.remove(rel_path)
        self._file_system.delete(self._resolve(rel_path), True)

    def _resolve(self, rel_path: str):
        return self._hadoop_path(self.path(rel_path))
