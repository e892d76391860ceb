"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext


class Folder:
    """A directory whose entries are addressed by relative path."""

    def __init__(self, sc: SparkContext, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._made: set[str] = set()
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.root).getFileSystem(
            sc._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry, for use with Spark readers and writers."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def subfolders(self, name: str) -> list[str]:
        """Return the sorted names of an entry's immediate subdirectories."""
        statuses = self._files.listStatus(self._resolve(name))
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def size(self) -> int:
        """Return the total size of the directory in bytes, or 0 if it does not exist."""
        root = self._hadoop_path(self.root)
        return (
            self._files.getContentSummary(root).getLength()
            if self._files.exists(root)
            else 0
        )

    def make(self, name: str) -> None:
        self._files.mkdirs(self._resolve(name))

    def make_until_exit(self, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        self._files.deleteOnExit(self._resolve(name))
        return self.path(name)

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Yield a unique temporary path and delete it recursively when the context exits."""
        name = uuid.uuid4().hex
        try:
            yield self.path(name)
        finally:
            self._files.delete(self._resolve(name), True)

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name and register it so that `discard` can delete it later."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete an entry registered by this instance's `new_name`, or raise KeyError."""
        self._made.remove(name)
        self._files.delete(self._resolve(name), True)

    def move(self, source: str, target: str) -> None:
        """Rename an entry. Raises FileExistsError if the target already exists."""
        if self.exists(target):
            raise FileExistsError(self.path(target))
        if not self._files.rename(self._resolve(source), self._resolve(target)):
            raise OSError(
                f"could not rename {self.path(source)} to {self.path(target)}"
            )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically, so readers never see partial content."""
        temp_name = f"{name}.{uuid.uuid4().hex}.unfinished"
        stream = self._files.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
