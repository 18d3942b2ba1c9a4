"""File operations through the Hadoop FileSystem API, for any storage Spark can access."""

import posixpath
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# A local rename overwrites its target, so the existence check and rename must run under one lock.
_PUBLISH_LOCK = threading.Lock()


class FileStore:
    """A client for the file system of `root`. Never overwrites or deletes other writers' files."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, excluding hidden ones (`.` or `_` prefix)."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def is_empty(self, folder: str) -> bool:
        """Return whether an existing folder is empty."""
        return len(self._fs.listStatus(self._path(folder))) == 0

    def only_entry(self, folder: str) -> str | None:
        """Return the path of a folder's entry if it has exactly one, otherwise None."""
        entries = self._fs.listStatus(self._path(folder))
        return entries[0].getPath().toString() if len(entries) == 1 else None

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents if they do not exist."""
        if not self.exists(folder) and not self._fs.mkdirs(self._path(folder)):
            raise OSError(f"could not create {folder}")

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = self.qualified(posixpath.join(parent, f"{prefix}-{uuid4().hex}"))
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a uniquely named folder that is deleted when the context exits."""
        folder = self.make_temporary_folder(parent, prefix)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)
            self._fs.cancelDeleteOnExit(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder. The target must not exist, but its parent folder must."""
        target_path = self._path(target)
        if self._fs.exists(target_path):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def publish(self, staging_path: str, target: str) -> bool:
        """Atomically move a staged file or folder to `target`. Return False if `target` exists."""
        self.make_folder(posixpath.dirname(target))
        try:
            with _PUBLISH_LOCK:
                self.move(staging_path, target)
        except OSError:
            if not self.exists(target):
                raise
            return False
        return True

    def publish_text(self, text: str, target: str) -> bool:
        """Atomically create a small text file. Return False if `target` exists."""
        return self.publish_bytes(text.encode(), target)

    def publish_bytes(self, content: bytes, target: str) -> bool:
        """Atomically create a small file. Return False if `target` exists."""
        staging_path = posixpath.join(
            posixpath.dirname(target), f"_draft-{uuid4().hex}"
        )
        stream = self._fs.create(self._path(staging_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.publish(staging_path, target)

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
