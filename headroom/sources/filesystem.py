"""Small-file operations on any file system that Spark can read and write.

Only entries that the current process created and registered with ``Folder.claim`` can be deleted.
"""

import os
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import SparkSession

# Entries created by this process, keyed by folder URI; "" is the folder itself.
_claimed_names: defaultdict[str, set[str]] = defaultdict(set)

_TRANSFER_CHUNK_SIZE = 1 << 20


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        root = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(root)
        self._uri = self._root.toString()

    def _child(self, name: str):
        return self._root.suffix(f"/{name}") if name else self._root

    def mounted_path(self) -> str | None:
        """Return the local path for use with ``open``, or ``None`` if the folder is only accessible via Hadoop."""
        return self._root.toUri().getPath() if self._uri.startswith("file:") else None

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths of the entries that match a glob pattern."""
        statuses = self._system.globStatus(self._child(pattern))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Transferring a single string from the JVM is much faster than one object per entry.
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)[1:-1]
        return sorted(f",{joined_paths}".split(f",{self._uri}/")[1:])

    def tree(self) -> list[str]:
        """List all files and folders recursively, in breadth-first order."""
        if local_path := self.mounted_path():
            return _list_mounted_tree(local_path)
        entries, pattern = [], "*"
        while level_entries := self.names(pattern):
            entries = entries + level_entries
            pattern = f"{pattern}/*"
        return entries

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._system.create(self._child(name), False)
        try:
            for start in range(0, len(text), _TRANSFER_CHUNK_SIZE):
                stream.write(text[start : start + _TRANSFER_CHUNK_SIZE].encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        target = self._child(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._child(name), target
        ):
            raise FileExistsError(target.toString())

    def claim(self, names: Iterable[str] | None = None) -> None:
        """Register entries as created by this process. Defaults to the folder and all of its contents."""
        _claimed_names[self._uri].update(["", *self.tree()] if names is None else names)

    def remove_claimed(self, name: str = "") -> bool:
        """Delete the claimed entries at or under ``name``, which defaults to the whole folder.

        Unclaimed files and their parent folders are preserved. Return ``True`` if the path no longer exists.
        """
        claimed = _claimed_names[self._uri]
        for entry in sorted(
            (item for item in claimed if not name or f"{item}/".startswith(f"{name}/")),
            reverse=True,
        ):
            path = self._child(entry)
            if not (self._system.isDirectory(path) and self._system.listStatus(path)):
                self._system.delete(path, False)
                claimed.remove(entry)
        if not claimed:
            del _claimed_names[self._uri]
        return not self._system.exists(self._child(name))


def _list_mounted_tree(root: str) -> list[str]:
    """Implement ``Folder.tree`` with a single ``os.walk``. Checksum files are excluded, as in Hadoop's listings."""
    entries = [
        f"{parent}/{name}"[len(root) :].lstrip("/")
        for parent, folders, files in os.walk(root)
        for name in folders + files
        if not (name.startswith(".") and name.endswith(".crc"))
    ]
    return sorted(sorted(entries), key=lambda entry: entry.count("/"))
