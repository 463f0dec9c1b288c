"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid
from itertools import accumulate

from pyspark.sql import SparkSession

# Folders allocated by this process. Deletes are restricted to these folders and their contents.
_owned_folders: set[str] = set()


def allocate_unique_folder(prefix: str) -> str:
    """Return a unique folder path with the given prefix and register it as owned by this process."""
    folder = f"{prefix}{uuid.uuid4().hex}"
    _owned_folders.add(folder)
    return folder


class Storage:
    """A wrapper around the Hadoop FileSystem for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def full_name(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it."""
        return self._files.makeQualified(self._path(path)).toString().rstrip("/")

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None if nothing matches."""
        statuses = self._files.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def names_in(self, folder: str) -> list[str]:
        """List the entry names in a folder, or return an empty list if it does not exist."""
        statuses = (
            self._files.listStatus(self._path(folder))
            if self._files.exists(self._path(folder))
            else []
        )
        return [status.getPath().getName() for status in statuses]

    def file_count(self, path: str) -> int:
        return self._files.getContentSummary(self._path(path)).getFileCount()

    def file_stamp(self, path: str) -> str | None:
        """Return a fingerprint of file size and modification time for change detection, or None for a folder."""
        status = self._files.getFileStatus(self._path(path))
        return (
            f"{status.getLen()}@{status.getModificationTime()}"
            if status.isFile()
            else None
        )

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a new text file."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)

    def remove(self, path: str) -> None:
        """Recursively delete a folder from `allocate_unique_folder`, or a path inside one."""
        self._files.delete(self._own(path), True)

    def remove_at_exit(self, folder: str) -> None:
        """Schedule a folder from `allocate_unique_folder` for deletion when the application exits."""
        self._files.deleteOnExit(self._own(folder))

    def _own(self, path: str) -> object:
        if _owned_folders.isdisjoint(
            accumulate(path.split("/"), lambda parent, name: f"{parent}/{name}")
        ):
            raise ValueError(f"{path} wasn't made by this run, so it is not removed.")
        return self._path(path)


def list_owned_folders(parent: str) -> list[str]:
    """List the folders from `allocate_unique_folder` that are direct children of `parent`."""
    return sorted(
        folder
        for folder in _owned_folders.copy()
        if folder.rpartition("/")[0] == parent
    )
