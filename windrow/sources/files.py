"""Hadoop file system operations that DataFrame readers and writers don't provide."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the file system containing `base_path`. It only deletes paths that it allocated with `new_path`."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(base_path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_paths: set[str] = set()

    @property
    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def new_path(self, parent: str, prefix: str) -> str:
        """Allocate a unique path under `parent` that `discard` is allowed to delete."""
        path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._own_paths.add(path)
        return path

    def new_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a folder at a path from `new_path`, to be deleted when the application exits."""
        path = self.new_path(parent, prefix)
        self.make_folder(path)
        self._system.deleteOnExit(self._path(path))
        return path

    def discard(self, path: str) -> None:
        """Recursively delete a path allocated by `new_path`, including one since renamed by `move`."""
        if path not in self._own_paths:
            raise PermissionError(f"{path} was not created here, so it is not removed")
        self._own_paths.remove(path)
        self._system.delete(self._path(path), True)

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`. If `target` exists, fail and leave `source` in place."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
        # If the target is an existing folder, Hadoop moves the source into it instead of failing.
        nested_path = f"{target}/{source.rpartition('/')[2]}"
        if self.exists(nested_path):
            self._system.rename(self._path(nested_path), self._path(source))
            raise FileExistsError(target)
        if source in self._own_paths:
            self._own_paths.remove(source)
            self._own_paths.add(target)

    def names(self, pattern: str) -> list[str]:
        """List the names that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def parquet_extents(self, path: str) -> Iterator[tuple[int, int]]:
        """Yield the row group count and byte size of each Parquet file at or under `path`, opening files lazily."""
        to_input_file = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromStatus
        open_reader = getattr(
            self._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        ).open
        listing = self._system.listStatusIterator(self._path(path))
        while listing.hasNext():
            entry = listing.next()
            if entry.getPath().getName().startswith(("_", ".")):
                continue
            if entry.isDirectory():
                yield from self.parquet_extents(entry.getPath().toString())
            else:
                with closing(
                    open_reader(to_input_file(entry, self._system.getConf()))
                ) as reader:
                    row_groups = reader.getRowGroups().size()
                yield row_groups, entry.getLen()

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write `text` to a new file. An existing file is never overwritten."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []
