"""Atomic, idempotent writes to a folder.

Rows are written to a hidden staging folder and published by a single rename to `commit=N`. Each commit's
metadata records the last micro-batch of every writer, so a batch that Spark replays after a crash is
detected and skipped. Like Spark's own checkpoints, this requires a file system with atomic renames.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from windrow.sources.files import FileSystemClient

COMMIT_COLUMN = "commit"
_METADATA_FILE = "_note.json"

# Latest commit number this process has seen per folder; the search for newer commits starts here.
_head_cache: dict[str, int] = {}


@dataclass(frozen=True)
class Batch:
    """A unit of work that must be applied exactly once. Batch numbers increase monotonically per writer."""

    writer: str
    number: int


@dataclass(frozen=True)
class Commit:
    """A commit's number, its path, and the metadata carried forward to the next commit."""

    number: int
    path: str
    note: dict = field(default_factory=dict)

    def last_batch(self, writer: str) -> int:
        """Return the writer's last batch number as of this commit, or -1 if it has none."""
        return self.note.get("batches", {}).get(writer, -1)

    def includes(self, batch: Batch | None) -> bool:
        """Return whether `batch` was applied in this commit or an earlier one."""
        return batch is not None and self.last_batch(batch.writer) >= batch.number


class CommitLog:
    """A folder of numbered commits with optimistic concurrency: if two writers race for a number, the second fails."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.pattern = f"{self.path}/{COMMIT_COLUMN}=*"
        self._files = FileSystemClient(spark, path)
        self._written: list[int] = []

    def path_of(self, number: int) -> str:
        """Return a commit's path. Numbers are zero-padded so that names sort in numeric order."""
        return f"{self.path}/{COMMIT_COLUMN}={number:010d}"

    def get(self, number: int) -> Commit:
        """Load a commit by number; -1 is the empty state before the first commit."""
        path = self.path_of(number)
        return Commit(
            number,
            path,
            (
                json.loads(self._files.read_text(f"{path}/{_METADATA_FILE}"))
                if number >= 0
                else {}
            ),
        )

    def head(self) -> Commit:
        """Return the latest commit. The folder is listed only on a cache miss, so this stays fast as the log grows."""
        number = _head_cache.get(self.path, -1)
        if number < 0 or not self._files.exists(self.path_of(number)):
            name = self._files.last_name(self.pattern)
            number = int(name.partition("=")[2]) if name else -1
        while self._files.exists(self.path_of(number + 1)):
            number += 1
        _head_cache[self.path] = number
        return self.get(number)

    def forget_head(self) -> None:
        """Invalidate the cached head. Required if another process may have deleted commits from the folder."""
        _head_cache.pop(self.path, None)

    def before(self, batch: Batch) -> Commit:
        """Return the base commit for `batch`, even when the batch is replayed. Assumes a single writer."""
        head = self.head()
        return self.get(head.number - 1) if head.includes(batch) else head

    def last_by(self, writer: str) -> int:
        """Return the writer's latest commit number, or -1 if it has none."""
        head = self.head()
        if head.last_batch(writer) < 0:
            return -1
        number = head.number
        while self.get(number - 1).last_batch(writer) == head.last_batch(writer):
            number -= 1
        return number

    @contextmanager
    def draft(self, base: Commit, batch: Batch | None = None) -> Iterator[Commit]:
        """Yield a staged commit on top of `base`. It is published if the block succeeds and discarded otherwise."""
        staged = Commit(
            base.number + 1,
            self._files.new_path(self.path, prefix="_draft-"),
            deepcopy(base.note),
        )
        if batch is not None:
            staged.note.setdefault("batches", {})[batch.writer] = batch.number
        try:
            yield staged
            self._files.write_text(
                f"{staged.path}/{_METADATA_FILE}", json.dumps(staged.note)
            )
            self._files.move(staged.path, self.path_of(staged.number))
        except Exception:
            self._files.discard(staged.path)
            raise
        self._written.append(staged.number)

    def discard_own_before(self, number: int) -> None:
        """Delete the commits before `number` that this instance wrote. Commits from earlier runs are retained."""
        while self._written and self._written[0] < number:
            self._files.discard(self.path_of(self._written.pop(0)))
