"""Parquet tables with exactly-once writes. An interrupted write leaves the table readable."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from windrow import schemas
from windrow.sources.commits import COMMIT_COLUMN, Batch, Commit, CommitLog
from windrow.sources.files import FileSystemClient

Transform = Callable[[DataFrame], DataFrame]


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


class Table:
    """Base class for tables with a declared schema, backed by a `CommitLog`.

    Each task writes its own files. `compact` rebalances the rows first to avoid small files when the output
    is sparse across many tasks, as with rejected records.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        *,
        compact: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.commits = CommitLog(spark, path)
        self._compact = compact
        self._fields = StructType.fromDDL(schema)
        self.columns = self._fields.names

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast columns to match the table schema."""
        return df.select(*self.columns).to(self._fields)

    def _write(self, df: DataFrame, path: str, partition_by: str | None) -> None:
        partition_columns = [partition_by] if partition_by else []
        output_df = df.hint("rebalance", *partition_columns) if self._compact else df
        output_df.write.partitionBy(*partition_columns).parquet(path)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )


class AppendTable(Table):
    """An append-only table stored as `commit=N/<partition>=<value>/`, readable by any Parquet reader."""

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows atomically. An already committed `batch` is skipped."""
        head = self.commits.head()
        if not head.includes(batch):
            with self.commits.draft(head, batch) as draft:
                self._write(self._conform(df), draft.path, self.partition_by)

    def read(self, after_commit: int = -1) -> DataFrame:
        """Read all committed rows, or only those committed after `after_commit`."""
        versions = range(after_commit + 1, self.commits.head().number + 1)
        read_all = versions and after_commit < 0
        return self._read_within(
            [self.commits.path]
            if read_all
            else list(map(self.commits.path_of, versions))
        )

    def _read_within(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(
            f"{self.schema}, {COMMIT_COLUMN} BIGINT"
        ).option("basePath", self.commits.path)
        return reader.parquet(*paths).select(*self.columns)


class MergeOnReadTable(Table):
    """A table that stores each write as a delta and merges the deltas with `merge_fn` at read time.

    To limit read amplification, every 8th write compacts the previous seven, every 64th also compacts the previous
    seven compactions, and so on. Write cost is thus roughly proportional to the changes, and each row is rewritten
    a logarithmic number of times. Superseded files are retained for in-flight readers.
    """

    _FOLDED_AT_ONCE = 8

    def __init__(
        self, spark: SparkSession, path: str, schema: str, merge_fn: Transform
    ):
        super().__init__(spark, path, schema)
        self._combine = merge_fn

    def add(self, changes: DataFrame, batch: Batch | None = None) -> None:
        """Write `changes`, which must already be merged with each other. An already committed `batch` is skipped."""
        head = self.commits.head()
        if head.includes(batch):
            return
        df = self._conform(changes)
        if paths_to_compact := sorted(
            set(self._folders(head.number)) - set(self._folders(head.number + 1))
        ):
            df = self._conform(self._combine(df.union(self._read(paths_to_compact))))
        with self.commits.draft(head, batch) as draft:
            self._write(df, draft.path, None)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        paths = self.current_folders()
        return (
            self._conform(self._combine(self._read(paths)))
            if len(paths) > 1
            else self._read(paths)
        )

    def changes(self) -> DataFrame:
        """Read the current snapshot's deltas without merging them."""
        return self._read(self.current_folders())

    def current_folders(self) -> list[str]:
        """Return the current snapshot's folders. Retention may delete the Parquet files in any other folder."""
        return self._folders(self.commits.head().number)

    def _folders(self, version: int) -> list[str]:
        """Return the snapshot's folders at `version`.

        The number of writes covered by the nth write is the largest power of eight that divides n.
        """
        paths, remaining_writes, span = [], version + 1, 1
        while remaining_writes:
            while remaining_writes % (span * self._FOLDED_AT_ONCE) == 0:
                span *= self._FOLDED_AT_ONCE
            paths.append(self.commits.path_of(remaining_writes - 1))
            remaining_writes -= span
        return paths


class UpsertTable(Table):
    """A copy-on-write table: each change rewrites only the affected partitions, in full.

    Each commit's metadata maps every partition to the commit holding its current rows. Superseded folders
    are retained for in-flight readers. Partition values must be dates or integers.
    """

    _FOLDER_COLUMN = "part"

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: str):
        super().__init__(spark, path, schema, partition_by)
        self._files = FileSystemClient(spark, path)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._read(self.current_folders())

    def current_folders(self) -> list[str]:
        """Return the current snapshot's folders. Retention may delete any other partition folder."""
        head = self.commits.head()
        return self._folders(head, head.note.get("partitions", {}))

    def merge(
        self, changes: DataFrame, merge_fn: Transform, batch: Batch | None = None
    ) -> None:
        """Upsert `changes` by applying `merge_fn` to their union with the existing rows of the affected partitions.

        `changes` is evaluated twice, so it should be cached or cheap to compute.
        """
        updates = changes.select(*self.columns)
        self.rewrite(
            self.partitions_of(updates),
            lambda existing_df: merge_fn(existing_df.unionByName(updates)),
            batch,
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df` as strings."""
        return [
            row[0]
            for row in df.select(col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        ]

    def rewrite(
        self,
        partitions: Iterable[str],
        transform: Transform,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite `partitions` by applying `transform` to their rows, which may also empty or create partitions."""
        head, partitions = self.commits.head(), set(partitions)
        if head.includes(batch):
            return
        df = self._conform(transform(self._read(self._folders(head, partitions))))
        output_df = df.withColumn(self._FOLDER_COLUMN, col(self.partition_by))
        unchanged = {
            key: version
            for key, version in head.note.get("partitions", {}).items()
            if key not in partitions
        }
        with self.commits.draft(head, batch) as draft:
            self._write(output_df, draft.path, self._FOLDER_COLUMN)
            written = [
                name.partition("=")[2]
                for name in self._files.names(f"{draft.path}/{self._FOLDER_COLUMN}=*")
            ]
            if conflicts := sorted(unchanged.keys() & written):
                raise ValueError(
                    f"the change would replace partitions that it did not read: {conflicts}"
                )
            draft.note["partitions"] = unchanged | dict.fromkeys(written, draft.number)

    def _folders(self, commit: Commit, partitions: Iterable[str]) -> list[str]:
        partition_versions = commit.note.get("partitions", {})
        return [
            f"{self.commits.path_of(partition_versions[value])}/{self._FOLDER_COLUMN}={value}"
            for value in partitions
            if value in partition_versions
        ]


def quarantine(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of rejected records, partitioned by reason, with source offsets and raw keys and payloads."""
    return AppendTable(spark, path, schemas.REJECT, partition_by="reason", compact=True)
