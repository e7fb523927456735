"""Sinks for job log output. Each is called per micro-batch with a DataFrame that has a `line` column."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from windrow.sources.commits import Batch, CommitLog
from windrow.sources.tables import empty_dataframe

Sink = Callable[[DataFrame, Batch], None]

logger = logging.getLogger("windrow")


@dataclass(frozen=True)
class TextLogSink:
    """Sink that writes every line to text files from the executors."""

    path: str

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        commit_log = CommitLog(rows.sparkSession, self.path)
        head = commit_log.head()
        if not head.includes(batch):
            with commit_log.draft(head, batch) as draft:
                rows.select("line").write.text(draft.path)
            logger.info(
                "batch %d logged to %s", batch.number, commit_log.path_of(draft.number)
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed lines."""
        commit_log = CommitLog(spark, self.path)
        if commit_log.head().number < 0:
            return empty_dataframe(spark, "line STRING")
        return spark.read.text(commit_log.pattern).toDF("line")


@dataclass(frozen=True)
class ConsolePreviewSink:
    """Sink that prints the first lines of each micro-batch to stdout, for monitoring a job from a terminal."""

    lines_per_batch: int = 20

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        preview = rows.select("line").take(self.lines_per_batch + 1)
        for (line,) in preview[: self.lines_per_batch]:
            print(line)
        if len(preview) > self.lines_per_batch:
            print(
                f"... and {rows.count() - self.lines_per_batch} more in batch {batch.number}"
            )
