"""Table-backed state for jobs that Spark's stateful operators can't express.

Those operators have a single output and drop late rows before a job sees them, and custom ones send all rows for
a key to one task. Merging each micro-batch with a table through ordinary joins and aggregations avoids these limits.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from windrow.sources.commits import Batch, Commit
from windrow.sources.tables import Table
from windrow.streaming.watermarks import Watermark


class MicroBatchState(Table):
    """A job's pending rows and watermark, persisted between micro-batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, compact=True)
        self.commits.forget_head()

    def read(self) -> DataFrame:
        """Read the state rows saved by the latest micro-batch."""
        return self._rows_of(self.commits.head())

    def before(self, batch: Batch) -> tuple[DataFrame, Watermark]:
        """Return the state rows and watermark as of the start of `batch`, even when it is replayed after a crash."""
        commit = self.commits.before(batch)
        return self._rows_of(commit), Watermark(**commit.note.get("watermark", {}))

    def save(self, df: DataFrame, watermark: Watermark, batch: Batch) -> None:
        """Save state for the next micro-batch, and delete this run's versions that are no longer needed for replay."""
        head = self.commits.head()
        if not head.includes(batch):
            with self.commits.draft(head, batch) as draft:
                self._write(self._conform(df), draft.path, None)
                draft.note["watermark"] = asdict(watermark)
            self.commits.discard_own_before(head.number)

    def _rows_of(self, commit: Commit) -> DataFrame:
        return self._read([commit.path] if commit.number >= 0 else [])
