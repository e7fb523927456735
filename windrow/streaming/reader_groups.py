"""Consumer group offsets, stored outside a job's checkpoint."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from windrow import schemas
from windrow.operators.offsets import PARTITION_KEYS, committed_offsets
from windrow.sources.commits import Batch
from windrow.sources.tables import AppendTable


@dataclass(frozen=True)
class ConsumerGroup:
    """A consumer group that commits offsets to a table, for lag reporting and for another job to resume from."""

    name: str
    path: str

    def table(self, spark: SparkSession) -> AppendTable:
        """Return the table of all commits: `schemas.OFFSET_COMMIT` plus `records_read` since the previous commit."""
        return AppendTable(
            spark, self.path, f"{schemas.OFFSET_COMMIT}, records_read BIGINT"
        )

    def positions(
        self, spark: SparkSession, *topics: str, inherited: DataFrame | None = None
    ) -> DataFrame:
        """Return starting offsets for `topics` (all by default), falling back to `inherited` commits per partition."""
        offsets = committed_offsets(self.table(spark).read(), self.name, *topics)
        if inherited is None:
            return offsets
        return offsets.unionByName(
            committed_offsets(inherited, self.name, *topics).join(
                offsets, PARTITION_KEYS, "anti"
            )
        )

    def commit(self, records: DataFrame, batch: Batch) -> None:
        """Commit the job's next offset per partition as of this micro-batch. Older records never rewind an offset."""
        table = self.table(records.sparkSession)
        consumed = records.selectExpr(
            *PARTITION_KEYS, "msg_offset + 1 AS next_offset", "1 AS records_read"
        )
        if (last_commit := table.commits.last_by(batch.writer)) >= 0:
            committed = table.read(after_commit=last_commit - 1).filter(
                col("group_name") == self.name
            )
            consumed = consumed.union(
                committed.selectExpr(*PARTITION_KEYS, "next_offset", "0")
            )
        offsets = consumed.groupBy(*PARTITION_KEYS).agg(
            F.max("next_offset").alias("next_offset"),
            F.sum("records_read").alias("records_read"),
        )
        commit_metadata = {
            "group_name": lit(self.name),
            "committed_at": current_timestamp(),
        }
        table.append(offsets.withColumns(commit_metadata), batch)
