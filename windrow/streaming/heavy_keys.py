"""Streaming detection of heavy hitters: keys that account for a large share of a topic's records."""

from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from windrow import schemas
from windrow.operators.sketches import find_heavy_hitters
from windrow.sources.commits import Batch
from windrow.sources.tables import UpsertTable
from windrow.streaming.job import QuerySpec, TopicJob, fan_out

HEAVY_KEY_SCHEMA = (
    "arrival_day DATE, msg_key STRING, estimated_records BIGINT, day_records BIGINT"
)


@dataclass(frozen=True, kw_only=True)
class HeavyKeysJob(TopicJob):
    """Maintains a table of daily heavy hitters. Its state is one fixed-size sketch per day."""

    tolerates_batch_limit: ClassVar[bool] = True

    table_path: str
    topic: str = schemas.EVENT_TOPIC
    share: float = 0.002

    def flows(self, spark: SparkSession) -> list[QuerySpec]:
        records = self._subscribe(spark, self.topic)
        daily_hitters = find_heavy_hitters(records, self.share)
        if self.group:
            daily_hitters = daily_hitters.unionByName(
                records.select("topic", "partition_id", "msg_offset"),
                allowMissingColumns=True,
            )
        return [
            replace(
                self._flow("days", daily_hitters, fan_out(self._replace_days)),
                mode="update",
            )
        ]

    def table(self, spark: SparkSession) -> UpsertTable:
        """Return the table of daily heavy hitters, as of each day's latest record."""
        return UpsertTable(spark, self.table_path, HEAVY_KEY_SCHEMA, "arrival_day")

    def _replace_days(self, rows: DataFrame, batch: Batch) -> None:
        table = self.table(rows.sparkSession)
        daily_hitters = rows.filter("arrival_day IS NOT NULL")
        table.rewrite(
            table.partitions_of(daily_hitters),
            lambda _: daily_hitters.select("*", inline("heavy")),
            batch,
        )
