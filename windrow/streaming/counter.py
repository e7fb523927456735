"""A streaming job that maintains a running count of all records in a topic."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, format_string

from windrow import schemas
from windrow.operators.decode import decode_metrics
from windrow.operators.encode import RUNNING_COUNT_LINE, to_messages, metric_json
from windrow.runtime import run_concurrently
from windrow.sources.commits import Batch, CommitLog
from windrow.sources.logs import Sink
from windrow.streaming.job import QuerySpec, TopicJob

_COUNTS_PER_TASK = 10_000


@dataclass(frozen=True, kw_only=True)
class MessageCounterJob(TopicJob):
    """Counts records regardless of payload and publishes the running count as metric messages.

    With `per_record`, every count from 1 onward is published; otherwise, one total per micro-batch. Counts
    aren't tied to specific records, so they are generated in parallel without shuffling the input.
    `on_counts` receives the same values in a `message_count` column, each with its log `line`.
    """

    tolerates_batch_limit: ClassVar[bool] = True

    input_topic: str = schemas.TEXT_TOPIC
    output_topic: str = schemas.METRIC_TOPIC
    per_record: bool = True
    on_counts: Sink | None = None

    def flows(self, spark: SparkSession) -> list[QuerySpec]:
        offsets = self._subscribe(spark, self.input_topic).select(
            "topic", "partition_id", "msg_offset"
        )
        return [self._flow("count", offsets, self._announce)]

    def total(self, spark: SparkSession) -> int:
        """Return the number of records counted so far."""
        return self._totals(spark).head().note.get("total", 0)

    def published(self, spark: SparkSession) -> DataFrame:
        """Read and decode the metric messages in the output topic."""
        return decode_metrics(self.transport.read(spark, [self.output_topic]))

    def _announce(self, records: DataFrame, batch: Batch) -> None:
        spark = records.sparkSession
        previous_total, total = self._add_to_total(records, batch)
        if total == previous_total:
            return
        first_count = previous_total + 1 if self.per_record else total
        num_partitions = min(
            (total - first_count) // _COUNTS_PER_TASK + 1,
            spark.sparkContext.defaultParallelism,
        )
        counts = spark.range(
            first_count, total + 1, numPartitions=num_partitions
        ).select(
            col("id").alias("message_count"),
            current_timestamp().alias("emitted_at"),
            format_string(RUNNING_COUNT_LINE, "id").alias("line"),
        )
        metrics = to_messages(counts, metric_json("message_count", "emitted_at"))
        log_sink = self._logger(self.on_counts)
        run_concurrently(
            spark,
            lambda: self.transport.publish(metrics, self.output_topic, batch),
            lambda: log_sink(counts, batch),
        )

    def _add_to_total(self, records: DataFrame, batch: Batch) -> tuple[int, int]:
        """Add a micro-batch to the committed total and return the previous and new totals. Idempotent on replay."""
        totals_log = self._totals(records.sparkSession)
        head = totals_log.head()
        if not head.includes(batch):
            previous_total = head.note.get("total", 0)
            with totals_log.draft(head, batch) as head:
                head.note.update(
                    earlier=previous_total, total=previous_total + records.count()
                )
        return head.note["earlier"], head.note["total"]

    def _totals(self, spark: SparkSession) -> CommitLog:
        return CommitLog(spark, f"{self.checkpoint}/totals")
