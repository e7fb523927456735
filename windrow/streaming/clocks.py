"""Processing-time clocks for streaming jobs.

A watermark only advances when rows arrive, so on its own it never closes the last windows of an idle or
finished stream. A clock therefore adds *ticks* to the stream: heartbeat rows with only `arrived_at` set.
"""

from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, timestamp_millis

from windrow.functions.instants import END_MS
from windrow.sources.commits import CommitLog
from windrow.sources.files import FileSystemClient
from windrow.streaming.job import Running, TopicJob
from windrow.streaming.watermarks import SlowestPartitionRule, Watermark

_END_OF_TIME_MS = 2 * END_MS


@dataclass(frozen=True)
class ArrivalClock:
    """Uses each record's broker ingestion time, so replays are deterministic.

    `delay` bounds how far out of order a partition's arrival times may be across micro-batches. If `idle_after`
    is set, jobs that wait for all partitions stop waiting for one that has been idle for that long.
    """

    delay: timedelta = timedelta(minutes=1)
    idle_after: timedelta | None = None

    def stamp(self, records: DataFrame) -> DataFrame:
        """Return the records unchanged, since `arrived_at` already holds the ingestion time."""
        return records


@dataclass(frozen=True)
class WallClock:
    """Uses the time at which the job reads each micro-batch. Emits a tick every second, even without records."""

    delay: ClassVar[timedelta] = timedelta(0)

    def stamp(self, records: DataFrame) -> DataFrame:
        """Add one tick per second to the records and set `arrived_at` to the current timestamp."""
        rate_stream = (
            records.sparkSession.readStream.format("rate")
            .option("numPartitions", 1)
            .load()
        )
        records_with_ticks = _with_ticks(
            records, rate_stream.select(col("timestamp").alias("arrived_at"))
        )
        return records_with_ticks.withColumn("arrived_at", current_timestamp())


@dataclass(frozen=True, kw_only=True)
class ProcessingTimeJob(TopicJob):
    """A job that emits results as processing time advances."""

    clock: ArrivalClock | WallClock = ArrivalClock()

    def drain(self, spark: SparkSession) -> Running:
        """Process the backlog, then flush all pending results. Records that arrive afterwards raise an error."""
        if self.transport.batch_limit:
            # The final tick may share a micro-batch with the last records, but must not precede any of them.
            self.run(spark)
        tick_log = self._final_tick(spark)
        head = tick_log.head()
        if head.number < 0:
            with tick_log.draft(head) as draft:
                FileSystemClient(spark, draft.path).write_text(
                    f"{draft.path}/tick.txt", str(_END_OF_TIME_MS)
                )
        return self.run(spark)

    def _clocked(self, records: DataFrame) -> DataFrame:
        """Return the records and ticks, with `arrived_at` set by the clock."""
        spark = records.sparkSession
        tick_lines = spark.readStream.text(self._final_tick(spark).pattern)
        final_ticks = tick_lines.select(
            timestamp_millis(col("value").cast("long")).alias("arrived_at")
        )
        return _with_ticks(self.clock.stamp(records), final_ticks)

    def _newest_time(self, previous_watermark: Watermark, rows: DataFrame) -> Watermark:
        """Advance the watermark using the maximum `arrived_ms` in a micro-batch of records and ticks."""
        max_arrived_ms, record_count = rows.agg(
            F.max("arrived_ms"), count("msg_offset")
        ).first()
        if record_count and _is_drained(previous_watermark):
            raise ValueError(
                f"{self.checkpoint} was drained, but more records have arrived; use a new checkpoint"
            )
        return previous_watermark.following(max_arrived_ms, self.clock.delay)

    def _settled_time(
        self, previous_watermark: Watermark, rows: DataFrame, topic: str
    ) -> Watermark:
        """Like `_newest_time`, but track the topic's slowest partition so that no partition's records are late."""
        max_watermark = self._newest_time(previous_watermark, rows)
        if isinstance(self.clock, WallClock) or _is_drained(max_watermark):
            return max_watermark
        arrivals = rows.filter("arrived_ms IS NOT NULL").withColumn(
            "event_ms", col("arrived_ms")
        )
        partitions = self.transport.partition_ids(rows.sparkSession, topic)
        return SlowestPartitionRule(self.clock.idle_after).advance(
            previous_watermark, arrivals, self.clock.delay, partitions
        )

    def _final_tick(self, spark: SparkSession) -> CommitLog:
        return CommitLog(spark, f"{self.checkpoint}/final_tick")


def _is_drained(watermark: Watermark) -> bool:
    return watermark.at_ms is not None and watermark.at_ms > END_MS


def _with_ticks(records: DataFrame, ticks: DataFrame) -> DataFrame:
    return records.unionByName(ticks, allowMissingColumns=True)
