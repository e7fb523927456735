"""Parquet-backed topics for replays, backfills and clusters without a broker."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from windrow import schemas
from windrow.functions.numbers import constant_array
from windrow.operators.offsets import end_offsets, filter_from_offsets
from windrow.runtime import cached
from windrow.sources.commits import Batch, CommitLog
from windrow.sources.dumps import read_dump, stream_dump, stream_files
from windrow.sources.tables import AppendTable, empty_dataframe
from windrow.sources.transport import StartPosition, StartAt, check_batch_limit

# Caps the size of the offset lookup array, which has one entry per write task and topic partition.
_MAX_OFFSET_RANGES = 1 << 20


@dataclass(frozen=True)
class FolderTransport:
    """Transport that stores each topic as a folder under `root`, with one atomic commit per publish.

    `dumps` maps topics to existing Parquet files or folders of records, which are read in place.
    `dump_partitions` lists those topics' partitions; an unlisted partition is unknown until its first record arrives.
    `batch_limit` is the maximum number of files per topic in one micro-batch.
    """

    root: str
    dumps: Mapping[str, str] = field(default_factory=dict)
    dump_partitions: Mapping[str, Sequence[int]] = field(default_factory=dict)
    batch_limit: int | None = None

    def create_topic(
        self,
        spark: SparkSession,
        topic: str,
        partitions: int = schemas.DEFAULT_PARTITIONS,
    ) -> None:
        """Create a topic with a fixed partition count if it does not exist."""
        if partitions < 1:
            raise ValueError("a topic needs at least one partition")
        commit_log = self._deliveries(spark, topic)
        head = commit_log.head()
        if head.number < 0 and topic not in self.dumps:
            with commit_log.draft(head) as draft:
                draft.note["end_offsets"] = [0] * partitions

    def publish(
        self, messages: DataFrame, topic: str, batch: Batch | None = None
    ) -> None:
        """Write messages with consecutive offsets, exactly once per `batch`.

        To avoid a shuffle, each task is assigned an offset range in every partition and writes its own rows.
        """
        if topic in self.dumps:
            raise ValueError(f"topic {topic} is a read-only dump")
        commit_log = self._deliveries(messages.sparkSession, topic)
        head = commit_log.head()
        if head.includes(batch):
            return
        next_offsets = _end_offsets(head.note)
        with commit_log.draft(head, batch) as draft, cached(
            _assign_partitions(messages, len(next_offsets))
        ) as df:
            offset, draft.note["end_offsets"] = _assign_offsets(df, next_offsets)
            df.select(
                lit(topic).alias("topic"),
                "partition_id",
                offset.alias("msg_offset"),
                current_timestamp().alias("arrived_at"),
                "msg_key",
                "payload",
            ).write.parquet(draft.path)

    def end_offsets(self, spark: SparkSession, topic: str) -> list[int]:
        """Return the next offset to be assigned in each partition of a published topic."""
        return _end_offsets(self._deliveries(spark, topic).head().note)

    def partition_ids(self, spark: SparkSession, topic: str) -> Sequence[int]:
        """Return the partition IDs a topic was created with, or those configured for its dump."""
        if topic in self.dumps:
            return self.dump_partitions.get(topic, ())
        return range(len(self.end_offsets(spark, topic)))

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read all records currently in the topics."""
        dump_paths, commit_logs = self._locate(spark, topics)
        dfs = [read_dump(spark, path) for path in dump_paths]
        if patterns := [log.pattern for log in commit_logs if log.head().number >= 0]:
            dfs.append(spark.read.schema(schemas.RECORD).parquet(*patterns))
        return reduce(DataFrame.union, dfs or [empty_dataframe(spark, schemas.RECORD)])

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        start: StartAt,
        checkpoint: str,
        *,
        any_order: bool = False,
    ) -> DataFrame:
        """Read the topics as one stream. File sources cannot seek, so records before `start` are filtered out."""
        check_batch_limit(self.batch_limit, any_order)
        dump_paths, commit_logs = self._locate(spark, topics)
        streams = [stream_dump(spark, path, self.batch_limit) for path in dump_paths]
        streams += [
            stream_files(spark, log.pattern, schemas.RECORD, self.batch_limit)
            for log in commit_logs
        ]
        records = reduce(DataFrame.union, streams)
        offsets = self._pinned_offsets(spark, topics, start, checkpoint)
        return records if offsets is None else filter_from_offsets(records, offsets)

    def _pinned_offsets(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        start: StartAt,
        checkpoint: str,
    ) -> DataFrame | None:
        """Return the checkpoint's starting offsets, persisting them on first use. None means earliest."""
        offsets_table = AppendTable(
            spark, f"{checkpoint}/start_offsets", schemas.START_OFFSET
        )
        head = offsets_table.commits.head()
        if head.number < 0 and start is StartPosition.EARLIEST:
            with offsets_table.commits.draft(head) as head:
                head.note["earliest"] = True
        elif head.number < 0:
            offsets_table.append(
                end_offsets(self.read(spark, topics))
                if start is StartPosition.LATEST
                else start
            )
        return None if head.note.get("earliest") else offsets_table.read()

    def _locate(
        self, spark: SparkSession, topics: Sequence[str]
    ) -> tuple[list[str], list[CommitLog]]:
        paths = sorted({self.dumps[topic] for topic in topics if topic in self.dumps})
        return paths, [
            self._deliveries(spark, topic)
            for topic in dict.fromkeys(topics)
            if topic not in self.dumps
        ]

    def _deliveries(self, spark: SparkSession, topic: str) -> CommitLog:
        return CommitLog(spark, f"{self.root}/{topic}")


def _end_offsets(metadata: dict) -> list[int]:
    return metadata.get("end_offsets", [0] * schemas.DEFAULT_PARTITIONS)


def _assign_partitions(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Hash each message to a topic partition, and number rows consecutively per task and topic partition."""
    partition_key = coalesce(col("msg_key").cast("binary"), "payload")
    return (
        messages.coalesce(max(1, _MAX_OFFSET_RANGES // num_partitions))
        .select(
            pmod(xxhash64(partition_key), lit(num_partitions)).alias("partition_id"),
            "msg_key",
            "payload",
            monotonically_increasing_id().alias("_row"),
        )
        .sortWithinPartitions("partition_id", "_row")
        .withColumns(
            {
                "_row": monotonically_increasing_id(),
                "_range": spark_partition_id() * num_partitions
                + col("partition_id").cast("int"),
            }
        )
    )


def _assign_offsets(
    partitioned_df: DataFrame, next_offsets: Sequence[int]
) -> tuple[Column, list[int]]:
    """Return an offset column that continues from `next_offsets`, and the updated end offsets."""
    ranges = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_row"), count("*")).collect()
    )
    next_offsets = list(next_offsets)
    offset_deltas = [0] * (ranges[-1][0] + 1 if ranges else 0)
    for range_id, first_row_id, row_count in ranges:
        partition = range_id % len(next_offsets)
        offset_deltas[range_id] = next_offsets[partition] - first_row_id
        next_offsets[partition] += row_count
    return (
        col("_row") + get(constant_array(offset_deltas, "BIGINT"), "_range"),
        next_offsets,
    )
