"""Kafka transport built on Spark's `spark-sql-kafka-0-10` connector."""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from windrow.schemas import DEFAULT_PARTITIONS
from windrow.sources.commits import Batch
from windrow.sources.transport import StartPosition, StartAt, check_batch_limit

_EARLIEST_OFFSET = -2
_BATCH_LIMIT_OPTION = "maxOffsetsPerTrigger"


@dataclass(frozen=True)
class KafkaTransport:
    """Kafka transport with at-least-once delivery: a micro-batch replayed after a crash is sent again.

    `client` holds Kafka client properties, such as security settings. `reader` holds connector options,
    such as `failOnDataLoss`. `batch_limit` is the maximum number of records per micro-batch.
    """

    servers: str
    group_prefix: str = "windrow"
    client: Mapping[str, str] = field(default_factory=dict)
    reader: Mapping[str, str] = field(default_factory=dict)
    batch_limit: int | None = None

    def __post_init__(self):
        if _BATCH_LIMIT_OPTION.lower() in map(str.lower, self.reader):
            raise ValueError(
                f"set batch_limit in place of {_BATCH_LIMIT_OPTION}, so that jobs know about it"
            )

    def create_topic(
        self, spark: SparkSession, topic: str, partitions: int = DEFAULT_PARTITIONS
    ) -> None:
        """Create a topic with the broker's default replication factor if it does not exist."""
        java = spark._jvm.java
        kafka = spark._jvm.org.apache.kafka
        with self._admin(spark) as admin:
            if topic not in admin.listTopics().names().get():
                topic_args = (
                    java.util.Optional.of(partitions),
                    java.util.Optional.empty(),
                )
                admin.createTopics(
                    [kafka.clients.admin.NewTopic(topic, *topic_args)]
                ).all().get()

    def partitions(self, spark: SparkSession, topics: Sequence[str]) -> dict[str, int]:
        """Return the partition count of each topic."""
        with self._admin(spark) as admin:
            descriptions = admin.describeTopics(list(topics)).allTopicNames().get()
            return {topic: descriptions[topic].partitions().size() for topic in topics}

    def partition_ids(self, spark: SparkSession, topic: str) -> Sequence[int]:
        """Fetch a topic's current partition IDs from the broker."""
        return range(self.partitions(spark, [topic])[topic])

    def publish(
        self, messages: DataFrame, topic: str, batch: Batch | None = None
    ) -> None:
        """Send messages from the executors, blocking until the broker has acknowledged all of them."""
        kafka_df = messages.selectExpr(
            "CAST(msg_key AS BINARY) AS key", "payload AS value"
        )
        kafka_df.write.format("kafka").mode("append").options(
            **self.write_options(topic)
        ).save()

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read all records currently in the topics."""
        options = self.read_options(spark, topics, StartPosition.EARLIEST)
        return as_records(spark.read.format("kafka").options(**options).load())

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        start: StartAt,
        checkpoint: str,
        *,
        any_order: bool = False,
    ) -> DataFrame:
        """Read the topics as one stream. The connector stores the starting offsets in the query's checkpoint."""
        check_batch_limit(self.batch_limit, any_order)
        options = self.read_options(spark, topics, start)
        return as_records(spark.readStream.format("kafka").options(**options).load())

    def read_options(
        self, spark: SparkSession, topics: Sequence[str], start: StartAt
    ) -> dict[str, str]:
        """Build the source options. `minPartitions` splits skewed partitions by offset range to avoid stragglers."""
        return {
            **self._client_options(),
            "subscribe": ",".join(topics),
            "startingOffsets": (
                start.value
                if isinstance(start, StartPosition)
                else self._listed(spark, topics, start)
            ),
            "groupIdPrefix": self.group_prefix,
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **(
                {_BATCH_LIMIT_OPTION: str(self.batch_limit)} if self.batch_limit else {}
            ),
            **self.reader,
        }

    def write_options(self, topic: str) -> dict[str, str]:
        """Build the sink options. Writes use `acks=all` unless overridden in `client`."""
        return {"kafka.acks": "all", **self._client_options(), "topic": topic}

    def _listed(
        self, spark: SparkSession, topics: Sequence[str], offsets: DataFrame
    ) -> str:
        """Serialize offsets as the connector's `startingOffsets` JSON, which must list every partition."""
        start_offsets = defaultdict(
            lambda: _EARLIEST_OFFSET,
            {
                (row.topic, row.partition_id): row.next_offset
                for row in offsets.collect()
            },
        )
        return json.dumps(
            {
                topic: {
                    partition: start_offsets[topic, partition]
                    for partition in range(num_partitions)
                }
                for topic, num_partitions in self.partitions(spark, topics).items()
            }
        )

    def _properties(self) -> dict[str, str]:
        return {"bootstrap.servers": self.servers, **self.client}

    def _client_options(self) -> dict[str, str]:
        return {f"kafka.{name}": value for name, value in self._properties().items()}

    @contextmanager
    def _admin(self, spark: SparkSession) -> Iterator:
        admin = spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(
            self._properties()
        )
        try:
            yield admin
        finally:
            admin.close()


def as_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to `schemas.RECORD`."""
    return kafka_df.selectExpr(
        "topic",
        "CAST(`partition` AS BIGINT) AS partition_id",
        "`offset` AS msg_offset",
        "`timestamp` AS arrived_at",
        "CAST(key AS STRING) AS msg_key",
        "value AS payload",
    )
