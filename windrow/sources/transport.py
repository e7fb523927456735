"""The message transport interface and starting positions for readers."""

from collections.abc import Sequence
from enum import Enum
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from windrow.schemas import DEFAULT_PARTITIONS
from windrow.sources.commits import Batch


class StartPosition(Enum):
    """Whether to start reading from a topic's earliest or latest offsets."""

    EARLIEST = "earliest"
    LATEST = "latest"


# Explicit offsets are `schemas.START_OFFSET` rows. Unlisted partitions are read from the earliest offset.
StartAt = StartPosition | DataFrame


class Transport(Protocol):
    """Interface for reading and writing topics of `schemas.RECORD` rows.

    Without a `batch_limit`, each micro-batch reads all records that have arrived since the previous one.
    """

    batch_limit: int | None

    def create_topic(
        self, spark: SparkSession, topic: str, partitions: int = DEFAULT_PARTITIONS
    ) -> None:
        """Create a topic if it does not exist."""

    def publish(
        self, messages: DataFrame, topic: str, batch: Batch | None = None
    ) -> None:
        """Append `msg_key` and `payload` rows, partitioned by key, and block until all are written."""

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read all records currently in the topics."""

    def partition_ids(self, spark: SparkSession, topic: str) -> Sequence[int]:
        """Return the IDs of a topic's known partitions, including empty ones."""

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        start: StartAt,
        checkpoint: str,
        *,
        any_order: bool = False
    ) -> DataFrame:
        """Read the topics as one stream. `start` is pinned the first time `checkpoint` is used.

        A `batch_limit` is rejected unless the reader sets `any_order` to accept out-of-order records.
        """


def check_batch_limit(batch_limit: int | None, any_order: bool) -> None:
    """Reject a batch limit unless the reader accepts out-of-order records.

    A limit splits a backlog regardless of timestamps, so the first batch would make the remaining records late.
    """
    if batch_limit and not any_order:
        raise ValueError(
            "a job that closes windows by time would lose records under a batch_limit; leave it unset"
        )
