"""Tables maintained incrementally from the event topic: all typed events, and running aggregates per user."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, timestamp_millis

from windrow import schemas
from windrow.functions.measures import (
    Measure,
    max_measure,
    min_measure,
    merge_partial_aggregates,
    aggregate_measures,
)
from windrow.operators import decode
from windrow.operators.events import sum_and_count, filter_usable_events
from windrow.sources.commits import Batch
from windrow.sources.ingest import event_table, with_event_date
from windrow.sources.tables import AppendTable, MergeOnReadTable
from windrow.streaming.job import QuerySpec, TopicJob, fan_out

USER_STATE_SCHEMA = """user_id STRING, total DOUBLE, event_count BIGINT, first_event_at TIMESTAMP,
    latest STRUCT<event_at TIMESTAMP, partition_id BIGINT, msg_offset BIGINT, event_value DOUBLE>"""


@dataclass(frozen=True, kw_only=True)
class EventLandingJob(TopicJob):
    """Writes each valid event exactly once with its topic position, partitioned by event date regardless of age."""

    tolerates_batch_limit: ClassVar[bool] = True

    table_path: str
    topic: str = schemas.EVENT_TOPIC

    def flows(self, spark: SparkSession) -> list[QuerySpec]:
        decoded = decode.clear_valid_raw_fields(
            decode.decode_events(self._subscribe(spark, self.topic))
        )
        return [self._flow("landing", decoded, fan_out(self._land, self._set_aside))]

    def table(self, spark: SparkSession) -> AppendTable:
        """Return the event landing table."""
        return event_table(spark, self.table_path)

    def _land(self, decoded: DataFrame, batch: Batch) -> None:
        self.table(decoded.sparkSession).append(
            with_event_date(decode.filter_valid(decoded)), batch
        )


@dataclass(frozen=True, kw_only=True)
class UserStateJob(TopicJob):
    """Maintains a table of each user's event count, sum, first event time and latest event.

    The table is the job's only state, and each micro-batch writes one row per updated user. Events are never
    dropped as late and state never expires. An out-of-order event updates the count and sum without
    replacing the latest event.
    """

    tolerates_batch_limit: ClassVar[bool] = True

    table_path: str
    topic: str = schemas.EVENT_TOPIC

    def flows(self, spark: SparkSession) -> list[QuerySpec]:
        self._pin(spark, table="changes")
        decoded = decode.clear_valid_raw_fields(
            decode.decode_events(self._subscribe(spark, self.topic))
        )
        return [self._flow("state", decoded, fan_out(self._upsert, self._set_aside))]

    def table(self, spark: SparkSession) -> MergeOnReadTable:
        """Return the state table, with one `USER_STATE_SCHEMA` row per user."""
        return MergeOnReadTable(
            spark, self.table_path, USER_STATE_SCHEMA, _merge_user_states
        )

    def _upsert(self, decoded: DataFrame, batch: Batch) -> None:
        events = filter_usable_events(decode.filter_valid(decoded)).withColumn(
            "event_at", timestamp_millis("event_ms")
        )
        self.table(decoded.sparkSession).add(
            events.groupBy("user_id").agg(*aggregate_measures(_user_measures())), batch
        )


def _merge_user_states(states: DataFrame) -> DataFrame:
    return states.groupBy("user_id").agg(*merge_partial_aggregates(_user_measures()))


def _user_measures() -> dict[str, Measure]:
    return {
        **sum_and_count(),
        "first_event_at": min_measure("event_at"),
        "latest": max_measure(
            struct("event_at", "partition_id", "msg_offset", "event_value")
        ),
    }
