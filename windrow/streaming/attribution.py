"""Streaming job that joins the two input streams to attribute each event to its preceding action."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, timestamp_millis
from pyspark.sql.types import StructType

from windrow import schemas
from windrow.functions.instants import HOUR_MS, floor_to, to_millis
from windrow.operators import decode
from windrow.operators.actions import ACTION_POSITION_SCHEMA, attribute_events
from windrow.operators.events import filter_usable_events
from windrow.operators.sessions import has_closed
from windrow.runtime import broadcast_if_small, cached, run_concurrently
from windrow.sources.commits import Batch
from windrow.sources.files import FileSystemClient
from windrow.sources.tables import AppendTable, empty_dataframe
from windrow.streaming.carried import MicroBatchState
from windrow.streaming.clocks import ProcessingTimeJob
from windrow.streaming.job import QuerySpec, fan_out

ATTRIBUTED_EVENT_SCHEMA = f"partition_id BIGINT, msg_offset BIGINT, {schemas.EVENT}, action STRING, action_at TIMESTAMP"

_PENDING_EVENT_SCHEMA = "partition_id BIGINT, msg_offset BIGINT, user_id STRING, event_ms BIGINT, event_value DOUBLE"
_ACTION_HISTORY_SCHEMA = (
    f"user_id STRING, action STRING, {ACTION_POSITION_SCHEMA}, cell BIGINT, hour BIGINT"
)


@dataclass(frozen=True, kw_only=True)
class AttributionJob(ProcessingTimeJob):
    """As-of join of the event and action topics: writes each event once, with its user's latest preceding action.

    An event is buffered until every partition of the action topic has advanced past its event time. Actions are
    stored in a history table partitioned by hour, so arbitrarily late events can still be matched. Spark's
    stream-stream join would pair every event of a high-volume user with each of that user's recent actions.
    """

    table_path: str
    event_topic: str = schemas.EVENT_TOPIC
    action_topic: str = schemas.TEXT_TOPIC
    within: timedelta = timedelta(seconds=30)

    def flows(self, spark: SparkSession) -> list[QuerySpec]:
        self._pin(spark, within=self.within, history="by hour and batch")
        state = MicroBatchState(
            spark, f"{self.checkpoint}/waiting_events", _PENDING_EVENT_SCHEMA
        )
        events = decode.clear_valid_raw_fields(
            decode.decode_events(self._subscribe(spark, self.event_topic))
        )
        actions = decode.extract_timed_actions(
            self._clocked(self._subscribe(spark, self.action_topic))
        )
        union_df = events.unionByName(
            actions.withColumn("topic", lit(self.action_topic)),
            allowMissingColumns=True,
        )
        return [self._flow("join", union_df, partial(self._advance, state))]

    def table(self, spark: SparkSession) -> AppendTable:
        """Return the table of attributed events."""
        return AppendTable(spark, self.table_path, ATTRIBUTED_EVENT_SCHEMA)

    @property
    def _history(self) -> str:
        return f"{self.checkpoint}/actions"

    def _advance(
        self, state: MicroBatchState, batch_df: DataFrame, batch: Batch
    ) -> None:
        """Store a micro-batch's actions, attribute events behind the watermark, and save the rest as state."""
        spark = batch_df.sparkSession
        pending_events, previous_watermark = state.before(batch)
        decoded_df = batch_df.filter("action IS NULL")
        events = (
            filter_usable_events(decode.filter_valid(decoded_df))
            .select(*state.columns)
            .union(pending_events)
        )
        actions = self._actions_in(batch_df)

        watermark = self._settled_time(previous_watermark, batch_df, self.action_topic)
        is_ready = has_closed(watermark.at_ms, end=col("event_ms") + 1)
        with cached(self._within_reach(events.filter(is_ready))) as historical_actions:
            run_concurrently(
                spark,
                lambda: self._release(
                    events.filter(is_ready),
                    actions.unionByName(historical_actions),
                    batch,
                ),
                lambda: fan_out(self._remember, self._set_aside)(batch_df, batch),
                lambda: state.save(events.filter(~is_ready), watermark, batch),
            )

    def _actions_in(self, batch_df: DataFrame) -> DataFrame:
        bucket = floor_to("arrived_ms", to_millis(self.within))
        actions = decode.filter_known_users(
            batch_df.filter("action IS NOT NULL")
        ).withColumn("cell", bucket)
        return actions.withColumn("hour", floor_to("cell", HOUR_MS)).to(
            StructType.fromDDL(_ACTION_HISTORY_SCHEMA)
        )

    def _remember(self, batch_df: DataFrame, batch: Batch) -> None:
        """Append actions to the history. A replay may write duplicates, which don't change the latest action."""
        actions = (
            self._actions_in(batch_df)
            .withColumn("batch", lit(batch.number))
            .hint("rebalance", "hour")
        )
        actions.write.partitionBy("hour", "batch").parquet(self._history, mode="append")

    def _within_reach(self, events: DataFrame) -> DataFrame:
        """Read stored actions in each event's time bucket or the previous one, listing only their hour partitions."""
        spark = events.sparkSession
        bucket_ms = to_millis(self.within)
        fs = FileSystemClient(spark, self._history)
        event_bucket = floor_to("event_ms", bucket_ms)
        if not fs.exists(self._history):
            return empty_dataframe(spark, _ACTION_HISTORY_SCHEMA)
        buckets = events.select(
            "user_id",
            explode(array(event_bucket - bucket_ms, event_bucket)).alias("cell"),
        )
        hours = (
            buckets.groupBy(floor_to("cell", HOUR_MS))
            .agg(F.min("cell"), F.max("cell"))
            .coalesce(1)
        )
        partitions = (
            (f"{self._history}/hour={hour}", first, last)
            for hour, first, last in hours.toLocalIterator()
        )
        if not (
            existing_partitions := [
                partition for partition in partitions if fs.exists(partition[0])
            ]
        ):
            return empty_dataframe(spark, _ACTION_HISTORY_SCHEMA)
        paths, min_buckets, max_buckets = zip(*existing_partitions)
        reader = spark.read.schema(f"{_ACTION_HISTORY_SCHEMA}, batch BIGINT").option(
            "basePath", self._history
        )
        actions = (
            reader.parquet(*paths)
            .filter(col("cell").between(min(min_buckets), max(max_buckets)))
            .drop("batch")
        )
        return actions.join(
            broadcast_if_small(buckets.distinct()), ["user_id", "cell"], "semi"
        )

    def _release(self, events: DataFrame, actions: DataFrame, batch: Batch) -> None:
        if not events.isEmpty():
            timestamped_df = events.withColumn(
                "event_time", timestamp_millis("event_ms")
            )
            self.table(events.sparkSession).append(
                attribute_events(timestamped_df, actions, self.within), batch
            )
