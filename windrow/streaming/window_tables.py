"""Jobs that append closed windows to tables: custom aggregates, deduplicated sums, and rollups."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from windrow import schemas
from windrow.functions.measures import aggregate_measures
from windrow.operators import decode
from windrow.operators.events import sum_and_count, filter_usable_events
from windrow.operators.rollups import GRAINS, roll_up
from windrow.operators.sessions import has_closed
from windrow.operators.windows import (
    DEFAULT_DELAY,
    TUMBLING,
    Tumbling,
    explode_windows,
    with_bounds,
)
from windrow.runtime import cached, run_concurrently
from windrow.sources.commits import Batch
from windrow.sources.tables import AppendTable
from windrow.streaming.carried import MicroBatchState
from windrow.streaming.job import QuerySpec, Job, TopicJob, fan_out
from windrow.streaming.watermarks import MaxEventTimeRule

DISTINCT_SUM_SCHEMA = (
    f"user_id STRING, {schemas.BOUNDS}, total DOUBLE, event_count BIGINT"
)
ROLLUP_SCHEMA = f"{DISTINCT_SUM_SCHEMA}, active_windows BIGINT, peak_total DOUBLE"

_SEEN_EVENT_SCHEMA = "user_id STRING, span_start BIGINT, span_end BIGINT, event_us BIGINT, event_value DOUBLE"


@dataclass(frozen=True, kw_only=True)
class AppendJob(Job):
    """Writes any append-mode stream, such as the output of `aggregate_windows`, to a table exactly once."""

    rows: DataFrame
    table_path: str

    def flows(self, spark: SparkSession) -> list[QuerySpec]:
        return [QuerySpec("rows", self.rows, fan_out(self.table(spark).append))]

    def table(self, spark: SparkSession) -> AppendTable:
        """Return the table of rows emitted by the stream."""
        return AppendTable(
            spark, self.table_path, self.rows.schema.toNullable().toDDL()
        )


@dataclass(frozen=True, kw_only=True)
class DistinctSumJob(TopicJob):
    """Maintains a table of tumbling window sums, deduplicating events even across restarts.

    The deduplication key is the user, event time in microseconds, and value. Events stay in state until their
    window closes, after which any duplicate is dropped as late.
    """

    table_path: str
    topic: str = schemas.EVENT_TOPIC
    window: Tumbling = TUMBLING
    delay: timedelta = DEFAULT_DELAY

    def flows(self, spark: SparkSession) -> list[QuerySpec]:
        self._pin(spark, window=self.window, state="table")
        state = MicroBatchState(
            spark, f"{self.checkpoint}/seen_events", _SEEN_EVENT_SCHEMA
        )
        decoded_df = decode.clear_valid_raw_fields(
            decode.decode_events(self._subscribe(spark, self.topic))
        )
        return [self._flow("sums", decoded_df, partial(self._advance, state))]

    def table(self, spark: SparkSession) -> AppendTable:
        """Return the table of sums for closed windows."""
        return AppendTable(spark, self.table_path, DISTINCT_SUM_SCHEMA)

    def _advance(
        self, state: MicroBatchState, decoded_df: DataFrame, batch: Batch
    ) -> None:
        """Deduplicate a micro-batch against state, sum the closed windows, and save the remaining events as state."""
        spark = decoded_df.sparkSession
        seen_df, prev_watermark = state.before(batch)
        events_df = filter_usable_events(decode.filter_valid(decoded_df)).withColumn(
            "event_us", unix_micros("event_time")
        )
        watermark = MaxEventTimeRule().advance(prev_watermark, events_df, self.delay)
        on_time_df = explode_windows(events_df, self.window, "event_ms").filter(
            ~has_closed(prev_watermark.at_ms)
        )
        with cached(
            on_time_df.select(*state.columns).union(seen_df).distinct()
        ) as deduped_df:
            is_closed = has_closed(watermark.at_ms)
            closed_groups = deduped_df.filter(is_closed).groupBy(
                "user_id", "span_start", "span_end"
            )
            run_concurrently(
                spark,
                lambda: fan_out(self.table(spark).append)(
                    with_bounds(
                        closed_groups.agg(*aggregate_measures(sum_and_count()))
                    ),
                    batch,
                ),
                lambda: state.save(deduped_df.filter(~is_closed), watermark, batch),
                lambda: self._set_aside(decoded_df, batch),
            )


@dataclass(frozen=True, kw_only=True)
class RollupJob(Job):
    """Rolls up a stream from `filter_usable_events` into longer periods, with one table per grain under `folder`."""

    events: DataFrame
    folder: str
    base: Tumbling = TUMBLING
    grains: Mapping[str, timedelta] = field(default_factory=GRAINS.copy)
    delay: timedelta = DEFAULT_DELAY

    def flows(self, spark: SparkSession) -> list[QuerySpec]:
        self._pin(spark, base=self.base, grains=dict(self.grains))
        rollups_df = roll_up(self.events, self.grains, self.base, self.delay)
        return [
            QuerySpec(
                "rollup",
                rollups_df,
                fan_out(*(partial(self._store, grain) for grain in self.grains)),
            )
        ]

    def table(self, spark: SparkSession, grain: str) -> AppendTable:
        """Return the table of closed periods for `grain`."""
        return AppendTable(spark, f"{self.folder}/grain={grain}", ROLLUP_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the union of all rollup tables, with a `grain` column."""
        grain_dfs = (
            self.table(spark, grain).read().select(lit(grain).alias("grain"), "*")
            for grain in self.grains
        )
        return reduce(DataFrame.union, grain_dfs)

    def _store(self, grain: str, rollups_df: DataFrame, batch: Batch) -> None:
        self.table(rollups_df.sparkSession, grain).append(
            rollups_df.filter(col("grain") == grain), batch
        )
