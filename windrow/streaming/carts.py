"""Abandoned cart alerts for sessions that time out with unpaid items."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct

from windrow import schemas
from windrow.functions.measures import max_measure
from windrow.operators.actions import (
    ACTION_ORDER,
    ACTION_POSITION_SCHEMA,
    ADD_TO_CART,
    PAY,
    position_if_action,
)
from windrow.operators.decode import filter_known_users, extract_timed_actions
from windrow.operators.sessions import (
    as_spans,
    attach_sessions,
    has_closed,
    merge_spans,
)
from windrow.operators.windows import SESSION, Session, with_bounds
from windrow.runtime import cached, run_concurrently
from windrow.sources.commits import Batch
from windrow.sources.tables import AppendTable
from windrow.streaming.carried import MicroBatchState
from windrow.streaming.clocks import ProcessingTimeJob
from windrow.streaming.job import QuerySpec, fan_out

CART_ALERT_SCHEMA = (
    f"user_id STRING, {schemas.BOUNDS}, unpaid_adds BIGINT, last_action STRING"
)

# A partial session with the positions of its last record, its last payment and, optionally, one add-to-cart action.
_PARTIAL_SESSION_SCHEMA = f"""user_id STRING, span_start BIGINT, span_end BIGINT, last STRUCT<{ACTION_POSITION_SCHEMA}, action STRING>,
    paid STRUCT<{ACTION_POSITION_SCHEMA}>, added STRUCT<{ACTION_POSITION_SCHEMA}>"""


@dataclass(frozen=True, kw_only=True)
class AbandonedCartsJob(ProcessingTimeJob):
    """Writes an alert when a session times out with add-to-cart actions that have no subsequent payment.

    A session times out only once every partition has advanced past it, so payments in lagging partitions still
    count. State between micro-batches holds one row per open session and one per unpaid add-to-cart action.
    """

    table_path: str
    topic: str = schemas.TEXT_TOPIC
    window: Session = SESSION

    def flows(self, spark: SparkSession) -> list[QuerySpec]:
        self._pin(spark, window=self.window)
        state = MicroBatchState(
            spark, f"{self.checkpoint}/open_sessions", _PARTIAL_SESSION_SCHEMA
        )
        actions = extract_timed_actions(
            self._clocked(self._subscribe(spark, self.topic))
        )
        return [
            self._flow(
                "carts",
                actions.withColumn("topic", lit(self.topic)),
                partial(self._advance, state),
            )
        ]

    def table(self, spark: SparkSession) -> AppendTable:
        """Return the table of abandoned cart alerts."""
        return AppendTable(spark, self.table_path, CART_ALERT_SCHEMA)

    def _advance(
        self, state: MicroBatchState, actions: DataFrame, batch: Batch
    ) -> None:
        """Merge a micro-batch into the open sessions, alert on those that time out, and save the rest as state."""
        spark = actions.sparkSession
        gap_ms = self.window.gap_ms
        previous_spans, previous_watermark = state.before(batch)
        new_spans = as_spans(
            filter_known_users(actions), "arrived_ms", gap_ms
        ).withColumns(
            {
                "last": struct(*ACTION_ORDER, "action"),
                "paid": position_if_action(PAY),
                "added": position_if_action(ADD_TO_CART),
            }
        )
        spans = new_spans.select(*state.columns).union(previous_spans)
        sessions = merge_spans(
            spans,
            ["user_id"],
            gap_ms,
            {"last": max_measure("last"), "paid": max_measure("paid")},
        )
        cart_adds = spans.filter("added IS NOT NULL").select(
            "user_id", "added", "added.arrived_ms"
        )
        sessionized_adds = attach_sessions(
            cart_adds, sessions, ["user_id"], "arrived_ms", gap_ms
        )
        unpaid_adds = sessionized_adds.filter("paid IS NULL OR added > paid")

        with cached(sessions), cached(unpaid_adds):
            watermark = self._settled_time(previous_watermark, actions, self.topic)
            is_closed = has_closed(watermark.at_ms)
            alerts = (
                unpaid_adds.filter(is_closed)
                .groupBy(
                    "user_id",
                    "span_start",
                    "span_end",
                    col("last.action").alias("last_action"),
                )
                .agg(count("*").alias("unpaid_adds"))
            )
            next_state = sessions.unionByName(
                unpaid_adds, allowMissingColumns=True
            ).filter(~is_closed)
            run_concurrently(
                spark,
                lambda: fan_out(self.table(spark).append)(with_bounds(alerts), batch),
                lambda: state.save(next_state, watermark, batch),
            )
