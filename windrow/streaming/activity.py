"""Streaming job that counts messages by processing time, overall and per user session."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis

from windrow import schemas
from windrow.operators import decode
from windrow.operators.counters import combine_counts, to_unit_counts
from windrow.operators.encode import prefix_label, unparseable_line
from windrow.operators.sessions import has_closed
from windrow.operators.windows import STANDARD_WINDOWS, WindowKind
from windrow.runtime import cached, run_concurrently
from windrow.sources.commits import Batch
from windrow.sources.logs import Sink
from windrow.sources.tables import AppendTable, MergeOnReadTable
from windrow.sources.transport import StartPosition, StartAt
from windrow.streaming.carried import MicroBatchState
from windrow.streaming.clocks import ProcessingTimeJob
from windrow.streaming.job import IS_RECORD, QuerySpec, fan_out

ACTIVITY_COUNT_SCHEMA = f"""window_type STRING, group_key STRING, {schemas.BOUNDS}, event_count BIGINT, line STRING,
    updated_on DATE"""
PARSE_REPORT_SCHEMA = """partition_id BIGINT, msg_offset BIGINT, reason STRING, payload_text STRING, user_id STRING,
    action STRING, topic STRING, arrived_at TIMESTAMP"""


@dataclass(frozen=True, kw_only=True)
class ActivityCountsJob(ProcessingTimeJob):
    """Counts every record of a text topic, in fixed windows across all users and in session windows per user.

    A count is logged and stored when its window closes. Late records are never dropped: they are logged separately
    and merged into the stored window. Payloads are parsed leniently, so those without a user are counted
    under 'unknown'; they are listed in `parse_report`, and logged if they aren't valid JSON.

    `run_day` is written to `updated_on` for the windows that a run updates. It defaults to the current UTC date.
    """

    tolerates_batch_limit: ClassVar[bool] = True

    windows: Sequence[WindowKind] = STANDARD_WINDOWS
    start_at: StartAt = StartPosition.LATEST
    topic: str = schemas.TEXT_TOPIC
    log: Sink | None = None
    table_path: str | None = None
    run_day: date | None = None

    def flows(self, spark: SparkSession) -> list[QuerySpec]:
        if len({window.label for window in self.windows}) < len(self.windows):
            raise ValueError(
                "an activity job counts in at most one window of each kind"
            )
        self._pin(spark, windows=list(self.windows), state="table")
        actions = decode.audit_actions(
            self._clocked(self._subscribe(spark, self.topic))
        )
        return [
            self._flow(
                "counts", actions, partial(self._advance, self._open_counts(spark))
            )
        ]

    def table(self, spark: SparkSession) -> MergeOnReadTable:
        """Return the table of counts for closed windows."""
        path = self.table_path or f"{self.checkpoint}/counts"
        return MergeOnReadTable(
            spark,
            path,
            ACTIVITY_COUNT_SCHEMA,
            partial(combine_counts, windows=self.windows),
        )

    def all_counts(self, spark: SparkSession) -> DataFrame:
        """Return a stopped job's counts for both open and closed windows, covering every record it has read."""
        return combine_counts(
            self.table(spark).changes().union(self._open_counts(spark).read()),
            self.windows,
        )

    def parse_report(self, spark: SparkSession) -> AppendTable:
        """Return the table of records whose user or action defaulted to 'unknown', with the `reason`."""
        return AppendTable(
            spark, f"{self.checkpoint}/parse_report", PARSE_REPORT_SCHEMA
        )

    def _open_counts(self, spark: SparkSession) -> MicroBatchState:
        return MicroBatchState(
            spark, f"{self.checkpoint}/open_counts", ACTIVITY_COUNT_SCHEMA
        )

    def _advance(
        self, state: MicroBatchState, actions: DataFrame, batch: Batch
    ) -> None:
        """Merge a micro-batch into the open counts, emit closed windows, and save the rest as state."""
        spark = actions.sparkSession
        open_counts, previous_watermark = state.before(batch)
        watermark = self._newest_time(previous_watermark, actions)
        run_date = lit(self.run_day or datetime.now(timezone.utc).date())
        new_counts = to_unit_counts(actions.filter(IS_RECORD), self.windows).withColumn(
            "updated_on", run_date
        )
        parse_errors = actions.filter("reason = 'unparseable'").select(
            unparseable_line().alias("line")
        )

        with cached(
            combine_counts(
                new_counts.unionByName(open_counts.drop("line")), self.windows
            )
        ) as counts:
            is_closed = has_closed(watermark.at_ms, end=unix_millis("window_end"))
            lines = counts.filter(is_closed).select(
                prefix_label(col("window_type"), col("line")).alias("line")
            )
            run_concurrently(
                spark,
                lambda: fan_out(self.table(spark).add)(counts.filter(is_closed), batch),
                lambda: fan_out(self._logger(self.log))(
                    lines.union(parse_errors), batch
                ),
                lambda: fan_out(self.parse_report(spark).append)(
                    decode.filter_rejected(actions.filter(IS_RECORD)), batch
                ),
                lambda: state.save(counts.filter(~is_closed), watermark, batch),
            )
