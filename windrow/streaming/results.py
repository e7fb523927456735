"""Result topic consumers that write a validated report and a table of each window's current value."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from windrow import schemas
from windrow.operators import decode
from windrow.operators.encode import reject_line, report_line, result_report
from windrow.operators.results import latest_results
from windrow.sources.commits import Batch
from windrow.sources.logs import Sink
from windrow.sources.tables import AppendTable, MergeOnReadTable
from windrow.streaming.job import QuerySpec, TopicJob, fan_out

REPORT = f"{schemas.POSITION}, {schemas.WINDOW_RESULT}, value_text STRING, window_text STRING"
CURRENT_RESULT_SCHEMA = f"{schemas.WINDOW_RESULT}, {schemas.POSITION}"


@dataclass(frozen=True, kw_only=True)
class ResultFeedJob(TopicJob):
    """Consumes multiple result topics as one stream and writes a single report. Invalid payloads never fail the job.

    The report stores each result's typed fields alongside their formatted text. Every record, valid or
    rejected, produces a log line, which is also forwarded to `log`.
    """

    tolerates_batch_limit: ClassVar[bool] = True

    report_path: str
    topics: Sequence[str] = tuple(schemas.RESULT_TOPICS.values())
    log: Sink | None = None

    def flows(self, spark: SparkSession) -> list[QuerySpec]:
        records = self._subscribe(spark, *self.topics).filter(
            col("topic").isin(*self.topics)
        )
        decoded = result_report(
            decode.clear_valid_raw_fields(decode.decode_results(records))
        )
        return [
            self._flow(
                "feed", decoded, fan_out(self._report, self._log, self._set_aside)
            )
        ]

    def report(self, spark: SparkSession) -> AppendTable:
        """Return the report table of valid results."""
        return AppendTable(spark, self.report_path, REPORT)

    def _report(self, decoded: DataFrame, batch: Batch) -> None:
        self.report(decoded.sparkSession).append(decode.filter_valid(decoded), batch)

    def _log(self, decoded: DataFrame, batch: Batch) -> None:
        line = when(col("reason").isNull(), report_line()).otherwise(
            reject_line(decode.repaired_text())
        )
        self._logger(self.log)(decoded.withColumn("line", line), batch)


@dataclass(frozen=True, kw_only=True)
class CurrentResultsJob(TopicJob):
    """Upserts the most recently delivered value of each result into a table.

    Each row stores its source record's position, so redelivery and replay are idempotent.
    """

    tolerates_batch_limit: ClassVar[bool] = True

    table_path: str
    topics: Sequence[str] = tuple(schemas.RESULT_TOPICS.values())

    def flows(self, spark: SparkSession) -> list[QuerySpec]:
        self._pin(spark, table="changes")
        decoded = decode.clear_valid_raw_fields(
            decode.decode_results(self._subscribe(spark, *self.topics))
        )
        return [self._flow("upsert", decoded, fan_out(self._upsert, self._set_aside))]

    def table(self, spark: SparkSession) -> MergeOnReadTable:
        """Return the current results table, with one `CURRENT_RESULT_SCHEMA` row per result."""
        return MergeOnReadTable(
            spark, self.table_path, CURRENT_RESULT_SCHEMA, latest_results
        )

    def _upsert(self, decoded: DataFrame, batch: Batch) -> None:
        self.table(decoded.sparkSession).add(
            latest_results(decode.filter_valid(decoded)), batch
        )
