"""Load raw records into typed tables, either quarantining bad records or failing fast."""

import re

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from windrow import schemas
from windrow.functions.instants import utc_date
from windrow.operators import decode
from windrow.runtime import cached, run_concurrently
from windrow.sources.tables import AppendTable


class BadRecordError(ValueError):
    """Raised when a strict load encounters an invalid record."""

    def __init__(self, partition_id: int, msg_offset: int, reason: str):
        super().__init__(decode.BAD_RECORD_MESSAGE % (partition_id, msg_offset, reason))
        self.partition_id = partition_id
        self.msg_offset = msg_offset
        self.reason = reason


def event_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of typed events and their source offsets, partitioned by UTC event date."""
    schema = f"{schemas.POSITION}, {schemas.EVENT}, event_date DATE"
    return AppendTable(spark, path, schema, "event_date")


def result_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of typed window results and their source offsets."""
    return AppendTable(spark, path, f"{schemas.POSITION}, {schemas.WINDOW_RESULT}")


def with_event_date(events: DataFrame) -> DataFrame:
    """Add `event_date`, the partition column of `event_table`."""
    return events.withColumn("event_date", utc_date(unix_millis("event_time")))


def load_events(
    records: DataFrame, target: AppendTable, quarantine: AppendTable
) -> None:
    """Decode each event once, appending valid rows to `target` and rejected rows to `quarantine`."""
    _append_or_quarantine(
        with_event_date(decode.decode_events(records)), target, quarantine
    )


def load_results(
    records: DataFrame, target: AppendTable, quarantine: AppendTable
) -> None:
    """Decode each window result once, appending valid rows to `target` and rejected rows to `quarantine`."""
    _append_or_quarantine(decode.decode_results(records), target, quarantine)


def load_events_strictly(records: DataFrame, target: AppendTable) -> None:
    """Append all events to `target` atomically, or raise `BadRecordError` on the first bad record found."""
    try:
        target.append(
            with_event_date(decode.fail_on_rejects(decode.decode_events(records)))
        )
    except SparkRuntimeException as error:
        match = re.search(
            decode.BAD_RECORD_MESSAGE % (r"(-?\d+)", r"(-?\d+)", r"(\w+)"), str(error)
        )
        if not match:
            raise
        raise BadRecordError(int(match[1]), int(match[2]), match[3]) from error


def _append_or_quarantine(
    decoded_df: DataFrame, target: AppendTable, quarantine: AppendTable
) -> None:
    with cached(decode.clear_valid_raw_fields(decoded_df)) as df:
        df.count()
        run_concurrently(
            df.sparkSession,
            lambda: target.append(decode.filter_valid(df)),
            lambda: quarantine.append(decode.filter_rejected(df)),
        )
