"""Redrive quarantined events that were rejected only for extra fields or a missing time zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from windrow import schemas
from windrow.operators.decode import decode_events
from windrow.operators.encode import event_json, to_messages
from windrow.runtime import cached
from windrow.sources.commits import Batch, CommitLog
from windrow.sources.tables import AppendTable
from windrow.sources.transport import Transport

OUTCOME_SCHEMA = f"{schemas.RECORD}, recovered BOOLEAN, {schemas.EVENT}"

_POSITION_COLUMNS = ["topic", "partition_id", "msg_offset"]


@dataclass(frozen=True)
class QuarantineRedriver:
    """Repairs quarantined events and publishes each of them once. All state is stored under `folder`.

    Each record's outcome is written to a ledger first, and events are published from the ledger, so reruns are
    safe even after a crash. The quarantine table is never modified.
    """

    transport: Transport
    folder: str
    topic: str = schemas.EVENT_TOPIC

    def run(self, quarantined_df: DataFrame) -> None:
        """Redrive every quarantined record that no previous run has attempted."""
        spark = quarantined_df.sparkSession
        ledger = self.ledger(spark)
        publish_log = CommitLog(spark, f"{self.folder}/published")
        self._publish_pending(ledger, publish_log)
        new_df = (
            quarantined_df.drop("reason")
            .dropDuplicates(_POSITION_COLUMNS)
            .join(ledger.read(), _POSITION_COLUMNS, "anti")
        )
        with cached(_repair_records(new_df)) as outcomes:
            if outcomes.count():
                ledger.append(outcomes)
        self._publish_pending(ledger, publish_log)

    def ledger(self, spark: SparkSession) -> AppendTable:
        """Return the table of attempted records: each raw record, plus its event if it was `recovered`."""
        return AppendTable(spark, f"{self.folder}/ledger", OUTCOME_SCHEMA)

    def _publish_pending(self, ledger: AppendTable, publish_log: CommitLog) -> None:
        head = publish_log.head()
        batch = Batch(self.folder, ledger.commits.head().number)
        if not head.includes(batch):
            with publish_log.draft(head, batch):
                events = ledger.read(after_commit=head.last_batch(batch.writer)).filter(
                    "recovered"
                )
                self.transport.publish(
                    to_messages(events, event_json(), col("user_id")), self.topic, batch
                )


def _repair_records(records: DataFrame) -> DataFrame:
    is_recovered = col("reason").isNull()
    event_columns = {
        name: when(is_recovered, col(name))
        for name in ("user_id", "event_time", "event_value")
    }
    return decode_events(records, repair=True).withColumns(
        {"recovered": is_recovered, **event_columns}
    )
