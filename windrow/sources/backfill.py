"""Backfill stored window sums with recovered events, without double counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, timestamp_millis

from windrow import schemas
from windrow.functions.instants import DAY_MS, floor_to, utc_date
from windrow.functions.measures import merge_partial_aggregates, total
from windrow.operators.events import sum_and_count, filter_usable_events
from windrow.operators.sessions import as_spans, merge_spans
from windrow.operators.windows import (
    Session,
    WindowKind,
    explode_windows,
    measure_windows,
    with_bounds,
    with_spans,
    with_window_date,
)
from windrow.runtime import broadcast_if_small
from windrow.sources.commits import Batch
from windrow.sources.tables import AppendTable, UpsertTable

# `original_windows` is the number of pre-backfill archive windows merged into the row.
CORRECTED_WINDOW = f"""user_id STRING, {schemas.BOUNDS}, total DOUBLE, event_count BIGINT,
    added_events BIGINT, original_windows BIGINT, window_date DATE"""

_EVENT_DEDUP_KEYS = ["user_id", "event_time", "event_value"]
_SUM_COLUMNS = ["total", "event_count", "added_events", "original_windows"]
_ARCHIVE, _RECOVERED = "archive", "recovered"
_TIMESTAMP_SETTING = "spark.sql.parquet.outputTimestampType"


class BackfillWindowTable:
    """Per-user window sums of an event archive, stored in a date-partitioned table under `folder`.

    New recovered events are first appended to a ledger, and the table records the last ledger commit it
    applied. Reapplying an upload is therefore idempotent, even after a crash between the two writes.
    """

    def __init__(self, archive: DataFrame, folder: str, window: WindowKind):
        if (
            archive.sparkSession.conf.get(_TIMESTAMP_SETTING).upper()
            == "TIMESTAMP_MILLIS"
        ):
            raise ValueError(
                f"{_TIMESTAMP_SETTING} must keep microseconds, by which the ledger recognizes events"
            )
        self.window = window
        self.table = UpsertTable(
            archive.sparkSession, f"{folder}/windows", CORRECTED_WINDOW, "window_date"
        )
        self.ledger = AppendTable(
            archive.sparkSession, f"{folder}/recovered", schemas.EVENT
        )
        self._archive = filter_usable_events(archive)

    def build(self) -> None:
        """Write the initial window sums from the archive, unless they are already committed."""
        batch = Batch(_ARCHIVE, 0)
        if not self.table.commits.head().includes(batch):
            sums = measure_windows(self._archive, self.window, sum_and_count())
            windows = sums.withColumns(
                {"added_events": lit(0), "original_windows": lit(1)}
            )
            self.table.rewrite(
                [], lambda _: with_window_date(with_bounds(windows)), batch
            )

    def apply(self, upload: DataFrame) -> None:
        """Merge uploaded events into the window sums, deduplicating against the archive and earlier uploads."""
        self.build()
        self.ledger.append(self._unseen(filter_usable_events(upload)))
        last_applied_commit = self.table.commits.head().last_batch(_RECOVERED)
        changes = self._as_windows(
            filter_usable_events(self.ledger.read(after_commit=last_applied_commit))
        )
        self.table.rewrite(
            self._touched_dates(changes),
            lambda existing: self._combine(
                with_spans(existing).select(*changes.columns).union(changes)
            ),
            Batch(_RECOVERED, self.ledger.commits.head().number),
        )

    def _unseen(self, upload: DataFrame) -> DataFrame:
        """Return the distinct uploaded events that are in neither the archive nor the ledger.

        The archive is scanned only for the upload's time range, and a small upload is broadcast to avoid shuffling it.
        """
        start_ms, end_ms = upload.agg(F.min("event_ms"), F.max("event_ms") + 1).first()
        in_time_range = col("event_time").between(
            *(timestamp_millis(lit(ms)) for ms in (start_ms, end_ms))
        )
        incoming = upload.select(*_EVENT_DEDUP_KEYS)
        existing = (
            self._archive.select(*_EVENT_DEDUP_KEYS)
            .union(self.ledger.read())
            .filter(in_time_range)
        )
        duplicates = existing.join(
            broadcast_if_small(incoming.distinct()), _EVENT_DEDUP_KEYS, "semi"
        )
        return (
            incoming.unionByName(
                duplicates.withColumn("is_known", lit(True)), allowMissingColumns=True
            )
            .groupBy(*_EVENT_DEDUP_KEYS)
            .agg(count("is_known").alias("known_copies"))
            .filter("known_copies = 0")
        )

    def _as_windows(self, events: DataFrame) -> DataFrame:
        """Convert each recovered event into a single-event partial aggregate for each of its windows."""
        if isinstance(self.window, Session):
            spans = as_spans(events, "event_ms", self.window.gap_ms)
        else:
            spans = explode_windows(events, self.window, "event_ms")
        sum_exprs = [
            "event_value AS total",
            "1 AS event_count",
            "1 AS added_events",
            "0 AS original_windows",
        ]
        return spans.selectExpr("user_id", "span_start", "span_end", *sum_exprs)

    def _touched_dates(self, changes: DataFrame) -> list[str]:
        """Return the date partitions affected by `changes`, including those of stored sessions on overlapping days."""
        affected = changes.withColumn("window_date", utc_date("span_start"))
        if isinstance(self.window, Session):
            changed_days = _days_covered(affected)
            existing_days = _days_covered(with_spans(self.table.read()))
            affected = existing_days.join(changed_days, "day", "semi").unionByName(
                changed_days
            )
        return self.table.partitions_of(affected)

    def _combine(self, windows: DataFrame) -> DataFrame:
        """Sum partial aggregates per user and window, or merge overlapping and adjacent sessions."""
        sums = {name: total(name) for name in _SUM_COLUMNS}
        if isinstance(self.window, Session):
            combined = merge_spans(windows, ["user_id"], self.window.gap_ms, sums)
        else:
            combined = windows.groupBy("user_id", "span_start", "span_end").agg(
                *merge_partial_aggregates(sums)
            )
        return with_window_date(with_bounds(combined))


def _days_covered(sessions: DataFrame) -> DataFrame:
    days = sequence(floor_to("span_start", DAY_MS), "span_end", lit(DAY_MS))
    return sessions.select("window_date", explode(days).alias("day")).distinct()
