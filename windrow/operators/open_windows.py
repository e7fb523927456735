"""Incrementally aggregate a batch of events into per-user sums for open windows.

Open window state follows `OPEN_SUM_SCHEMA`. `watermark_ms` is the watermark before the batch, in epoch
milliseconds, or None if there is no watermark yet.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from windrow.functions.instants import floor_to
from windrow.functions.measures import merge_partial_aggregates, total
from windrow.operators.sessions import (
    as_spans,
    attach_sessions,
    has_closed,
    merge_spans,
)
from windrow.operators.windows import Session, WindowKind, explode_windows

OPEN_SUM_SCHEMA = "user_id STRING, span_start BIGINT, span_end BIGINT, total DOUBLE"


def add_events(
    open_sums: DataFrame, events: DataFrame, window: WindowKind
) -> DataFrame:
    """Merge the output of `filter_usable_events` into the open window sums.

    The result still includes windows that contain only late events.

    Sessions are merged before checking for lateness. Spark's `session_window` checks first, so it drops
    old events that belong to a session that is still open.
    """
    measures = {"total": total("total")}
    amounts = events.withColumnRenamed("event_value", "total")
    if isinstance(window, Session):
        spans = as_spans(amounts, "event_ms", window.gap_ms).select(*open_sums.columns)
        return merge_spans(spans.union(open_sums), ["user_id"], window.gap_ms, measures)
    spans = explode_windows(amounts, window, "event_ms").select(*open_sums.columns)
    return (
        spans.union(open_sums)
        .groupBy("user_id", "span_start", "span_end")
        .agg(*merge_partial_aggregates(measures))
    )


def find_late_events(
    events: DataFrame, sums: DataFrame, window: WindowKind, watermark_ms: int | None
) -> DataFrame:
    """Return events that are too late for at least one window. `sums` is the `add_events` output for `events`."""
    if isinstance(window, Session):
        candidates = events.filter(
            has_closed(watermark_ms, col("event_ms") + window.gap_ms)
        )
        closed_sessions = sums.filter(has_closed(watermark_ms))
        return attach_sessions(
            candidates, closed_sessions, ["user_id"], "event_ms", window.gap_ms
        ).select(*events.columns)
    first_window_start = (
        floor_to(col("event_ms") - window.size_ms, window.slide_ms) + window.slide_ms
    )
    return events.filter(has_closed(watermark_ms, first_window_start + window.size_ms))
