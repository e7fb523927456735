"""Normalize typed events to a common schema with non-null `user_id`, `event_ms` and `event_value`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_millis

from windrow.functions import measures
from windrow.functions.measures import Measure
from windrow.functions.numbers import finite_or_null

IS_USABLE = "user_id IS NOT NULL AND event_time IS NOT NULL"


def filter_usable_events(events: DataFrame, *, finite: bool = False) -> DataFrame:
    """Keep events with a non-null user and event time, and add their timestamps as epoch milliseconds.

    Null values are replaced with 0. With `finite`, so are NaN and infinite values, which would otherwise
    propagate to all subsequent running aggregates and rankings.
    """
    value = finite_or_null("event_value") if finite else col("event_value")
    derived_cols = {
        "event_value": coalesce(value, lit(0.0)),
        "event_ms": unix_millis("event_time"),
    }
    if "arrived_at" in events.columns:
        derived_cols["arrived_ms"] = unix_millis("arrived_at")
    return events.filter(IS_USABLE).withColumns(derived_cols)


def sum_and_count() -> dict[str, Measure]:
    """Return the standard measures for an event window: `total` and `event_count`."""
    return {"total": measures.total("event_value"), "event_count": measures.count()}
