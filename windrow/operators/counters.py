"""Message counts for stored topics: arrival-time window counts, running counts and throughput."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    max_by,
    timestamp_millis,
    unix_micros,
    unix_millis,
)

from windrow.functions.instants import HOUR_MS, floor_to
from windrow.functions.measures import (
    count,
    max_measure,
    merge_partial_aggregates,
    total,
)
from windrow.operators.decode import decode_metrics, extract_actions
from windrow.operators.encode import count_line, metric_json
from windrow.operators.ordered import row_position, previous, scan
from windrow.operators.sessions import as_spans, merge_spans
from windrow.operators.windows import (
    STANDARD_WINDOWS,
    Session,
    WindowKind,
    explode_windows,
    measure_windows,
    with_bounds,
    with_spans,
)
from windrow.runtime import materialize
from windrow.schemas import ALL_USERS, TOTAL_MESSAGES


def activity_counts(
    records: DataFrame, windows: Sequence[WindowKind] = STANDARD_WINDOWS
) -> DataFrame:
    """Count stored records by arrival time: across all users for fixed windows, and per user for session windows.

    Only session windows need `user_id`, so the other counts never read the payload.
    """
    actions = extract_actions(records).withColumn(
        "arrived_ms", unix_millis("arrived_at")
    )

    def count_by_window(window: WindowKind) -> DataFrame:
        keyed = actions.withColumn(
            "group_key",
            col("user_id") if isinstance(window, Session) else lit(ALL_USERS),
        )
        counts = measure_windows(
            keyed, window, {"event_count": count()}, keys=["group_key"], at="arrived_ms"
        )
        return with_count_lines(with_bounds(counts), window)

    return reduce(DataFrame.union, map(count_by_window, windows))


def to_unit_counts(actions: DataFrame, windows: Sequence[WindowKind]) -> DataFrame:
    """Assign each action to its windows by `arrived_ms` with a count of 1, as input for `combine_counts`."""

    def assign_windows(window: WindowKind) -> DataFrame:
        if isinstance(window, Session):
            spans = as_spans(actions, "arrived_ms", window.gap_ms).withColumnRenamed(
                "user_id", "group_key"
            )
        else:
            spans = explode_windows(actions, window, "arrived_ms").withColumn(
                "group_key", lit(ALL_USERS)
            )
        return spans.select(
            lit(window.label).alias("window_type"),
            "group_key",
            "span_start",
            "span_end",
        )

    return with_bounds(
        reduce(DataFrame.union, map(assign_windows, windows))
    ).withColumn("event_count", lit(1))


def combine_counts(counts: DataFrame, windows: Sequence[WindowKind]) -> DataFrame:
    """Sum the counts of identical windows and of overlapping or adjacent sessions, keeping the latest `updated_on`."""
    measures = {
        "event_count": total("event_count"),
        "updated_on": max_measure("updated_on"),
    }

    def merge_window_counts(window: WindowKind) -> DataFrame:
        window_counts = with_spans(counts.filter(col("window_type") == window.label))
        if isinstance(window, Session):
            merged = merge_spans(window_counts, ["group_key"], window.gap_ms, measures)
        else:
            merged = window_counts.groupBy("group_key", "span_start", "span_end").agg(
                *merge_partial_aggregates(measures)
            )
        return with_count_lines(with_bounds(merged), window)

    return reduce(DataFrame.unionByName, map(merge_window_counts, windows))


def with_count_lines(counts: DataFrame, window: WindowKind) -> DataFrame:
    """Add the `window_type` and the summary `line` to rows with a `group_key` and an `event_count`."""
    line = count_line(window, "group_key", "event_count")
    return counts.select(
        lit(window.label).alias("window_type"), "*", line.alias("line")
    )


def running_message_count(records: DataFrame) -> DataFrame:
    """Add `message_count`, the 1-based row number in arrival order, and the corresponding JSON metric `message`."""
    with_arrival_us = records.withColumn("_arrived_us", unix_micros("arrived_at"))
    numbered = scan(
        with_arrival_us,
        [],
        ["_arrived_us", "partition_id", "msg_offset"],
        message_count=row_position(),
    )
    return numbered.drop("_arrived_us").withColumn(
        "message", metric_json("message_count", "arrived_at")
    )


def hourly_throughput(records: DataFrame, metric: str = TOTAL_MESSAGES) -> DataFrame:
    """Compute a counter metric's increase per topic partition and hour, and how often it decreased or was unchanged."""
    readings = materialize(
        decode_metrics(records)
        .filter((col("metric") == metric) & (col("message_count") >= 0))
        .select("partition_id", "msg_offset", "arrived_at", "message_count")
    )
    delta = col("message_count") - col("earlier_count")
    hour_start = timestamp_millis(floor_to(unix_millis("arrived_at"), HOUR_MS))
    return (
        scan(
            readings,
            ["partition_id"],
            ["msg_offset"],
            earlier_count=previous("message_count"),
        )
        .groupBy("partition_id", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("reading_count"),
            F.sum(greatest(delta, lit(0))).alias("increase"),
            count_if(delta < 0).alias("fallbacks"),
            count_if(delta == 0).alias("repeats"),
            max_by("message_count", "msg_offset").alias("last_count"),
        )
    )
