"""Watermark analysis of stored events: late events, dropped data and window close latency.

A micro-batch job advances its watermark between batches. These reports model the strictest case, where
the watermark advances after every record, and compute it as a running maximum in arrival order.
They expect the output of `filter_usable_events`, including `record_id` and `arrived_ms`.
"""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from windrow.functions.instants import SECOND_MS, floor_to, to_millis
from windrow.functions.measures import max_measure, min_measure, total
from windrow.operators.ordered import (
    before,
    exact_quantiles,
    reverse_cumulative,
    scan,
    cumulative,
)
from windrow.operators.sessions import sessionize
from windrow.operators.windows import (
    DEFAULT_DELAY,
    SLIDING,
    TUMBLING,
    Sliding,
    Tumbling,
)
from windrow.runtime import materialize

ARRIVAL_ORDER = ["arrived_ms", "record_id"]
CANDIDATE_DELAY_SECONDS = (0, 1, 2, 5, 10, 30, 60, 300, 3600)

# Sentinel below any event time, with room to subtract a delay without overflow.
_NO_WATERMARK_MS = -(2**62)


def with_max_prior_event_time(events: DataFrame) -> DataFrame:
    """Add `high_ms`, the maximum event time among earlier arrivals (null for the first event)."""
    return scan(events, [], ARRIVAL_ORDER, high_ms=before(max_measure("event_ms")))


def late_events(
    events: DataFrame,
    delay: timedelta = DEFAULT_DELAY,
    tumbling: Tumbling = TUMBLING,
    sliding: Sliding = SLIDING,
) -> DataFrame:
    """Return events behind the watermark, with their lateness and how many of their windows had closed."""
    watermark = col("high_ms") - to_millis(delay, allow_zero=True)
    size_ms = sliding.size_ms
    slide_ms = sliding.slide_ms
    last_closed_start = floor_to(least(watermark - size_ms, col("event_ms")), slide_ms)
    closed_window_count = (
        last_closed_start - floor_to(col("event_ms") - size_ms, slide_ms)
    ) / slide_ms
    return (
        with_max_prior_event_time(events)
        .filter(col("event_ms") < watermark)
        .withColumns(
            {
                "watermark_at": timestamp_millis(watermark),
                "behind_ms": watermark - col("event_ms"),
                "tumbling_dropped": _window_end_ms(tumbling) <= watermark,
                "sliding_dropped": closed_window_count.cast("int"),
            }
        )
    )


def sums_with_min_partition_watermark(
    events: DataFrame, window: Tumbling = TUMBLING, delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """Compute sums for closed tumbling windows, using the minimum of the per-partition watermarks.

    At any arrival, each partition's watermark is the one its next event will see, or its final watermark
    if it has no more events. Watermarks never decrease, so the slowest partition's watermark follows from
    the minimum seen by all remaining events. This takes two scans regardless of the partition count.
    """
    projected = events.select(
        "user_id", "event_ms", "event_value", "partition_id", *ARRIVAL_ORDER
    )
    with_prior_max = materialize(
        scan(
            projected,
            ["partition_id"],
            ARRIVAL_ORDER,
            found_ms=before(max_measure("event_ms")),
        )
    )
    prior_max_ms = coalesce("found_ms", lit(_NO_WATERMARK_MS))
    min_final_ms = (
        events.groupBy("partition_id")
        .agg(F.max("event_ms").alias("mark"))
        .agg(F.min("mark"))
        .scalar()
    )
    close_threshold_ms = _window_end_ms(window) + to_millis(delay, allow_zero=True)
    is_on_time = close_threshold_ms > col("slowest_ms")
    return (
        scan(
            with_prior_max,
            [],
            ARRIVAL_ORDER,
            slowest_ms=reverse_cumulative(min_measure(prior_max_ms)),
        )
        .filter(close_threshold_ms <= min_final_ms)
        .groupBy("user_id", *_window_bounds(window))
        .agg(
            F.sum(when(is_on_time, col("event_value"))).alias("total"),
            count_if(is_on_time).alias("event_count"),
            count_if(~is_on_time).alias("dropped_events"),
        )
        .filter("event_count > 0")
    )


def losses_by_delay(
    events: DataFrame,
    delay_seconds: Sequence[int] = CANDIDATE_DELAY_SECONDS,
    window: Tumbling = TUMBLING,
) -> DataFrame:
    """Report dropped events, dropped value and affected tumbling windows for each candidate watermark delay."""
    delay_col = explode(lit(sorted(set(delay_seconds)))).alias("delay_seconds")
    losses = (
        with_max_prior_event_time(events)
        .select("*", delay_col)
        .filter(
            col("high_ms") - _window_end_ms(window)
            >= col("delay_seconds").cast("long") * SECOND_MS
        )
        .groupBy("delay_seconds")
        .agg(
            count("*").alias("dropped_events"),
            F.sum("event_value").alias("dropped_value"),
            count_distinct("user_id", _window_end_ms(window)).alias("affected_windows"),
        )
        .withColumn(
            "dropped_share", col("dropped_events") / events.groupBy().count().scalar()
        )
    )
    metric_cols = (
        "dropped_events",
        "dropped_value",
        "dropped_share",
        "affected_windows",
    )
    all_delays = events.sparkSession.range(1, numPartitions=1).select(delay_col)
    return all_delays.join(losses, "delay_seconds", "left").select(
        "delay_seconds", *(coalesce(name, lit(0)).alias(name) for name in metric_cols)
    )


def close_latency(
    events: DataFrame, window: Tumbling = TUMBLING, delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """For each window, return the arrival time of the first event that closes it and the latency from its end."""
    size_ms = window.size_ms
    last_closed_end = floor_to(
        col("event_ms") - to_millis(delay, allow_zero=True), size_ms
    )
    unpivoted = events.withColumns(
        {"own_end": _window_end_ms(window), "closed_end": last_closed_end}
    ).selectExpr(
        "stack(2, own_end, 1, NULL, closed_end, 0, arrived_ms) AS (end_ms, members, closer_ms)"
    )
    window_ends = materialize(
        unpivoted.groupBy("end_ms").agg(
            F.sum("members").alias("event_count"), F.min("closer_ms").alias("closer_ms")
        )
    )
    return (
        scan(
            window_ends,
            [],
            ["end_ms"],
            closed_ms=reverse_cumulative(min_measure("closer_ms")),
        )
        .filter("event_count > 0")
        .selectExpr(
            f"timestamp_millis(end_ms - {size_ms}) AS window_start",
            "timestamp_millis(end_ms) AS window_end",
            "event_count",
            "timestamp_millis(closed_ms) AS closed_at",
            "closed_ms - end_ms AS wait_ms",
        )
    )


def window_revisions(
    events: DataFrame,
    allowed_lateness: timedelta = timedelta(minutes=1),
    window: Tumbling = TUMBLING,
    delay: timedelta = DEFAULT_DELAY,
) -> DataFrame:
    """Return each window's on-time sum as revision 0, plus one revision per late event within `allowed_lateness`."""
    lateness_ms = (
        col("high_ms") - to_millis(delay, allow_zero=True) - _window_end_ms(window)
    )
    keys = ["user_id", "start_ms"]
    # On-time events get null arrival-order columns, so they aggregate into one row that sorts first.
    deltas = materialize(
        with_max_prior_event_time(events)
        .filter(
            lateness_ms.isNull()
            | (lateness_ms < to_millis(allowed_lateness, allow_zero=True))
        )
        .groupBy(
            "user_id",
            floor_to("event_ms", window.size_ms).alias("start_ms"),
            *(when(lateness_ms >= 0, col(name)).alias(name) for name in ARRIVAL_ORDER),
        )
        .agg(F.sum("event_value").alias("step"))
    )
    late_count = total(col("record_id").isNotNull().cast("long"))
    return scan(
        deltas,
        keys,
        ARRIVAL_ORDER,
        revision=cumulative(late_count),
        total=cumulative(total("step")),
    ).select(
        "user_id",
        timestamp_millis("start_ms").alias("window_start"),
        "revision",
        "total",
        "record_id",
    )


def find_watermark_jump_events(
    events: DataFrame,
    tolerance: timedelta = timedelta(minutes=1),
    window: Tumbling = TUMBLING,
    delay: timedelta = DEFAULT_DELAY,
) -> DataFrame:
    """Find future-dated events that advanced the watermark, with the resulting dropped event count and value.

    An event is future-dated if its event time is more than `tolerance` after its arrival time.
    """
    # Break event-time ties in favour of the earlier arrival.
    candidate = expr(
        "struct(event_ms, -arrived_ms AS earliness, ~record_id AS precedence, record_id, user_id)"
    )
    with_prior_max = scan(
        events, [], ARRIVAL_ORDER, holder=before(max_measure(candidate))
    )
    is_dropped = _window_end_ms(window) <= col("holder.event_ms") - to_millis(
        delay, allow_zero=True
    )
    return (
        with_prior_max.withColumn("leader", greatest("holder", candidate))
        .withColumn("ahead_ms", expr("leader.event_ms + leader.earliness"))
        .filter(col("ahead_ms") > to_millis(tolerance, allow_zero=True))
        .groupBy("leader.record_id", "leader.user_id", "ahead_ms")
        .agg(
            count_if(is_dropped).alias("dropped_events"),
            F.sum(when(is_dropped, col("event_value")).otherwise(0.0)).alias(
                "dropped_value"
            ),
        )
    )


def find_partition_idle_periods(
    records: DataFrame, idle_threshold: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Find partition idle periods over `idle_threshold` and count the records other partitions received meanwhile."""
    gap_ms = to_millis(idle_threshold)
    arrivals = records.select("partition_id", unix_millis("arrived_at").alias("at_ms"))
    arrival_counts = materialize(
        arrivals.groupBy("at_ms").agg(count("*").alias("records"))
    )
    resumed_ms = lead("span_start").over(
        Window.partitionBy("partition_id").orderBy("span_start")
    )
    idle_periods = (
        sessionize(arrivals, ["partition_id"], "at_ms", gap_ms, {})
        .select(
            "partition_id",
            (col("span_end") - gap_ms).alias("from_ms"),
            resumed_ms.alias("resumed_ms"),
        )
        .withColumn(
            "until_ms",
            coalesce("resumed_ms", arrival_counts.agg(F.max("at_ms")).scalar()),
        )
        .filter(col("until_ms") - col("from_ms") > gap_ms)
    )
    period_bounds = idle_periods.withColumn(
        "at_ms", explode(array("from_ms", "until_ms"))
    )
    running_counts = scan(
        arrival_counts, [], ["at_ms"], so_far=cumulative(total("records"))
    )
    return (
        period_bounds.join(running_counts, "at_ms")
        .groupBy(*idle_periods.columns)
        .agg(
            expr(
                "sum(IF(at_ms = until_ms, so_far - records, -so_far)) AS waiting_records"
            )
        )
        .filter("waiting_records > 0")
        .selectExpr(
            "partition_id",
            "timestamp_millis(from_ms) AS silent_from",
            "timestamp_millis(until_ms) AS silent_until",
            "until_ms - from_ms AS silent_ms",
            "waiting_records",
            "resumed_ms IS NOT NULL AS resumed",
        )
    )


def sender_delays(
    events: DataFrame, allowed_delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """Compute exact quantiles of event-to-arrival delay per user, and check the median against `allowed_delay`."""
    quantiles = exact_quantiles(
        events.withColumn("delay_ms", col("arrived_ms") - col("event_ms")),
        ["user_id"],
        "delay_ms",
        min_delay_ms=Fraction(0),
        median_delay_ms=Fraction("0.5"),
        p95_delay_ms=Fraction("0.95"),
        max_delay_ms=Fraction(1),
    )
    median = col("median_delay_ms")
    status = (
        when(median < 0, "ahead")
        .when(median > to_millis(allowed_delay, allow_zero=True), "behind")
        .otherwise("ok")
    )
    return quantiles.withColumnRenamed("row_count", "event_count").withColumn(
        "verdict", status
    )


def counts_by_event_and_arrival_time(
    events: DataFrame, window: Tumbling = TUMBLING
) -> DataFrame:
    """Count the events in each window by event time, by arrival time, and by both."""
    window_starts = events.select(
        floor_to("event_ms", window.size_ms).alias("sent"),
        floor_to("arrived_ms", window.size_ms).alias("received"),
    )
    return (
        window_starts.withColumn(
            "start", explode(array_distinct(array("sent", "received")))
        )
        .groupBy(timestamp_millis("start").alias("window_start"))
        .agg(
            expr("count_if(start = sent) AS by_event_time"),
            expr("count_if(start = received) AS by_arrival"),
            expr("count_if(sent = received) AS in_both"),
        )
    )


def _window_end_ms(window: Tumbling) -> Column:
    return floor_to("event_ms", window.size_ms) + window.size_ms


def _window_bounds(window: Tumbling) -> list[Column]:
    return [
        timestamp_millis(floor_to("event_ms", window.size_ms)).alias("window_start"),
        timestamp_millis(_window_end_ms(window)).alias("window_end"),
    ]
