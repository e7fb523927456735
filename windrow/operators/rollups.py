"""Streams that aggregate twice: `usable_events` into windows, and windows into longer periods.

Each result is emitted once, when the watermark reaches its end.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    pmod,
    struct,
    timestamp_millis,
)

from windrow.functions.instants import to_millis
from windrow.functions.measures import merge_partial_aggregates, aggregate_measures
from windrow.operators import stream_time
from windrow.operators.events import sum_and_count
from windrow.operators.windows import DEFAULT_DELAY, TUMBLING, Tumbling

GRAINS = {
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
}


def roll_up(
    events: DataFrame,
    grains: Mapping[str, timedelta] = GRAINS,
    base: Tumbling = TUMBLING,
    delay: timedelta = DEFAULT_DELAY,
) -> DataFrame:
    """Per grain, user and period: the sum and count, the number of base windows, and the largest of their sums.

    Events are read and summed once, for all grains. Each grain must be a multiple of the base window.
    """
    lengths = {grain: to_millis(length) for grain, length in grains.items()}
    if any(length % base.size_ms for length in lengths.values()):
        raise ValueError("each grain must be a multiple of the base window")
    sums = (
        stream_time.with_watermark(events, "event_ms", delay)
        .groupBy("user_id", stream_time.window(base.size_ms))
        .agg(*aggregate_measures(sum_and_count()))
    )
    each_grain = array(
        *(
            struct(lit(grain), lit(length).cast("long"))
            for grain, length in lengths.items()
        )
    )
    at = stream_time.to_epoch_ms("window.start")
    # With the window's metadata, this column is the time at which the watermark closes the period.
    closes_at = stream_time.of(col("start_ms") + col("length")).alias(
        "closes_at", metadata=sums.schema["window"].metadata
    )
    periods = (
        sums.select("*", inline(each_grain).alias("grain", "length"))
        .withColumn("start_ms", at - pmod(at, "length"))
        .select("grain", "user_id", "start_ms", closes_at, "total", "event_count")
        .groupBy("grain", "user_id", "start_ms", "closes_at")
        .agg(
            *merge_partial_aggregates(sum_and_count()),
            count("*").alias("active_windows"),
            F.max("total").alias("peak_total")
        )
    )
    return periods.select(
        "grain",
        "user_id",
        timestamp_millis("start_ms").alias("window_start"),
        timestamp_millis(stream_time.to_epoch_ms("closes_at")).alias("window_end"),
        "total",
        "event_count",
        "active_windows",
        "peak_total",
    )
