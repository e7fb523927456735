"""Approximate aggregations using mergeable sketches whose size doesn't grow with the number of users."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    timestamp_millis,
    unix_millis,
    xxhash64,
)

from windrow.functions.instants import DAY_MS, HOUR_MS, floor_to, utc_date
from windrow.operators import stream_time
from windrow.operators.windows import DEFAULT_DELAY, Sliding

HOURLY_SKETCH_SCHEMA = "hour_start TIMESTAMP, event_count BIGINT, users BINARY"

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

_FIRST_MONDAY_MS = 4 * DAY_MS


def active_users(
    events: DataFrame, window: Sliding, delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """Return a stream of closed windows with an exact `event_count` and estimated `active_users`.

    Each event updates one slide-wide pane. Only the pane sketches are replicated to overlapping windows.
    """
    if window.size_ms % window.slide_ms:
        raise ValueError("the window's size must be a multiple of its slide")
    watermarked = stream_time.with_watermark(events, "event_ms", delay)
    panes = watermarked.groupBy(stream_time.window(window.slide_ms)).agg(
        *_sketch_aggregates()
    )
    windows = panes.groupBy(
        stream_time.window(window.size_ms, window.slide_ms, over="window")
    ).agg(*_estimate_aggregates())
    return windows.select(*stream_time.window_bounds(), "event_count", "active_users")


def build_hourly_sketches(events: DataFrame) -> DataFrame:
    """Build one `HOURLY_SKETCH_SCHEMA` row per UTC hour of event time."""
    return events.groupBy(
        timestamp_millis(floor_to("event_ms", HOUR_MS)).alias("hour_start")
    ).agg(*_sketch_aggregates())


def estimate_users_by_period(hourly_sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches into event counts and distinct user estimates per hour, day and week (starting Monday)."""
    hour_start_ms = unix_millis("hour_start")
    period_starts = {
        "hour": hour_start_ms,
        "day": floor_to(hour_start_ms, DAY_MS),
        "week": floor_to(hour_start_ms - _FIRST_MONDAY_MS, 7 * DAY_MS)
        + _FIRST_MONDAY_MS,
    }
    periods = [
        struct(lit(grain).alias("grain"), timestamp_millis(start).alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        hourly_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(*_estimate_aggregates())
    )


def hourly_quantiles(
    window_totals: DataFrame, quantiles: Mapping[str, float], rank_error: float = 0.001
) -> DataFrame:
    """Compute hourly window counts and approximate quantiles of window totals, named by the keys of `quantiles`."""
    estimates = percentile_approx(
        "total", list(quantiles.values()), round(1 / rank_error)
    )
    return window_totals.groupBy(
        timestamp_millis(floor_to("span_start", HOUR_MS)).alias("hour_start")
    ).agg(
        count("*").alias("window_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def find_heavy_hitters(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return `day_records` and `heavy`, an array of frequent keys with estimated record counts, per arrival day.

    Every key with at least `min_share` of the day's keyed records is included, and none with less than half of
    that. The frequent-items sketch tracks enough counters to keep its error below a quarter of `min_share`.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(20 / min_share)
    daily_top_keys = (
        records.filter("msg_key IS NOT NULL")
        .groupBy(utc_date(unix_millis("arrived_at")).alias("arrival_day"))
        .agg(
            count("*").alias("day_records"),
            expr(f"approx_top_k(msg_key, {top_k}, {max_items_tracked}) AS heavy"),
        )
    )
    return daily_top_keys.withColumn(
        "heavy",
        expr(
            f"filter(heavy, key -> key.count >= {0.75 * min_share}D * day_records)"
        ).cast("ARRAY<STRUCT<msg_key STRING, estimated_records BIGINT>>"),
    )


def _sketch_aggregates() -> list[Column]:
    """Return the event count and user sketch aggregates. Ids are hashed because the sketch ignores empty strings."""
    user_sketch = hll_sketch_agg(xxhash64("user_id"), _REGISTER_BITS)
    return [count("*").alias("event_count"), user_sketch.alias("users")]


def _estimate_aggregates() -> list[Column]:
    estimated_users = hll_sketch_estimate(hll_union_agg("users"))
    return [
        F.sum("event_count").alias("event_count"),
        estimated_users.alias("active_users"),
    ]
