"""Tumbling, sliding and session windows for batch and streaming DataFrames.

Times are floored to milliseconds. Fixed windows align to the epoch, window ends are exclusive,
and empty windows produce no output.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    day,
    explode,
    from_utc_timestamp,
    lead,
    lit,
    make_timestamp,
    month,
    sequence,
    session_window,
    timestamp_millis,
    unix_millis,
    when,
    year,
)

from windrow.functions.instants import floor_to, to_interval_string, to_millis, utc_date
from windrow.functions.measures import Measure, aggregate_measures
from windrow.operators import stream_time
from windrow.operators.sessions import attach_sessions, sessionize
from windrow.runtime import get_parallelism

DEFAULT_DELAY = timedelta(seconds=2)

# Up to this many windows per row, copying the row into each is cheaper than a second shuffle.
_MAX_COPIES = 4


@dataclass(frozen=True)
class Sliding:
    """Windows of length `size` that start every `slide`."""

    size: timedelta = timedelta(seconds=10)
    slide: timedelta = timedelta(seconds=5)
    label: ClassVar[str] = "Sliding"

    def __post_init__(self):
        if self.slide_ms > self.size_ms:
            raise ValueError("a window can't slide by more than its size")

    @property
    def size_ms(self) -> int:
        return to_millis(self.size)

    @property
    def slide_ms(self) -> int:
        return to_millis(self.slide)


@dataclass(frozen=True)
class Tumbling:
    """Contiguous, non-overlapping windows of length `size`."""

    size: timedelta = timedelta(seconds=10)
    label: ClassVar[str] = "Tumbling"

    def __post_init__(self):
        to_millis(self.size)

    @property
    def size_ms(self) -> int:
        return to_millis(self.size)

    @property
    def slide_ms(self) -> int:
        return self.size_ms


@dataclass(frozen=True)
class Session:
    """Per-key windows of rows at most `gap` apart, starting at the first row and ending `gap` after the last."""

    gap: timedelta = timedelta(seconds=30)
    label: ClassVar[str] = "Session"

    def __post_init__(self):
        to_millis(self.gap)

    @property
    def gap_ms(self) -> int:
        return to_millis(self.gap)


WindowKind = Tumbling | Sliding | Session
TUMBLING, SLIDING, SESSION = STANDARD_WINDOWS = (Tumbling(), Sliding(), Session())


def measure_windows(
    df: DataFrame,
    window: WindowKind,
    measures: Mapping[str, Measure],
    *,
    keys: Sequence[str] = ("user_id",),
    at: str = "event_ms",
) -> DataFrame:
    """Aggregate mergeable measures per key and window of a batch DataFrame, with `span_start` and `span_end`.

    The `at` column and the bounds are epoch milliseconds; `with_bounds` converts the bounds to timestamps.
    """
    if isinstance(window, Session):
        return sessionize(df, keys, at, window.gap_ms, measures)
    windows_per_row, remainder = divmod(window.size_ms, window.slide_ms)
    if windows_per_row > _MAX_COPIES and not remainder:
        aggregated = _aggregate_sliding_panes(df, window, measures, keys, at)
    else:
        aggregated = (
            explode_windows(df, window, at)
            .groupBy(*keys, "span_start")
            .agg(*aggregate_measures(measures))
        )
    span_end = (col("span_start") + window.size_ms).alias("span_end")
    return aggregated.select(*keys, "span_start", span_end, *measures)


def aggregate_windows(
    df: DataFrame,
    window: WindowKind,
    aggregates: Sequence[Column],
    *,
    keys: Sequence[str] = ("user_id",),
    time: Column | str = "event_time",
    delay: timedelta = DEFAULT_DELAY,
) -> DataFrame:
    """Compute arbitrary batch or streaming aggregates per key and window, with `window_start` and `window_end`.

    On a stream, the watermark trails the maximum event time by `delay`. In append mode a window is emitted
    once, when the watermark reaches its end, and rows that arrive later are excluded from it.
    Streaming sessions require a key, and drop a row once the watermark has passed its event time plus the gap.
    """
    timestamped = df.withColumn("_at", unix_millis(time)).filter("_at IS NOT NULL")
    if df.isStreaming:
        return _aggregate_stream(timestamped, window, aggregates, keys, delay)
    if isinstance(window, Session):
        sessions = sessionize(timestamped, keys, "_at", window.gap_ms, measures={})
        windowed = attach_sessions(timestamped, sessions, keys, "_at", window.gap_ms)
    else:
        windowed = explode_windows(timestamped, window, "_at")
    return with_bounds(
        windowed.groupBy(*keys, "span_start", "span_end").agg(*aggregates)
    )


def explode_windows(df: DataFrame, window: Tumbling | Sliding, at: str) -> DataFrame:
    """Explode each row into one row per window that contains it, adding `span_start` and `span_end`."""
    size_ms = window.size_ms
    slide_ms = window.slide_ms
    span_start = floor_to(at, slide_ms)
    if size_ms != slide_ms:
        span_start = explode(
            sequence(
                floor_to(col(at) - size_ms, slide_ms) + slide_ms,
                span_start,
                lit(slide_ms),
            )
        )
    return df.withColumn("span_start", span_start).withColumn(
        "span_end", col("span_start") + size_ms
    )


def with_bounds(windows: DataFrame) -> DataFrame:
    """Replace `span_start` and `span_end`, where present, with the timestamps `window_start` and `window_end`."""
    bounds = {
        f"span_{bound}": timestamp_millis(f"span_{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    }
    return windows.select(*(bounds.get(name, f"`{name}`") for name in windows.columns))


def with_spans(windows: DataFrame) -> DataFrame:
    """Add `span_start` and `span_end`, the epoch milliseconds of `window_start` and `window_end`."""
    return windows.withColumns(
        {
            "span_start": unix_millis("window_start"),
            "span_end": unix_millis("window_end"),
        }
    )


def with_window_date(windows: DataFrame) -> DataFrame:
    """Add `window_date`, the UTC date of `window_start`, used to partition window tables."""
    return windows.withColumn("window_date", utc_date(unix_millis("window_start")))


def measure_local_days(
    events: DataFrame, time_zone: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate measures per user and calendar day in `time_zone`. DST transition days last 23 or 25 hours."""
    local_time = from_utc_timestamp(timestamp_millis("event_ms"), time_zone)
    local_date = utc_date(unix_millis(local_time))

    def to_local_midnight(date: Column) -> Column:
        zero = lit(0)
        return make_timestamp(
            year(date), month(date), day(date), zero, zero, zero, lit(time_zone)
        )

    return (
        events.groupBy("user_id", local_date.alias("local_date"))
        .agg(*aggregate_measures(measures))
        .select(
            "user_id",
            "local_date",
            to_local_midnight(col("local_date")).alias("window_start"),
            to_local_midnight(date_add("local_date", 1)).alias("window_end"),
            *measures,
        )
    )


def _aggregate_stream(
    timestamped: DataFrame,
    window: WindowKind,
    aggregates: Sequence[Column],
    keys: Sequence[str],
    delay: timedelta,
) -> DataFrame:
    if isinstance(window, Session):
        window_expr = session_window(
            stream_time.STREAM_TIME_COLUMN, to_interval_string(window.gap_ms)
        )
    else:
        window_expr = stream_time.window(window.size_ms, window.slide_ms)
    aggregated = (
        stream_time.with_watermark(timestamped, "_at", delay)
        .groupBy(*keys, window_expr)
        .agg(*aggregates)
    )
    window_column, *aggregate_columns = aggregated.columns[len(keys) :]
    return aggregated.select(
        *keys,
        *stream_time.window_bounds(window_column),
        *(f"`{name}`" for name in aggregate_columns),
    )


def _aggregate_sliding_panes(
    df: DataFrame,
    window: Sliding,
    measures: Mapping[str, Measure],
    keys: Sequence[str],
    at: str,
) -> DataFrame:
    """Aggregate windows much longer than their slide without shuffling a copy of each row per window.

    Rows are pre-aggregated into slide-wide panes. A window differs from the previous one only when a pane enters
    or leaves, so measures are computed at those change points and forward-filled up to the next one.
    """
    slide_ms = window.slide_ms
    overlap_ms = window.size_ms - window.slide_ms
    panes = df.groupBy(*keys, floor_to(at, slide_ms).alias("_pane")).agg(
        *aggregate_measures(measures)
    )
    change_points = panes.selectExpr(
        "*",
        f"stack(2, _pane - {overlap_ms}, true, _pane + {slide_ms}, false) AS (_start, _enters)",
    )
    key_spec = Window.partitionBy(*keys).orderBy("_start")
    pane_frame = key_spec.rangeBetween(-overlap_ms, 0)
    window_ranges = change_points.repartition(
        get_parallelism(df.sparkSession), *keys
    ).select(
        *keys,
        "_start",
        (lead("_start").over(key_spec) - slide_ms).alias("_last_start"),
        F.max("_enters").over(pane_frame).alias("_occupied"),
        *(
            measure.aggregate(when(col("_enters"), col(name)))
            .over(pane_frame)
            .alias(name)
            for name, measure in measures.items()
        ),
    )
    return window_ranges.filter("_occupied AND _last_start >= _start").withColumn(
        "span_start", explode(sequence("_start", "_last_start", lit(slide_ms)))
    )
