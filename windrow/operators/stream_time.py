"""Shifted event time for stream watermarks.

Spark's watermark starts at 1970, so it would drop earlier events as late before seeing any data. Stream
time is therefore shifted exactly 2,000 years ahead of event time, as is the watermark in progress reports.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_millis, unix_millis

from windrow.functions.instants import DAY_MS, to_interval_string, to_millis

STREAM_TIME_COLUMN = "_stream_time"

_DAYS_IN_400_YEARS = 146_097
_SHIFT_MS = 5 * _DAYS_IN_400_YEARS * DAY_MS


def of(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to stream time."""
    return timestamp_millis(epoch_ms + _SHIFT_MS)


def to_epoch_ms(stream_time: Column | str) -> Column:
    """Convert stream time back to epoch milliseconds."""
    return unix_millis(stream_time) - _SHIFT_MS


def with_watermark(df: DataFrame, time_col: str, delay: timedelta) -> DataFrame:
    """Derive `STREAM_TIME_COLUMN` from the epoch milliseconds in `time_col` and watermark it with `delay`."""
    return df.withColumn(STREAM_TIME_COLUMN, of(col(time_col))).withWatermark(
        STREAM_TIME_COLUMN, to_interval_string(to_millis(delay, allow_zero=True))
    )


def window(
    size_ms: int, slide_ms: int | None = None, over: str = STREAM_TIME_COLUMN
) -> Column:
    """Return the `window` grouping column, aligned to the unshifted epoch. `over` may name a finer window column."""
    slide_ms = slide_ms or size_ms
    return F.window(
        over,
        to_interval_string(size_ms),
        to_interval_string(slide_ms),
        to_interval_string(_SHIFT_MS % slide_ms),
    )


def window_bounds(window_column: str = "window") -> list[Column]:
    """Return a window's unshifted `window_start` and `window_end` columns."""
    return [
        timestamp_millis(to_epoch_ms(f"{window_column}.{bound}")).alias(
            f"window_{bound}"
        )
        for bound in ("start", "end")
    ]
