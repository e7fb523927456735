"""Timestamp arithmetic and formatting.

Timestamps are handled as epoch milliseconds or microseconds, so results never depend on the
session or system time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    replace,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Valid range for payload timestamps: years 1 through 9999.
FIRST_MS = -62_135_596_800_000
END_MS = 253_402_300_800_000


def to_millis(duration: timedelta, *, allow_zero: bool = False) -> int:
    """Convert a duration to milliseconds, requiring a positive whole number (or zero if `allow_zero`)."""
    duration_ms, remainder = divmod(duration, timedelta(milliseconds=1))
    if remainder or duration_ms < (0 if allow_zero else 1):
        raise ValueError(
            f"a duration must be a positive whole number of milliseconds, not {duration}"
        )
    return duration_ms


def to_interval_string(duration_ms: int) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration_ms} milliseconds"


def format_duration(duration_ms: int) -> str:
    """Format a duration as a human-readable string, such as '10s' or '250ms'."""
    return (
        f"{duration_ms}ms"
        if duration_ms % SECOND_MS
        else f"{duration_ms // SECOND_MS}s"
    )


def floor_to(epoch_time: Column | str, width: int) -> Column:
    """Round `epoch_time` down to a multiple of `width`, including negative (pre-1970) values."""
    epoch_time = col(epoch_time) if isinstance(epoch_time, str) else epoch_time
    return epoch_time - pmod(epoch_time, lit(width))


def utc_date(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date((floor_to(epoch_ms, DAY_MS) / DAY_MS).cast("int"))


def utc_text(instant: str, *, separator: str = "T", suffix: str = "Z") -> Column:
    """Format the named timestamp column in UTC with the shortest lossless fraction (0, 3 or 6 digits)."""
    micros = f"unix_micros(`{instant}`)"
    utc_string = f"CAST(TIMESTAMP_NTZ'1970-01-01' + INTERVAL '0.000001' SECOND * {micros} AS STRING)"
    width = f"CASE WHEN {micros} % 1000000 = 0 THEN 19 WHEN {micros} % 1000 = 0 THEN 23 ELSE 26 END"
    padded = expr(f"rpad({utc_string}, {width}, '0')")
    return concat(replace(padded, lit(" "), lit(separator)), lit(suffix))


def epoch_seconds_text(instant: str) -> Column:
    """Format the named timestamp column as epoch seconds with nine decimal places."""
    micros = f"unix_micros(`{instant}`)"
    return expr(
        f"""concat(IF({micros} < 0, '-', ''), CAST(abs({micros}) DIV 1000000 AS STRING), '.',
                   lpad(CAST(abs({micros}) % 1000000 AS STRING), 6, '0'), '000')"""
    )
