"""Serialize typed rows as messages (`msg_key`, `payload`) and human-readable log lines."""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
)

from windrow.functions.instants import epoch_seconds_text, format_duration, utc_text
from windrow.functions.numbers import finite_or_null, format_two_decimals
from windrow.operators.windows import Session, Sliding, WindowKind
from windrow.schemas import TOTAL_MESSAGES

_KEEP_NULLS = {"ignoreNullFields": "false"}

# Log line templates. Dashboards and log searches depend on the exact wording.
TUMBLING_COUNT_LINE = "TUMBLING [{size}]: Total events = %2$s"
SLIDING_COUNT_LINE = "SLIDING [{size}/{slide}]: Total events = %2$s"
SESSION_COUNT_LINE = "SESSION [%1$s, gap={gap}]: events = %2$s"
RUNNING_COUNT_LINE = "Analytics Result: count=%s"
RESULT_LABEL = "{window_type} Window Result"
REPORT_LINE = "[%s] Type: %s, Key: %s, Value: %s, Window: %s"
REJECT_LINE = "[%s] Refused: %s, Payload: %s"
UNPARSEABLE_LINE = "Failed to parse JSON: %s"


class TimestampFormat(Enum):
    """Serialization format for payload timestamps. Consumers accept both formats."""

    ISO = "iso"
    EPOCH = "epoch"


def to_messages(df: DataFrame, text: Column, key: Column | None = None) -> DataFrame:
    """Convert rows to messages with a UTF-8 payload. The message key is null unless `key` is given."""
    key = lit(None) if key is None else key
    return df.select(
        key.cast("string").alias("msg_key"), text.cast("binary").alias("payload")
    )


def event_json() -> Column:
    """Serialize an event as JSON. NaN and infinity are written as null because JSON does not support them."""
    fields = struct(
        col("user_id").alias("id"),
        utc_text("event_time").alias("timestamp"),
        finite_or_null("event_value").alias("value"),
    )
    return to_json(fields, _KEEP_NULLS)


def result_json(timestamp_format: TimestampFormat = TimestampFormat.ISO) -> Column:
    """Serialize a window result as JSON, with bounds as RFC 3339 strings or epoch seconds to nine decimal places."""
    format_timestamp = (
        utc_text if timestamp_format is TimestampFormat.ISO else epoch_seconds_text
    )
    fields = struct(
        col("result_key").alias("key"),
        col("total").alias("value"),
        format_timestamp("window_start").alias("windowStart"),
        format_timestamp("window_end").alias("windowEnd"),
        col("window_type").alias("windowType"),
    )
    text = to_json(fields, _KEEP_NULLS)
    if timestamp_format is TimestampFormat.ISO:
        return text
    # Unquote the bounds instead of using decimal columns, which would serialize epoch zero as 0E-9.
    return regexp_replace(
        text,
        r',"windowStart":"([^"]*)","windowEnd":"([^"]*)"',
        ',"windowStart":$1,"windowEnd":$2',
    )


def metric_json(count_col: str, timestamp_col: str) -> Column:
    """Serialize the running count in `count_col` and its time in `timestamp_col` as a JSON metric."""
    fields = struct(
        lit(TOTAL_MESSAGES).alias("metric"),
        col(count_col).alias("count"),
        utc_text(timestamp_col).alias("timestamp"),
    )
    return to_json(fields)


def count_line(window: WindowKind, key: Column | str, count: Column | str) -> Column:
    """Format a window's message count as a summary line."""
    if isinstance(window, Session):
        template = SESSION_COUNT_LINE.format(gap=format_duration(window.gap_ms))
    else:
        base_template = (
            SLIDING_COUNT_LINE if isinstance(window, Sliding) else TUMBLING_COUNT_LINE
        )
        template = base_template.format(
            size=format_duration(window.size_ms), slide=format_duration(window.slide_ms)
        )
    return format_string(template, key, count)


def prefix_label(label: Column, text: Column) -> Column:
    """Build a log line by prefixing `text` with `label`."""
    return concat(label, lit("> "), text)


def result_report(results: DataFrame) -> DataFrame:
    """Add `value_text` (the total to two decimal places) and `window_text` (the window bounds in UTC)."""
    start, end = (
        utc_text(bound, separator=" ", suffix=" UTC")
        for bound in ("window_start", "window_end")
    )
    return results.withColumns(
        {
            "value_text": format_two_decimals("total"),
            "window_text": concat(start, lit(" -> "), end),
        }
    )


def report_line() -> Column:
    """Format a `result_report` row as a single line."""
    return format_string(
        REPORT_LINE, "topic", "window_type", "result_key", "value_text", "window_text"
    )


def reject_line(payload: Column) -> Column:
    """Format a rejected record's topic, `reason` and payload as a single line."""
    return format_string(REJECT_LINE, "topic", "reason", _escape_newlines(payload))


def unparseable_line() -> Column:
    """Format the error message for a `payload_text` that is not valid JSON."""
    return format_string(UNPARSEABLE_LINE, _escape_newlines(col("payload_text")))


def _escape_newlines(text: Column) -> Column:
    """Escape line breaks to prevent log injection from payloads."""
    return replace(replace(text, lit("\n"), lit(r"\n")), lit("\r"), lit(r"\r"))
