"""Decode topic records into typed rows, for batch or streaming DataFrames.

Each decoder keeps the input columns and adds the parsed fields. The strict decoders also add `reason`,
which is null for valid records, so a single pass can feed both a job and its quarantine.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    format_string,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    raise_error,
    try_validate_utf8,
    unix_millis,
    when,
)

from windrow.functions.barrier import pushdown_barrier
from windrow.functions.json_members import NUMBER, JsonType, json_fields
from windrow.functions.json_values import (
    RFC_3339,
    RFC_3339_OPTIONAL_ZONE,
    parse_timestamp,
    has_json_type,
    is_in_timestamp_range,
    get_field_text,
    default_to_utc,
)
from windrow.functions.numbers import finite_or_null
from windrow.schemas import UNKNOWN

BAD_RECORD_MESSAGE = "bad record at partition %s, offset %s: %s"

# Fields for each payload type, mapped to the pattern that string values must match.
_EVENT_FIELDS = {"id": None, "timestamp": RFC_3339, "value": NUMBER}
_RESULT_FIELDS = {
    "key": None,
    "value": None,
    "windowStart": RFC_3339,
    "windowEnd": RFC_3339,
    "windowType": None,
}
_METRIC_FIELDS = {"metric": None, "count": None, "timestamp": RFC_3339}
_ACTION_FIELDS = {"userId": None, "action": None}


def decode_events(records: DataFrame, *, repair: bool = False) -> DataFrame:
    """Parse and strictly validate events, adding `user_id`, `event_time`, `event_value` and `reason`.

    A valid event is a JSON object with a scalar `id`, a `timestamp` (RFC 3339 with a time zone, or epoch
    seconds), an optional finite `value` (quoted or unquoted; defaults to 0 if missing or null), and no
    other fields. Trailing text is ignored. For duplicate field names, the last value is used.

    With `repair`, unknown fields are ignored and timestamps without a time zone are treated as UTC.
    """
    patterns = (
        _EVENT_FIELDS | {"timestamp": RFC_3339_OPTIONAL_ZONE}
        if repair
        else _EVENT_FIELDS
    )
    user, timestamp, value = map(_field, _EVENT_FIELDS)
    numeric_value = get_field_text(value, JsonType.NUMBER, JsonType.STRING).cast(
        "double"
    )
    known_member_count = user["uses"] + timestamp["uses"] + value["uses"]
    return _parse_and_validate(
        records,
        json_fields(payload_text(), patterns, allow_trailing=True),
        values={
            "user_id": get_field_text(
                user, JsonType.STRING, JsonType.NUMBER, JsonType.BOOLEAN
            ),
            "event_time": parse_timestamp(
                default_to_utc(timestamp) if repair else timestamp
            ),
            "event_value": when(
                ~has_json_type(value, JsonType.NULL), numeric_value
            ).otherwise(0.0),
        },
        faults={
            "empty": col("payload").isNull() | (octet_length("payload") == 0),
            "bad_utf8": col("_json.member_count").isNull() & (payload_text() == ""),
            "not_object": col("_json.member_count").isNull(),
            "unknown_field": (
                lit(False) if repair else col("_json.member_count") > known_member_count
            ),
            "bad_id": col("user_id").isNull(),
            "bad_timestamp": ~is_in_timestamp_range("event_time"),
            "bad_value": finite_or_null("event_value").isNull(),
        },
    )


def decode_results(records: DataFrame) -> DataFrame:
    """Parse results, adding `window_type`, `result_key`, `window_start`, `window_end`, `total` and `reason`.

    A valid result is exactly one JSON object with string `key` and `windowType` fields, a numeric `value`,
    and `windowStart` and `windowEnd` in either timestamp format. Each must appear exactly once. Other
    fields are ignored.
    """
    key, value, start, end, window_type = fields = [
        _field(name) for name in _RESULT_FIELDS
    ]
    occurrence_counts = [field["uses"] for field in fields]
    is_valid = (
        (greatest(*occurrence_counts) == 1)
        & col("window_type").isNotNull()
        & col("result_key").isNotNull()
        & is_in_timestamp_range("window_start")
        & is_in_timestamp_range("window_end")
        & finite_or_null("total").isNotNull()
    )
    return _parse_and_validate(
        records,
        json_fields(payload_text(), _RESULT_FIELDS),
        values={
            "window_type": get_field_text(window_type, JsonType.STRING),
            "result_key": get_field_text(key, JsonType.STRING),
            "window_start": parse_timestamp(start),
            "window_end": parse_timestamp(end),
            "total": get_field_text(value, JsonType.NUMBER).cast("double"),
        },
        faults={
            "empty": col("_json.member_count").isNull() & (payload_text() == ""),
            "not_object": col("_json.member_count").isNull(),
            "missing_field": least(*occurrence_counts) == 0,
            "bad_field": ~is_valid,
        },
    )


def decode_metrics(records: DataFrame) -> DataFrame:
    """Parse metrics, adding `metric`, `message_count` and `emitted_at`. Missing or invalid values are null."""
    metric, count, timestamp = map(_field, _METRIC_FIELDS)
    decoded_cols = pushdown_barrier(
        metric=get_field_text(metric, JsonType.STRING),
        message_count=get_field_text(count, JsonType.NUMBER).try_cast("long"),
        emitted_at=parse_timestamp(timestamp),
    )
    return records.withColumn(
        "_json", json_fields(payload_text(), _METRIC_FIELDS)
    ).select(*records.columns, decoded_cols)


def extract_actions(records: DataFrame) -> DataFrame:
    """Add `user_id` and `action` using lenient parsing: no records are dropped and neither column is null.

    Missing fields and unparseable payloads become 'unknown', JSON null becomes 'null', objects and arrays
    become empty strings, and other values are returned as text. Malformed UTF-8 is repaired first.
    """
    return _with_action_fields(records).withColumns(_action_values()).drop("_json")


def audit_actions(records: DataFrame) -> DataFrame:
    """Return each record's partition, offset, `arrived_ms`, `user_id`, `action` and fallback `reason`.

    `reason` and `payload_text` are set only when `user_id` or `action` fell back to its default.
    A field counts as present regardless of its value.
    """
    has_user, has_action = (_field(name)["uses"] > 0 for name in _ACTION_FIELDS)
    is_not_object = col("_json.member_count").isNull()
    reason = _first_error_reason(
        {
            "empty": is_not_object & (btrim(repaired_text(), lit(" \t\r\n")) == ""),
            "other_json": col("_json.is_other_value"),
            "unparseable": is_not_object,
            "no_fields": ~has_user & ~has_action,
            "no_user": ~has_user,
            "no_action": ~has_action,
        }
    )
    audited = _with_action_fields(records).select(
        *records.columns, pushdown_barrier(**_action_values(), reason=reason)
    )
    text = when(col("reason").isNotNull(), repaired_text())
    derived_cols = {"arrived_ms": unix_millis("arrived_at"), "payload_text": text}
    return audited.withColumns(derived_cols).drop("msg_key", "payload")


def extract_timed_actions(records: DataFrame) -> DataFrame:
    """Extract actions, selecting only `arrived_ms`, the partition and offset, `user_id` and `action`."""
    decoded_cols = pushdown_barrier(user_id=col("user_id"), action=col("action"))
    arrived_ms = unix_millis("arrived_at").alias("arrived_ms")
    return extract_actions(records).select(
        arrived_ms, "partition_id", "msg_offset", decoded_cols
    )


def filter_known_users(actions: DataFrame) -> DataFrame:
    """Return the actions with a known `user_id`."""
    return actions.filter(col("user_id") != UNKNOWN)


def extract_user_actions(records: DataFrame) -> DataFrame:
    """Return the rows from `extract_timed_actions` with a known `user_id`."""
    return filter_known_users(extract_timed_actions(records))


def filter_valid(decoded: DataFrame) -> DataFrame:
    """Return the valid rows from a strict decoder's output."""
    return decoded.filter("reason IS NULL").drop("reason")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the rows rejected by a strict decoder, with their `reason`."""
    return decoded.filter("reason IS NOT NULL")


def fail_on_rejects(decoded: DataFrame) -> DataFrame:
    """Add a check that fails the job with `BAD_RECORD_MESSAGE` on the first row a strict decoder rejected."""
    error_expr = raise_error(
        format_string(BAD_RECORD_MESSAGE, "partition_id", "msg_offset", "reason")
    )
    # Use a generator, because Spark would prune an unused column or short-circuit a chained filter.
    check_col = pushdown_barrier(_checked=when(col("reason").isNotNull(), error_expr))
    return decoded.select("*", check_col).drop("_checked")


def clear_valid_raw_fields(decoded: DataFrame) -> DataFrame:
    """Set the raw key and payload of valid records to null to reduce cache size."""
    is_rejected = col("reason").isNotNull()
    return decoded.withColumns(
        {name: when(is_rejected, col(name)) for name in ("msg_key", "payload")}
    )


def payload_text() -> Column:
    """Decode the payload as UTF-8, returning an empty string if it is null or malformed."""
    return coalesce(try_validate_utf8(col("payload").cast("string")), lit(""))


def repaired_text() -> Column:
    """Decode the payload as UTF-8, replacing malformed sequences with U+FFFD and null with an empty string."""
    return coalesce(make_valid_utf8(col("payload").cast("string")), lit(""))


def _with_action_fields(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "_json", json_fields(repaired_text(), _ACTION_FIELDS, allow_trailing=True)
    )


def _action_values() -> dict[str, Column]:
    return {
        name: when(field["uses"] == 0, UNKNOWN).otherwise(
            coalesce(field["text"], lit(""))
        )
        for name, field in zip(("user_id", "action"), map(_field, _ACTION_FIELDS))
    }


def _first_error_reason(faults: Mapping[str, Column]) -> Column:
    return coalesce(*(when(condition, reason) for reason, condition in faults.items()))


def _field(name: str) -> Column:
    return col(f"_json.{name}")


def _parse_and_validate(
    records: DataFrame,
    parsed_json: Column,
    values: Mapping[str, Column],
    faults: Mapping[str, Column],
) -> DataFrame:
    """Add the `values` columns and set `reason` to the name of the first matching condition in `faults`.

    Expressions in both mappings can reference `parsed_json` as `_json`.
    """
    decoded_cols = pushdown_barrier(
        **{name: col(name) for name in values}, reason=_first_error_reason(faults)
    )
    return (
        records.withColumn("_json", parsed_json)
        .withColumns(values)
        .select(*records.columns, decoded_cols)
    )
