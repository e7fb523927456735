"""Convert fields extracted by `json_fields` to typed values. A field of any other type yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    least,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from windrow.functions.instants import DAY_MS, END_MS, FIRST_MS
from windrow.functions.json_members import JsonType

_LOCAL_TIME = r"\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:[Zz]|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
RFC_3339 = _LOCAL_TIME + _ZONE
RFC_3339_OPTIONAL_ZONE = f"{RFC_3339}?"

_MICROS_PER_SECOND = 1_000_000


def has_json_type(field: Column, *types: JsonType) -> Column:
    """Return whether the field has one of the given types, or null if it is absent."""
    return field["type"].isin(*map(int, types))


def get_field_text(field: Column, *types: JsonType) -> Column:
    """Return the field's text if it has one of the given types."""
    return when(has_json_type(field, *types), field["text"])


def parse_timestamp(field: Column) -> Column:
    """Parse a valid `RFC_3339` string or numeric epoch seconds as a timestamp, floored to microseconds.

    Spark timestamps have no leap seconds, so a leap second (valid only at 23:59:60 UTC) maps to the previous second.
    """
    text = field["text"]
    uppercased = replace(replace(text, lit("t"), lit("T")), lit("z"), lit("Z"))
    parsed = coalesce(uppercased.try_cast("timestamp"), _parse_timestamp_fallback(text))
    return when(has_json_type(field, JsonType.STRING), parsed).when(
        has_json_type(field, JsonType.NUMBER), timestamp_micros(_floor_to_micros(text))
    )


def default_to_utc(field: Column) -> Column:
    """Append Z to a field matching `RFC_3339_OPTIONAL_ZONE` if it is a string without a time zone."""
    return field.withField(
        "text", regexp_replace(field["text"], rf"\A{_LOCAL_TIME}\z", "$0Z")
    )


def is_in_timestamp_range(timestamp: Column | str) -> Column:
    """Return whether the timestamp is non-null and within the years 1 to 9999."""
    return unix_millis(timestamp).between(FIRST_MS, END_MS - 1).eqNullSafe(True)


def _parse_timestamp_fallback(text: Column) -> Column:
    """Parse valid RFC 3339 timestamps that Spark's cast rejects: offsets over 18 hours and leap seconds."""
    second, fraction, hours, minutes = (
        regexp_extract(text, r":(\d\d)(\.\d+)?(?:[Zz]|([+-]\d\d):(\d\d))\z", group)
        for group in (1, 2, 3, 4)
    )
    parts = [
        text.substr(1, 10),
        lit("T"),
        text.substr(12, 6),
        least(second, lit("59")),
        fraction,
        lit("Z"),
    ]
    offset = coalesce(
        hours.try_cast("long") * 60
        + concat(hours.substr(1, 1), minutes).try_cast("long"),
        lit(0),
    )
    micros = (
        unix_micros(concat(*parts).try_cast("timestamp"))
        - offset * 60 * _MICROS_PER_SECOND
    )
    is_end_of_day = (
        pmod(micros + _MICROS_PER_SECOND, lit(DAY_MS * 1000)) < _MICROS_PER_SECOND
    )
    return when(
        (second < "60") | (second == "60") & is_end_of_day, timestamp_micros(micros)
    )


def _floor_to_micros(seconds: Column) -> Column:
    """Decimals keep the microseconds that a double loses, but would spell out all zeros of 1e-999999999."""
    exact_micros = floor(seconds.try_cast("decimal(38, 26)"), 6) * _MICROS_PER_SECOND
    is_tiny = F.abs(seconds.cast("double")) < 0.1 / _MICROS_PER_SECOND
    is_negative = seconds.rlike(r"\A-[0.]*[1-9]")
    return when(is_tiny, -is_negative.cast("long")).otherwise(exact_micros.cast("long"))
