"""Brute-force reference implementations of the library's logic, processing one payload or row at a time."""

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", re.ASCII)
_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)", re.ASCII
)
_RESULT_FIELDS = ("windowType", "key", "windowStart", "windowEnd", "value")


class JsonNumber(str):
    """A JSON number stored as its original text."""


class JsonMembers(list):
    """The name-value pairs of a JSON object, including duplicate keys."""


def _refuse(constant: str):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    parse_int=JsonNumber,
    parse_float=JsonNumber,
    parse_constant=_refuse,
    object_pairs_hook=JsonMembers,
)


def decode_utf8_or_none(payload: bytes | None) -> str | None:
    try:
        return (payload or b"").decode()
    except UnicodeDecodeError:
        return None


def members(text: str, *, allow_trailing: bool = True) -> JsonMembers | None:
    text = text.strip(" \t\r\n")
    try:
        value, end = _DECODER.raw_decode(text)
    except ValueError:
        return None
    return (
        value
        if isinstance(value, JsonMembers) and (allow_trailing or end == len(text))
        else None
    )


def json_type(value) -> str:
    type_names = {
        JsonNumber: "number",
        str: "string",
        bool: "boolean",
        type(None): "null",
        JsonMembers: "object",
        list: "array",
    }
    return type_names[type(value)]


def parse_epoch_micros(value) -> int | None:
    if isinstance(value, JsonNumber):
        epoch_us = (
            math.floor(Decimal(value) * 10**6) if abs(float(value)) < 1e12 else None
        )
    elif isinstance(value, str) and _TIMESTAMP_PATTERN.fullmatch(value.upper()):
        is_leap_second = value[17:19] == "60"
        try:
            dt = datetime.fromisoformat(
                (f"{value[:17]}59{value[19:]}" if is_leap_second else value).upper()
            )
        except ValueError:
            return None
        epoch_us = (dt - _EPOCH) // timedelta(microseconds=1)
        if is_leap_second and (dt - _EPOCH).seconds != 86_399:
            return None
    else:
        return None
    return (
        epoch_us
        if epoch_us is not None
        and -62135596800 * 10**6 <= epoch_us < 253402300800 * 10**6
        else None
    )


def event(payload: bytes | None) -> tuple | str:
    """Parse an event into (user, epoch microseconds, value), or return the rejection reason."""
    if not payload:
        return "empty"
    if (text := decode_utf8_or_none(payload)) is None:
        return "bad_utf8"
    if (pairs := members(text)) is None:
        return "not_object"
    fields = dict(pairs)
    if fields.keys() - {"id", "timestamp", "value"}:
        return "unknown_field"
    if json_type(fields.get("id")) in ("null", "object", "array"):
        return "bad_id"
    if (event_time := parse_epoch_micros(fields.get("timestamp"))) is None:
        return "bad_timestamp"
    value = "0" if fields.get("value") is None else fields["value"]
    if not (
        isinstance(value, str)
        and _NUMBER.fullmatch(value)
        and math.isfinite(float(value))
    ):
        return "bad_value"
    return _scalar_text(fields["id"]), event_time, float(value)


def result(payload: bytes | None) -> tuple | str:
    """Parse a window result into (type, key, start_us, end_us, value), or return the rejection reason."""
    if not (text := decode_utf8_or_none(payload)):
        return "empty"
    if (pairs := members(text, allow_trailing=False)) is None:
        return "not_object"
    field_values = [
        [value for name, value in pairs if name == field] for field in _RESULT_FIELDS
    ]
    if not all(field_values):
        return "missing_field"
    window_type, key, start, end, value = (values[0] for values in field_values)
    if (
        any(len(values) > 1 for values in field_values)
        or [json_type(window_type), json_type(key), json_type(value)]
        != ["string", "string", "number"]
        or None in (parse_epoch_micros(start), parse_epoch_micros(end))
        or not math.isfinite(float(value))
    ):
        return "bad_field"
    return (
        window_type,
        key,
        parse_epoch_micros(start),
        parse_epoch_micros(end),
        float(value),
    )


def action(payload: bytes | None) -> tuple[str, str]:
    fields = dict(members((payload or b"").decode(errors="replace")) or [])
    return _scalar_text(fields.get("userId", "unknown")), _scalar_text(
        fields.get("action", "unknown")
    )


def _scalar_text(value) -> str:
    if isinstance(value, list):
        return ""
    return str(value) if isinstance(value, str) else json.dumps(value)


def group_by_user(rows) -> dict[str, list[tuple]]:
    """Group (user, ...) rows by user and sort each group by the remaining fields."""
    grouped = defaultdict(list)
    for user, *rest in rows:
        grouped[user].append(tuple(rest))
    return {user: sorted(values) for user, values in grouped.items()}


def sessionize(
    rows, gap: int, max_duration: float = math.inf
) -> list[tuple[str, list[tuple]]]:
    """Split (user, time, ...) rows into sessions, each returned as (user, list of (time, ...) tuples)."""
    sessions = []
    for user, user_rows in group_by_user(rows).items():
        session = None
        for row in user_rows:
            if (
                session is None
                or row[0] - session[-1][0] > gap
                or row[0] - session[0][0] >= max_duration
            ):
                session = []
                sessions.append((user, session))
            session.append(row)
    return sessions


def fixed_window_sums(events, size: int, slide: int) -> list[tuple]:
    """Aggregate (user, time, value) rows into (user, start, end, sum, count) for each non-empty window."""
    windows = defaultdict(list)
    for user, event_time, value in events:
        for start in range(event_time - event_time % slide, event_time - size, -slide):
            windows[user, start].append(value)
    return [
        (user, start, start + size, math.fsum(values), len(values))
        for (user, start), values in windows.items()
    ]
