"""Extract the top-level members of JSON objects, with each member's JSON type and text.

Payload validation needs details that `from_json` and variants discard: whether 7 was quoted, whether a
name was duplicated, and how a number was written. These Arrow UDFs only extract those details; the validation
rules are column expressions. Flat objects, which nearly all payloads are, are parsed by vectorized Arrow
kernels at about the cost of `from_json`, as are objects whose values nest up to two levels deep.
Everything else falls back to a Python JSON parser.
"""

import json
import sys
from collections.abc import Mapping
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

# A flat object has no nesting or escapes, no commas inside strings, and no colons inside names.
_WHITESPACE = " \t\r\n"
_FLAT_NAME = r'"[^"\\\x00-\x1f,:]*"'
_FLAT_VALUE = rf'(?:"[^"\\\x00-\x1f,]*"|{NUMBER}|true|false|null)'
_FLAT_MEMBER = f"[{_WHITESPACE}]*".join(["", _FLAT_NAME, ":", _FLAT_VALUE, ""])
_FLAT_OBJECT = (
    rf"\A[{_WHITESPACE}]*\{{{_FLAT_MEMBER}(?:,{_FLAT_MEMBER})*\}}[{_WHITESPACE}]*\z"
)
_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_SCALAR = f"{_STRING}|{NUMBER}|true|false|null"
_NON_OBJECT_START = rf'\A[{_WHITESPACE}]*(?:[\["\d-]|true|false|null)'

_MEMBER = pa.schema(
    {"row": pa.int64(), "name": pa.string(), "type": pa.int8(), "text": pa.string()}
)


class JsonType(IntEnum):
    """JSON value type codes returned by the UDFs."""

    STRING = 0
    NUMBER = 1
    BOOLEAN = 2
    NULL = 3
    OBJECT = 4
    ARRAY = 5


_TYPE_BY_FIRST_CHARACTER = {
    '"': JsonType.STRING,
    "t": JsonType.BOOLEAN,
    "f": JsonType.BOOLEAN,
    "n": JsonType.NULL,
}
# Placeholders that `_mask_nested_values` substitutes for nested values.
_TYPE_BY_FIRST_CHARACTER |= {"o": JsonType.OBJECT, "a": JsonType.ARRAY}


def json_fields(
    text: Column, patterns: Mapping[str, str | None], *, allow_trailing: bool = False
) -> Column:
    """Return a struct with `member_count` (null unless `text` is a JSON object) and a field per name in `patterns`.

    Each field holds the name's occurrence count (`uses`) and the `type` and `text` of its last occurrence. The text
    is a string's content or any other scalar as written. It is null for objects and arrays, and for a string that
    doesn't match the name's pattern, if it has one. With `allow_trailing`, anything may follow the object.
    `is_other_value` is true if the input is exactly one JSON value other than an object.
    """
    fields_ddl = ", ".join(
        f"`{name}` STRUCT<uses INT, type TINYINT, text STRING>" for name in patterns
    )

    @arrow_udf(f"member_count INT, is_other_value BOOLEAN, {fields_ddl}")
    def read_fields(texts: pa.Array) -> pa.Array:
        members, is_object = _parse_members(texts, allow_trailing)
        counts = pa.array(
            np.bincount(members["row"], minlength=len(texts)),
            pa.int32(),
            mask=~is_object,
        )
        fields = [
            _get_last_occurrence(members, name, pattern, len(texts))
            for name, pattern in patterns.items()
        ]
        is_other = _is_array_or_scalar(texts, ~is_object)
        return pa.StructArray.from_arrays(
            [counts, is_other, *fields], ["member_count", "is_other_value", *patterns]
        )

    return read_fields(text)


def json_layout(text: Column) -> Column:
    """Return each member's `name` and `type` in order, or null if `text` doesn't start with a JSON object."""

    @arrow_udf("ARRAY<STRUCT<name STRING, type TINYINT>>")
    def read_layout(texts: pa.Array) -> pa.Array:
        members, is_object = _parse_members(texts, allow_trailing=True)
        members = members.drop_columns("text").sort_by("row")
        offsets = pa.array(
            np.searchsorted(members["row"], np.arange(len(texts) + 1)), pa.int32()
        )
        entries = members.drop_columns("row").to_struct_array()
        return pa.ListArray.from_arrays(offsets, entries, mask=pa.array(~is_object))

    return read_layout(text)


def _parse_members(
    texts: pa.Array, allow_trailing: bool
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return all members in a batch, in source order within each text, and a mask of the texts that are objects."""
    texts = texts.cast(pa.string()).fill_null("")
    is_flat = np.array(pc.match_substring_regex(texts, _FLAT_OBJECT))
    is_object = is_flat.copy()
    other_rows = np.flatnonzero(~is_flat)
    is_nested, masked = _mask_nested_values(texts.take(other_rows))
    nested_rows = other_rows[is_nested]
    other_rows = other_rows[~is_nested]
    is_object[nested_rows] = True
    parser, parsed = _ObjectParser(allow_trailing), []
    for row, text in zip(other_rows.tolist(), texts.take(other_rows).to_pylist()):
        if (members := parser.members(text)) is not None:
            is_object[row] = True
            parsed += [(row, *member) for member in members]
    fallback_batch = pa.RecordBatch.from_struct_array(
        pa.array(parsed, pa.struct(_MEMBER))
    )
    flat_rows = np.flatnonzero(is_flat)
    return (
        pa.concat_batches(
            [
                _split_flat_objects(texts.take(flat_rows), flat_rows),
                _split_flat_objects(masked, nested_rows),
                fallback_batch,
            ]
        ),
        is_object,
    )


def _mask_nested_values(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Replace valid nested values in otherwise flat objects with one-letter placeholders.

    Returns a mask of the matching texts and their rewritten members. Top-level names and strings must not contain
    brackets, so that a replacement can't extend beyond a nested value.
    """
    ws = f"[{_WHITESPACE}]*"

    def build_list_pattern(opening: str, entry: str, closing: str) -> str:
        return rf"\{opening}{ws}(?:(?:{entry}){ws}(?:,{ws}(?:{entry}){ws})*)?\{closing}"

    def build_container_patterns(value: str) -> tuple[str, str]:
        return build_list_pattern(
            "{", f"{_STRING}{ws}:{ws}(?:{value})", "}"
        ), build_list_pattern("[", value, "]")

    object_regex, array_regex = build_container_patterns(
        "|".join([_SCALAR, *build_container_patterns(_SCALAR)])
    )
    name_regex, value_regex = (
        pattern.replace('[^"', r'[^"\[\]{}') for pattern in (_FLAT_NAME, _FLAT_VALUE)
    )
    member_regex = ws.join(
        ["", name_regex, ":", f"(?:{value_regex}|{object_regex}|{array_regex})", ""]
    )
    is_match = pc.match_substring_regex(
        texts, rf"\A{ws}\{{{member_regex}(?:,{member_regex})*\}}{ws}\z"
    )
    members = pc.utf8_slice_codeunits(
        pc.ascii_trim(texts.filter(is_match), _WHITESPACE), 1, -1
    )
    masked = pc.replace_substring_regex(
        pc.replace_substring_regex(members, object_regex, "{}"), array_regex, "a"
    )
    return np.array(is_match), pc.replace_substring(masked, "{}", "o")


def _is_array_or_scalar(texts: pa.Array, is_non_object: np.ndarray) -> pa.Array:
    """Flag texts that are exactly one JSON array or scalar. Only those that start like one are parsed."""
    rows, is_value = np.flatnonzero(is_non_object), np.zeros(len(texts), bool)
    rows = rows[
        np.array(
            pc.match_substring_regex(texts.take(rows), _NON_OBJECT_START).fill_null(
                False
            )
        )
    ]
    parser = _ObjectParser(allow_trailing=False)
    is_value[rows] = [parser.is_value(text) for text in texts.take(rows).to_pylist()]
    return pa.array(is_value)


def _split_flat_objects(texts: pa.Array, rows: np.ndarray) -> pa.RecordBatch:
    """Split flat objects into members. `rows` holds each object's index in the original batch."""
    members = pc.split_pattern(pc.ascii_trim(texts, _WHITESPACE + "{}"), ",")
    parts = pc.ascii_trim(
        pc.split_pattern(members.flatten(), ":", max_splits=1).flatten(), _WHITESPACE
    )
    names, values = (parts.take(np.arange(start, len(parts), 2)) for start in (0, 1))
    type_indices = pc.index_in(
        pc.utf8_slice_codeunits(values, 0, 1), pa.array(list(_TYPE_BY_FIRST_CHARACTER))
    )
    types = (
        pa.array(_TYPE_BY_FIRST_CHARACTER.values(), pa.int8())
        .take(type_indices)
        .fill_null(JsonType.NUMBER)
    )
    parent_rows = rows[members.value_parent_indices()]
    contents = pc.if_else(
        pc.less(types, JsonType.OBJECT), pc.ascii_trim(values, '"'), None
    )
    return pa.record_batch(
        [parent_rows, pc.ascii_trim(names, '"'), types, contents], schema=_MEMBER
    )


def _get_last_occurrence(
    members: pa.RecordBatch, name: str, pattern: str | None, n_rows: int
) -> pa.StructArray:
    """Return, for each row, the occurrence count of `name` and the type and text of its last occurrence."""
    indices = np.flatnonzero(pc.equal(members["name"], name))
    rows = members["row"].to_numpy()[indices]
    last_indices = np.full(n_rows, -1)
    np.maximum.at(last_indices, rows, indices)
    types, texts = (
        members.select(["type", "text"])
        .take(pa.array(last_indices, mask=last_indices < 0))
        .columns
    )
    if pattern:
        is_valid = pc.or_(
            pc.not_equal(types, JsonType.STRING),
            pc.match_substring_regex(texts, rf"\A(?:{pattern})\z"),
        )
        texts = pc.if_else(is_valid, texts, None)
    counts = pa.array(np.bincount(rows, minlength=n_rows), pa.int32())
    return pa.StructArray.from_arrays([counts, types, texts], ["uses", "type", "text"])


class _ObjectParser(json.JSONDecoder):
    """Strict JSON parser that decodes numbers as their raw bytes and objects as tuples of name-value pairs."""

    def __init__(self, allow_trailing: bool):
        super().__init__(
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=self._refuse,
            object_pairs_hook=tuple,
        )
        self._allow_trailing = allow_trailing

    def members(self, text: str) -> list[tuple[bytes, JsonType, bytes | None]] | None:
        """Return each member's name, type and text, or None if not an object. Unpaired surrogates become '?'."""
        text = text.strip(_WHITESPACE)
        if not text.startswith("{"):
            return None
        try:
            pairs, end = self.raw_decode(text)
        except (ValueError, RecursionError):
            return None
        if end < len(text) and not self._allow_trailing:
            return None
        return [
            (name.encode(errors="replace"), *self._describe(value))
            for name, value in pairs
        ]

    def is_value(self, text: str) -> bool:
        """Return whether `text` is exactly one JSON value."""
        try:
            self.decode(text)
        except (ValueError, RecursionError):
            return False
        return True

    @staticmethod
    def _describe(value: object) -> tuple[JsonType, bytes | None]:
        match value:
            case str():
                return JsonType.STRING, value.encode(errors="replace")
            case bytes():
                return JsonType.NUMBER, value
            case bool():
                return JsonType.BOOLEAN, b"true" if value else b"false"
            case None:
                return JsonType.NULL, b"null"
            case tuple():
                return JsonType.OBJECT, None
            case _:
                return JsonType.ARRAY, None

    @staticmethod
    def _refuse(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")
