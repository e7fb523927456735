"""Test the decoders on hand-picked payloads and compare them with a reference JSON parser on fuzzed ones.

All payloads here, including the corrupted ones, are synthetic test data.
"""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests import brute_force
from tests.support import as_bytes, create_records_df, collect_sorted
from windrow.functions import json_members
from windrow.operators import decode
from windrow.operators.topic_health import schema_drift

NOON = '"2026-04-01T12:00:00Z"'
NOON_US = 1_775_044_800_000_000


def event(user='"a"', stamp=NOON, value="1.5") -> str:
    return f'{{"id":{user},"timestamp":{stamp},"value":{value}}}'


def result(
    key='"a"', value="1.5", start=NOON, end="1775044810.000000000", extra=""
) -> str:
    return f'{{"key":{key},"value":{value},"windowStart":{start},"windowEnd":{end},"windowType":"T"{extra}}}'


EVENT_CASES = [
    (event(), ("a", NOON_US, 1.5)),
    (event(stamp='"2026-04-01T12:00:00.123456789Z"'), ("a", NOON_US + 123_456, 1.5)),
    (event(stamp='"2026-04-01t14:00:00+02:00"'), ("a", NOON_US, 1.5)),
    (event(stamp='"2026-04-02t07:00:00.5+19:00"'), ("a", NOON_US + 500_000, 1.5)),
    (event(stamp='"2026-03-31T12:01:00-23:59"'), ("a", NOON_US, 1.5)),
    (event(stamp='"2016-12-31T23:59:60.25Z"'), ("a", 1_483_228_799_250_000, 1.5)),
    (event(stamp='"2016-12-31T23:29:60-00:30"'), ("a", 1_483_228_799_000_000, 1.5)),
    (event(stamp="1775044800.999999999"), ("a", NOON_US + 999_999, 1.5)),
    (event(stamp="1.7750448e9"), ("a", NOON_US, 1.5)),
    (event(stamp="-0.0000001"), ("a", -1, 1.5)),
    (event(stamp='"0001-01-01T00:00:00Z"'), ("a", -62_135_596_800_000_000, 1.5)),
    (event(user="1.50"), ("1.50", NOON_US, 1.5)),
    (event(user="true"), ("true", NOON_US, 1.5)),
    (event(user='""'), ("", NOON_US, 1.5)),
    (event(user='"null|"'), ("null|", NOON_US, 1.5)),
    (event(user=r'"\u00e9\n\"$1"'), ('é\n"$1', NOON_US, 1.5)),
    (event(value='"2.5"'), ("a", NOON_US, 2.5)),
    (event(value="null"), ("a", NOON_US, 0.0)),
    (f' {{\n"timestamp" : {NOON}, "id":[], "id":"b"}} and so on', ("b", NOON_US, 0.0)),
    (None, "empty"),
    ("", "empty"),
    (b'{"id":"\xff"}', "bad_utf8"),
    ("  ", "not_object"),
    ("null", "not_object"),
    (f"[{event()}]", "not_object"),
    (event()[:-1], "not_object"),
    (event().replace('"', "'"), "not_object"),
    (event(value="NaN"), "not_object"),
    (event(value="01"), "not_object"),
    (event(value="1,"), "not_object"),
    (event(value="[1,,2]"), "not_object"),
    (event(user=r'"\x"'), "not_object"),
    (event(value='1,"Value":2'), "unknown_field"),
    ("{}", "bad_id"),
    (event(user="null"), "bad_id"),
    (event(user='{"a":1,"a":2}'), "bad_id"),
    (event(stamp='"2026-04-01T12:00:00"'), "bad_timestamp"),
    (event(stamp='"2026-02-29T12:00:00Z"'), "bad_timestamp"),
    (event(stamp='"2026-04-31T12:00:00Z"'), "bad_timestamp"),
    (event(stamp='"2026-04-01T24:00:00Z"'), "bad_timestamp"),
    (event(stamp='"2026-04-01T12:00:60Z"'), "bad_timestamp"),
    (event(stamp='"2016-12-31T23:59:61Z"'), "bad_timestamp"),
    (event(stamp='"2026-04-01T12:00:00+24:00"'), "bad_timestamp"),
    (event(stamp='"1775044800"'), "bad_timestamp"),
    (event(stamp="253402300800"), "bad_timestamp"),
    (event(stamp="1e400"), "bad_timestamp"),
    (event(value="1e400"), "bad_value"),
    (event(value='"NaN"'), "bad_value"),
    (event(value='" 1"'), "bad_value"),
    (event(value="true"), "bad_value"),
]

ACTION_CASES = [
    ('{"userId":"u1","action":"click"}', ("u1", "click")),
    ('{"userId":"u1","action":"click","page":"/a,b"}', ("u1", "click")),
    ('{"action":"x"}', ("unknown", "x")),
    ('{"userId":null,"action":7}', ("null", "7")),
    ('{"userId":true,"action":[1]}', ("true", "")),
    ('{"userId":{"userId":"inner"},"action":"{x}"}', ("", "{x}")),
    (
        r'{"x":[{"a":"\"]"},["{",":1}"]],"userId":[],"y":{"b":[1.5,null],"c":{}},"action":"z"}',
        ("", "z"),
    ),
    ('{"userId":"a"} junk', ("a", "unknown")),
    ('{"userId":"a","action":"x","userId":"b"}', ("b", "x")),
    (r'{"userId":"a","action":"x","\u0061ction":"y"}', ("a", "y")),
    (b'{"userId":"a\xe2\x82b\xff","action":" Pay "}', ("a\ufffdb\ufffd", " Pay ")),
    *(
        (payload, ("unknown", "unknown"))
        for payload in (None, "", "hello", "{'userId':'a'}", '[{"userId":"a"}]')
    ),
]

RESULT_CASES = [
    (result(), ("T", "a", NOON_US, NOON_US + 10_000_000, 1.5)),
    (
        result(extra=',"x":{"key":1},"x":2') + " \n",
        ("T", "a", NOON_US, NOON_US + 10_000_000, 1.5),
    ),
    (None, "empty"),
    (b"\xfe" + result().encode(), "empty"),
    (result() + " junk", "not_object"),
    (result() + "]", "not_object"),
    (result() + ',{"end":""}]', "not_object"),
    (result() + result(), "not_object"),
    (result().replace("windowEnd", "window_end"), "missing_field"),
    (result(extra=',"key":"a"'), "bad_field"),
    (result(key="null"), "bad_field"),
    (result(key="7"), "bad_field"),
    (result(value='"1.5"'), "bad_field"),
    (result(value="1e999"), "bad_field"),
    (result(start='"2026-04-01"'), "bad_field"),
]

_FUZZ_FRAGMENTS = [
    *(bytes([byte]) for byte in b'"{}[],:\\|-+.eE0159 \n\t\x0b\x00nZT\xc3\xff'),
    *(
        word.encode()
        for word in (
            "null",
            "true",
            '"id":1,',
            '"key":"b",',
            '"userId":[],',
            r"\u0041",
            r"\"",
            "é",
            "{}",
        )
    ),
]


def fuzz_payloads(cases, count: int = 6000) -> list[bytes]:
    """Sample payloads from the cases and apply up to three random insertions, deletions or replacements to each."""
    rng = random.Random(7)
    seed_payloads = [as_bytes(payload) for payload, _ in cases if payload]
    payloads = []
    for _ in range(count):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice([b"", *_FUZZ_FRAGMENTS])
                + payload[pos + rng.choice([0, 0, 1]) :]
            )
        payloads.append(payload)
    return payloads


def collect_decode_results(decoded_df, *fields: str) -> list:
    return [
        reason or tuple(values)
        for _, reason, *values in collect_sorted(
            decoded_df.select("msg_offset", "reason", *fields)
        )
    ]


def decoded_events(spark, payloads) -> list:
    return collect_decode_results(
        decode.decode_events(create_records_df(spark, payloads)),
        "user_id",
        "event_time",
        "event_value",
    )


def decoded_results(spark, payloads) -> list:
    fields = ("window_type", "result_key", "window_start", "window_end", "total")
    return collect_decode_results(
        decode.decode_results(create_records_df(spark, payloads)), *fields
    )


def extracted_actions(spark, payloads) -> list:
    actions_df = decode.extract_actions(create_records_df(spark, payloads)).withColumn(
        "reason", lit("")
    )
    return collect_decode_results(actions_df, "user_id", "action")


DECODERS = {
    "events": (decoded_events, brute_force.event, EVENT_CASES),
    "results": (decoded_results, brute_force.result, RESULT_CASES),
    "actions": (extracted_actions, brute_force.action, ACTION_CASES),
}


@pytest.mark.parametrize("kind", DECODERS)
def test_decodes_hand_picked_payloads(spark, kind):
    decoder, _, cases = DECODERS[kind]
    payloads = [payload for payload, _ in cases]
    assert list(zip(payloads, decoder(spark, payloads))) == cases


@pytest.mark.parametrize("kind", DECODERS)
def test_decoder_matches_reference_on_fuzzed_payloads(spark, kind):
    decoder, reference_decoder, cases = DECODERS[kind]
    payloads = fuzz_payloads(cases)
    actual = decoder(spark, payloads)
    assert [
        (payload, decoded)
        for payload, decoded in zip(payloads, actual, strict=True)
        if decoded != reference_decoder(payload)
    ] == []


def test_audit_reports_reason_for_each_fallback_to_unknown(spark):
    cases = {
        "empty": [None, "", " \t\r\n"],
        "other_json": ["7", " null ", '"text"', '[{"userId":"a"}]', "-1.5e3", "true"],
        "unparseable": [
            "hello",
            "7 up",
            "nullable",
            "NaN",
            "[1,]",
            "\x0b",
            '{"userId":"a"',
            b"\xff{}",
        ],
        "no_fields": ["{}", '{"x":{"userId":"a","action":"b"}} junk'],
        "no_user": ['{"userid":"a","action":null}'],
        "no_action": ['{"userId":"unknown"}'],
        None: ['{"userId":null,"action":"unknown"}'],
    }
    audited_df = decode.audit_actions(
        create_records_df(
            spark, [payload for payloads in cases.values() for payload in payloads]
        )
    )
    reasons = [
        reason
        for _, reason in collect_sorted(audited_df.select("msg_offset", "reason"))
    ]
    assert reasons == [reason for reason, payloads in cases.items() for _ in payloads]


def test_nested_extra_fields_do_not_invoke_python_parser(spark, monkeypatch):
    monkeypatch.setattr(json_members._ObjectParser, "members", None)
    payloads = [
        '{"userId":"a","context":{"tags":["x,y","\\n"],"depth":2},"action":"b"}'
    ]
    assert extracted_actions(spark, payloads) == [("a", "b")]


def test_timestamps_with_extreme_exponents_are_floored_without_expansion(spark):
    payloads = [
        event(stamp="1e-999999999"),
        event(stamp="-1e-999999999"),
        event(stamp="0e999999999"),
    ]
    assert [event_us for _, event_us, _ in decoded_events(spark, payloads)] == [
        0,
        -1,
        0,
    ]


def test_accepts_only_valid_calendar_dates(spark):
    dates = [
        (year, month, day)
        for year in (1900, 2024, 2026)
        for month in range(14)
        for day in range(33)
    ]
    payloads = [
        event(stamp=f'"{year}-{month:02}-{day:02}T00:00:00Z"')
        for year, month, day in dates
    ]
    assert decoded_events(spark, payloads) == [
        brute_force.event(payload.encode()) for payload in payloads
    ]


def test_pathological_payloads_do_not_fail_tasks(spark):
    payloads = [
        event(user=r'"\ud800"'),
        event(user="[" * 100_000),
        event(value="1" * 10_000),
    ]
    assert decoded_events(spark, payloads) == [
        ("?", NOON_US, 1.5),
        "not_object",
        "bad_value",
    ]


def test_metric_count_must_be_integer_literal(spark):
    counts = [
        "5",
        "9223372036854775807",
        "9223372036854775808",
        '"5"',
        "5.0",
        "5e0",
        "null",
        "true",
        "[5]",
    ]
    payloads = [
        f'{{"metric":"m","count":{count},"timestamp":{NOON}}}' for count in counts
    ]
    metrics_df = decode.decode_metrics(
        create_records_df(spark, [*payloads, payloads[0] + " junk"])
    )
    actual = [
        count
        for _, count in collect_sorted(metrics_df.select("msg_offset", "message_count"))
    ]
    assert actual == [5, 2**63 - 1, *[None] * 8]


def test_schema_drift_counts_field_types_in_fuzzed_payloads(spark):
    payloads = fuzz_payloads([*EVENT_CASES, *ACTION_CASES, *RESULT_CASES])
    objects = [
        brute_force.members(brute_force.decode_utf8_or_none(payload) or "")
        for payload in payloads
    ]
    objects = [dict(pairs) for pairs in objects if pairs is not None]
    expected = Counter(
        (name, brute_force.json_type(value))
        for fields in objects
        for name, value in fields.items()
    )
    actual_df = schema_drift(create_records_df(spark, payloads)).select(
        "field_name", "json_type", "record_count", "share"
    )
    assert collect_sorted(actual_df) == sorted(
        (*field, count, count / len(objects)) for field, count in expected.items()
    )
