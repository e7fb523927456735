"""Test the exact formats of JSON payloads and text output, and encode/decode round trips."""

import json
import math
import random
import struct

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import create_df, collect_sorted
from windrow import schemas
from windrow.functions.instants import END_MS, FIRST_MS, epoch_seconds_text, utc_text
from windrow.functions.numbers import format_two_decimals
from windrow.operators import decode
from windrow.operators.encode import (
    TimestampFormat,
    count_line,
    event_json,
    to_messages,
    metric_json,
    result_json,
)
from windrow.operators.windows import STANDARD_WINDOWS

instants = st.integers(FIRST_MS * 1000, END_MS * 1000 - 1)
finite_floats = st.floats(allow_nan=False, allow_infinity=False)


def test_timestamps_use_shortest_lossless_precision(spark):
    # The last timestamp falls in the spring DST gap of the session time zone.
    timestamps_df = create_df(
        spark,
        [(0,), (-1,), (2_500_000,), (10_000_120,), (1_772_937_000_000_000,)],
        "at TIMESTAMP",
    )
    assert collect_sorted(
        timestamps_df.select("at", utc_text("at"), epoch_seconds_text("at"))
    ) == [
        (-1, "1969-12-31T23:59:59.999999Z", "-0.000001000"),
        (0, "1970-01-01T00:00:00Z", "0.000000000"),
        (2_500_000, "1970-01-01T00:00:02.500Z", "2.500000000"),
        (10_000_120, "1970-01-01T00:00:10.000120Z", "10.000120000"),
        (1_772_937_000_000_000, "2026-03-08T02:30:00Z", "1772937000.000000000"),
    ]


def test_format_two_decimals_rounds_exact_binary_value(spark):
    rng = random.Random(3)
    values = [
        2.675,
        0.125,
        0.375,
        0.005,
        0.995,
        0.999,
        -0.0,
        -0.001,
        1e15 + 0.125,
        1e18,
        1e23,
        1.7976931348623157e308,
    ]
    values += [thousandths / 1000 for thousandths in range(-3000, 3000, 5)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(-4, 22) for _ in range(2000)]
    values += filter(math.isfinite, struct.unpack("200d", rng.randbytes(1600)))
    df = create_df(spark, enumerate(values), "place INT, value DOUBLE")
    assert collect_sorted(df.select("place", format_two_decimals("value"))) == list(
        enumerate(f"{value:.2f}" for value in values)
    )


@given(st.lists(st.tuples(st.text(), instants, finite_floats), min_size=50))
def test_events_round_trip(spark, events):
    df = create_df(spark, events, schemas.EVENT)
    decoded_df = decode.filter_valid(
        decode.decode_events(to_messages(df, event_json(), col("user_id")))
    )
    assert collect_sorted(decoded_df.select(*df.columns)) == collect_sorted(df)


@pytest.mark.parametrize("form", TimestampFormat)
@given(
    st.lists(
        st.tuples(st.text(), st.text(), instants, instants, finite_floats), min_size=50
    )
)
def test_results_round_trip_in_both_timestamp_formats(spark, form, results):
    json_like_key_row = ("T", ',"windowStart":"1","windowEnd":"2"', 0, 1, 1.0)
    df = create_df(spark, [*results, json_like_key_row], schemas.WINDOW_RESULT)
    decoded_df = decode.filter_valid(
        decode.decode_results(to_messages(df, result_json(form)))
    )
    assert collect_sorted(decoded_df.select(*df.columns)) == collect_sorted(df)


def test_missing_and_non_finite_values_are_encoded_as_null(spark):
    df = create_df(
        spark,
        [("a", 0, value) for value in (None, math.nan, math.inf, -math.inf)],
        schemas.EVENT,
    )
    expected = {"id": "a", "timestamp": "1970-01-01T00:00:00Z", "value": None}
    assert [
        json.loads(text) for (text,) in collect_sorted(df.select(event_json()))
    ] == [expected] * 4


def test_exact_output_formats(spark):
    df = create_df(
        spark,
        [("Tumbling", "5% a", 0, 10_000_000, 15.0, 6)],
        f"{schemas.WINDOW_RESULT}, n BIGINT",
    )
    line_cols = (count_line(window, "result_key", "n") for window in STANDARD_WINDOWS)
    assert collect_sorted(
        df.select(
            result_json(TimestampFormat.EPOCH),
            metric_json("n", "window_end"),
            *line_cols,
        )
    ) == [
        (
            '{"key":"5% a","value":15.0,"windowStart":0.000000000,"windowEnd":10.000000000,"windowType":"Tumbling"}',
            '{"metric":"TotalMessages","count":6,"timestamp":"1970-01-01T00:00:10Z"}',
            "TUMBLING [10s]: Total events = 6",
            "SLIDING [10s/5s]: Total events = 6",
            "SESSION [5% a, gap=30s]: events = 6",
        )
    ]
