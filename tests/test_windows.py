"""Tests for batch window aggregations: boundaries, invariants and brute-force reference comparisons."""

import math
import random
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, nullif

from tests import brute_force
from tests.support import assert_same_rows, events, create_df, collect_sorted
from windrow.functions.measures import count
from windrow.operators import series
from windrow.operators.capped import sessions_with_cap
from windrow.operators.events import sum_and_count
from windrow.operators.sessions import merge_spans
from windrow.operators.windows import (
    SESSION,
    SLIDING,
    STANDARD_WINDOWS,
    TUMBLING,
    Session,
    Sliding,
    Tumbling,
    aggregate_windows,
    measure_local_days,
    measure_windows,
    with_bounds,
)

# Values are powers of two, so each sum uniquely identifies the events it includes.
BOUNDARY_EVENTS = [
    ("a", 0, 1),
    ("a", 4_999, 2),
    ("a", 5_000, 4),
    ("a", 9_999, 8),
    ("a", 10_000, 16),
    ("a", 40_000, 32),
    ("a", 70_001, 64),
    ("b", 7_000, 128),
]
BOUNDARY_SUMS = {
    TUMBLING: {
        ("a", 0): 15,
        ("a", 10_000): 16,
        ("a", 40_000): 32,
        ("a", 70_000): 64,
        ("b", 0): 128,
    },
    SLIDING: {
        ("a", -5_000): 3,
        ("a", 0): 15,
        ("a", 5_000): 28,
        ("a", 10_000): 16,
        ("a", 35_000): 32,
        ("a", 40_000): 32,
        ("a", 65_000): 64,
        ("a", 70_000): 64,
        ("b", 0): 128,
        ("b", 5_000): 128,
    },
    SESSION: {("a", 0): 63, ("a", 70_001): 64, ("b", 7_000): 128},
}

event_lists = st.lists(
    st.tuples(
        st.sampled_from(["a", "A", "a ", ""]),
        st.builds(
            lambda step, jitter: step * 5_000 + jitter,
            st.integers(-150, 150),
            st.integers(-1, 1),
        ),
        st.integers(-9, 9),
    ),
    min_size=100,
)


def ms(duration_ms: int) -> timedelta:
    return timedelta(milliseconds=duration_ms)


@pytest.mark.parametrize("window", STANDARD_WINDOWS, ids=lambda window: window.label)
def test_window_boundaries(spark, window):
    sums_df = measure_windows(events(spark, BOUNDARY_EVENTS), window, sum_and_count())
    assert {
        (user, start): total for user, start, _, total, _ in collect_sorted(sums_df)
    } == BOUNDARY_SUMS[window]


@pytest.mark.parametrize(
    "size, slide", [(10_000, 10_000), (10_000, 5_000), (10_000, 3_000), (60_000, 5_000)]
)
@given(event_lists)
def test_fixed_windows_match_brute_force(spark, size, slide, rows):
    actual_df = measure_windows(
        events(spark, rows), Sliding(ms(size), ms(slide)), sum_and_count()
    )
    assert_same_rows(actual_df, brute_force.fixed_window_sums(rows, size, slide))


@given(event_lists)
def test_session_windows_match_brute_force(spark, rows):
    expected = [
        (
            user,
            session[0][0],
            session[-1][0] + 30_000,
            float(sum(value for _, value in session)),
            len(session),
        )
        for user, session in brute_force.sessionize(rows, 30_000)
    ]
    assert_same_rows(
        measure_windows(events(spark, rows), SESSION, sum_and_count()), expected
    )


@pytest.mark.parametrize("window", STANDARD_WINDOWS, ids=lambda window: window.label)
@pytest.mark.parametrize("keys", [["team"], []])
def test_aggregate_windows_matches_measure_windows(spark, window, keys):
    events_df = events(spark, BOUNDARY_EVENTS).withColumn(
        "team", nullif("user_id", lit("a"))
    )
    actual_df = aggregate_windows(
        events_df,
        window,
        [F.sum("event_value"), count_distinct("event_value")],
        keys=keys,
    )
    assert collect_sorted(actual_df) == collect_sorted(
        with_bounds(measure_windows(events_df, window, sum_and_count(), keys=keys))
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: Tumbling(ms(0)),
        lambda: Tumbling(timedelta(microseconds=1500)),
        lambda: Sliding(ms(10), ms(-5)),
        lambda: Sliding(ms(10), ms(20)),
        lambda: Session(ms(-1)),
    ],
)
def test_rejects_invalid_durations(make):
    with pytest.raises(ValueError):
        make()


def test_merges_overlapping_and_adjacent_spans_of_any_length(spark):
    spans = [
        (0, 100),
        (10, 11),
        (12, 13),
        (100, 101),
        (102, 103),
        (103, 104),
        (105, 106),
        (200, 230),
        (229, 231),
    ]
    spans_df = create_df(
        spark,
        [("a", *span) for span in spans],
        "key STRING, span_start BIGINT, span_end BIGINT",
    )
    assert collect_sorted(merge_spans(spans_df, ["key"], 30, {"pieces": count()})) == [
        ("a", 0, 101, 4),
        ("a", 102, 104, 2),
        ("a", 105, 106, 1),
        ("a", 200, 231, 2),
    ]


@pytest.mark.parametrize("gap, cap", [(3, 10), (30, 2), (5, 100_000)])
def test_capped_sessions_match_brute_force(spark, gap, cap):
    rng, rows = random.Random(gap), []
    for user, num_events, max_step in [
        ("restless", 2500, gap),
        ("calm", 600, gap + 1),
        ("once", 1, gap),
    ]:
        event_ms = -777
        for _ in range(num_events):
            event_ms += min(rng.randint(0, max_step), rng.choice([3, max_step]))
            rows.append((user, event_ms, 1))
    sessions = brute_force.sessionize(rows, gap, cap)
    starts = {(user, session[0][0]) for user, session in sessions}
    expected = [
        (
            user,
            session[0][0],
            last_ms,
            len(session),
            any((user, last_ms + step) in starts for step in range(1, gap + 1)),
        )
        for user, session in sessions
        for last_ms in [session[-1][0]]
    ]
    actual_df = sessions_with_cap(
        events(spark, rows), {"size": count()}, Session(ms(gap)), ms(cap)
    )
    assert_same_rows(actual_df, expected)


def test_local_day_windows_handle_dst_transitions(spark):
    midnights = [1_774_738_800_000, 1_792_879_200_000]
    rows = [
        ("a", midnight + offset_ms, 1)
        for midnight in midnights
        for offset_ms in (-1, 0)
    ]
    daily_df = measure_local_days(
        events(spark, rows), "Europe/Berlin", {"size": count()}
    )
    assert [
        (day, (end - start) // 3_600_000_000)
        for _, day, start, end, _ in collect_sorted(daily_df)
    ] == [
        (date(2026, 3, 28), 24),
        (date(2026, 3, 29), 23),
        (date(2026, 10, 24), 24),
        (date(2026, 10, 25), 25),
    ]


@given(event_lists)
def test_trailing_totals_preserve_precision_after_large_value(spark, rows):
    rows = [("a", -9_000_000, 1e30), *rows]
    expected = {
        (
            user,
            end_ms,
            math.fsum(
                value
                for event_user, event_ms, value in rows
                if event_user == user and end_ms - 10_000 < event_ms <= end_ms
            ),
        )
        for user, end_ms, _ in rows
    }
    assert_same_rows(series.trailing_totals(events(spark, rows), ms(10_000)), expected)


def test_scores_decay_across_blocks_and_long_gaps(spark):
    rng = random.Random(5)
    event_ms = -500_000
    rows = []
    for _ in range(800):
        event_ms += 10_000 * rng.choice([1, 1, 2, 6, 50, 700, 3_000, 100_000])
        rows.append((rng.choice("ab"), event_ms, rng.choice([0, -3.5, 42.0, 1e250])))
    expected = []
    for user, windows in brute_force.group_by_user(rows).items():
        score, prev_start = 0.0, windows[0][0]
        for start, total in windows:
            decayed_score = score * 0.5 ** ((start - prev_start) / 60_000)
            score = total + (decayed_score if abs(decayed_score) >= 1e-12 else 0.0)
            prev_start = start
            expected.append((user, start, float(score)))
    scores_df = series.with_decayed_scores(
        measure_windows(events(spark, rows), TUMBLING, sum_and_count())
    )
    assert_same_rows(scores_df.select("user_id", "span_start", "score"), expected)
