"""Test that approximate results stay within their error bounds of the exact results."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, length

from tests.support import connect_duckdb, collect_sorted
from windrow.operators import sketches
from windrow.plans import estimates, sql


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def exact(folder: str, query: str) -> list[tuple]:
    return collect_sorted(
        connect_duckdb(folder).sql(sql.expand_fragments(query)).to_arrow_table()
    )


def assert_close_user_counts(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(
        abs(actual_row[-1] - expected_row[-1]) <= 0.03 * expected_row[-1]
        for actual_row, expected_row in zip(actual, expected)
    )


def test_active_users(spark, folder):
    query = """
        SELECT start, start + INTERVAL 1 HOUR, count(*), count(DISTINCT user_id)
        FROM (SELECT user_id,
                     time_bucket(INTERVAL 5 MINUTE, make_timestamp_ms(ms))
                         - to_minutes(unnest(range(0, 60, 5))) AS start
              FROM ({{archive}}))
        WHERE epoch_ms(start + INTERVAL 1 HOUR) <= (SELECT max(ms) - 2000 FROM ({{archive}}))
        GROUP BY start"""
    assert_close_user_counts(
        collect_sorted(estimates.approx_active_users(spark, folder)),
        exact(folder, query),
    )


def test_user_rollup(spark, folder):
    query = """
        SELECT grain, date_trunc(grain, make_timestamp_ms(ms)), count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM ({{archive}}))
        GROUP BY ALL"""
    assert_close_user_counts(
        collect_sorted(estimates.approx_user_rollup(spark, folder)),
        exact(folder, query),
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        "STRING(id % 250000) AS user_id", "id * 18 AS event_ms"
    )
    sketches_df = sketches.build_hourly_sketches(events_df)
    assert sketches_df.agg(F.max(length("users"))).first()[0] < 17_000
    assert_close_user_counts(
        collect_sorted(
            sketches.estimate_users_by_period(sketches_df).select(
                "grain", "event_count", "active_users"
            )
        ),
        [
            ("day", 600_000, 250_000),
            *[("hour", 200_000, 200_000)] * 3,
            ("week", 600_000, 250_000),
        ],
    )


def test_window_quantiles(spark, folder):
    query = """
        WITH ev AS ({{finite_archive}})
        SELECT date_trunc('hour', make_timestamp_ms(start_ms)), list(total ORDER BY total)
        FROM ({{tumbling_sums}}) GROUP BY ALL"""
    actual = collect_sorted(estimates.approx_window_quantiles(spark, folder))
    expected = exact(folder, query)
    assert [row[:2] for row in actual] == [
        (hour, len(totals)) for hour, totals in expected
    ]
    for (_, count, *quantiles), (_, totals) in zip(actual, expected):
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.002) * count), 1)
            max_rank = min(math.ceil((probability + 0.002) * count), count)
            assert (
                totals[min_rank - 1] - 1e-6 <= estimate <= totals[max_rank - 1] + 1e-6
            )


def assert_heavy_keys(actual: list[tuple], exact_counts: list[tuple]) -> None:
    reported = {
        (day, key): (estimate, day_total) for day, key, estimate, day_total in actual
    }
    assert reported.keys() <= {
        (day, key)
        for day, key, count, day_total in exact_counts
        if count >= 0.001 * day_total
    }
    for day, key, count, day_total in exact_counts:
        if count >= 0.002 * day_total or (day, key) in reported:
            estimate, reported_total = reported[day, key]
            assert (
                reported_total == day_total
                and abs(estimate - count) <= 0.001 * day_total
            )


def test_heavy_hitters(spark, folder):
    query = """
        SELECT make_timestamp(epoch_us(arrived_at))::DATE AS day, msg_key, count(*),
               (sum(count(*)) OVER (PARTITION BY day))::BIGINT
        FROM event_log WHERE msg_key IS NOT NULL GROUP BY day, msg_key"""
    assert_heavy_keys(
        collect_sorted(estimates.approx_heavy_keys(spark, folder)), exact(folder, query)
    )


def test_heavy_hitters_with_far_more_keys_than_counters(spark):
    key_expr = "CASE WHEN id % 500 < 40 THEN id % 500 WHEN id % 1100 BETWEEN 90 AND 99 THEN id % 1100 ELSE id + 9999 END"
    records_df = spark.range(1_000_000).selectExpr(
        f"STRING({key_expr}) AS msg_key", "timestamp_millis(0) AS arrived_at"
    )
    actual_df = sketches.find_heavy_hitters(records_df).select(
        "arrival_day", inline("heavy"), "day_records"
    )
    counts_df = (
        records_df.groupBy("msg_key")
        .count()
        .filter("count > 1")
        .selectExpr("DATE'1970-01-01'", "*", "1000000")
    )
    assert_heavy_keys(collect_sorted(actual_df), collect_sorted(counts_df))
