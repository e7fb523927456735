"""Compare models with brute-force reference fits, and with simple baselines on a held-out day."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests import brute_force
from tests.support import assert_same_rows, events, create_df, collect_sorted
from windrow.functions.instants import DAY_MS, MINUTE_MS
from windrow.models.conversion import compute_goal_probabilities
from windrow.models.gap_mixture import fit_gap_mixture
from windrow.models.next_action import NextActionModel
from windrow.models.session_segments import SessionSegments
from windrow.models.traffic import TrafficModel, build_minute_features
from windrow.plans import actions, data, estimates, sessions

USER_ACTION = "user_id STRING, arrived_ms BIGINT, partition_id BIGINT, msg_offset BIGINT, action STRING"


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_logged_actions(spark, folder: str) -> list[tuple]:
    log_df = data.read_records(spark, folder, "action_log").select(
        "arrived_at", "partition_id", "msg_offset", "payload"
    )
    return [
        (user, arrived_us // 1000, partition, offset, action)
        for arrived_us, partition, offset, payload in collect_sorted(log_df)
        for user, action in [brute_force.action(payload)]
    ]


def sessionize_actions(rows: list[tuple]) -> list[list[tuple]]:
    return [
        session
        for user, session in brute_force.sessionize(rows, 30_000)
        if user != "unknown"
    ]


def iterated_probabilities(rows: list[tuple]) -> list[tuple]:
    sequences = [
        [record[-1] for record in session] for session in sessionize_actions(rows)
    ]
    counts = Counter(action for sequence in sequences for action in sequence)
    transitions = Counter(
        pair
        for sequence in sequences
        for pair in pairwise(sequence)
        if pair[0] != "pay"
    )
    probabilities = Counter()
    for _ in range(3000):
        previous_probabilities, probabilities = probabilities, Counter(pay=1.0)
        for (action, successor), count in transitions.items():
            probabilities[action] += (
                count / counts[action] * previous_probabilities[successor]
            )
    return [
        (action, count, float(probabilities[action]))
        for action, count in counts.items()
    ]


def fit_reference_mixture(rows: list[tuple]) -> list[tuple]:
    gaps_ms = [
        later[0] - earlier[0]
        for user_events in brute_force.group_by_user(rows).values()
        for earlier, later in pairwise(user_events)
    ]
    log_gaps = np.log([gap_ms / 1000 for gap_ms in gaps_ms if gap_ms])[:, None]
    weight = np.array([0.5, 0.5])
    mean = np.log([2, 3600])
    variance = np.array([4.0, 4.0])
    for _ in range(20):
        density = (
            weight
            / np.sqrt(variance)
            * np.exp(-((log_gaps - mean) ** 2) / (2 * variance))
        )
        posterior = density / density.sum(axis=1, keepdims=True)
        weight = posterior.mean(axis=0)
        mean = (posterior * log_gaps).sum(axis=0) / posterior.sum(axis=0)
        variance = np.maximum(
            (posterior * (log_gaps - mean) ** 2).sum(axis=0) / posterior.sum(axis=0),
            0.01,
        )
    return list(
        zip(
            ["pause", "break"],
            weight,
            mean,
            np.sqrt(variance),
            np.exp(mean),
            [len(log_gaps)] * 2,
        )
    )


def test_payment_probabilities(spark, folder):
    expected = iterated_probabilities(read_logged_actions(spark, folder))
    assert_same_rows(actions.action_payment_probability(spark, folder), expected)


def test_goal_probabilities_on_large_markov_chain_with_cycles_and_dead_ends(spark):
    rng = random.Random(5)
    pages = [f"page{i}" for i in range(600)]
    sequences = [
        ["view", "view", "cart", "pay", "view"],
        ["cart", "view"],
        ["help", "help"],
        *[["view"], ["cart"]] * 20,
    ]
    sequences += [["ping", "pong"] * 30, ["left", "right"] * 30 + ["pay"]]
    sequences += [[page, *rng.choices([*pages, *["pay"] * 60], k=2)] for page in pages]
    rows = [
        (f"u{user}", step, 0, step, action)
        for user, sequence in enumerate(sequences)
        for step, action in enumerate(sequence)
    ]
    actual_df = compute_goal_probabilities(create_df(spark, rows, USER_ACTION))
    assert_same_rows(actual_df, iterated_probabilities(rows))
    assert collect_sorted(
        actual_df.filter("action IN ('help', 'ping')").select("probability")
    ) == [(0.0,), (0.0,)]


def test_gap_mixture(spark, folder):
    rows = collect_sorted(
        data.read_archived_events(spark, folder).select("user_id", "event_ms")
    )
    assert_same_rows(
        sessions.session_gap_mixture(spark, folder), fit_reference_mixture(rows)
    )


def test_gap_mixture_applies_variance_floor_for_equal_gaps(spark):
    mixture_df = fit_gap_mixture(
        events(spark, [("a", 1000 * step, 0) for step in range(5)]), iterations=3
    )
    expected = [("pause", 0.1, 1.0), ("break", 0.1, 1.0)]
    assert_same_rows(
        mixture_df.select("component", "log_sd", "typical_gap_seconds"), expected
    )


def test_segments_are_compact_and_assign_sessions_to_nearest_centroid(spark, folder):
    rows = np.array(
        [row[2:] for row in collect_sorted(sessions.session_clusters(spark, folder))],
        dtype=float,
    )
    features = np.column_stack(
        [np.log(rows[:, 0]), np.log1p(rows[:, 1] / 1000), np.log1p(rows[:, 2].clip(0))]
    )
    features, labels = (features - features.mean(axis=0)) / features.std(axis=0), rows[
        :, 3
    ].astype(int)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_segments_with_few_distinct_sessions(spark, kinds):
    rows = [(1, 0, 5.0)] * 200 + [
        (event_count, 0, 5.0) for event_count in range(1, kinds + 1)
    ]
    profiles_df = create_df(
        spark, rows, "event_count BIGINT, active_ms BIGINT, mean_value DOUBLE"
    )
    labelled_df = profiles_df.select(
        "event_count", SessionSegments.fit(profiles_df).segment()
    ).distinct()
    assert collect_sorted(labelled_df) == [
        (event_count, event_count - 1) for event_count in range(1, kinds + 1)
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_naive_and_mean_baselines(spark, data_root, scale):
    log_df = data.read_records(spark, f"{data_root}/{scale}", "event_log")
    counts = Counter(
        arrived_us // 1000 // MINUTE_MS
        for (arrived_us,) in collect_sorted(log_df.select("arrived_at"))
    )
    holdout_start = max(counts) // 1440 * 1440
    holdout_minutes = range(holdout_start, max(counts) + 1)
    train_mean = np.mean(
        [counts[minute] for minute in range(min(counts), holdout_start)]
    )

    forecasts = collect_sorted(
        estimates.traffic_forecast(spark, f"{data_root}/{scale}")
    )
    assert [row[:2] for row in forecasts] == [
        (minute * MINUTE_MS * 1000, counts[minute]) for minute in holdout_minutes
    ]
    assert all(0 <= forecast < math.inf for *_, forecast in forecasts)
    squared_error = sum((actual - forecast) ** 2 for _, actual, forecast in forecasts)
    assert squared_error < sum(
        (counts[minute] - counts[minute - 1]) ** 2 for minute in holdout_minutes
    )
    assert squared_error < sum(
        (counts[minute] - train_mean) ** 2 for minute in holdout_minutes
    )


@pytest.mark.parametrize("training_minutes", [1, 60, 300])
def test_forecast_tracks_upward_trend_regardless_of_training_length(
    spark, training_minutes
):
    arrivals = [
        (minute * MINUTE_MS * 1000,)
        for minute in range(training_minutes + 100)
        for _ in range(minute + 50)
    ]
    features_df = build_minute_features(
        create_df(spark, arrivals, "arrived_at TIMESTAMP")
    )
    is_holdout = col("span_start") >= training_minutes * MINUTE_MS
    error = TrafficModel.fit(features_df.filter(~is_holdout)).forecast() - col(
        "event_count"
    )
    assert features_df.filter(is_holdout).agg(avg(error * error)).first()[0] <= 1.05


def test_minute_features_use_only_past_data(spark):
    rng = random.Random(4)
    arrivals = [(rng.randrange(200 * MINUTE_MS) * 1000,) for _ in range(500)]
    future_arrivals = [(minute * MINUTE_MS * 1000,) for minute in range(100, 220)]

    def collect_features(rows: list[tuple]) -> list[tuple]:
        features_df = build_minute_features(
            create_df(spark, rows, "arrived_at TIMESTAMP")
        )
        return collect_sorted(
            features_df.filter(col("span_start") <= 100 * MINUTE_MS).drop("event_count")
        )

    assert collect_features(arrivals) == collect_features(arrivals + future_arrivals)


def test_next_action_accuracy_meets_most_frequent_successor_baseline(spark, folder):
    rows = read_logged_actions(spark, folder)
    last_day = max(arrived_ms for _, arrived_ms, *_ in rows) // DAY_MS
    successor_counts = defaultdict(Counter)
    holdout_rows = []
    for record, successor in (
        pair for session in sessionize_actions(rows) for pair in pairwise(session)
    ):
        if successor[0] // DAY_MS == last_day:
            holdout_rows.append((*record[1:], successor[-1]))
        else:
            successor_counts[record[-1]][successor[-1]] += 1
    most_frequent = {
        action: min(counts, key=lambda name: (-counts[name], name))
        for action, counts in successor_counts.items()
    }

    predictions = collect_sorted(actions.next_action_model(spark, folder))
    assert [row[:-1] for row in predictions] == sorted(holdout_rows)
    baseline_hits = sum(
        most_frequent.get(action, "unknown") == actual
        for *_, action, actual in holdout_rows
    )
    assert sum(
        actual == predicted for *_, actual, predicted in predictions
    ) >= baseline_hits - 0.01 * len(predictions)


def test_strong_second_order_pattern_overrides_most_frequent_successor(spark, tmp_path):
    schema = "previous_action STRING, action STRING, next_action STRING"
    train_rows = (
        [(None, "view", "scroll")] * 50
        + [("search", "view", "pay")] * 20
        + [("login", "view", "pay")] * 2
    )
    NextActionModel.fit(create_df(spark, train_rows, schema)).save(
        str(tmp_path / "model")
    )
    view_rows = [
        (previous_action, "view", None) for previous_action in (None, "login", "search")
    ]
    test_df = create_df(spark, [*view_rows, ("x", "new", None)], schema)
    predictions_df = NextActionModel.load(spark, str(tmp_path / "model")).predict(
        test_df
    )
    assert [row[-1] for row in collect_sorted(predictions_df)] == [
        "scroll",
        "scroll",
        "pay",
        "unknown",
    ]


@pytest.mark.parametrize(
    "plan",
    [
        actions.action_payment_probability,
        actions.next_action_model,
        estimates.traffic_forecast,
        sessions.session_clusters,
        sessions.session_gap_mixture,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, plan):
    assert plan(spark, empty_dir).count() == 0
