"""Forecast a topic's record count one minute ahead with an ensemble of moving averages.

The ensemble weights are non-negative and sum to one. The model can therefore always fall back to the previous
minute's count or the overall mean, and overfitting is limited even with only a few minutes of training data.
"""

from dataclasses import dataclass
from datetime import timedelta
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, explode, expr, lit, sequence

from windrow.functions.instants import MINUTE_MS
from windrow.functions.measures import count, total
from windrow.models.saved import JsonSerializable
from windrow.operators.ordered import before, scan
from windrow.operators.series import gap_filled_counts
from windrow.operators.windows import Tumbling

_LOOKBACK_MINUTES = (1, 2, 5, 15, 60)
FEATURES = tuple(f"mean_of_{minutes}" for minutes in _LOOKBACK_MINUTES)


def build_minute_features(records: DataFrame) -> DataFrame:
    """Return `span_start`, `event_count` and trailing averages (`FEATURES`, null for the first minute) per minute."""
    counts = gap_filled_counts(records, Tumbling(timedelta(minutes=1)))
    lagged_counts = counts.withColumn(
        "age", explode(sequence(lit(0), lit(max(_LOOKBACK_MINUTES))))
    )
    moving_averages = [
        expr(f"avg(event_count) FILTER (WHERE age BETWEEN 1 AND {minutes}) AS {name}")
        for minutes, name in zip(_LOOKBACK_MINUTES, FEATURES)
    ]
    return (
        lagged_counts.groupBy(expr(f"span_start + age * {MINUTE_MS} AS span_start"))
        .agg(
            expr("max(event_count) FILTER (WHERE age = 0) AS event_count"),
            *moving_averages,
        )
        .filter("event_count IS NOT NULL")
    )


@dataclass(frozen=True)
class TrafficModel(JsonSerializable):
    """Linear model that predicts a minute's record count from `FEATURES`."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, minute_features: DataFrame) -> "TrafficModel | None":
        """Fit the ensemble by least squares on rows from `build_minute_features`. Return None for empty input."""
        [mean] = minute_features.agg(avg("event_count")).first()
        if mean is None:
            return None
        # Evaluate the overall mean using only earlier minutes, to avoid look-ahead bias on trending data.
        with_totals = scan(
            minute_features,
            [],
            ["span_start"],
            so_far=before(total("event_count")),
            age=before(count()),
        )
        forecasts = [*map(col, FEATURES), col("so_far") / col("age")]
        errors = [forecast - col("event_count") for forecast in forecasts]
        moment_exprs = [
            coalesce(avg(error_i * error_j), lit(0.0))
            for error_i in errors
            for error_j in errors
        ]
        moments = np.reshape(
            with_totals.agg(*moment_exprs).first(), (len(errors), len(errors))
        )
        *weights, mean_weight = _fit_ensemble_weights(moments).tolist()
        return cls(mean_weight * mean, dict(zip(FEATURES, weights)))

    def forecast(self) -> Column:
        """Return the non-negative predicted count for a row from `build_minute_features`."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )


def _fit_ensemble_weights(moments: np.ndarray) -> np.ndarray:
    """Minimize w'Mw over non-negative weights w that sum to one.

    The optimum equals the solution for some subset of forecasts without the non-negativity constraint, so every
    subset is tried. Ties go to the first candidate.
    """
    n, candidates = len(moments), []
    for indices in (
        list(subset) for k in range(1, n + 1) for subset in combinations(range(n), k)
    ):
        weights = np.zeros(n)
        ridge = 1e-12 * (moments.trace() + 1) * np.identity(len(indices))
        weights[indices] = np.linalg.solve(
            moments[np.ix_(indices, indices)] + ridge, np.ones(len(indices))
        )
        if (weights >= 0).all():
            candidates.append(weights / weights.sum())
    return min(candidates, key=lambda w: w @ moments @ w)
