"""Log-normal mixture model of inter-event gaps, separating within-session pauses from between-session breaks."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from windrow.operators.ordered import previous, scan
from windrow.runtime import materialize, get_parallelism

MIN_VARIANCE = 0.01


@dataclass(frozen=True)
class GaussianComponent:
    """A normal distribution over log(gap in seconds), with its mixture weight."""

    weight: float
    mean: float
    variance: float


INITIAL_COMPONENTS = {
    "pause": GaussianComponent(0.5, math.log(2), 4.0),
    "break": GaussianComponent(0.5, math.log(3600), 4.0),
}


def gap_histogram(events: DataFrame) -> DataFrame:
    """Return each distinct positive gap between a user's consecutive events as `log_gap`, with its count in `gaps`."""
    return (
        scan(
            events,
            ["user_id"],
            ["event_ms", "record_id"],
            earlier_ms=previous("event_ms"),
        )
        .filter("event_ms > earlier_ms")
        .groupBy(expr("event_ms - earlier_ms AS gap_ms"))
        .count()
        .selectExpr("ln(gap_ms / 1000) AS log_gap", "count AS gaps")
    )


def fit_gap_mixture(
    events: DataFrame,
    initial_components: Mapping[str, GaussianComponent] = INITIAL_COMPONENTS,
    iterations: int = 20,
) -> DataFrame:
    """Fit the mixture by expectation-maximization and return one row per component, or no rows if there are no gaps.

    Events are read once. Each iteration is one pass over the histogram of distinct gaps.
    """
    spark = events.sparkSession
    histogram = materialize(gap_histogram(events)).coalesce(get_parallelism(spark))
    gap_count = histogram.agg(F.sum("gaps")).first()[0] or 0
    weights, means, variances = np.array(
        [astuple(component) for component in initial_components.values()], dtype=float
    ).T
    for _ in range(iterations if gap_count else 0):
        soft_counts, first_moments, second_moments = _compute_moments(
            histogram, weights, means, variances
        )
        is_nonempty = soft_counts > 0
        divisor = np.where(is_nonempty, soft_counts, 1)
        mean_delta = first_moments / divisor
        weights = soft_counts / gap_count
        means = means + mean_delta
        variances = np.where(
            is_nonempty,
            np.maximum(second_moments / divisor - mean_delta**2, MIN_VARIANCE),
            variances,
        )
    fitted = {
        "component": list(initial_components),
        "weight": weights,
        "log_mean": means,
        "log_sd": np.sqrt(variances),
        "typical_gap_seconds": np.exp(means),
        "gap_count": [gap_count] * len(initial_components),
    }
    return spark.createDataFrame(pa.table(fitted)).filter("gap_count > 0")


def _compute_moments(
    histogram: DataFrame, weights: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Compute each component's soft count and unnormalized first and second moments about its current mean (E-step).

    Each task aggregates its own partition of the histogram, so only one row per task is collected.
    """
    with np.errstate(divide="ignore"):
        log_coefficients = np.log(weights) - np.log(variances) / 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, len(means)))
        for batch in batches:
            deviations = batch["log_gap"].to_numpy()[:, None] - means
            log_densities = log_coefficients - deviations**2 / (2 * variances)
            responsibilities = np.exp(
                log_densities
                - np.logaddexp.reduce(log_densities, axis=1, keepdims=True)
            )
            soft_counts = responsibilities * batch["gaps"].to_numpy()[:, None]
            sums += [
                (soft_counts * deviations**power).sum(axis=0) for power in range(3)
            ]
        yield pa.record_batch({"sums": [sums.tolist()]})

    partial_sums = histogram.mapInArrow(
        aggregate_partition, "sums ARRAY<ARRAY<DOUBLE>>"
    ).collect()
    return np.sum([row.sums for row in partial_sums], axis=0)
