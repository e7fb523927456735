"""K-means segmentation of sessions by event count, duration and mean value."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    count,
    expr,
    lit,
    stddev_pop,
)

from windrow.models.saved import JsonSerializable

FEATURES = (
    "ln(event_count)",
    "log1p(active_ms / 1000)",
    "log1p(greatest(mean_value, 0))",
)

# A standard deviation this small is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


@dataclass(frozen=True)
class SessionSegments(JsonSerializable):
    """Parameters that standardize `FEATURES` as `(x - mean) * scale`, and the centroids in standardized space."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        sessions: DataFrame,
        num_segments: int = 4,
        max_unexplained_ratio: float = 0.35,
        max_attempts: int = 8,
    ) -> "SessionSegments":
        """Fit k-means on materialized sessions, retrying with new seeds while unexplained variance is too high."""
        session_count, means, stddevs = sessions.agg(
            count("*"), _aggregate_features(avg), _aggregate_features(stddev_pop)
        ).first()
        scales = [1 / stddev if stddev > _MIN_STDDEV else 0.0 for stddev in stddevs]
        single_cluster = cls(means, scales, [[0.0] * len(FEATURES)])
        total_sum_of_squares = session_count * sum(scale > 0 for scale in scales)
        if not total_sum_of_squares:
            return single_cluster

        features = sessions.select(
            array_to_vector(array(*single_cluster._standardized())).alias("features")
        )
        candidates = []
        for seed in range(max_attempts):
            model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit(
                features
            )
            candidates.append(
                (
                    model.summary.trainingCost,
                    [centre.tolist() for centre in model.clusterCenters()],
                )
            )
            best_cost, best_centres = min(candidates)
            if (
                best_cost <= max_unexplained_ratio * total_sum_of_squares
                and len(best_centres) == num_segments
            ):
                break
        return cls(means, scales, sorted(best_centres))

    def segment(self) -> Column:
        """Return the index of a session's nearest centroid. Segments are numbered by ascending event count."""
        features = self._standardized()
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(features, centre))
                for centre in self.centres
            )
        )
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def _standardized(self) -> list[Column]:
        return [
            (expr(feature) - mean) * scale
            for feature, mean, scale in zip(FEATURES, self.means, self.scales)
        ]


def _aggregate_features(agg_func: Callable[[Column], Column]) -> Column:
    """Aggregate each feature and return the results as an array column, with zeros for empty input."""
    return array(*(coalesce(agg_func(expr(feature)), lit(0.0)) for feature in FEATURES))
