"""Aggregates whose partial results merge by applying the same aggregate again.

This lets operators pre-aggregate rows in any grouping (per task, per time slice, per micro-batch)
and merge the partial results later, so hot keys don't overload a single task.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit


@dataclass(frozen=True)
class Measure:
    """A per-row value, its aggregate function, and a function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> Measure:
    """Return a measure that sums non-null values."""
    return Measure(
        _to_column(value),
        F.sum,
        lambda left, right: coalesce(left + right, left, right),
    )


def count() -> Measure:
    """Return a measure that counts rows."""
    return total(lit(1))


def min_measure(value: Column | str) -> Measure:
    """Return a measure for the minimum. For structs, it selects the one that sorts first."""
    return Measure(_to_column(value), F.min, least)


def max_measure(value: Column | str) -> Measure:
    """Return a measure for the maximum. For structs, it selects the one that sorts last."""
    return Measure(_to_column(value), F.max, greatest)


def aggregate_measures(measures: Mapping[str, Measure]) -> list[Column]:
    """Build expressions that aggregate each measure over input rows, aliased to the measure's name."""
    return [
        measure.aggregate(measure.value).alias(name)
        for name, measure in measures.items()
    ]


def merge_partial_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    """Build expressions that merge the partial results of `aggregate_measures`."""
    return [measure.aggregate(name).alias(name) for name, measure in measures.items()]


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
