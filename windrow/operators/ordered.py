"""Skew-resistant running aggregates, lag/lead values and exact quantiles.

`Window.partitionBy(key).orderBy(time)` sends all rows for a key to one task, or the entire dataset if
there is no key. This module first range-partitions rows by (key, order) into slices of roughly equal
size, using sampled boundaries. Window functions run within each key and slice. Only keys that span a
boundary need data from other slices, so there are at most two partial aggregates per boundary and they
are safe to broadcast.

Sampling affects only load balancing, never the result.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    named_struct,
    sort_array,
    struct,
    when,
    xxhash64,
)

from windrow.functions import measures
from windrow.functions.barrier import pushdown_barrier
from windrow.functions.measures import Measure
from windrow.functions.numbers import constant_array
from windrow.runtime import materialize, get_parallelism

MAX_SLICES = 16_384
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Frame:
    """A measure and its window frame: the preceding, current and/or following rows with the same key."""

    measure: Measure
    earlier: bool = False
    itself: bool = False
    later: bool = False


@dataclass(frozen=True)
class AdjacentValue:
    """A value from the previous or next row with the same key."""

    value: Column | str
    earlier: bool


def before(measure: Measure) -> Frame:
    """Aggregate `measure` over the preceding rows, excluding the current row."""
    return Frame(measure, earlier=True)


def cumulative(measure: Measure) -> Frame:
    """Aggregate `measure` over the preceding rows and the current row."""
    return Frame(measure, earlier=True, itself=True)


def reverse_cumulative(measure: Measure) -> Frame:
    """Aggregate `measure` over the current row and the following rows."""
    return Frame(measure, itself=True, later=True)


def overall(measure: Measure) -> Frame:
    """Aggregate `measure` over all rows with the same key."""
    return Frame(measure, earlier=True, itself=True, later=True)


def row_position() -> Frame:
    """Number the rows within each key, starting at 1."""
    return cumulative(measures.count())


def previous(value: Column | str) -> AdjacentValue:
    """Select `value` from the previous row, like `lag`."""
    return AdjacentValue(value, earlier=True)


def following(value: Column | str) -> AdjacentValue:
    """Select `value` from the next row, like `lead`."""
    return AdjacentValue(value, earlier=False)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **outputs: Frame | AdjacentValue,
) -> DataFrame:
    """Add one column per output, computed over each key's rows in ascending `order`.

        scan(events, ["user_id"], ["event_ms", "record_id"], running_total=cumulative(total("event_value")))

    The rows are shuffled once, but the key and order columns are read several times, so pass a table scan
    or a materialized DataFrame. Rows that tie on `keys` and `order` share a slice, in unspecified order.
    """
    sliced, is_split_key = _with_slices(rows, keys, order)
    frames = {name: _as_frame(output, order) for name, output in outputs.items()}
    slice_window = Window.partitionBy("_group", "_slice", *keys)
    local_results = sliced.withColumns(
        {
            f"_local_{name}": _evaluate_within_slice(output, slice_window, order)
            for name, output in outputs.items()
        }
    )
    carries = _compute_slice_carries(sliced.filter(is_split_key), keys, frames)
    join_conditions = [
        col(name).eqNullSafe(col(f"_of_{name}")) for name in ("_slice", *keys)
    ]

    def merge_carry(name: str) -> Column:
        local_col = col(f"_local_{name}")
        carry_col = col(f"_carry_{name}")
        if isinstance(outputs[name], AdjacentValue):
            return when(local_col.isNull(), carry_col["value"]).otherwise(
                local_col["value"]
            )
        return frames[name].measure.merge(carry_col, local_col)

    joined = local_results.join(broadcast(carries), join_conditions, "left")
    return joined.select(
        *rows.columns, *(merge_carry(name).alias(name) for name in outputs)
    )


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **probabilities: Fraction
) -> DataFrame:
    """Compute `row_count` and exact nearest-rank quantiles for each key.

    For probability q and n rows, the quantile is the value at rank ceil(q * n) in ascending order.
    Probability 0 returns the minimum. Duplicate values are aggregated into counts before sorting.
    """
    histogram = materialize(rows.groupBy(*keys, value).agg(count("*").alias("_rows")))
    row_count = measures.total("_rows")
    ranked = scan(
        histogram,
        keys,
        [value],
        _reached=cumulative(row_count),
        _size=overall(row_count),
    )

    def compute_quantile(probability: Fraction) -> Column:
        meets_rank = (
            col("_reached") * probability.denominator
            >= col("_size") * probability.numerator
        )
        return F.min(when(meets_rank, col(value)))

    quantiles = [
        compute_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked.groupBy(*keys).agg(F.sum("_rows").alias("row_count"), *quantiles)


def _with_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the rows with `_group` and `_slice` added, and a predicate for keys that may span multiple slices.

    Rows with the same key only need to be contiguous, so keys are ordered by their hash, `_group`.
    """
    hashed = rows.withColumn("_group", xxhash64(lit(0), *keys))
    sort_cols = ["_group", *order] if keys else list(order)
    sort_key_type = f"STRUCT<{hashed.select(*sort_cols).schema.toNullable().toDDL()}>"
    boundaries = _compute_slice_boundaries(hashed.select(*sort_cols))
    sort_key = struct(*sort_cols).cast(sort_key_type)
    with_boundaries = hashed.withColumns(
        {"_point": sort_key, "_cuts": constant_array(boundaries, sort_key_type)}
    )
    with_search_steps = with_boundaries.selectExpr(
        "*", *_binary_search(len(boundaries))
    )
    # Without the barrier, planning a join on `_slice` inlines the search steps into an exponentially large expression.
    sliced = with_search_steps.select(
        *hashed.columns, pushdown_barrier(_slice=col("_slice"))
    )
    if not keys or not boundaries:
        return sliced, lit(bool(boundaries))
    boundary_hashes = ", ".join(
        sorted({f"{boundary['_group']}L" for boundary in boundaries})
    )
    return sliced, expr(f"_group IN ({boundary_hashes})")


def _compute_slice_boundaries(sort_keys: DataFrame) -> list[dict]:
    """Sample fewer than `MAX_SLICES` evenly spaced boundaries from `sort_keys`, as JSON values in ascending order."""
    num_slices = min(
        _SLICES_PER_TASK * get_parallelism(sort_keys.sparkSession), MAX_SLICES
    )
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(sort_keys.count(), 1))
    sample = sort_keys.sample(fraction, seed=0).agg(
        sort_array(collect_list(struct("*"))).alias("points")
    )
    boundaries_expr = f"filter(points, (point, i) -> (i + 1) % (size(points) DIV {num_slices} + 1) = 0)"
    [(boundaries_json,)] = sample.selectExpr(f"to_json({boundaries_expr})").collect()
    return json.loads(boundaries_json)


def _binary_search(num_boundaries: int) -> list[str]:
    """Build SQL expressions that compute `_slice`, the number of `_cuts` at or before `_point`.

    Each step determines one bit. The search is unrolled into columns because Spark generates code for
    those but would interpret a loop.
    """
    steps, index_expr = [], "0"
    for bit in reversed(range(num_boundaries.bit_length())):
        next_index_expr = f"{index_expr} | {1 << bit}"
        probe_expr = f"{index_expr} | {(1 << bit) - 1}"
        steps.append(
            f"IF(get(_cuts, {probe_expr}) <= _point, {next_index_expr}, {index_expr}) AS _step_{bit}"
        )
        index_expr = f"_step_{bit}"
    return [*steps, f"{index_expr} AS _slice"]


def _as_frame(output: Frame | AdjacentValue, order: Sequence[str]) -> Frame:
    if isinstance(output, Frame):
        return output
    sortable = struct(
        struct(*order).alias("place"),
        _wrap_nullable(output.value)["value"].alias("value"),
    )
    return (
        before(measures.max_measure(sortable))
        if output.earlier
        else Frame(measures.min_measure(sortable), later=True)
    )


def _wrap_nullable(value: Column | str) -> Column:
    """Wrap `value` in a struct to distinguish a null in the adjacent row from having no adjacent row."""
    return named_struct(lit("value"), value)


def _evaluate_within_slice(
    output: Frame | AdjacentValue, slice_window: WindowSpec, order: Sequence[str]
) -> Column:
    """Evaluate `output` using only the rows in the current slice."""
    if isinstance(output, AdjacentValue):
        return (lag if output.earlier else lead)(_wrap_nullable(output.value)).over(
            slice_window.orderBy(*order)
        )
    aggregate = output.measure.aggregate(output.measure.value)
    if output.earlier and output.later:
        return aggregate.over(slice_window)
    return aggregate.over(
        _expanding_window(slice_window, order, output.earlier, output.itself)
    )


def _compute_slice_carries(
    split_key_rows: DataFrame, keys: Sequence[str], frames: Mapping[str, Frame]
) -> DataFrame:
    """For each slice of a split key, compute each frame's carry: the aggregate contributed by the other slices.

    These windows process at most `MAX_SLICES` partial aggregates per key, regardless of the row count.
    """
    frame_measures = {name: frame.measure for name, frame in frames.items()}
    partial_aggregates = split_key_rows.groupBy("_slice", *keys).agg(
        *measures.aggregate_measures(frame_measures)
    )

    def compute_carry(name: str, frame: Frame) -> Column:
        contributions = [
            frame.measure.aggregate(name).over(
                _expanding_window(
                    Window.partitionBy(*keys), ["_slice"], ascending, itself=False
                )
            )
            for ascending, is_in_frame in ((True, frame.earlier), (False, frame.later))
            if is_in_frame
        ]
        return reduce(frame.measure.merge, contributions).alias(f"_carry_{name}")

    join_keys = [col(name).alias(f"_of_{name}") for name in ("_slice", *keys)]
    return partial_aggregates.select(
        *join_keys, *(compute_carry(name, frame) for name, frame in frames.items())
    )


def _expanding_window(
    window_spec: WindowSpec, order: Sequence[str], ascending: bool, itself: bool
) -> WindowSpec:
    """Build an expanding window frame, which Spark evaluates in one pass. A shrinking frame takes quadratic time."""
    direction = asc if ascending else desc
    return window_spec.orderBy(*map(direction, order)).rowsBetween(
        Window.unboundedPreceding, 0 if itself else -1
    )
