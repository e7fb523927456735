"""Batch sessionization that is robust to key skew.

`F.session_window` sorts all rows of a key in one task. However, rows in the same gap-wide time bucket
always share a session, so they can be pre-aggregated before the shuffle. Each key then contributes at
most one row per bucket (2,880 a day at a 30-second gap), regardless of its event count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, least, lit, sequence, struct

from windrow.functions.instants import floor_to
from windrow.functions.measures import (
    Measure,
    max_measure,
    min_measure,
    merge_partial_aggregates,
    aggregate_measures,
)
from windrow.operators.skew import salted_join


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: int,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return one row per session: keys, `span_start` (earliest time), `span_end` (latest plus `gap`) and measures.

    Rows at most `gap` apart share a session. `time_col` holds integer times in the same unit as `gap`.
    """
    return merge_spans(as_spans(df, time_col, gap), keys, gap, measures)


def as_spans(df: DataFrame, time_col: str, gap: int) -> DataFrame:
    """Add `span_start` and `span_end`, the interval during which each row keeps its session open."""
    return df.withColumns(
        {"span_start": col(time_col), "span_end": col(time_col) + gap}
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    bucket_width: int,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Transitively merge each key's overlapping or adjacent spans and combine their measures.

    Spans may have any length. Those at least `bucket_width` long are pre-aggregated before the shuffle.
    """
    measures = {
        "span_start": min_measure("span_start"),
        "span_end": max_measure("span_end"),
        **measures,
    }
    bucket_boundary = floor_to(col("span_start") + (bucket_width - 1), bucket_width)
    overlap_point = least(bucket_boundary, col("span_end")).alias("_shared_instant")
    partial_aggregates = spans.groupBy(*keys, overlap_point).agg(
        *aggregate_measures(measures)
    )

    key_spec = Window.partitionBy(*keys).orderBy("span_start", "_shared_instant")
    max_preceding_end = F.max("span_end").over(
        key_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_index = count_if("_opens").over(
        key_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partial_aggregates.withColumn("_opens", col("span_start") > max_preceding_end)
        .withColumn("_number", session_index)
        .groupBy(*keys, "_number")
        .agg(*merge_partial_aggregates(measures))
        .drop("_number")
    )


def has_closed(watermark: int | None, end: Column | None = None) -> Column:
    """Check whether `end` (default `span_end`) is at or before the watermark. Always false without a watermark."""
    end = col("span_end") if end is None else end
    return lit(False) if watermark is None else end <= watermark


def attach_sessions(
    df: DataFrame, sessions: DataFrame, keys: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    """Join each row to its session in `sessions`, the output of `sessionize` with the same gap.

    A session has a row in every time bucket from its first to its last and shares no bucket with another, so
    this is an equi-join on key and bucket with one match per row. Rows in hot buckets are salted.
    """

    def build_join_key(bucket: Column) -> Column:
        """Wrap the keys and bucket in a struct to make the join null-safe."""
        return struct(*keys, bucket.alias("_session_cell"))

    buckets = sequence(
        floor_to("span_start", gap), floor_to(col("span_end") - gap, gap), lit(gap)
    )
    sessions_by_bucket = (
        sessions.withColumn("_place", explode(buckets))
        .withColumn("_place", build_join_key(col("_place")))
        .drop(*keys)
    )
    return salted_join(
        df.withColumn("_place", build_join_key(floor_to(time_col, gap))),
        sessions_by_bucket,
        "_place",
    ).drop("_place")
