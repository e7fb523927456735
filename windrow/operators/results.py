"""Build window results, and audit and repair published results."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from windrow.functions.measures import count, total
from windrow.operators.sessions import merge_spans
from windrow.operators.windows import (
    SESSION,
    STANDARD_WINDOWS,
    TUMBLING,
    Session,
    Sliding,
    Tumbling,
    WindowKind,
    measure_windows,
    with_bounds,
)
from windrow.runtime import materialize
from windrow.schemas import RESULT_TOPICS

RESULT_KEYS = ["window_type", "result_key", "window_start", "window_end"]
DELIVERY_ORDER = ["arrived_at", "topic", "partition_id", "msg_offset"]


def as_results(window_totals: DataFrame, window: WindowKind) -> DataFrame:
    """Convert per-user totals and their window bounds to the `schemas.WINDOW_RESULT` schema."""
    return window_totals.select(
        lit(window.label).alias("window_type"),
        col("user_id").alias("result_key"),
        "window_start",
        "window_end",
        "total",
    )


def window_results(
    events: DataFrame, windows: Sequence[WindowKind] = STANDARD_WINDOWS
) -> DataFrame:
    """Sum a batch of events per user for each window definition and union the results."""
    measures = {"total": total("event_value")}
    result_dfs = (
        as_results(with_bounds(measure_windows(events, window, measures)), window)
        for window in windows
    )
    return reduce(DataFrame.unionByName, result_dfs)


def latest_results(results: DataFrame) -> DataFrame:
    """Deduplicate results, keeping the latest delivery. Totals are replaced, not added, so redelivery is idempotent."""
    latest = F.max(struct(*DELIVERY_ORDER, "total"))
    return (
        results.groupBy(*RESULT_KEYS)
        .agg(latest.alias("last"))
        .select(*RESULT_KEYS, "last.*")
    )


def find_shape_violations(
    results: DataFrame, windows: Sequence[WindowKind] = STANDARD_WINDOWS
) -> DataFrame:
    """Validate each record's window type, length and alignment against its topic. Return one row per violation."""

    def build_violations(window: WindowKind) -> Column:
        conditions = {"wrong_type": col("window_type") != window.label}
        if isinstance(window, Session):
            conditions["wrong_length"] = _length_us() < window.gap_ms * 1000
        else:
            conditions["wrong_length"] = _length_us() != window.size_ms * 1000
            conditions["misaligned"] = ~_is_aligned(window)
        violation_names = array(
            *(when(condition, name) for name, condition in conditions.items())
        )
        return when(col("topic") == RESULT_TOPICS[window.label], violation_names)

    violation = explode(coalesce(*map(build_violations, windows))).alias("violation")
    return (
        results.select("topic", "partition_id", "msg_offset", violation, "result_key")
        .filter("violation IS NOT NULL")
        .distinct()
    )


def cross_check(
    results: DataFrame, window: Tumbling = TUMBLING, tolerance: float = 1e-6
) -> DataFrame:
    """Compare the latest tumbling and sliding results for the windows that both jobs compute."""

    def get_latest_total(window_type: str) -> Column:
        return F.max(
            when(col("window_type") == window_type, struct(*DELIVERY_ORDER, "total"))
        )["total"]

    comparable_results = results.filter(
        col("window_type").isin(Tumbling.label, Sliding.label)
        & (_length_us() == window.size_ms * 1000)
        & _is_aligned(window)
    )
    tumbling = col("tumbling_total")
    sliding = col("sliding_total")
    verdict = (
        when(tumbling.isNull(), "no_tumbling")
        .when(sliding.isNull(), "no_sliding")
        .when(F.abs(tumbling - sliding) <= tolerance, "agree")
        .otherwise("differ")
    )
    return (
        comparable_results.groupBy("result_key", "window_start")
        .agg(
            get_latest_total(Tumbling.label).alias("tumbling_total"),
            get_latest_total(Sliding.label).alias("sliding_total"),
        )
        .withColumn("verdict", verdict)
    )


def reconcile(
    results: DataFrame, events: DataFrame, window: WindowKind, tolerance: float = 1e-6
) -> DataFrame:
    """Reconcile a job's published results with totals recomputed from all its input events.

    `events` is the output of `filter_usable_events`. Returns one row per user and window, with both totals and
    a `verdict`: 'agree', 'differ' (usually because late events were dropped), 'unexpected' if the result has no
    matching events, 'pending' if the job has published no window with the same or a later end, and otherwise
    'missing'.
    """
    join_keys = ["user_id", "window_start", "window_end"]
    job_results = results.filter(col("window_type") == window.label)
    published = materialize(
        latest_results(job_results).selectExpr(
            "result_key AS user_id", *join_keys[1:], "total"
        )
    )
    recomputed = with_bounds(
        measure_windows(events, window, {"recomputed_total": total("event_value")})
    )
    verdict = (
        when(col("recomputed_total").isNull(), "unexpected")
        .when(F.abs(col("total") - col("recomputed_total")) <= tolerance, "agree")
        .when(col("total").isNotNull(), "differ")
        .when(
            col("window_end") <= published.agg(F.max("window_end")).scalar(), "missing"
        )
        .otherwise("pending")
    )
    return published.join(recomputed, join_keys, "full").select(
        *join_keys,
        col("total").alias("published_total"),
        "recomputed_total",
        verdict.alias("verdict")
    )


def coalesce_sessions(results: DataFrame, window: Session = SESSION) -> DataFrame:
    """Merge each key's overlapping or adjacent published sessions, which late events can produce."""
    fragments = latest_results(
        results.filter(
            (col("window_type") == window.label)
            & (col("window_end") > col("window_start"))
        )
    ).withColumns(
        {
            "span_start": unix_micros("window_start"),
            "span_end": unix_micros("window_end"),
        }
    )
    measures = {"total": total("total"), "piece_count": count()}
    merged = merge_spans(fragments, ["result_key"], window.gap_ms * 1000, measures)
    return merged.select(
        "result_key",
        timestamp_micros("span_start").alias("window_start"),
        timestamp_micros("span_end").alias("window_end"),
        "total",
        "piece_count",
    )


def _length_us() -> Column:
    return unix_micros("window_end") - unix_micros("window_start")


def _is_aligned(window: Tumbling | Sliding) -> Column:
    return unix_micros("window_start") % (window.slide_ms * 1000) == 0
