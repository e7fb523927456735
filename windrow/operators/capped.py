"""Sessionization with a maximum duration, so that continuously active users still produce results.

Within a continuous run of activity, a session starts at the first event at or after the previous session's
cutoff. This dependency is sequential, and a skewed run may hold a third of all events. However, start times depend
only on which milliseconds contain an event, so each run is reduced before the shuffle to a bitmap with one bit per
millisecond, whose size is bounded by elapsed time. A single pass over the bitmap finds the session starts, and the
events are then aggregated in parallel.
"""

from collections.abc import Iterator, Mapping
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr

from windrow.functions.instants import floor_to, to_millis
from windrow.functions.measures import Measure, aggregate_measures
from windrow.operators.sessions import attach_sessions
from windrow.operators.windows import SESSION, Session, measure_windows
from windrow.runtime import broadcast_if_small, materialize


def sessions_with_cap(
    events: DataFrame,
    measures: Mapping[str, Measure],
    window: Session = SESSION,
    cap: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Return each session's `user_id`, `first_ms`, `last_ms`, measures, and whether activity `continued` after it."""
    gap_ms, cap_ms = window.gap_ms, to_millis(cap)
    runs = materialize(
        measure_windows(events, window, measures).withColumn(
            "run_last", col("span_end") - gap_ms
        )
    )
    needs_split = col("run_last") - col("span_start") >= cap_ms
    unsplit_sessions = runs.filter(~needs_split).selectExpr(
        "user_id",
        "span_start AS first_ms",
        "run_last AS last_ms",
        *measures,
        "false AS continued",
    )
    long_runs = runs.filter(needs_split).select(
        "user_id", "span_start", "span_end", "run_last"
    )
    starts = _find_session_starts(
        attach_sessions(events, long_runs, ["user_id"], "event_ms", gap_ms), cap_ms
    )

    # Range join on cap-wide time bins: a session overlaps at most two bins, and a bin at most three sessions.
    first_bin = floor_to("first_ms", cap_ms)
    session_bins = materialize(
        starts.withColumn("cell", explode(array(first_bin, first_bin + cap_ms)))
    )
    split_sessions = (
        events.withColumn("cell", floor_to("event_ms", cap_ms))
        .join(broadcast_if_small(session_bins), ["user_id", "cell"])
        .filter(
            f"event_ms BETWEEN first_ms AND least(run_last, first_ms + {cap_ms - 1})"
        )
        .groupBy(
            "user_id", "first_ms", expr(f"run_last >= first_ms + {cap_ms} AS continued")
        )
        .agg(F.max("event_ms").alias("last_ms"), *aggregate_measures(measures))
    )
    return unsplit_sessions.unionByName(split_sessions)


def _find_session_starts(run_events: DataFrame, cap_ms: int) -> DataFrame:
    """Find each session's `first_ms`, given events tagged with their run's `span_start` and `run_last`."""

    def scan_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutoff = 0
        for batch in batches:
            base_offsets, last_offsets, bitmaps = (
                batch[name].to_numpy() for name in ("base", "last", "bits")
            )
            row_indices, start_offsets = [], []
            for start_idx, end_idx in pairwise(
                np.union1d(np.flatnonzero(base_offsets == 0), [0, len(batch)]).tolist()
            ):
                cutoff = cutoff if base_offsets[start_idx] else 0
                while (
                    row_idx := start_idx
                    + np.searchsorted(last_offsets[start_idx:end_idx], cutoff)
                ) < end_idx:
                    min_offset = max(cutoff, int(base_offsets[row_idx]))
                    remaining_bits = int(bitmaps[row_idx]) >> min_offset % 64
                    row_indices.append(row_idx)
                    start_offsets.append(
                        min_offset + (remaining_bits & -remaining_bits).bit_length() - 1
                    )
                    cutoff = start_offsets[-1] + cap_ms
            start_rows = batch.select(["user_id", "span_start", "run_last"]).take(
                pa.array(row_indices, pa.int64())
            )
            yield start_rows.append_column("at", pa.array(start_offsets, pa.int64()))

    return (
        run_events.withColumn("at", col("event_ms") - col("span_start"))
        .groupBy("user_id", "span_start", "run_last", floor_to("at", 64).alias("base"))
        .agg(
            expr("bit_or(shiftleft(1L, INT(at % 64))) AS bits"),
            F.max("at").alias("last"),
        )
        .repartition("user_id", "span_start")
        .sortWithinPartitions("user_id", "span_start", "base")
        .mapInArrow(
            scan_bitmaps,
            f"{run_events.select('user_id', 'span_start', 'run_last').schema.toDDL()}, at BIGINT",
        )
        .selectExpr("user_id", "run_last", "span_start + at AS first_ms")
    )
