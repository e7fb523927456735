"""Batch session reports. Every function takes the output of `filter_usable_events`."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    expr,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from windrow.functions.instants import MINUTE_MS, SECOND_MS, floor_to, utc_date
from windrow.functions.measures import count, max_measure, total
from windrow.operators.events import sum_and_count
from windrow.operators.ordered import before, exact_quantiles, scan, cumulative
from windrow.operators.windows import SESSION, Session, measure_windows
from windrow.runtime import materialize

CANDIDATE_GAP_SECONDS = (5, 10, 30, 60, 300, 1800)


def session_profiles(events: DataFrame, window: Session = SESSION) -> DataFrame:
    """Return sessions with `total`, `event_count` and `active_ms`, the time from their first event to their last."""
    sessions = measure_windows(events, window, sum_and_count())
    return sessions.withColumn(
        "active_ms", col("span_end") - col("span_start") - window.gap_ms
    )


def label_events(events: DataFrame, window: Session = SESSION) -> DataFrame:
    """Add each event's session bounds, `session_number`, `event_number` within the session, and `gap_ms`.

    A marker row for each session is inserted into the user's timeline just before its first event. Every marker
    field increases from one session to the next, so a running maximum forward-fills it without a join.
    """
    user_spec = Window.partitionBy("user_id").orderBy("span_start")
    session_fields = {
        "session_number": F.count("*").over(user_spec),
        "span_start": col("span_start"),
        "span_end": col("span_end"),
        "_events_before": F.sum("size").over(user_spec) - col("size"),
    }
    session_markers = measure_windows(events, window, {"size": count()}).select(
        "user_id",
        col("span_start").alias("event_ms"),
        struct(*(column.alias(name) for name, column in session_fields.items())).alias(
            "_opening"
        ),
    )
    is_event = col("_opening").isNull()
    timeline = scan(
        events.unionByName(materialize(session_markers), allowMissingColumns=True),
        ["user_id"],
        ["event_ms", "record_id"],
        _place=cumulative(total(is_event.cast("long"))),
        _last_ms=before(max_measure("event_ms")),
        **{
            name: cumulative(max_measure(f"_opening.{name}")) for name in session_fields
        },
    )
    return (
        timeline.filter(is_event)
        .withColumn("event_number", col("_place") - col("_events_before"))
        .withColumn(
            "gap_ms", when(col("event_number") > 1, col("event_ms") - col("_last_ms"))
        )
        .drop("_opening", "_events_before", "_place", "_last_ms")
    )


def session_concurrency(events: DataFrame, window: Session = SESSION) -> DataFrame:
    """Count started, active and peak concurrent sessions per minute.

    Sessions are clipped to each minute they overlap, so the sweep line runs independently for every minute,
    over at most 60,001 timestamps.
    """
    minutes = sequence(
        floor_to("span_start", MINUTE_MS), col("span_end") - 1, lit(MINUTE_MS)
    )
    deltas = (
        measure_windows(events, window, {})
        .withColumn("minute", explode(minutes))
        .selectExpr(
            "minute",
            f"""stack(2, greatest(span_start, minute), 1, span_start >= minute,
                         least(span_end, minute + {MINUTE_MS}), -1, false) AS (at, change, is_start)""",
        )
        .groupBy("minute", "at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("entering"),
            count_if("is_start").alias("starting"),
        )
    )
    return (
        deltas.withColumn(
            "open", F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
        )
        .groupBy("minute")
        .agg(
            F.sum("starting").alias("started_sessions"),
            F.sum("entering").alias("active_sessions"),
            F.max("open").alias("peak_sessions"),
        )
        .selectExpr("timestamp_millis(minute) AS minute_start", "* EXCEPT (minute)")
    )


def daily_engagement(events: DataFrame, window: Session = SESSION) -> DataFrame:
    """Compute session, user and new user counts, duration quantiles and mean value by UTC session start date."""
    sessions = materialize(
        session_profiles(events, window).withColumn(
            "session_day", utc_date("span_start")
        )
    )
    user_daily_stats = sessions.groupBy("user_id", "session_day").agg(
        F.count("*").alias("sessions"),
        count_if(col("event_count") == 1).alias("singles"),
        F.sum("total").alias("total"),
    )
    daily_stats = (
        user_daily_stats.withColumn(
            "first_day", F.min("session_day").over(Window.partitionBy("user_id"))
        )
        .groupBy("session_day")
        .agg(
            expr("sum(sessions) AS session_count"),
            expr("count(*) AS user_count"),
            expr("count_if(first_day = session_day) AS new_users"),
            expr("sum(singles) / sum(sessions) AS single_event_share"),
            expr("sum(total) / sum(sessions) AS mean_total"),
        )
    )
    duration_quantiles = exact_quantiles(
        sessions,
        ["session_day"],
        "active_ms",
        median_active_ms=Fraction("0.5"),
        p95_active_ms=Fraction("0.95"),
    )
    return daily_stats.join(duration_quantiles.drop("row_count"), "session_day")


def sessions_by_gap(
    events: DataFrame, gap_seconds: Sequence[int] = CANDIDATE_GAP_SECONDS
) -> DataFrame:
    """Compute session count and size statistics for each candidate inactivity gap.

    Events are pre-aggregated once into time buckets as wide as the smallest gap. All candidates share one shuffle.
    """
    buckets = events.groupBy(
        "user_id", floor_to("event_ms", min(gap_seconds) * SECOND_MS)
    ).agg(
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
        F.count("*").alias("events"),
    )
    inactivity_ms = col("first_ms") - lag("last_ms").over(
        Window.partitionBy("user_id").orderBy("first_ms")
    )
    session_index = count_if(
        col("pause_ms") > col("gap_seconds").cast("long") * SECOND_MS
    ).over(
        Window.partitionBy("user_id", "gap_seconds")
        .orderBy("first_ms")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sessions = (
        buckets.withColumn("pause_ms", inactivity_ms)
        .withColumn("gap_seconds", explode(lit(sorted(set(gap_seconds)))))
        .withColumn("number", session_index)
        .groupBy("user_id", "gap_seconds", "number")
        .agg(
            expr("max(last_ms) - min(first_ms) AS active_ms"),
            F.sum("events").alias("events"),
        )
    )
    return sessions.groupBy("gap_seconds").agg(
        F.count("*").alias("session_count"),
        count_if(col("events") == 1).alias("single_event_sessions"),
        avg("active_ms").alias("mean_active_ms"),
        F.max("active_ms").alias("max_active_ms"),
        F.max("events").alias("max_events"),
    )
