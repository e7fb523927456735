"""User action analytics: action distributions, session transitions, funnels and event attribution.

Except for `action_distribution`, these functions take rows from `decode.extract_user_actions`. They read
their input more than once, so materialize or cache it first.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from windrow.functions.instants import floor_to, to_millis, utc_date
from windrow.functions.measures import max_measure, min_measure
from windrow.operators.ordered import AdjacentValue, before, following, previous, scan
from windrow.operators.sessions import attach_sessions
from windrow.operators.windows import (
    SESSION,
    TUMBLING,
    Session,
    Tumbling,
    measure_windows,
)
from windrow.runtime import materialize

# The sort key for a user's records, and its schema.
ACTION_ORDER = ["arrived_ms", "partition_id", "msg_offset"]
ACTION_POSITION_SCHEMA = "arrived_ms BIGINT, partition_id BIGINT, msg_offset BIGINT"

VIEW = "view"
ADD_TO_CART = "add_to_cart"
CHECKOUT = "checkout"
PAY = "pay"


def position_if_action(action: str) -> Column:
    """Return a record's `ACTION_ORDER` sort key if it matches `action`, otherwise null."""
    return when(col("action") == action, struct(*ACTION_ORDER))


def action_distribution(actions: DataFrame, window: Tumbling = TUMBLING) -> DataFrame:
    """Compute the record count, distinct users and share per arrival window and action from `extract_actions` rows."""
    window_start = timestamp_millis(
        floor_to(unix_millis("arrived_at"), window.size_ms)
    ).alias("window_start")
    action_counts = materialize(
        actions.groupBy(window_start, "action").agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    return _with_share(action_counts, "window_start", "event_count", "share")


def with_adjacent_actions(actions: DataFrame, window: Session = SESSION) -> DataFrame:
    """Add `previous` and `next`: the `action` and `arrived_ms` of the adjacent records in the same session."""
    record = struct("action", "arrived_ms")
    adjacent: dict[str, AdjacentValue] = {
        "previous": previous(record),
        "next": following(record),
    }
    return scan(actions, ["user_id"], ACTION_ORDER, **adjacent).withColumns(
        {
            name: expr(
                f"IF(abs({name}.arrived_ms - arrived_ms) <= {window.gap_ms}, {name}, NULL)"
            )
            for name in adjacent
        }
    )


def count_transitions(actions: DataFrame, window: Session = SESSION) -> DataFrame:
    """Compute the count, distinct users, mean gap and probability of each action transition within sessions."""
    transition_counts = materialize(
        with_adjacent_actions(actions, window)
        .filter("next IS NOT NULL")
        .groupBy(
            col("action").alias("from_action"), col("next.action").alias("to_action")
        )
        .agg(
            count("*").alias("transition_count"),
            count_distinct("user_id").alias("user_count"),
            avg(col("next.arrived_ms") - col("arrived_ms")).alias("mean_gap_ms"),
        )
    )
    return _with_share(
        transition_counts, "from_action", "transition_count", "probability"
    )


def shopping_funnel(actions: DataFrame, window: Session = SESSION) -> DataFrame:
    """Count the sessions per day that reach each funnel stage in order: view, cart, checkout and payment.

    Uses min/max aggregates to avoid collecting a whole session in one task. A session completes the funnel if
    the first cart after the first view precedes the last checkout before the last payment.
    """
    boundary_measures = {
        "first_view": min_measure(position_if_action(VIEW)),
        "last_checkout": max_measure(position_if_action(CHECKOUT)),
        "last_pay": max_measure(position_if_action(PAY)),
    }
    sessions = materialize(
        measure_windows(actions, window, boundary_measures, at="arrived_ms")
    )
    mid_funnel = actions.filter(col("action").isin(ADD_TO_CART, CHECKOUT))
    cart_position = position_if_action(ADD_TO_CART)
    checkout_position = position_if_action(CHECKOUT)
    mid_funnel_bounds = (
        attach_sessions(
            mid_funnel,
            sessions.filter("first_view IS NOT NULL"),
            ["user_id"],
            "arrived_ms",
            window.gap_ms,
        )
        .groupBy("user_id", "span_start")
        .agg(
            F.min(when(cart_position > col("first_view"), cart_position)).alias(
                "first_cart"
            ),
            F.max(when(checkout_position < col("last_pay"), checkout_position)).alias(
                "last_paid_checkout"
            ),
        )
    )
    return (
        sessions.join(mid_funnel_bounds, ["user_id", "span_start"], "left")
        .groupBy(utc_date("span_start").alias("session_day"))
        .agg(
            expr("count(*) AS session_count"),
            expr("count(first_view) AS viewed"),
            expr("count(first_cart) AS carted"),
            expr("count_if(first_cart < last_checkout) AS checked_out"),
            expr("count_if(first_cart < last_paid_checkout) AS paid"),
        )
    )


def attribute_events(
    events: DataFrame, actions: DataFrame, lookback: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Add `action` and `action_at`: the user's latest action at or before each event, or null if none in `lookback`.

    This as-of join unions events and actions into one timeline per user, avoiding the fan-out of a range join.
    `events` must have `user_id`, `event_ms`, `partition_id` and `msg_offset`.
    """
    candidate_actions = actions.selectExpr(
        "user_id",
        "partition_id",
        "msg_offset",
        "arrived_ms AS event_ms",
        "false AS _is_event",
        f"struct({', '.join(ACTION_ORDER)}, action) AS _offer",
    )
    timeline = events.withColumn("_is_event", lit(True)).unionByName(
        candidate_actions, allowMissingColumns=True
    )
    sort_cols = ["event_ms", "_is_event", "partition_id", "msg_offset"]
    matched = when(
        col("_latest.arrived_ms") >= col("event_ms") - to_millis(lookback),
        col("_latest"),
    )
    return (
        scan(timeline, ["user_id"], sort_cols, _latest=before(max_measure("_offer")))
        .filter("_is_event")
        .select(
            *events.columns,
            matched["action"].alias("action"),
            timestamp_millis(matched["arrived_ms"]).alias("action_at"),
        )
    )


def _with_share(
    counts: DataFrame, group_col: str, count_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of its group total, using a join because a window can't split a skewed group."""
    totals = counts.groupBy(group_col).agg(F.sum(count_col).alias("_whole"))
    return (
        counts.join(totals, group_col)
        .withColumn(output_col, col(count_col) / col("_whole"))
        .drop("_whole")
    )
