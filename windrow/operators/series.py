"""Time series and ranking operators: running totals, leaderboards, spike alerts and exponentially decayed scores.

Functions that take `window_totals` expect `measure_windows` output with a `total` column. A user has at most one
row per window, so the cost of scanning a user's rows scales with the time range rather than their event count.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lead,
    lit,
    row_number,
    sequence,
    stddev_samp,
    try_divide,
    unix_millis,
)

from windrow.functions.instants import floor_to, to_millis
from windrow.functions.measures import max_measure, total
from windrow.operators.ordered import row_position, scan, cumulative
from windrow.operators.skew import salted_join
from windrow.operators.windows import TUMBLING, Tumbling
from windrow.runtime import materialize

NEGLIGIBLE_SCORE = 1e-12

# Decay is computed in blocks of this many half-lives, which keeps the weights well below overflow.
_HALF_LIVES_PER_BLOCK = 120
# After this many half-lives even the largest double is negligible.
_HALF_LIVES_TO_UNDERFLOW = 1_080


def running_totals(
    events: DataFrame, lookback: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Add per-user `running_count` and `running_total`, ordered by time and `record_id`, and `trailing_total`."""
    running_aggregates = scan(
        events,
        ["user_id"],
        ["event_ms", "record_id"],
        running_count=row_position(),
        running_total=cumulative(total("event_value")),
    )
    return salted_join(
        materialize(running_aggregates),
        trailing_totals(events, lookback),
        ["user_id", "event_ms"],
    )


def trailing_totals(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute each user's rolling sum over `lookback`, up to and including each distinct `event_ms`.

    Time is split into panes of width `lookback`, so each frame is a prefix of the current pane plus a suffix
    of the previous one. Both are running sums, which avoids re-summing the frame for every row and avoids
    subtracting large totals from each other.
    """
    pane_ms = to_millis(lookback)
    totals_per_ms = events.groupBy("user_id", "event_ms").agg(
        F.sum("event_value").alias("amount")
    )
    pane_entries = totals_per_ms.selectExpr(
        "user_id",
        f"stack(2, event_ms, amount, NULL, event_ms + {pane_ms}, NULL, amount) AS (event_ms, own, expiring)",
    )
    pane_spec = Window.partitionBy("user_id", "pane")
    prefix_sum = F.sum("own").over(pane_spec.orderBy("event_ms"))
    suffix_sum = F.sum("expiring").over(
        pane_spec.orderBy(desc("event_ms")).rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        pane_entries.withColumn("pane", floor_to("event_ms", pane_ms))
        .withColumn("trailing_total", prefix_sum + coalesce(suffix_sum, lit(0.0)))
        .filter("own IS NOT NULL")
        .select("user_id", "event_ms", "trailing_total")
    )


def rank_top_users(window_totals: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` users by total in each window, with their rank (`place`) and the window's `user_count`.

    Totals are compared to six decimals so that summation order can't break a tie; ties go to the smaller id.
    Spark applies the limit in every task before the shuffle, so no task sees all users of a window.
    """
    rank_spec = Window.partitionBy("span_start").orderBy(
        F.round("total", 6).desc(), "user_id"
    )
    top_users = window_totals.withColumn("place", row_number().over(rank_spec)).filter(
        col("place") <= top_n
    )
    return top_users.join(
        window_totals.groupBy("span_start").agg(count("total").alias("user_count")),
        "span_start",
    )


def detect_spikes(
    window_totals: DataFrame,
    baseline_windows: int = 20,
    min_z_score: float = 3.0,
    min_sd: float = 0.001,
) -> DataFrame:
    """Return totals whose z-score against the user's preceding non-empty windows exceeds `min_z_score`."""
    baseline_frame = (
        Window.partitionBy("user_id")
        .orderBy("span_start")
        .rowsBetween(-baseline_windows, -1)
    )
    scored = window_totals.withColumns(
        {
            "baseline_size": count("*").over(baseline_frame),
            "baseline_mean": avg("total").over(baseline_frame),
            "baseline_sd": stddev_samp("total").over(baseline_frame),
        }
    ).withColumn(
        "z_score", try_divide(col("total") - col("baseline_mean"), "baseline_sd")
    )
    has_baseline = (col("baseline_size") == baseline_windows) & (
        col("baseline_sd") > min_sd
    )
    return scored.filter(has_baseline & (col("z_score") > min_z_score)).drop(
        "baseline_size"
    )


def with_decayed_scores(
    window_totals: DataFrame, half_life: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Add `score`: the window's total plus the user's previous score, decayed exponentially with `half_life`.

    The recurrence expands to an exponentially weighted sum of all earlier totals. Each total is decayed to
    the end of its time block, which reduces the recurrence to a running sum plus a few earlier block sums.
    """
    half_life_ms = to_millis(half_life)
    block_ms = half_life_ms * _HALF_LIVES_PER_BLOCK
    lookback_ms = block_ms * math.ceil(_HALF_LIVES_TO_UNDERFLOW / _HALF_LIVES_PER_BLOCK)

    def build_decay_sql(amount_col: str, start_col: str, end_col: str) -> str:
        return f"{amount_col} * pow(0.5D, ({end_col} - {start_col}) / {half_life_ms})"

    block_spec = Window.partitionBy("user_id", "block_end").orderBy("span_start")
    decayed_total = expr(build_decay_sql("total", "span_start", "block_end"))
    preceding_sum = coalesce(
        F.sum(decayed_total).over(
            block_spec.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lit(0.0),
    )
    is_last_in_block = lead("span_start").over(block_spec).isNull()
    lookback_frame = (
        Window.partitionBy("user_id")
        .orderBy("block_end")
        .rangeBetween(-lookback_ms, -1)
    )
    carryover_sql = f"""aggregate(blocks, {build_decay_sql("earlier", "block_end", "span_start")},
                            (sum, block) -> sum + {build_decay_sql("block.amount", "block.block_end", "span_start")})"""
    return (
        window_totals.repartition("user_id")
        .withColumn("block_end", floor_to("span_start", block_ms) + block_ms)
        .withColumns({"earlier": preceding_sum, "closes_block": is_last_in_block})
        .withColumn("amount", col("earlier") + decayed_total)
        .withColumn(
            "blocks",
            collect_list(
                expr("IF(closes_block, struct(block_end, amount), NULL)")
            ).over(lookback_frame),
        )
        .withColumn("carried", expr(carryover_sql))
        .selectExpr(
            *window_totals.columns,
            f"total + IF(abs(carried) < {NEGLIGIBLE_SCORE}, 0, carried) AS score",
        )
    )


def gap_filled_counts(records: DataFrame, window: Tumbling = TUMBLING) -> DataFrame:
    """Return `span_start` and `event_count` for every window from first to last arrival, including empty ones."""
    size_ms = window.size_ms
    span_start = floor_to(unix_millis("arrived_at"), size_ms).alias("span_start")
    counts = materialize(
        records.groupBy(span_start).agg(count("*").alias("event_count"))
    )
    first_start, last_start = counts.agg(
        F.min("span_start"), F.max("span_start")
    ).first()
    if first_start is None:
        return counts
    time_spine = records.sparkSession.range(first_start, last_start + 1, size_ms).toDF(
        "span_start"
    )
    return time_spine.join(counts, "span_start", "left").fillna(0, "event_count")


def message_series(
    records: DataFrame, window: Tumbling = TUMBLING, moving_avg_windows: int = 6
) -> DataFrame:
    """Extend `gap_filled_counts` with a running count, a moving average and a count of consecutive empty windows."""
    size_ms = window.size_ms
    counts = materialize(gap_filled_counts(records, window))
    target_starts = sequence(
        "span_start",
        col("span_start") + (moving_avg_windows - 1) * size_ms,
        lit(size_ms),
    )
    moving_averages = (
        counts.withColumn("span_start", explode(target_starts))
        .groupBy("span_start")
        .agg(avg("event_count").alias("recent_mean"))
    )
    running_aggregates = scan(
        counts,
        [],
        ["span_start"],
        running_count=cumulative(total("event_count")),
        last_busy=cumulative(
            max_measure(expr("IF(event_count > 0, span_start, NULL)"))
        ),
    )
    return (
        running_aggregates.join(moving_averages, "span_start")
        .withColumn("silent_windows", expr(f"(span_start - last_busy) DIV {size_ms}"))
        .drop("last_busy")
    )
