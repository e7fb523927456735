"""Window and running aggregates recomputed in batch over historical data, where lateness does not apply."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, lit

from windrow.functions.numbers import finite_or_null
from windrow.operators import series
from windrow.operators.events import sum_and_count
from windrow.operators.windows import (
    SESSION,
    SLIDING,
    TUMBLING,
    Sliding,
    WindowKind,
    aggregate_windows,
    measure_local_days,
    measure_windows,
    with_bounds,
)
from windrow.plans import data


def tumbling_sum_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's sum and count per 10-second tumbling window of the archive."""
    return _labelled_sums(spark, data_dir, TUMBLING)


def sliding_sum_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's sum and count in 10-second windows that slide every 5 seconds."""
    return _labelled_sums(spark, data_dir, SLIDING)


def session_sum_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's sum and count per session window, using a 30-second gap."""
    return _labelled_sums(spark, data_dir, SESSION)


def long_sliding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's sum and count in one-hour windows that slide every minute."""
    return with_bounds(
        _finite_sums(spark, data_dir, Sliding(timedelta(hours=1), timedelta(minutes=1)))
    )


def local_day_sums(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Compute each user's sum and count per calendar day in the given time zone."""
    return measure_local_days(
        data.read_archived_events(spark, data_dir), zone, sum_and_count()
    )


def window_custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, distinct users and value stats by site event type in one-hour windows, every 15 minutes."""
    finite_value = finite_or_null("value")
    return aggregate_windows(
        data.table(spark, data_dir, "events").filter("event_type IS NOT NULL"),
        Sliding(timedelta(hours=1), timedelta(minutes=15)),
        [
            count("*").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
        ],
        keys=["event_type"],
        time="ts",
    )


def running_total_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its user's running count, running sum and trailing 10-second sum."""
    totals = series.running_totals(
        data.read_archived_events(spark, data_dir, finite=True)
    )
    return totals.select(
        "record_id", "user_id", "running_count", "running_total", "trailing_total"
    )


def top_users_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three users by sum in each sliding window."""
    top_users = with_bounds(
        series.rank_top_users(_finite_sums(spark, data_dir, SLIDING))
    )
    return top_users.select(
        "window_start", "window_end", "place", "user_id", "total", "user_count"
    )


def window_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10-second sums more than three standard deviations above the mean of the user's previous twenty."""
    alerts = with_bounds(series.detect_spikes(_finite_sums(spark, data_dir, TUMBLING)))
    return alerts.select(
        "user_id", "window_start", "total", "baseline_mean", "baseline_sd", "z_score"
    )


def decayed_user_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 10-second sums with an activity score that decays with a one-minute half-life."""
    scores = with_bounds(
        series.with_decayed_scores(_finite_sums(spark, data_dir, TUMBLING))
    )
    return scores.select("user_id", "window_start", "total", "score")


def gap_filled_message_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count action log records per 10-second window, including empty windows, for charts and outage checks."""
    counts = with_bounds(
        series.message_series(data.read_records(spark, data_dir, "action_log"))
    )
    return counts.selectExpr(
        "window_start",
        "event_count",
        "running_count",
        "recent_mean AS minute_mean",
        "silent_windows",
    )


def _labelled_sums(spark: SparkSession, data_dir: str, window: WindowKind) -> DataFrame:
    sums = measure_windows(
        data.read_archived_events(spark, data_dir), window, sum_and_count()
    )
    return with_bounds(sums).withColumn("window_type", lit(window.label))


def _finite_sums(spark: SparkSession, data_dir: str, window: WindowKind) -> DataFrame:
    return measure_windows(
        data.read_archived_events(spark, data_dir, finite=True), window, sum_and_count()
    )
