"""Reports for tuning the watermark: late events, events that would be dropped, and their causes."""

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import lateness
from windrow.plans import data
from windrow.runtime import materialize, create_scratch_folder
from windrow.schemas import ARCHIVED_EVENT
from windrow.sources.tables import AppendTable


def late_event_audit(
    spark: SparkSession, data_dir: str, dropped_path: str | None = None
) -> DataFrame:
    """List archived events behind the 2-second watermark, and save those a window job would drop for backfill."""
    late_events = materialize(
        lateness.late_events(data.read_archived_events(spark, data_dir))
    )
    dropped_table = AppendTable(
        spark,
        dropped_path or f"{create_scratch_folder(spark)}/dropped",
        f"{ARCHIVED_EVENT}, tumbling_dropped BOOLEAN, sliding_dropped INT",
    )
    dropped_table.append(late_events.filter("tumbling_dropped OR sliding_dropped > 0"))
    return late_events.select(
        "record_id",
        "user_id",
        "watermark_at",
        "behind_ms",
        "tumbling_dropped",
        "sliding_dropped",
    )


def slowest_partition_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tumbling sums for a simulated record-at-a-time run using the minimum watermark across partitions."""
    return lateness.sums_with_min_partition_watermark(
        data.read_archived_events(spark, data_dir)
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data the tumbling job would drop at each candidate watermark delay."""
    return lateness.losses_by_delay(data.read_archived_events(spark, data_dir))


def window_close_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency until an event advances the watermark enough to close each 10-second window."""
    return lateness.close_latency(data.read_archived_events(spark, data_dir))


def allowed_lateness_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tumbling window's on-time sum and a revision for every event up to one minute late."""
    return lateness.window_revisions(data.read_archived_events(spark, data_dir))


def watermark_jump_culprits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find future-dated events that advance the watermark, and report the events dropped because of each."""
    return lateness.find_watermark_jump_events(
        data.read_archived_events(spark, data_dir)
    )


def idle_partition_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when an event log partition is idle for over a minute while others remain active."""
    return lateness.find_partition_idle_periods(
        data.read_records(spark, data_dir, "event_log")
    )


def clock_skew_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's delay from event time to arrival time, and whether the 2-second watermark covers it."""
    return lateness.sender_delays(data.read_archived_events(spark, data_dir))


def event_vs_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts by event time and by arrival time for each 10-second window."""
    return lateness.counts_by_event_and_arrival_time(
        data.read_archived_events(spark, data_dir)
    )
