"""Persistent tables populated by streaming jobs and corrected by backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    timestamp_millis,
    unix_millis,
)

from windrow.functions.instants import DAY_MS, HOUR_MS, floor_to
from windrow.operators.windows import SESSION, TUMBLING, WindowKind
from windrow.plans import data
from windrow.runtime import create_scratch_folder
from windrow.sources.backfill import BackfillWindowTable
from windrow.streaming.event_tables import EventLandingJob, UserStateJob
from windrow.streaming.results import CurrentResultsJob
from windrow.streaming.window_tables import DistinctSumJob, RollupJob

_CORRECTED_COLUMNS = [
    "user_id",
    "window_start",
    "window_end",
    "total",
    "event_count",
    "added_events",
]


def event_table_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the event log in a typed table, restarting the job for each arrival day, and summarize it by hour."""
    transport, scratch_dir, replay = data.stage_logs_by_day(
        spark, data_dir, "event_log"
    )
    job = EventLandingJob(
        transport=transport,
        checkpoint=f"{scratch_dir}/job",
        table_path=f"{scratch_dir}/events",
    )
    for _ in replay.deliveries():
        job.run(spark)
    hour_start = timestamp_millis(floor_to(unix_millis("event_time"), HOUR_MS))
    return (
        job.table(spark)
        .read()
        .groupBy("event_date", hour_start.alias("hour_start"))
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
            F.sum("event_value").alias("total"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def result_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the result log into a table, restarting for each arrival day, and return each result's latest value."""
    transport, scratch_dir, replay = data.stage_logs_by_day(
        spark, data_dir, "result_log"
    )
    job = CurrentResultsJob(
        transport=transport,
        checkpoint=f"{scratch_dir}/job",
        table_path=f"{scratch_dir}/current",
    )
    for _ in replay.deliveries():
        job.run(spark)
    latest_results = job.table(spark).read()
    return latest_results.selectExpr(
        "window_type",
        "result_key",
        "window_start",
        "window_end",
        "total",
        "arrived_at AS updated_at",
    )


def stream_user_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's count, sum and latest value into a serving table, restarting for each arrival day."""
    transport, scratch_dir, replay = data.stage_logs_by_day(
        spark, data_dir, "event_log"
    )
    job = UserStateJob(
        transport=transport,
        checkpoint=f"{scratch_dir}/job",
        table_path=f"{scratch_dir}/users",
    )
    for _ in replay.deliveries():
        job.run(spark)
    user_state = job.table(spark).read()
    return user_state.selectExpr(
        "user_id",
        "event_count",
        "total",
        "first_event_at",
        "latest.event_at AS last_event_at",
        "latest.event_value AS latest_value",
    )


def stream_dedup_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log, deduplicate resent events, and return the sums of closed 10-second windows."""
    transport, scratch_dir = data.stage_logs(spark, data_dir, "event_log")
    job = DistinctSumJob(
        transport=transport,
        checkpoint=f"{scratch_dir}/job",
        table_path=f"{scratch_dir}/sums",
    )
    job.run(spark)
    return job.table(spark).read()


def stream_window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the archive stream's 10-second sums into minute, hour and day tables, and return the closed periods."""
    scratch_dir = create_scratch_folder(spark)
    events = data.read_archive_stream(spark, data_dir)
    job = RollupJob(
        events=events, checkpoint=f"{scratch_dir}/job", folder=f"{scratch_dir}/rollup"
    )
    job.run(spark)
    return job.read(spark)


def tumbling_backfill_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's 10-second sums, then upsert corrections from each day's backfill uploads."""
    return _backfill_windows(spark, data_dir, TUMBLING).select(*_CORRECTED_COLUMNS)


def session_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's sessions, then extend and merge them using each day's backfill uploads."""
    return _backfill_windows(spark, data_dir, SESSION).selectExpr(
        *_CORRECTED_COLUMNS, "original_windows AS original_sessions"
    )


def _backfill_windows(
    spark: SparkSession, data_dir: str, window: WindowKind
) -> DataFrame:
    window_table = BackfillWindowTable(
        data.table(spark, data_dir, "event_archive"),
        create_scratch_folder(spark),
        window,
    )
    window_table.build()
    uploads = data.table(spark, data_dir, "event_backfill")
    upload_days = uploads.select(
        floor_to(unix_millis("uploaded_at"), DAY_MS)
    ).distinct()
    for (day_ms,) in sorted(upload_days.collect()):
        day_start, day_end = (
            timestamp_millis(lit(bound_ms)) for bound_ms in (day_ms, day_ms + DAY_MS)
        )
        window_table.apply(
            uploads.filter(
                (col("uploaded_at") >= day_start) & (col("uploaded_at") < day_end)
            )
        )
    return window_table.table.read()
