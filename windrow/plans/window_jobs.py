"""Plans that run the window jobs over the event log: once, across restarts, from committed offsets, and live."""

from collections.abc import Iterator
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from windrow.operators.decode import filter_valid, decode_events
from windrow.operators.events import filter_usable_events
from windrow.operators.results import reconcile
from windrow.operators.windows import SESSION, SLIDING, TUMBLING, WindowKind
from windrow.plans import data
from windrow.schemas import EVENT_TOPIC
from windrow.sources.transport import StartPosition
from windrow.streaming.job import CHECKPOINT_INTERVAL, run_jobs, start_jobs
from windrow.streaming.reader_groups import ConsumerGroup
from windrow.streaming.replay import track_run_offsets, with_run_metadata
from windrow.streaming.system import WindowSystem
from windrow.streaming.watermarks import SlowestPartitionRule
from windrow.streaming.window_sums import SharedReader, WindowSumJob, create_window_jobs

_SUM_COLUMNS = ["result_key AS user_id", "window_start", "window_end", "total"]


def tumbling_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the event stream per user in 10-second tumbling windows and read the closed windows from the result topic."""
    return _run_job_once(spark, data_dir, TUMBLING)


def sliding_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the event stream per user in 10-second windows sliding every 5 seconds and return the closed windows."""
    return _run_job_once(spark, data_dir, SLIDING)


def session_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the event stream per user in session windows with a 30-second gap and return the closed sessions."""
    return _run_job_once(spark, data_dir, SESSION)


def tumbling_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the tumbling job for each arrival date and report which run closed each window."""
    return _run_job_daily(spark, data_dir, TUMBLING)


def sliding_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the sliding job for each day of arrivals; a late event counts in its windows that are still open."""
    return _run_job_daily(spark, data_dir, SLIDING)


def session_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the session job for each arrival date; late events join open sessions but never reopen closed ones."""
    return _run_job_daily(spark, data_dir, SESSION)


def slowest_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the tumbling job for each arrival date, closing windows by the slowest partition's watermark."""
    return _run_job_daily(spark, data_dir, TUMBLING, follow=SlowestPartitionRule())


def idle_timeout_job(
    spark: SparkSession, data_dir: str, idle_after: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Restart the tumbling job daily on the relay log, using the watermark of the slowest non-idle partition."""
    return _run_job_daily(
        spark, data_dir, TUMBLING, "relay_log", follow=SlowestPartitionRule(idle_after)
    )


def late_event_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the sliding job for each arrival date and return the late events from its side output."""
    transport, folder, replay = data.stage_logs_by_day(spark, data_dir, "event_log")
    job = WindowSumJob(
        transport=transport,
        checkpoint=f"{folder}/job",
        window=SLIDING,
        start_at=StartPosition.EARLIEST,
        late_path=f"{folder}/late",
    )
    for _ in replay.deliveries():
        job.run(spark)
    return job.late_events(spark).read().drop("topic", "arrived_at")


def result_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the tumbling job for each arrival date and reconcile its results against a batch recomputation."""
    transport, folder, replay = data.stage_logs_by_day(spark, data_dir, "event_log")
    job = WindowSumJob(
        transport=transport, checkpoint=f"{folder}/job", start_at=StartPosition.EARLIEST
    )
    for _ in replay.deliveries():
        job.run(spark)
    events = filter_usable_events(
        filter_valid(decode_events(transport.read(spark, [EVENT_TOPIC])))
    )
    return reconcile(job.published(spark), events, job.window)


def resume_from_committed_offsets(
    spark: SparkSession, data_dir: str, group_name: str = "sum-tumbling"
) -> DataFrame:
    """Run the tumbling job from the committed offsets of a stopped consumer group."""
    transport, folder = data.stage_logs(spark, data_dir, "event_log")
    group = ConsumerGroup(group_name, f"{folder}/positions")
    start_offsets = group.positions(
        spark, EVENT_TOPIC, inherited=data.table(spark, data_dir, "offset_commits")
    )
    job = WindowSumJob(
        transport=transport,
        checkpoint=f"{folder}/job",
        start_at=start_offsets,
        group=group,
    )
    job.run(spark)
    return job.published(spark).selectExpr(*_SUM_COLUMNS)


def window_jobs_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results of the three window jobs to one table and summarize it by window type and date."""
    transport, folder = data.stage_logs(spark, data_dir, "event_log")
    output_paths = {
        "table_path": f"{folder}/results",
        "quarantine_path": f"{folder}/quarantine",
    }
    jobs = create_window_jobs(
        transport, folder, start_at=StartPosition.EARLIEST, **output_paths
    )
    run_jobs(spark, [SharedReader(checkpoint=f"{folder}/reader", jobs=jobs)])
    result_dfs = (
        job.table(spark).read().withColumn("window_type", lit(job.window.label))
        for job in jobs
    )
    return (
        reduce(DataFrame.union, result_dfs)
        .groupBy("window_type", "window_date")
        .agg(
            count("*").alias("window_count"),
            count_distinct("result_key").alias("user_count"),
            F.sum("total").alias("total"),
            F.max("total").alias("largest_total"),
        )
    )


def end_to_end_window_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox, run the three window jobs concurrently, and return the validated result feed."""
    transport, folder = data.stage_logs(spark, data_dir)
    report = WindowSystem(transport=transport, folder=folder).run(
        spark, data.table(spark, data_dir, "event_outbox")
    )
    return report.selectExpr("topic", "window_type", *_SUM_COLUMNS)


def live_window_jobs(
    spark: SparkSession, data_dir: str, every: timedelta = CHECKPOINT_INTERVAL
) -> DataFrame:
    """Start the three window jobs from the latest offsets, replay events while they run, and return their results.

    The log's first day is already in the topic at startup, so the jobs skip it and consume only the remaining days.
    """
    transport, folder, replay = data.stage_logs_by_day(spark, data_dir, "event_log")
    replay.deliver_next()
    jobs = create_window_jobs(transport, folder, start_at=StartPosition.LATEST)
    with start_jobs(spark, jobs, every) as running_jobs:
        for _ in replay.deliveries():
            running_jobs.catch_up()
    return _read_published_results(spark, jobs).selectExpr(
        "topic", "window_type", *_SUM_COLUMNS
    )


def archive_to_live_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three result topics from the archive, then start streaming with its open windows as state."""
    transport, folder = data.stage_logs(spark, data_dir, "event_log")
    jobs = create_window_jobs(
        transport,
        folder,
        start_at=StartPosition.EARLIEST,
        quarantine_path=f"{folder}/quarantine",
    )
    reader = SharedReader(checkpoint=f"{folder}/reader", jobs=jobs)
    archived_events = data.read_archived_events(spark, data_dir, finite=True)

    def run_phases() -> Iterator[tuple]:
        reader.take_over(archived_events)
        yield ("history",)
        run_jobs(spark, [reader])
        yield ("live",)

    runs = track_run_offsets(
        spark,
        transport,
        [job.result_topic for job in jobs],
        run_phases(),
        "phase STRING",
    )
    return with_run_metadata(_read_published_results(spark, jobs), runs).selectExpr(
        "window_type", *_SUM_COLUMNS, "phase"
    )


def _read_published_results(spark: SparkSession, jobs: list[WindowSumJob]) -> DataFrame:
    return reduce(DataFrame.union, (job.published(spark) for job in jobs))


def _run_job_once(spark: SparkSession, data_dir: str, window: WindowKind) -> DataFrame:
    transport, folder = data.stage_logs(spark, data_dir, "event_log")
    job = WindowSumJob(
        transport=transport,
        checkpoint=f"{folder}/job",
        window=window,
        start_at=StartPosition.EARLIEST,
    )
    job.run(spark)
    return job.published(spark).selectExpr(*_SUM_COLUMNS, "window_type")


def _run_job_daily(
    spark: SparkSession,
    data_dir: str,
    window: WindowKind,
    log: str = "event_log",
    **options,
) -> DataFrame:
    transport, folder, replay = data.stage_logs_by_day(spark, data_dir, log)
    [job] = create_window_jobs(
        transport, folder, [window], start_at=StartPosition.EARLIEST, **options
    )

    def run_daily() -> Iterator[tuple]:
        for day in replay.deliveries():
            job.run(spark)
            yield (day,)

    runs = track_run_offsets(
        spark, transport, [job.result_topic], run_daily(), "closed_on DATE"
    )
    return with_run_metadata(job.published(spark), runs).selectExpr(
        *_SUM_COLUMNS, "closed_on"
    )
