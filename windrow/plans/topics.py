"""Plans that publish to topics and run the counting and reporting jobs that consume them."""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    from_json,
    lit,
    unix_millis,
    when,
)

from windrow.functions.instants import utc_date
from windrow.operators.counters import activity_counts, running_message_count
from windrow.operators.windows import STANDARD_WINDOWS, Session, WindowKind
from windrow.plans import data
from windrow.schemas import EVENT_TOPIC, TEXT_TOPIC
from windrow.sources.dumps import DailyReplay
from windrow.sources.publish import publish_events, publish_texts
from windrow.sources.transport import StartPosition
from windrow.streaming.activity import ActivityCountsJob
from windrow.streaming.clocks import WallClock
from windrow.streaming.counter import MessageCounterJob
from windrow.streaming.event_tables import EventLandingJob
from windrow.streaming.job import TopicJob, run_jobs
from windrow.streaming.reader_groups import ConsumerGroup
from windrow.streaming.replay import track_run_offsets, with_run_metadata
from windrow.streaming.results import ResultFeedJob

_LIVE_TICK_INTERVAL = timedelta(seconds=1)


def event_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox as JSON records keyed by user, then read them back and parse their fields."""
    transport, folder = data.stage_logs(spark, data_dir)
    outbox = data.table(spark, data_dir, "event_outbox")
    publish_events(outbox, transport, unpublishable_path=f"{folder}/unpublishable")
    text = col("payload").cast("string")
    return (
        transport.read(spark, [EVENT_TOPIC])
        .withColumns(
            {
                "payload": text,
                "event": from_json(text, "id STRING, timestamp STRING, value DOUBLE"),
            }
        )
        .selectExpr(
            "msg_key",
            "partition_id",
            "payload",
            "event.id AS user_id",
            "CAST(event.timestamp AS TIMESTAMP) AS event_time",
            "event.value AS event_value",
        )
    )


def text_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the text of each site event keyed by sequence number, then read the records back."""
    transport, _ = data.stage_logs(spark, data_dir)
    publish_texts(
        data.table(spark, data_dir, "events"),
        transport,
        text="props",
        order=["event_id", "props"],
    )
    return transport.read(spark, [TEXT_TOPIC]).selectExpr(
        "msg_key", "CAST(payload AS STRING) AS message"
    )


def activity_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count action log records by arrival time in tumbling, sliding and per-user session windows."""
    transport, folder = data.stage_logs(spark, data_dir, "action_log")
    job = ActivityCountsJob(
        transport=transport, checkpoint=f"{folder}/job", start_at=StartPosition.EARLIEST
    )
    job.drain(spark)
    return job.table(spark).read().drop("updated_on")


def action_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records the activity job parsed as 'unknown', distinguishing malformed payloads from missing fields."""
    transport, folder = data.stage_logs(spark, data_dir, "action_log")
    job = ActivityCountsJob(
        transport=transport, checkpoint=f"{folder}/job", start_at=StartPosition.EARLIEST
    )
    job.run(spark)
    return job.parse_report(spark).read().drop("topic", "arrived_at")


def activity_counts_catch_up(
    spark: SparkSession, data_dir: str, lag: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Restart the activity job daily with all but the first partition delayed by `lag`, and return its counts."""
    is_on_time = col("partition_id").isin(
        data.partition_ids(spark, data_dir, "action_log")[:1]
    )
    read_at = when(is_on_time, col("arrived_at")).otherwise(col("arrived_at") + lag)
    transport, folder, replay = data.stage_logs_by_day(
        spark, data_dir, "action_log", read_at
    )
    options = {
        "transport": transport,
        "checkpoint": f"{folder}/job",
        "start_at": StartPosition.EARLIEST,
    }
    for day in replay.deliveries():
        ActivityCountsJob(run_day=day, **options).run(spark)
    return ActivityCountsJob(**options).all_counts(spark).drop("line")


def activity_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the three activity counts from the stored action log, without streaming state."""
    return activity_counts(data.read_records(spark, data_dir, "action_log"))


def live_clock_activity_counts(
    spark: SparkSession, data_dir: str, windows: Sequence[WindowKind] = STANDARD_WINDOWS
) -> DataFrame:
    """Count action log records by wall-clock time, keeping the job running until the last session times out."""
    transport, folder = data.stage_logs(spark, data_dir, "action_log")
    job = ActivityCountsJob(
        transport=transport,
        checkpoint=f"{folder}/job",
        start_at=StartPosition.EARLIEST,
        clock=WallClock(),
        windows=windows,
    )
    expected_count = transport.read(spark, [TEXT_TOPIC]).count()

    def count_session_events() -> int:
        sessions = job.table(spark).read().filter(col("window_type") == Session.label)
        return sessions.agg(F.sum("event_count")).first()[0] or 0

    with job.start(spark, every=_LIVE_TICK_INTERVAL) as running_job:
        while count_session_events() < expected_count and not running_job.wait(
            _LIVE_TICK_INTERVAL
        ):
            continue
    return job.table(spark).read().drop("updated_on")


def message_counter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the message counter over the action log and return the metric message published for each record."""
    transport, folder = data.stage_logs(spark, data_dir, "action_log")
    job = MessageCounterJob(transport=transport, checkpoint=f"{folder}/job")
    job.run(spark)
    return job.published(spark).select("metric", "message_count", "emitted_at")


def message_counter_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the counter for each arrival date and return each run's new message count and published total."""
    transport, folder, replay = data.stage_logs_by_day(spark, data_dir, "action_log")
    job = MessageCounterJob(
        transport=transport, checkpoint=f"{folder}/job", per_record=False
    )

    def run_daily() -> Iterator[tuple]:
        for day in replay.deliveries():
            previous_total = job.total(spark)
            job.run(spark)
            yield day, job.total(spark) - previous_total

    runs = track_run_offsets(
        spark,
        transport,
        [job.output_topic],
        run_daily(),
        "run_day DATE, new_messages BIGINT",
    )
    published = with_run_metadata(job.published(spark), runs)
    return published.groupBy("run_day", "metric", "new_messages").agg(
        F.max("message_count").alias("message_count")
    )


def message_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count and metric message for each stored action log record, in arrival order."""
    running_counts = running_message_count(
        data.read_records(spark, data_dir, "action_log")
    )
    return running_counts.select(
        "partition_id", "msg_offset", "message_count", "message"
    )


def result_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the three result topics as one stream, formatting valid records and flagging the rest as rejected."""
    transport, folder = data.stage_logs(spark, data_dir, "result_log")
    job = ResultFeedJob(
        transport=transport, checkpoint=f"{folder}/job", report_path=f"{folder}/report"
    )
    job.run(spark)
    position_columns = ["topic", "partition_id", "msg_offset"]
    report_columns = ["window_type", "result_key", "value_text", "window_text"]
    report = (
        job.report(spark)
        .read()
        .selectExpr(*position_columns, "true AS accepted", *report_columns)
    )
    rejects = (
        job.quarantine(spark).read().selectExpr(*position_columns, "false AS accepted")
    )
    return report.unionByName(rejects, allowMissingColumns=True)


def reader_group_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the activity, counter and feed jobs daily; report records read, bad records and offsets by consumer group."""
    text_transport, folder, text_replay = data.stage_logs_by_day(
        spark, data_dir, "action_log"
    )
    result_transport, _, result_replay = data.stage_logs_by_day(
        spark, data_dir, "result_log"
    )

    def build_options(name: str) -> dict:
        return {
            "checkpoint": f"{folder}/{name}",
            "group": ConsumerGroup(name, f"{folder}/positions/{name}"),
        }

    activity = ActivityCountsJob(
        transport=text_transport,
        start_at=StartPosition.EARLIEST,
        **build_options("activity"),
    )
    counter = MessageCounterJob(transport=text_transport, **build_options("counter"))
    feed = ResultFeedJob(
        transport=result_transport,
        report_path=f"{folder}/report",
        **build_options("feed"),
    )
    offsets = _run_daily_and_read_offsets(spark, text_replay, activity, counter).union(
        _run_daily_and_read_offsets(spark, result_replay, feed)
    )

    def select_run_keys(job: TopicJob, records: DataFrame) -> DataFrame:
        run_day = utc_date(unix_millis("arrived_at")).alias("run_day")
        return records.select(
            lit(job.group.name).alias("group_name"), "topic", "partition_id", run_day
        )

    unparseable = activity.parse_report(spark).read().filter("reason = 'unparseable'")
    bad_records = select_run_keys(activity, unparseable).union(
        select_run_keys(feed, feed.quarantine(spark).read())
    )
    return (
        offsets.unionByName(bad_records, allowMissingColumns=True)
        .groupBy(*bad_records.columns)
        .agg(
            F.sum("records_read").alias("records_read"),
            count_if(col("next_offset").isNull()).alias("bad_records"),
            F.max("next_offset").alias("next_offset"),
        )
        .filter("records_read > 0")
    )


def tail_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a consumer after the event log's first day, restart it on the remaining days, and summarize its input."""
    transport, folder, replay = data.stage_logs_by_day(spark, data_dir, "event_log")
    job = EventLandingJob(
        transport=transport,
        checkpoint=f"{folder}/job",
        table_path=f"{folder}/events",
        start_at=StartPosition.LATEST,
    )
    replay.deliver_next()
    job.run(spark)
    replay.deliver_rest()
    job.run(spark)
    return (
        job.table(spark)
        .read()
        .unionByName(job.quarantine(spark).read(), allowMissingColumns=True)
        .groupBy("partition_id")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("records_read"),
            count("event_value").alias("event_count"),
            coalesce(F.sum("event_value"), lit(0.0)).alias("total"),
        )
    )


def _run_daily_and_read_offsets(
    spark: SparkSession, replay: DailyReplay, *jobs: TopicJob
) -> DataFrame:
    """Run new jobs concurrently for each replayed day and return their committed offsets, tagged with `run_day`."""
    tables = [job.group.table(spark) for job in jobs]
    offset_dfs = [tables[0].read().withColumn("run_day", lit(None).cast("date"))]
    for day in replay.deliveries():
        heads = [table.commits.head().number for table in tables]
        run_jobs(spark, jobs)
        offset_dfs += [
            table.read(head).withColumn("run_day", lit(day))
            for table, head in zip(tables, heads)
        ]
    return reduce(DataFrame.union, offset_dfs)
