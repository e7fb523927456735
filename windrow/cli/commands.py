"""CLI command handlers. The first line of a handler's docstring is used as the command's help text."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import struct, to_json

from windrow import plans, schemas
from windrow.operators.events import filter_usable_events
from windrow.operators.results import window_results
from windrow.operators.windows import Session, Sliding, Tumbling, WindowKind
from windrow.sources import exports, ingest, publish
from windrow.sources.backfill import BackfillWindowTable
from windrow.sources.dumps import read_dump
from windrow.sources.folder import FolderTransport
from windrow.sources.kafka import KafkaTransport
from windrow.sources.redrive import QuarantineRedriver
from windrow.sources.tables import quarantine
from windrow.sources.transport import StartPosition, Transport
from windrow.streaming.activity import ActivityCountsJob
from windrow.streaming.clocks import ArrivalClock, WallClock
from windrow.streaming.counter import MessageCounterJob
from windrow.streaming.job import Job, TopicJob
from windrow.streaming.reader_groups import ConsumerGroup
from windrow.streaming.results import ResultFeedJob
from windrow.streaming.system import WindowSystem
from windrow.streaming.watermarks import (
    MaxEventTimeRule,
    SlowestPartitionRule,
    WatermarkRule,
)
from windrow.streaming.window_sums import WindowSumJob

WINDOW_NAMES = ("tumbling", "sliding", "session")


def window_sums(spark: SparkSession, args: Namespace) -> None:
    """Sum each user's events per window, and publish each window once it closes."""
    job = WindowSumJob(
        window=_build_window(args.window, args),
        follow=_build_watermark_rule(args),
        delay=args.delay,
        input_topic=args.input_topic,
        output_topic=args.output_topic,
        time_form=args.time_form,
        strict=args.strict,
        table_path=args.table,
        late_path=args.late,
        log=args.log,
        **_job_options(spark, args),
    )
    if args.history:
        job.take_over(
            filter_usable_events(
                spark.read.schema(schemas.EVENT).parquet(args.history), finite=True
            )
        )
    _run_job(spark, job, args)


def activity_counts(spark: SparkSession, args: Namespace) -> None:
    """Count messages by processing time in tumbling, sliding and per-user session windows."""
    job = ActivityCountsJob(
        windows=_build_all_windows(args),
        topic=args.input_topic,
        table_path=args.table,
        log=args.log,
        **_job_options(spark, args),
    )
    _run_job(spark, job, args)


def message_counter(spark: SparkSession, args: Namespace) -> None:
    """Keep a running count of a topic's messages, and publish it as metric messages."""
    job = MessageCounterJob(
        input_topic=args.input_topic,
        output_topic=args.output_topic,
        per_record=not args.totals_only,
        on_counts=args.log,
        **_job_options(spark, args),
    )
    _run_job(spark, job, args)


def result_feed(spark: SparkSession, args: Namespace) -> None:
    """Validate records from the result topics and write a combined, human-readable report."""
    job = ResultFeedJob(
        topics=args.topics,
        report_path=args.report,
        log=args.log,
        **_job_options(spark, args),
    )
    _run_job(spark, job, args)


def all_windows(spark: SparkSession, args: Namespace) -> None:
    """Create missing topics, then run the three window jobs and their result feed concurrently."""
    system = WindowSystem(
        transport=_build_transport(args),
        folder=args.checkpoint,
        windows=_build_all_windows(args),
        follow=_build_watermark_rule(args),
        delay=args.delay,
        start_at=args.start or StartPosition.LATEST,
        partitions=args.partitions,
        log=args.log,
    )
    _run_job(spark, system, args)


def table_job(job_class: type[TopicJob], spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that maintains a single table."""
    _run_job(spark, job_class(table_path=args.table, **_job_options(spark, args)), args)


def publish_events(spark: SparkSession, args: Namespace) -> None:
    """Publish a Parquet table of typed events as JSON records keyed by user."""
    events_df = spark.read.schema(schemas.EVENT).parquet(args.source)
    publish.publish_events(
        events_df,
        _build_transport(args),
        args.topic,
        args.partitions,
        unpublishable_path=args.unpublishable,
    )


def publish_texts(spark: SparkSession, args: Namespace) -> None:
    """Publish a text column of a Parquet table, keyed by sequence number."""
    source_df = spark.read.parquet(args.source)
    publish.publish_texts(
        source_df,
        _build_transport(args),
        args.topic,
        args.partitions,
        text=args.text,
        order=args.order,
    )


def load_events(spark: SparkSession, args: Namespace) -> None:
    """Load a Parquet dump of the event topic into a typed table."""
    records = read_dump(spark, args.dump, for_decoding=True)
    event_table = ingest.event_table(spark, args.table)
    if args.quarantine:
        ingest.load_events(records, event_table, quarantine(spark, args.quarantine))
    else:
        ingest.load_events_strictly(records, event_table)


def redrive(spark: SparkSession, args: Namespace) -> None:
    """Republish each quarantined event once if it was rejected only for extra fields or a missing time zone."""
    QuarantineRedriver(_build_transport(args), args.folder, args.topic).run(
        quarantine(spark, args.quarantine).read()
    )


def export_results(spark: SparkSession, args: Namespace) -> None:
    """Export the tumbling, sliding and session sums of a Parquet table of typed events as JSON lines."""
    events_df = filter_usable_events(
        spark.read.schema(schemas.EVENT).parquet(args.source)
    )
    exports.export_results(
        window_results(events_df, _build_all_windows(args)), args.output, args.time_form
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill window sums from an archive of typed events, then apply uploads of recovered events."""
    reader = spark.read.schema(schemas.EVENT)
    window_table = BackfillWindowTable(
        reader.parquet(args.archive), args.folder, _build_window(args.window, args)
    )
    window_table.build()
    for upload_path in args.uploads:
        window_table.apply(reader.parquet(upload_path))


def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined report or job on a data directory."""
    result_df = plans.catalog()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        for (line,) in result_df.select(
            to_json(struct("*"), {"ignoreNullFields": "false"})
        ).toLocalIterator():
            print(line)


def _build_window(name: str, args: Namespace) -> WindowKind:
    if name == "session":
        return Session(args.gap)
    return Sliding(args.size, args.slide) if name == "sliding" else Tumbling(args.size)


def _build_all_windows(args: Namespace) -> list[WindowKind]:
    return [_build_window(name, args) for name in WINDOW_NAMES]


def _build_watermark_rule(args: Namespace) -> WatermarkRule:
    return (
        SlowestPartitionRule(args.idle_after)
        if args.follow == "slowest"
        else MaxEventTimeRule()
    )


def _build_transport(args: Namespace) -> Transport:
    limit = getattr(args, "batch_limit", None)
    if args.topic_folder:
        return FolderTransport(args.topic_folder, batch_limit=limit)
    return KafkaTransport(args.brokers, client=dict(args.client), batch_limit=limit)


def _job_options(spark: SparkSession, args: Namespace) -> dict:
    """Build the keyword arguments shared by topic jobs, omitting unset options so job defaults apply."""
    options = {
        "start_at": args.start,
        "quarantine_path": getattr(args, "quarantine", None),
    }
    if "live_clock" in args:
        arrival_clock = ArrivalClock(
            args.arrival_delay, getattr(args, "idle_after", None)
        )
        options["clock"] = WallClock() if args.live_clock else arrival_clock
    if getattr(args, "group", None):
        group = ConsumerGroup(*args.group)
        options |= {"group": group, "start_at": group.positions(spark)}
    overrides = {name: value for name, value in options.items() if value is not None}
    return {
        "transport": _build_transport(args),
        "checkpoint": args.checkpoint,
        **overrides,
    }


def _run_job(spark: SparkSession, job: Job | WindowSystem, args: Namespace) -> None:
    if getattr(args, "drain", False):
        job.drain(spark)
    elif args.once:
        job.run(spark)
    else:
        with job.start(spark, args.every) as running_job:
            running_job.wait()
