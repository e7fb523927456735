"""CLI subcommand and option definitions."""

import os
from argparse import ArgumentParser
from collections.abc import Callable
from datetime import timedelta
from functools import partial

from windrow import plans, schemas
from windrow.cli import commands
from windrow.operators.encode import TimestampFormat
from windrow.operators.windows import DEFAULT_DELAY, SESSION, SLIDING
from windrow.sources.logs import ConsolePreviewSink
from windrow.sources.transport import StartPosition
from windrow.streaming.attribution import AttributionJob
from windrow.streaming.carts import AbandonedCartsJob
from windrow.streaming.clocks import ArrivalClock, ProcessingTimeJob
from windrow.streaming.event_tables import EventLandingJob, UserStateJob
from windrow.streaming.heavy_keys import HeavyKeysJob
from windrow.streaming.job import CHECKPOINT_INTERVAL
from windrow.streaming.results import CurrentResultsJob
from windrow.streaming.window_tables import DistinctSumJob

# Registers a subcommand from its name, handler and any shared option groups, and returns its parser.
_AddCommand = Callable[..., ArgumentParser]

_TABLE_JOBS = {
    "land-events": EventLandingJob,
    "user-state": UserStateJob,
    "distinct-sums": DistinctSumJob,
    "heavy-keys": HeavyKeysJob,
    "current-results": CurrentResultsJob,
    "abandoned-carts": AbandonedCartsJob,
    "attribute-events": AttributionJob,
}


def build_parser(description: str) -> ArgumentParser:
    """Build the CLI parser. Parsed arguments expose the selected handler as `command`."""
    parser = ArgumentParser(prog="windrow", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        *option_groups: Callable,
        help_source: object = None,
    ) -> ArgumentParser:
        summary = _help_summary(help_source or handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    _add_window_jobs(add_command)
    _add_other_jobs(add_command)
    _add_batch_commands(add_command)
    _add_plans(add_command)
    return parser


def _add_window_jobs(add_command: _AddCommand) -> None:
    sum_options = (
        _add_job_options,
        _add_consumer_group_option,
        _add_duration_options,
        _add_watermark_options,
        _add_time_form_option,
        _add_quarantine_option,
        _add_preview_option,
    )
    sums_parser = add_command("window-sums", commands.window_sums, *sum_options)
    sums_parser.add_argument("window", choices=commands.WINDOW_NAMES)
    sums_parser.add_argument("--input-topic", default=schemas.EVENT_TOPIC)
    sums_parser.add_argument("--output-topic", help="default: <window>_window_out")
    sums_parser.add_argument(
        "--strict", action="store_true", help="fail at the first invalid payload"
    )
    sums_parser.add_argument("--table", help="also keep the results in this table")
    sums_parser.add_argument(
        "--late", help="keep the events that miss a window in this table"
    )
    sums_parser.add_argument(
        "--history",
        help="first publish this Parquet table of typed events, and go on from there",
    )

    feed_parser = add_command(
        "result-feed",
        commands.result_feed,
        _add_job_options,
        _add_consumer_group_option,
        _add_quarantine_option,
        _add_preview_option,
    )
    feed_parser.add_argument(
        "--topics", nargs="+", default=list(schemas.RESULT_TOPICS.values())
    )
    feed_parser.add_argument(
        "--report", required=True, help="table for the accepted results"
    )

    add_command(
        "all-windows",
        commands.all_windows,
        _add_job_options,
        _add_duration_options,
        _add_watermark_options,
        _add_partitions_option,
        _add_preview_option,
    )


def _add_other_jobs(add_command: _AddCommand) -> None:
    activity_parser = add_command(
        "activity-counts",
        commands.activity_counts,
        _add_job_options,
        _add_consumer_group_option,
        _add_duration_options,
        _add_clock_options,
        _add_preview_option,
    )
    activity_parser.add_argument("--input-topic", default=schemas.TEXT_TOPIC)
    activity_parser.add_argument("--table", help="default: under the checkpoint")

    counter_parser = add_command(
        "message-counter",
        commands.message_counter,
        _add_job_options,
        _add_consumer_group_option,
        _add_preview_option,
    )
    counter_parser.add_argument("--input-topic", default=schemas.TEXT_TOPIC)
    counter_parser.add_argument("--output-topic", default=schemas.METRIC_TOPIC)
    counter_parser.add_argument(
        "--totals-only",
        action="store_true",
        help="one message per micro-batch, not per record",
    )

    for name, job_class in _TABLE_JOBS.items():
        options = [
            _add_job_options,
            _add_consumer_group_option,
            _add_quarantine_option,
            *(
                [_add_clock_options, _add_idle_after_option]
                if issubclass(job_class, ProcessingTimeJob)
                else []
            ),
        ]
        job_parser = add_command(
            name,
            partial(commands.table_job, job_class),
            *options,
            help_source=job_class,
        )
        job_parser.add_argument("--table", required=True)


def _add_batch_commands(add_command: _AddCommand) -> None:
    events_parser = add_command(
        "publish-events",
        commands.publish_events,
        _add_transport_options,
        _add_partitions_option,
    )
    events_parser.add_argument("source")
    events_parser.add_argument("--topic", default=schemas.EVENT_TOPIC)
    events_parser.add_argument(
        "--unpublishable", required=True, help="table for rows without a user or a time"
    )

    texts_parser = add_command(
        "publish-texts",
        commands.publish_texts,
        _add_transport_options,
        _add_partitions_option,
    )
    texts_parser.add_argument("source")
    texts_parser.add_argument("--topic", default=schemas.TEXT_TOPIC)
    texts_parser.add_argument("--text", required=True, help="the column to publish")
    texts_parser.add_argument(
        "--order", nargs="+", required=True, help="the columns to number the rows by"
    )

    load_parser = add_command("load-events", commands.load_events)
    load_parser.add_argument("dump")
    load_parser.add_argument("--table", required=True)
    load_parser.add_argument(
        "--quarantine",
        help="table for refused records; without it, one bad record fails the load",
    )

    redrive_parser = add_command("redrive", commands.redrive, _add_transport_options)
    redrive_parser.add_argument("quarantine")
    redrive_parser.add_argument(
        "--folder", required=True, help="remembers which records were tried"
    )
    redrive_parser.add_argument("--topic", default=schemas.EVENT_TOPIC)

    export_parser = add_command(
        "export-results",
        commands.export_results,
        _add_duration_options,
        _add_time_form_option,
    )
    export_parser.add_argument("source")
    export_parser.add_argument("--output", required=True, help="a new folder")

    backfill_parser = add_command("backfill", commands.backfill, _add_duration_options)
    backfill_parser.add_argument("window", choices=commands.WINDOW_NAMES)
    backfill_parser.add_argument("--archive", required=True)
    backfill_parser.add_argument(
        "--folder", required=True, help="holds the windows and the recovered events"
    )
    backfill_parser.add_argument(
        "--uploads", nargs="+", default=[], help="applied in this order"
    )


def _add_plans(add_command: _AddCommand) -> None:
    subparsers = add_command("plan", commands.plan).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, plan in plans.catalog().items():
        subparser = subparsers.add_parser(
            name, help=_help_summary(plan), description=plan.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--output",
            help="a new folder for the result; default: print it as JSON lines",
        )


def _help_summary(help_source: object) -> str:
    return help_source.__doc__.partition("\n")[0].replace("%", "%%")


def _add_seconds_option(
    parser: ArgumentParser, flag: str, default: timedelta | None, description: str
) -> None:
    def seconds(text: str) -> timedelta:
        return timedelta(seconds=float(text))

    help_text = (
        description
        if default is None
        else f"{description} (default: {default.total_seconds():g})"
    )
    parser.add_argument(
        flag, type=seconds, default=default, metavar="SECONDS", help=help_text
    )


def _add_transport_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--brokers",
        default=os.environ.get("BOOTSTRAP_SERVERS"),
        help="default: $BOOTSTRAP_SERVERS",
    )
    parser.add_argument(
        "--client",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a Kafka client property",
    )
    parser.add_argument(
        "--topic-folder", help="keep topics in this folder instead of on a broker"
    )


def _add_job_options(parser: ArgumentParser) -> None:
    _add_transport_options(parser)
    parser.add_argument(
        "--checkpoint", required=True, help="the job's folder on shared storage"
    )
    parser.add_argument(
        "--start",
        type=StartPosition,
        metavar="{earliest,latest}",
        help="where a new checkpoint starts",
    )
    parser.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="most Kafka records, or topic files, in one micro-batch; refused by jobs that could lose records by it",
    )
    _add_seconds_option(
        parser,
        "--every",
        CHECKPOINT_INTERVAL,
        "time between micro-batches and checkpoints",
    )


def _add_consumer_group_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--group",
        nargs=2,
        metavar=("NAME", "TABLE"),
        help="start from and save its positions",
    )


def _add_duration_options(parser: ArgumentParser) -> None:
    _add_seconds_option(
        parser, "--size", SLIDING.size, "length of tumbling and sliding windows"
    )
    _add_seconds_option(
        parser, "--slide", SLIDING.slide, "time between sliding windows"
    )
    _add_seconds_option(parser, "--gap", SESSION.gap, "longest pause within a session")


def _add_watermark_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--follow",
        choices=["newest", "slowest"],
        default="newest",
        help="let the watermark follow the newest event (default) or the slowest partition",
    )
    _add_seconds_option(
        parser, "--delay", DEFAULT_DELAY, "how far the watermark stays behind"
    )
    _add_idle_after_option(parser)


def _add_idle_after_option(parser: ArgumentParser) -> None:
    _add_seconds_option(
        parser,
        "--idle-after",
        None,
        "stop waiting for a partition that is silent for this long",
    )


def _add_clock_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--live-clock",
        action="store_true",
        help="use the time of reading, which also runs when idle",
    )
    _add_seconds_option(
        parser,
        "--arrival-delay",
        ArrivalClock().delay,
        "how far the broker's arrival times may step back",
    )
    parser.add_argument(
        "--drain",
        action="store_true",
        help="catch up, release all that waits, and end for good",
    )


def _add_time_form_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--time-form",
        type=TimestampFormat,
        default=TimestampFormat.ISO,
        metavar="{iso,epoch}",
        help="how bounds are spelled",
    )


def _add_quarantine_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--quarantine", help="table for refused records; default: under the checkpoint"
    )


def _add_partitions_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--partitions",
        type=int,
        default=schemas.DEFAULT_PARTITIONS,
        help="for new topics",
    )


def _add_preview_option(parser: ArgumentParser) -> None:
    def lines(text: str) -> ConsolePreviewSink:
        return ConsolePreviewSink(int(text))

    parser.add_argument(
        "--show",
        dest="log",
        type=lines,
        metavar="LINES",
        help="also print some of each batch's log",
    )
