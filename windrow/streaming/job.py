"""Base classes for streaming jobs, query lifecycle management, and micro-batch fan-out to multiple sinks."""

import math
import time
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from windrow.functions.instants import to_interval_string, to_millis
from windrow.operators.decode import filter_rejected
from windrow.runtime import cached, run_concurrently
from windrow.sources.commits import Batch, CommitLog
from windrow.sources.logs import Sink, TextLogSink
from windrow.sources.tables import AppendTable, quarantine
from windrow.sources.transport import StartPosition, StartAt, Transport
from windrow.streaming.reader_groups import ConsumerGroup
from windrow.streaming.settings import stream_settings

# Spark checkpoints offsets and state on every micro-batch, so this is also the trigger interval.
CHECKPOINT_INTERVAL = timedelta(seconds=10)

# Distinguishes topic records from clock ticks.
IS_RECORD = "msg_offset IS NOT NULL"

# Coalesce small micro-batches to avoid writing one small file per state partition.
_MIN_ROWS_PER_WRITER = 10_000
_TASK_COUNT_UPPER_BOUND = 1 << 24


@dataclass(frozen=True)
class QuerySpec:
    """Defines one of a job's streaming queries: a streaming DataFrame and the sink for its micro-batches."""

    name: str
    rows: DataFrame
    sink: Sink
    mode: str = "append"


@dataclass(frozen=True)
class Running:
    """A handle to started queries that are stopped together. Exiting a `with` block stops them."""

    queries: Sequence[StreamingQuery]

    def __enter__(self) -> "Running":
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def wait(self, timeout: timedelta | None = None) -> bool:
        """Block until all queries terminate, raising as soon as one fails. Return False on timeout."""
        deadline = time.monotonic() + (timeout or timedelta.max).total_seconds()
        active = list(self.queries)
        while active and time.monotonic() < deadline:
            active = [query for query in active if not query.awaitTermination(0.2)]
        return not active

    def catch_up(self) -> None:
        """Block until all available data has been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries. An interrupted micro-batch is replayed on restart."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True, kw_only=True)
class Job(ABC):
    """A restartable job. All state is stored under `checkpoint`, so a new process can resume it."""

    checkpoint: str

    @abstractmethod
    def flows(self, spark: SparkSession) -> list[QuerySpec]:
        """Return the job's streaming query specs, with the main query first."""

    def start(
        self, spark: SparkSession, every: timedelta = CHECKPOINT_INTERVAL
    ) -> Running:
        """Run until stopped, triggering a micro-batch and a checkpoint at each interval."""
        return start_jobs(spark, [self], every)

    def run(self, spark: SparkSession) -> Running:
        """Process all data that has arrived since the last run, then stop."""
        return run_jobs(spark, [self])

    def _pin(self, spark: SparkSession, **settings: object) -> None:
        """Persist the settings that the job's state depends on, and raise if a later run uses different values."""
        requested = {name: repr(value) for name, value in settings.items()}
        settings_log = CommitLog(spark, f"{self.checkpoint}/pinned_settings")
        head = settings_log.head()
        if head.number < 0:
            with settings_log.draft(head) as draft:
                draft.note.update(requested)
        elif head.note != requested:
            raise ValueError(
                f"{self.checkpoint} was made with {head.note}; use a new checkpoint for {requested}"
            )


@dataclass(frozen=True, kw_only=True)
class TopicJob(Job):
    """A job that consumes topics. Each record is read and decoded once, regardless of the number of sinks.

    Rejected records go to `quarantine_path`, by default under `checkpoint`. If `group` is set, the job also commits
    its offsets to that consumer group after each micro-batch's output and state are persisted.
    """

    # Whether the job's results are independent of how a backlog is split into micro-batches.
    tolerates_batch_limit: ClassVar[bool] = False

    transport: Transport
    start_at: StartAt = StartPosition.EARLIEST
    quarantine_path: str | None = None
    group: ConsumerGroup | None = None

    def quarantine(self, spark: SparkSession) -> AppendTable:
        """Return the quarantine table of rejected records."""
        return quarantine(
            spark, self.quarantine_path or f"{self.checkpoint}/quarantine"
        )

    @property
    def full_log(self) -> TextLogSink:
        """The sink that stores the job's complete log output."""
        return TextLogSink(f"{self.checkpoint}/log")

    def _flow(self, name: str, records: DataFrame, sink: Sink) -> QuerySpec:
        """Build a query that caches each micro-batch, writes it to `sink`, then commits offsets to `group`, if set."""

        def write_and_commit(rows: DataFrame, batch: Batch) -> None:
            with cached(rows):
                sink(rows, batch)
                if self.group and rows.filter(IS_RECORD).count():
                    self.group.commit(rows.filter(IS_RECORD), batch)

        return QuerySpec(name, records, write_and_commit)

    def _logger(self, extra_sink: Sink | None) -> Sink:
        """Return a sink that writes to `full_log` and forwards the same rows to `extra_sink`, if given."""

        def write_log(lines: DataFrame, batch: Batch) -> None:
            self.full_log(lines, batch)
            if extra_sink:
                extra_sink(lines, batch)

        return write_log

    def _set_aside(self, decoded: DataFrame, batch: Batch) -> None:
        if filter_rejected(decoded).count():
            self.quarantine(decoded.sparkSession).append(
                filter_rejected(decoded), batch
            )

    def _subscribe(self, spark: SparkSession, *topics: str) -> DataFrame:
        topic_dir = f"{self.checkpoint}/topics/{topics[0]}"
        return self.transport.subscribe(
            spark,
            topics,
            self.start_at,
            topic_dir,
            any_order=self.tolerates_batch_limit,
        )


def start_jobs(
    spark: SparkSession,
    jobs: Iterable[Job],
    every: timedelta | None = CHECKPOINT_INTERVAL,
) -> Running:
    """Start jobs to run concurrently. If `every` is None, they stop after processing all available data."""
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": to_interval_string(to_millis(every))}
    )
    queries = []
    with ExitStack() as on_failure:
        for job in jobs:
            for spec in job.flows(spark):
                location = f"{job.checkpoint}/queries/{spec.name}"
                writer = spec.rows.writeStream.foreachBatch(
                    partial(_write_batch, spec.sink)
                ).trigger(**trigger)
                with stream_settings(spark, job.checkpoint):
                    query = writer.start(
                        outputMode=spec.mode,
                        queryName=location,
                        checkpointLocation=location,
                    )
                on_failure.callback(query.stop)
                queries.append(query)
        on_failure.pop_all()
    return Running(queries)


def run_jobs(spark: SparkSession, jobs: Iterable[Job]) -> Running:
    """Run jobs concurrently until all available data is processed. If one fails, all are stopped."""
    with start_jobs(spark, jobs, every=None) as running:
        running.wait()
    return running


def fan_out(*sinks: Sink) -> Sink:
    """Return a sink that materializes a micro-batch once and, if non-empty, writes it to all `sinks` concurrently.

    A stateful query needs this even for a single sink: its state only advances if every row is computed, even
    when the sink skips a replayed micro-batch.
    """

    def write_to_sinks(rows: DataFrame, batch: Batch) -> None:
        with cached(rows):
            if row_count := rows.count():
                coalesced = rows.coalesce(math.ceil(row_count / _MIN_ROWS_PER_WRITER))
                run_concurrently(
                    rows.sparkSession,
                    *(partial(sink, coalesced, batch) for sink in sinks),
                )

    return write_to_sinks


def _write_batch(sink: Sink, rows: DataFrame, number: int) -> None:
    """Write a micro-batch with the query ID as writer ID, which survives restarts but changes with a new checkpoint."""
    batch = Batch(
        rows.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"), number
    )
    # After a sort-based aggregate, Spark 4.1 reports an output ordering on columns that the micro-batch doesn't
    # have, and then fails to cache it. This coalesce moves no rows but clears the ordering metadata.
    sink(rows.coalesce(_TASK_COUNT_UPPER_BOUND), batch)
