"""Window aggregation jobs that read raw JSON events and publish one JSON result per user and closed window."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from windrow import schemas
from windrow.functions.numbers import finite_or_null
from windrow.operators import decode
from windrow.operators.encode import (
    RESULT_LABEL,
    TimestampFormat,
    prefix_label,
    to_messages,
    result_json,
)
from windrow.operators.events import filter_usable_events
from windrow.operators.open_windows import OPEN_SUM_SCHEMA, add_events, find_late_events
from windrow.operators.results import as_results
from windrow.operators.sessions import has_closed
from windrow.operators.windows import (
    DEFAULT_DELAY,
    STANDARD_WINDOWS,
    TUMBLING,
    WindowKind,
    with_bounds,
    with_window_date,
)
from windrow.runtime import cached, materialize, release, run_concurrently
from windrow.sources.commits import Batch, CommitLog
from windrow.sources.files import FileSystemClient
from windrow.sources.logs import Sink
from windrow.sources.tables import AppendTable
from windrow.sources.transport import StartPosition, StartAt, Transport
from windrow.streaming.carried import MicroBatchState
from windrow.streaming.job import QuerySpec, Job, TopicJob, fan_out
from windrow.streaming.watermarks import (
    MaxEventTimeRule,
    SlowestPartitionRule,
    Watermark,
    WatermarkRule,
)

STORED_RESULT_SCHEMA = (
    f"result_key STRING, {schemas.BOUNDS}, total DOUBLE, window_date DATE"
)
LATE_EVENT_SCHEMA = f"{schemas.POSITION}, {schemas.EVENT}, watermark_at TIMESTAMP"

# Settings that must match across window jobs that share a streaming query.
_READER_SETTINGS = (
    "transport",
    "input_topic",
    "start_at",
    "group",
    "strict",
    "follow",
    "delay",
)


@dataclass(frozen=True, kw_only=True)
class WindowSumJob(TopicJob):
    """Sums each user's event values over tumbling, sliding or session event-time windows.

    A window is published once, when the watermark reaches its end. Late events are excluded from
    its sum. Changing `window` or the type of the `follow` rule requires a new checkpoint.

    Attributes:
        window: The window type and its durations.
        follow: The rule that selects the event time used to advance the watermark.
        delay: How far the watermark lags behind that event time.
        output_topic: Defaults to the standard result topic for the window type.
        time_form: Timestamp format of the window bounds in published results.
        strict: Fail on the first invalid payload instead of quarantining it.
        log: Optional sink that also receives each result, with the labelled `line` written to the job's log.
        table_path: Optional table that also stores the results, partitioned by window type and date.
        late_path: Optional table that stores late events for backfilling.
    """

    window: WindowKind = TUMBLING
    follow: WatermarkRule = MaxEventTimeRule()
    delay: timedelta = DEFAULT_DELAY
    start_at: StartAt = StartPosition.LATEST
    input_topic: str = schemas.EVENT_TOPIC
    output_topic: str | None = None
    time_form: TimestampFormat = TimestampFormat.ISO
    strict: bool = False
    log: Sink | None = None
    table_path: str | None = None
    late_path: str | None = None

    @property
    def result_topic(self) -> str:
        return self.output_topic or schemas.RESULT_TOPICS[self.window.label]

    def flows(
        self, spark: SparkSession, reader: "SharedReader | None" = None
    ) -> list[QuerySpec]:
        """Build the streaming query for this job, or for all jobs that share `reader`."""
        jobs = reader.jobs if reader else [self]
        for job in jobs:
            job._pin_reader(spark, reader.checkpoint if reader else None)
        states = [job._open_windows(spark) for job in jobs]
        decoded_df = decode.decode_events(self._subscribe(spark, self.input_topic))
        if self.strict:
            decoded_df = decode.fail_on_rejects(decoded_df)
        return [
            self._flow(
                "merge",
                decode.clear_valid_raw_fields(decoded_df),
                partial(self._feed, jobs, states),
            )
        ]

    def take_over(
        self, history_df: DataFrame, watermark: Watermark | None = None
    ) -> None:
        """Bootstrap from historical `filter_usable_events` output: publish closed windows and save open ones as state.

        The stream then resumes from the history's watermark, with no gap or overlap. Repeated calls are no-ops.
        Pass `watermark` if it is already known to avoid an extra scan of the history.
        """
        if not self._awaits_history(history_df.sparkSession):
            return
        state = self._open_windows(history_df.sparkSession)
        batch = self._history_batch
        empty_state_df, initial_watermark = state.before(batch)
        watermark = watermark or MaxEventTimeRule().advance(
            initial_watermark, history_df, self.delay
        )
        sums_df = materialize(add_events(empty_state_df, history_df, self.window))
        self._emit(sums_df.filter(has_closed(watermark.at_ms)), batch)
        state.save(sums_df.filter(~has_closed(watermark.at_ms)), watermark, batch)
        release(sums_df)

    def published(self, spark: SparkSession) -> DataFrame:
        """Read and decode the output topic, keeping the record columns. Malformed results raise an error."""
        decoded_df = decode.decode_results(
            self.transport.read(spark, [self.result_topic])
        )
        return decode.fail_on_rejects(decoded_df).drop("reason")

    def unpublishable(self, spark: SparkSession) -> AppendTable:
        """Return the table of closed windows whose overflowed sums can't be encoded as JSON, each with a `reason`."""
        return AppendTable(
            spark,
            f"{self.checkpoint}/unpublishable",
            f"{schemas.WINDOW_RESULT}, reason STRING",
        )

    def table(self, spark: SparkSession) -> AppendTable:
        """Return this job's result table partition. Each has its own commit log, so jobs never block each other."""
        path = f"{self.table_path}/window_type={self.window.label}"
        return AppendTable(
            spark, path, STORED_RESULT_SCHEMA, partition_by="window_date"
        )

    def late_events(self, spark: SparkSession) -> AppendTable:
        """Return the table of late events, each with the watermark in effect when it arrived."""
        return AppendTable(spark, self.late_path, LATE_EVENT_SCHEMA, compact=True)

    @property
    def _history_batch(self) -> Batch:
        return Batch(f"history of {self.checkpoint}", 0)

    def _awaits_history(self, spark: SparkSession) -> bool:
        head = self._open_windows(spark).commits.head()
        if head.number >= 0 and not head.includes(self._history_batch):
            raise ValueError(
                f"{self.checkpoint} has already streamed events, so history can't come before them"
            )
        return head.number < 0

    def _pin_reader(self, spark: SparkSession, reader_checkpoint: str | None) -> None:
        """Pin the job to its original query and reject any other, which would double-count records."""
        reader_log = CommitLog(spark, f"{self.checkpoint}/shared_reader")
        head = reader_log.head()
        if (
            reader_checkpoint
            and head.number < 0
            and not FileSystemClient(spark, self.checkpoint).exists(
                f"{self.checkpoint}/queries"
            )
        ):
            with reader_log.draft(head) as draft:
                draft.note["reader"] = reader_checkpoint
        elif (pinned_checkpoint := head.note.get("reader")) != reader_checkpoint:
            raise ValueError(
                f"{self.checkpoint} is fed by {pinned_checkpoint or 'its own query'}; use a new checkpoint"
            )

    def _open_windows(self, spark: SparkSession) -> MicroBatchState:
        self._pin(spark, window=self.window, follow=type(self.follow).__name__)
        return MicroBatchState(
            spark, f"{self.checkpoint}/open_windows", OPEN_SUM_SCHEMA
        )

    def _feed(
        self,
        jobs: Sequence["WindowSumJob"],
        states: Sequence[MicroBatchState],
        decoded_df: DataFrame,
        batch: Batch,
    ) -> None:
        """Dispatch a micro-batch to the jobs, updating any shared watermark or quarantine table only once."""
        spark = decoded_df.sparkSession
        events_df = filter_usable_events(decode.filter_valid(decoded_df))
        needs_partition_ids = isinstance(self.follow, SlowestPartitionRule)
        partition_ids = (
            self.transport.partition_ids(spark, self.input_topic)
            if needs_partition_ids
            else ()
        )
        job_by_quarantine_path = {
            job.quarantine(spark).commits.path: job for job in jobs
        }
        steps = [
            partial(job._set_aside, decoded_df)
            for job in job_by_quarantine_path.values()
        ]
        base_watermark = watermark = None
        for job, state in zip(jobs, states):
            open_windows_df, prev_watermark = state.before(batch)
            if prev_watermark != base_watermark:
                base_watermark = prev_watermark
                watermark = self.follow.advance(
                    prev_watermark, events_df, self.delay, partition_ids
                )
            steps.append(
                partial(
                    job._merge,
                    state,
                    open_windows_df,
                    events_df,
                    prev_watermark,
                    watermark,
                )
            )
        run_concurrently(spark, *(partial(step, batch) for step in steps))

    def _merge(
        self,
        state: MicroBatchState,
        open_windows_df: DataFrame,
        events_df: DataFrame,
        prev_watermark: Watermark,
        watermark: Watermark,
        batch: Batch,
    ) -> None:
        """Merge a micro-batch into the open windows, publish newly closed ones, and save those still open as state."""
        spark = events_df.sparkSession
        with cached(add_events(open_windows_df, events_df, self.window)) as sums_df:
            is_closed = has_closed(watermark.at_ms)
            # Emit first to populate the cache. Otherwise each concurrent step would recompute the sums.
            self._emit(
                sums_df.filter(is_closed & ~has_closed(prev_watermark.at_ms)), batch
            )
            steps = [partial(state.save, sums_df.filter(~is_closed), watermark)]
            if self.late_path and prev_watermark.at_ms is not None:
                late_df = find_late_events(
                    events_df, sums_df, self.window, prev_watermark.at_ms
                )
                steps.append(partial(self._keep_late, late_df, prev_watermark.at_ms))
            run_concurrently(spark, *(partial(step, batch) for step in steps))

    def _emit(self, sums_df: DataFrame, batch: Batch) -> None:
        is_finite = finite_or_null("total").isNotNull()

        def with_finite_filter(sink: Sink) -> Sink:
            return lambda results_df, batch: sink(results_df.filter(is_finite), batch)

        def store_overflowed(results_df: DataFrame, batch: Batch) -> None:
            overflowed_df = results_df.filter(~is_finite).withColumn(
                "reason", lit("not_finite")
            )
            if overflowed_df.count():
                self.unpublishable(results_df.sparkSession).append(overflowed_df, batch)

        sinks = (
            [self._publish, self._log, self._store]
            if self.table_path
            else [self._publish, self._log]
        )
        serialized_df = as_results(with_bounds(sums_df), self.window).withColumn(
            "json", result_json(self.time_form)
        )
        fan_out(*map(with_finite_filter, sinks), store_overflowed)(serialized_df, batch)

    def _publish(self, results_df: DataFrame, batch: Batch) -> None:
        self.transport.publish(
            to_messages(results_df, col("json")), self.result_topic, batch
        )

    def _log(self, results_df: DataFrame, batch: Batch) -> None:
        label = lit(RESULT_LABEL.format(window_type=self.window.label))
        self._logger(self.log)(
            results_df.withColumn("line", prefix_label(label, col("json"))), batch
        )

    def _store(self, results_df: DataFrame, batch: Batch) -> None:
        self.table(results_df.sparkSession).append(with_window_date(results_df), batch)

    def _keep_late(self, late_df: DataFrame, watermark_ms: int, batch: Batch) -> None:
        annotated_df = late_df.withColumn(
            "watermark_at", timestamp_millis(lit(watermark_ms))
        )
        fan_out(self.late_events(late_df.sparkSession).append)(annotated_df, batch)


@dataclass(frozen=True, kw_only=True)
class SharedReader(Job):
    """Runs multiple window jobs from a single streaming query, reading and decoding each record only once.

    Each job keeps its own window state and outputs. Topic offsets are stored under `checkpoint`, so the jobs
    advance, fail and restart together, and none can later run standalone or with a different set of jobs.
    """

    jobs: Sequence[WindowSumJob]

    def __post_init__(self):
        if not self.jobs:
            raise ValueError("a shared reader needs at least one job")
        for name in _READER_SETTINGS:
            if any(
                getattr(job, name) != getattr(self.jobs[0], name) for job in self.jobs
            ):
                raise ValueError(f"jobs that share a reader need the same {name}")

    def flows(self, spark: SparkSession) -> list[QuerySpec]:
        self._pin(spark, jobs=sorted(job.checkpoint for job in self.jobs))
        return self.jobs[0].flows(spark, self)

    def take_over(self, history_df: DataFrame) -> None:
        """Bootstrap every job from historical events, computing the watermark only once."""
        spark = history_df.sparkSession
        if pending_jobs := [job for job in self.jobs if job._awaits_history(spark)]:
            watermark = MaxEventTimeRule().advance(
                Watermark(), history_df, self.jobs[0].delay
            )
            run_concurrently(
                spark,
                *(
                    partial(job.take_over, history_df, watermark)
                    for job in pending_jobs
                ),
            )


def create_window_jobs(
    transport: Transport,
    checkpoint: str,
    windows: Sequence[WindowKind] = STANDARD_WINDOWS,
    **options,
) -> list[WindowSumJob]:
    """Create one independent job per window type, each with its own checkpoint under `checkpoint`."""
    return [
        WindowSumJob(
            transport=transport,
            checkpoint=f"{checkpoint}/{window.label.lower()}",
            window=window,
            **options,
        )
        for window in windows
    ]
