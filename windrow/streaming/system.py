"""Entry point for the end-to-end pipeline: the event topic, the three window jobs, and their result feed."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from windrow import schemas
from windrow.operators.windows import DEFAULT_DELAY, STANDARD_WINDOWS, WindowKind
from windrow.sources.logs import Sink
from windrow.sources.publish import publish_events
from windrow.sources.transport import StartPosition, StartAt, Transport
from windrow.streaming.job import CHECKPOINT_INTERVAL, Running, run_jobs, start_jobs
from windrow.streaming.results import ResultFeedJob
from windrow.streaming.watermarks import MaxEventTimeRule, WatermarkRule
from windrow.streaming.window_sums import WindowSumJob, create_window_jobs


@dataclass(frozen=True, kw_only=True)
class WindowSystem:
    """Orchestrates independent window jobs and their result feed, storing checkpoints and the report under `folder`."""

    transport: Transport
    folder: str
    windows: Sequence[WindowKind] = STANDARD_WINDOWS
    follow: WatermarkRule = MaxEventTimeRule()
    delay: timedelta = DEFAULT_DELAY
    start_at: StartAt = StartPosition.EARLIEST
    partitions: int = schemas.DEFAULT_PARTITIONS
    log: Sink | None = None

    @property
    def jobs(self) -> list[WindowSumJob]:
        return create_window_jobs(
            self.transport,
            self.folder,
            self.windows,
            follow=self.follow,
            delay=self.delay,
            start_at=self.start_at,
        )

    @property
    def feed(self) -> ResultFeedJob:
        return ResultFeedJob(
            transport=self.transport,
            checkpoint=f"{self.folder}/feed",
            report_path=f"{self.folder}/report",
            topics=[job.result_topic for job in self.jobs],
            log=self.log,
        )

    def start(
        self, spark: SparkSession, every: timedelta = CHECKPOINT_INTERVAL
    ) -> Running:
        """Create missing topics and start all jobs. Stopping the returned handle stops them all."""
        self._create_topics(spark)
        return start_jobs(spark, [*self.jobs, self.feed], every)

    def run(self, spark: SparkSession, events: DataFrame | None = None) -> DataFrame:
        """Create missing topics, publish `events`, run all jobs on the available data, and return the report."""
        self._create_topics(spark)
        if events is not None:
            publish_events(
                events,
                self.transport,
                unpublishable_path=f"{self.folder}/unpublishable",
            )
        run_jobs(spark, self.jobs)
        self.feed.run(spark)
        return self.feed.report(spark).read()

    def _create_topics(self, spark: SparkSession) -> None:
        for topic in (schemas.EVENT_TOPIC, *self.feed.topics):
            self.transport.create_topic(spark, topic, self.partitions)
