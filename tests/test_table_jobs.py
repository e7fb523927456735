"""Tests for jobs that maintain tables: a micro-batch replayed after a crash is applied exactly once."""

from dataclasses import dataclass, replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    FakeInputTopics,
    fail_after_write,
    event_payload,
    create_df,
    collect_sorted,
)
from windrow import schemas
from windrow.functions.instants import END_MS, FIRST_MS
from windrow.operators.encode import to_messages, result_json
from windrow.sources.folder import FolderTransport
from windrow.streaming.event_tables import EventLandingJob, UserStateJob
from windrow.streaming.heavy_keys import HeavyKeysJob
from windrow.streaming.job import QuerySpec, Job
from windrow.streaming.reader_groups import ConsumerGroup
from windrow.streaming.results import CurrentResultsJob, ResultFeedJob


@dataclass(frozen=True, kw_only=True)
class FailingJob(Job):
    """Job wrapper that fails after writing its first micro-batch."""

    job: Job

    def flows(self, spark) -> list[QuerySpec]:
        return [
            replace(spec, sink=fail_after_write(spec.sink))
            for spec in self.job.flows(spark)
        ]


def run_until_failure(spark, job: Job) -> None:
    with pytest.raises(StreamingQueryException, match="power cut"):
        FailingJob(job=job, checkpoint=job.checkpoint).run(spark)


@pytest.fixture
def inbox(spark, tmp_path) -> FakeInputTopics:
    return FakeInputTopics(tmp_path)


@pytest.fixture
def paths(tmp_path) -> dict:
    return {"checkpoint": str(tmp_path / "job"), "table_path": str(tmp_path / "table")}


def send_events(inbox: FakeInputTopics, *events: tuple) -> None:
    inbox.deliver(schemas.EVENT_TOPIC, [(0, event_payload(*event)) for event in events])


def test_landing_job_writes_events_exactly_once_across_full_date_range(
    spark, inbox, paths
):
    job = EventLandingJob(transport=inbox.transport, **paths)
    send_events(inbox, ("a", FIRST_MS, 1), ("a", -1, 2))
    inbox.deliver(schemas.EVENT_TOPIC, [(0, "not an event")])
    run_until_failure(spark, job)
    send_events(inbox, ("a", END_MS - 1, 4))
    job.run(spark)
    landed_df = job.table(spark).read().selectExpr("msg_offset", "STRING(event_date)")
    assert collect_sorted(landed_df) == [
        (0, "0001-01-01"),
        (1, "1969-12-31"),
        (3, "9999-12-31"),
    ]
    assert collect_sorted(job.quarantine(spark).read().select("msg_offset")) == [(2,)]


def test_out_of_order_event_updates_user_aggregates_but_not_latest_event(
    spark, inbox, paths
):
    job = UserStateJob(transport=inbox.transport, **paths)
    send_events(inbox, ("a", 5_000, 1), ("b", 5_000, 2))
    run_until_failure(spark, job)
    send_events(inbox, ("a", 1_000, 4))
    job.run(spark)
    users_df = (
        job.table(spark)
        .read()
        .select(
            "user_id", "event_count", "total", "first_event_at", "latest.event_value"
        )
    )
    assert collect_sorted(users_df) == [
        ("a", 2, 5.0, 1_000_000, 1.0),
        ("b", 1, 2.0, 5_000_000, 2.0),
    ]


def test_user_state_update_writes_only_changed_users(spark, inbox, paths):
    job = UserStateJob(transport=inbox.transport, **paths)
    for num_users in (20_000, 40):
        send_events(inbox, *((f"u{i}", 0, 1) for i in range(num_users)))
        job.run(spark)
    assert spark.read.parquet(job.table(spark).commits.head().path).count() == 40
    assert collect_sorted(job.table(spark).read().groupBy("event_count").count()) == [
        (1, 19_960),
        (2, 40),
    ]


def test_result_feed_reports_and_logs_records_exactly_once_after_crash(spark, tmp_path):
    transport = FolderTransport(str(tmp_path / "topics"))
    group = ConsumerGroup("feed", str(tmp_path / "positions"))
    job = ResultFeedJob(
        transport=transport,
        checkpoint=f"{tmp_path}/job",
        report_path=f"{tmp_path}/out",
        group=group,
    )

    def publish(key: str) -> None:
        result_df = create_df(
            spark, [("Tumbling", key, 0, 10_000_000, 1.0)], schemas.WINDOW_RESULT
        )
        transport.publish(
            to_messages(result_df, result_json()).union(
                to_messages(result_df, result_df.result_key)
            ),
            job.topics[0],
        )

    publish("a")
    run_until_failure(spark, job)
    publish("b")
    job.run(spark)
    assert collect_sorted(job.report(spark).read().select("result_key")) == [
        ("a",),
        ("b",),
    ]
    assert [
        line.partition(", Value")[0]
        for (line,) in collect_sorted(job.full_log.read(spark))
    ] == [
        *(f"[tumbling_window_out] Refused: not_object, Payload: {key}" for key in "ab"),
        *(f"[tumbling_window_out] Type: Tumbling, Key: {key}" for key in "ab"),
    ]
    assert sum(offset for *_, offset in collect_sorted(group.positions(spark))) == 4


def test_current_results_job_upserts_revised_result(spark, tmp_path, paths):
    job = CurrentResultsJob(
        transport=FolderTransport(str(tmp_path / "topics")), **paths
    )

    def publish(**totals: float) -> None:
        rows = [
            ("Tumbling", key, 0, 10_000_000, total) for key, total in totals.items()
        ]
        job.transport.publish(
            to_messages(create_df(spark, rows, schemas.WINDOW_RESULT), result_json()),
            job.topics[0],
        )

    publish(a=1.0, b=2.0)
    run_until_failure(spark, job)
    publish(a=4.0)
    job.run(spark)
    assert collect_sorted(job.table(spark).read().select("result_key", "total")) == [
        ("a", 4.0),
        ("b", 2.0),
    ]


def test_heavy_hitter_is_removed_when_share_falls_below_threshold(
    spark, tmp_path, paths
):
    group = ConsumerGroup("watch", str(tmp_path / "positions"))
    job = HeavyKeysJob(
        transport=FolderTransport(str(tmp_path / "topics")),
        share=0.5,
        group=group,
        **paths,
    )

    def publish(keys: str) -> None:
        job.transport.publish(
            create_df(
                spark, [(key, None) for key in keys], "msg_key STRING, payload BINARY"
            ),
            job.topic,
        )

    publish("aa")
    run_until_failure(spark, job)
    publish("b" * 10)
    job.run(spark)
    assert collect_sorted(job.table(spark).read().drop("arrival_day")) == [
        ("b", 10, 12)
    ]
    assert sum(offset for *_, offset in collect_sorted(group.positions(spark))) == 12
