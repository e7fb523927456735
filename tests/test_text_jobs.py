"""Tests for text topic jobs: counters, activity counts (arrival and wall-clock time), carts and attribution."""

import json
import time
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    FakeInputTopics,
    fail_after_write,
    event_payload,
    records_read,
    collect_sorted,
)
from windrow.functions.instants import FIRST_MS, HOUR_MS
from windrow.operators.windows import Session, Sliding, Tumbling
from windrow.plans import data, topics
from windrow.schemas import EVENT_TOPIC, TEXT_TOPIC
from windrow.sources.logs import TextLogSink
from windrow.sources.transport import StartPosition
from windrow.streaming.activity import ActivityCountsJob
from windrow.streaming.attribution import AttributionJob
from windrow.streaming.carts import AbandonedCartsJob
from windrow.streaming.clocks import ArrivalClock, WallClock
from windrow.streaming.counter import MessageCounterJob
from windrow.streaming.job import run_jobs
from windrow.streaming.reader_groups import ConsumerGroup


@pytest.fixture
def inbox(spark, tmp_path) -> FakeInputTopics:
    return FakeInputTopics(tmp_path)


@pytest.fixture
def options(inbox, tmp_path) -> dict:
    return {
        "transport": inbox.transport,
        "checkpoint": str(tmp_path / "job"),
        "table_path": str(tmp_path / "table"),
        "start_at": StartPosition.EARLIEST,
    }


def send_actions(
    inbox: FakeInputTopics, *actions: tuple[str, int, str], partition: int = 0
) -> None:
    messages = [
        (arrival_ms, json.dumps({"userId": user_id, "action": action}))
        for user_id, arrival_ms, action in actions
    ]
    inbox.deliver(TEXT_TOPIC, messages, partition)


def test_counter_publishes_counts_exactly_once_after_crash(spark, inbox, tmp_path):
    log = TextLogSink(str(tmp_path / "log"))
    job = MessageCounterJob(
        transport=inbox.transport, checkpoint=str(tmp_path / "job"), on_counts=log
    )
    inbox.deliver(TEXT_TOPIC, [(0, "hello"), (0, None)])
    job.run(spark)
    inbox.deliver(TEXT_TOPIC, [(0, ""), (0, b"\xff")])
    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, on_counts=fail_after_write(log)).run(spark)
    inbox.deliver(TEXT_TOPIC, [(0, "hello")])
    job.run(spark)
    job.run(spark)
    assert collect_sorted(job.published(spark).select("metric", "message_count")) == [
        ("TotalMessages", n) for n in range(1, 6)
    ]
    assert collect_sorted(log.read(spark)) == [
        (f"Analytics Result: count={n}",) for n in range(1, 6)
    ]


def test_counter_emits_running_count_for_every_log_record(spark, data_dir):
    start_time = time.time()
    messages = collect_sorted(topics.message_counter_job(spark, data_dir))
    num_records = data.read_records(spark, data_dir, "action_log").count()
    assert [message[:2] for message in messages] == [
        ("TotalMessages", n) for n in range(1, num_records + 1)
    ]
    assert all(
        start_time <= emitted_us / 1e6 <= time.time() for _, _, emitted_us in messages
    )


def test_activity_counts_are_emitted_on_window_close_or_drain(spark, inbox, options):
    job = ActivityCountsJob(clock=ArrivalClock(timedelta(0)), **options)
    log = TextLogSink(f"{job.checkpoint}/log")
    send_actions(inbox, ("u1", 1_000, "view"), ("u1", 12_000, "view"))
    job.run(spark)
    assert Counter(collect_sorted(log.read(spark))) == {
        ("Tumbling> TUMBLING [10s]: Total events = 1",): 1,
        ("Sliding> SLIDING [10s/5s]: Total events = 1",): 2,
    }
    inbox.deliver(TEXT_TOPIC, [(13_000, "plain text")])
    job.drain(spark)
    job.drain(spark)
    assert Counter(collect_sorted(log.read(spark))) == {
        ("Tumbling> TUMBLING [10s]: Total events = 1",): 1,
        ("Tumbling> TUMBLING [10s]: Total events = 2",): 1,
        ("Sliding> SLIDING [10s/5s]: Total events = 1",): 2,
        ("Sliding> SLIDING [10s/5s]: Total events = 2",): 2,
        ("Session> SESSION [u1, gap=30s]: events = 2",): 1,
        ("Session> SESSION [unknown, gap=30s]: events = 1",): 1,
        ("Failed to parse JSON: plain text",): 1,
    }


def test_late_records_are_merged_into_stored_windows(spark, inbox, options, tmp_path):
    job = ActivityCountsJob(
        group=ConsumerGroup("activity", str(tmp_path / "positions")), **options
    )
    send_actions(
        inbox, ("a", 1_000, "view"), ("a", 39_000, "view"), ("b", 300_000, "view")
    )
    assert records_read(job.run(spark)) == 3
    inbox.deliver(
        TEXT_TOPIC, [(9_000, '{"userId":"a"}'), (9_500, "two\nlines")], partition=1
    )
    job.run(spark)

    closed_windows_df = job.table(spark).read().filter("window_type != 'Sliding'")
    assert collect_sorted(
        closed_windows_df.selectExpr(
            "group_key", "unix_millis(window_start)", "event_count"
        )
    ) == [
        ("a", 1_000, 3),
        ("all", 0, 3),
        ("all", 30_000, 1),
        ("unknown", 9_500, 1),
    ]
    totals_df = job.all_counts(spark).groupBy("window_type").sum("event_count")
    assert collect_sorted(totals_df) == [
        ("Session", 5),
        ("Sliding", 10),
        ("Tumbling", 5),
    ]
    assert collect_sorted(job.parse_report(spark).read().select("reason")) == [
        ("no_action",),
        ("unparseable",),
    ]
    assert ("Failed to parse JSON: two\\nlines",) in collect_sorted(
        job.full_log.read(spark)
    )
    assert collect_sorted(job.group.positions(spark)) == [
        (TEXT_TOPIC, 0, 3),
        (TEXT_TOPIC, 1, 5),
    ]


@pytest.mark.parametrize(
    "job_class", [ActivityCountsJob, AbandonedCartsJob, AttributionJob]
)
def test_drained_checkpoint_rejects_new_records(spark, inbox, options, job_class):
    job = job_class(**options)
    job.drain(spark)
    send_actions(inbox, ("a", 0, "view"))
    with pytest.raises(StreamingQueryException, match="was drained"):
        job.run(spark)


def test_carts_and_attribution_wait_for_partition_lagging_five_minutes(spark, tmp_path):
    inbox = FakeInputTopics(tmp_path, partitions=(0, 1))
    carts_job, attribution_job = jobs = [
        job_class(
            transport=inbox.transport,
            checkpoint=f"{tmp_path}/job{i}",
            table_path=f"{tmp_path}/table{i}",
        )
        for i, job_class in enumerate([AbandonedCartsJob, AttributionJob])
    ]
    inbox.deliver(EVENT_TOPIC, [(0, event_payload("a", 6_000, 1))])
    send_actions(
        inbox, ("a", 0, "add_to_cart"), ("b", 0, "add_to_cart"), ("c", 300_000, "view")
    )
    run_jobs(spark, jobs)
    send_actions(inbox, ("a", 5_000, "pay"), ("c", 300_000, "view"), partition=1)
    run_jobs(spark, jobs)
    assert collect_sorted(carts_job.table(spark).read().select("user_id")) == [("b",)]
    assert collect_sorted(attribution_job.table(spark).read().select("action")) == [
        ("pay",)
    ]


def test_drain_waits_for_multi_batch_backlog(spark, inbox, options):
    rate_limited_transport = replace(inbox.transport, batch_limit=1)
    job = ActivityCountsJob(
        windows=[Tumbling()], **options | {"transport": rate_limited_transport}
    )
    for arrival_ms in (1_000, 2_000, 3_000, 4_000):
        send_actions(inbox, ("u1", arrival_ms, "view"))
    job.drain(spark)
    assert collect_sorted(job.table(spark).read().select("event_count")) == [(4,)]


def test_wall_clock_closes_windows_while_topic_is_idle(spark, inbox, options):
    second = timedelta(seconds=1)
    job = ActivityCountsJob(
        clock=WallClock(), windows=[Tumbling(second), Session(2 * second)], **options
    )
    with job.start(spark, every=second / 5) as running_job:
        sent_at = time.time()
        inbox.deliver(TEXT_TOPIC, [(0, '{"userId":"u1"}'), (0, "plain text")])
        while job.table(spark).read().count() < 3 and time.time() < sent_at + 90:
            running_job.wait(second / 2)
    counts = collect_sorted(
        job.table(spark)
        .read()
        .select("window_type", "group_key", "event_count", "window_end")
    )
    assert [row[:3] for row in counts] == [
        ("Session", "u1", 1),
        ("Session", "unknown", 1),
        ("Tumbling", "all", 2),
    ]
    assert all(sent_at < end_us / 1e6 <= time.time() for *_, end_us in counts)


def test_wall_clock_counts_include_every_log_record(spark, data_dir):
    num_records = data.read_records(spark, data_dir, "action_log").count()
    second = timedelta(seconds=1)
    windows = [Tumbling(second), Sliding(second, second / 2), Session(3 * second)]
    totals_df = (
        topics.live_clock_activity_counts(spark, data_dir, windows)
        .groupBy("window_type")
        .sum("event_count")
    )
    assert collect_sorted(totals_df) == [
        ("Session", num_records),
        ("Sliding", 2 * num_records),
        ("Tumbling", num_records),
    ]


def test_late_payment_applies_only_to_earlier_cart_additions(spark, inbox, options):
    job = AbandonedCartsJob(**options)
    send_actions(
        inbox,
        *(("a", arrival_ms, "add_to_cart") for arrival_ms in (0, 20_000, 55_000)),
        ("b", 0, "add_to_cart"),
    )
    job.run(spark)
    assert collect_sorted(job.table(spark).read()) == []

    send_actions(
        inbox,
        ("a", 10_000, "pay"),
        ("a", 40_000, "view"),
        ("b", 30_000, "pay"),
        ("c", 145_000, "add_to_cart"),
    )
    job.run(spark)
    first_alert = ("a", 0, 85_000_000, 2, "add_to_cart")
    assert collect_sorted(job.table(spark).read()) == [first_alert]

    job.drain(spark)
    assert collect_sorted(job.table(spark).read()) == [
        first_alert,
        ("c", 145_000_000, 175_000_000, 1, "add_to_cart"),
    ]


def test_attribution_waits_for_delayed_actions_and_joins_late_events_to_history(
    spark, inbox, options
):
    job = AttributionJob(**options)

    def collect_attributions() -> list[tuple]:
        return collect_sorted(job.table(spark).read().select("msg_offset", "action"))

    inbox.deliver(
        EVENT_TOPIC, [(0, event_payload("a", 40_000, 1)), (0, "not an event")]
    )
    send_actions(inbox, ("a", 10_000, "view"))
    job.run(spark)
    assert collect_attributions() == []

    send_actions(inbox, ("a", 40_000, "pay"), ("b", 200_000_000, "view"))
    job.run(spark)
    assert collect_attributions() == [(0, "pay")]

    inbox.deliver(
        EVENT_TOPIC,
        [
            (0, event_payload("a", event_ms, 1))
            for event_ms in (39_999, 70_000, 70_001, 300_000_000)
        ],
    )
    job.drain(spark)
    assert collect_attributions() == [
        (0, "pay"),
        (2, "view"),
        (3, "pay"),
        (4, None),
        (5, None),
    ]
    assert job.quarantine(spark).read().count() == 1


def test_action_history_is_plain_parquet_with_hourly_partition_pruning(
    spark, inbox, options, tmp_path
):
    job = AttributionJob(**options)
    history_dir = tmp_path / "job" / "actions"
    for batch_id, hours in enumerate([(-1, 2, 3), (3,)]):
        send_actions(
            inbox,
            *(
                (f"u{batch_id}", hour * HOUR_MS + 60_000, f"at {hour}")
                for hour in hours
            ),
        )
        job.run(spark)
    stored_df = spark.read.parquet(str(history_dir)).selectExpr(
        f"hour DIV {HOUR_MS}", "batch"
    )
    assert collect_sorted(stored_df) == [(-1, 0), (2, 0), (3, 0), (3, 1)]
    assert not list(history_dir.rglob("*.json"))

    # Corrupt this hour's partition so that the job fails if it is not pruned.
    [pruned_file] = history_dir.glob(f"hour={2 * HOUR_MS}/batch=0/*.parquet")
    pruned_file.write_bytes(b"not parquet")
    user_hours = [("u0", -1), ("u0", 3), ("u1", 3), ("u0", 9)]
    inbox.deliver(
        EVENT_TOPIC,
        [
            (0, event_payload(user_id, hour * HOUR_MS + 61_000, 1))
            for user_id, hour in user_hours
        ],
    )
    job.drain(spark)
    attributed_df = job.table(spark).read().select("msg_offset", "action")
    assert collect_sorted(attributed_df) == [
        (0, "at -1"),
        (1, "at 3"),
        (2, "at 3"),
        (3, None),
    ]


def test_events_are_attributed_exactly_once_when_job_crashes_after_storing_actions(
    spark, inbox, options, monkeypatch
):
    job = AttributionJob(**options)
    send_actions(
        inbox, ("a", 10_000, "view"), ("a", 20_000, "pay"), ("z", 90_000, "view")
    )
    inbox.deliver(EVENT_TOPIC, [(0, event_payload("a", 15_000, 1))])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(
            AttributionJob, "_remember", staticmethod(fail_after_write(job._remember))
        )
        job.run(spark)
    inbox.deliver(EVENT_TOPIC, [(0, event_payload("a", 25_000, 1))])
    job.drain(spark)
    assert collect_sorted(job.table(spark).read().select("msg_offset", "action")) == [
        (0, "view"),
        (1, "pay"),
    ]


def test_attribution_handles_event_with_minimum_timestamp(spark, inbox, options):
    job = AttributionJob(**options)
    send_actions(inbox, ("a", 0, "view"))
    job.run(spark)
    inbox.deliver(EVENT_TOPIC, [(0, event_payload("a", FIRST_MS, 1))])
    job.drain(spark)
    assert collect_sorted(job.table(spark).read().select("event_time", "action")) == [
        (FIRST_MS * 1000, None)
    ]


def test_actions_are_stored_from_cached_batch_without_recaching(
    spark, inbox, options, monkeypatch, capsys
):
    job = AttributionJob(**options)
    monkeypatch.setattr(
        AttributionJob, "_remember", staticmethod(lambda df, batch: df.explain())
    )
    send_actions(inbox, ("a", 0, "view"))
    job.run(spark)
    assert capsys.readouterr().out.count("InMemoryRelation") == 1


def test_partition_pruning_skips_event_scan_when_action_history_is_empty(
    spark, options
):
    unreadable_df = spark.range(1).selectExpr(
        "'a' AS user_id", "CAST(raise_error('was read') AS BIGINT) AS event_ms"
    )
    assert AttributionJob(**options)._within_reach(unreadable_df).isEmpty()


def test_attribution_keeps_duplicates_and_handles_malformed_and_single_topic_batches(
    spark, inbox, options, tmp_path
):
    job = AttributionJob(**options)
    history_dir = tmp_path / "job" / "actions"
    # All malformed payloads in this test are synthetic.
    invalid_payloads = [None, "", '{"id":null,"timestamp":1}']
    valid_payloads = [
        event_payload(user_id, 10_000, 1)
        for user_id in ("a", "a", "unknown", "null", "")
    ]
    inbox.deliver(
        EVENT_TOPIC, [(0, payload) for payload in valid_payloads + invalid_payloads]
    )
    job.run(spark)
    inbox.deliver(
        TEXT_TOPIC,
        [(9_000, payload) for payload in (None, "", b"\xff", '{"action":"pay"}')],
    )
    job.run(spark)
    assert not list(history_dir.rglob("*.parquet"))

    send_actions(
        inbox,
        ("a", 9_000, "view"),
        ("a", 9_000, "view"),
        ("a", 9_000, "pay"),
        (None, 9_000, None),
        ("", 9_000, ""),
    )
    job.drain(spark)
    attributed_df = job.table(spark).read()
    assert collect_sorted(attributed_df.select("msg_offset", "action")) == [
        (0, "pay"),
        (1, "pay"),
        (2, None),
        (3, "null"),
        (4, ""),
    ]
    assert collect_sorted(job.quarantine(spark).read().select("msg_offset")) == [
        (5,),
        (6,),
        (7,),
    ]
    assert spark.read.parquet(str(history_dir)).count() == 5
