"""Tests for window jobs that share one streaming query: input read counts and output parity with standalone jobs."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    FakeInputTopics,
    fail_after_write,
    event_payload,
    events,
    create_df,
    records_read,
    collect_sorted,
)
from windrow import schemas
from windrow.operators.events import filter_usable_events
from windrow.plans import data
from windrow.plans import window_jobs as plans
from windrow.sources.logs import TextLogSink
from windrow.sources.transport import StartPosition
from windrow.streaming.job import run_jobs
from windrow.streaming.window_sums import SharedReader, WindowSumJob, create_window_jobs

# Synthetic edge cases: nulls, duplicate rows, malformed payloads, a sum that overflows, and late events.
EDGE_CASE_HISTORY = [
    ("a", 0, 1.0),
    ("a", 0, 1.0),
    (None, 900_000_000, 2.0),
    ("b", None, 4.0),
    ("", 41_000_000, None),
]
EDGE_CASE_BATCHES = [
    [
        None,
        "",
        "not an event",
        '{"id":null,"timestamp":1}',
        *[event_payload("a", 42_000, 8)] * 2,
    ],
    [
        *[event_payload("big", 50_000, 1e308)] * 2,
        event_payload("a", 1_000, 16),
        event_payload("z", 200_000, 0),
    ],
]


@pytest.fixture
def inbox(spark, tmp_path) -> FakeInputTopics:
    return FakeInputTopics(tmp_path)


def create_shared_reader(base_dir, inbox: FakeInputTopics, **options) -> SharedReader:
    transport = replace(inbox.transport, root=f"{base_dir}/topics")
    jobs = create_window_jobs(
        transport,
        str(base_dir),
        start_at=StartPosition.EARLIEST,
        table_path=f"{base_dir}/results",
        **options,
    )
    return SharedReader(checkpoint=f"{base_dir}/reader", jobs=jobs)


def send_payloads(inbox: FakeInputTopics, *payloads: str | None) -> None:
    inbox.deliver(schemas.EVENT_TOPIC, [(0, payload) for payload in payloads])


def collect_job_outputs(spark, job: WindowSumJob) -> list[list[tuple]]:
    topic_df = job.transport.read(spark, [job.result_topic]).select(
        "partition_id", "payload"
    )
    table_dfs = (
        get_table(spark).read()
        for get_table in (job.table, job.quarantine, job.unpublishable)
    )
    return [
        collect_sorted(df) for df in (topic_df, job.full_log.read(spark), *table_dfs)
    ]


@pytest.mark.parametrize(
    "plan", [plans.archive_to_live_handover, plans.window_jobs_to_table]
)
def test_plan_reads_event_log_once_for_all_jobs(spark, awkward_dir, monkeypatch, plan):
    runs = []
    monkeypatch.setattr(plans, "run_jobs", lambda *args: runs.append(run_jobs(*args)))
    plan(spark, awkward_dir)
    assert (
        sum(map(records_read, runs))
        == data.read_records(spark, awkward_dir, "event_log").count()
    )


def test_history_is_read_once_per_job_and_once_for_watermark(spark, inbox, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    reader = create_shared_reader(tmp_path, inbox)
    history_df = events(spark, [("a", 0, 1)])
    for _ in range(2):
        reader.take_over(history_df.mapInArrow(count_rows, history_df.schema))
        assert rows_read.value == len(reader.jobs) + 1


def test_shared_reader_matches_standalone_jobs_on_edge_cases(spark, inbox, tmp_path):
    reader = create_shared_reader(
        tmp_path / "shared", inbox, quarantine_path=f"{tmp_path}/quarantine"
    )
    standalone_jobs = create_shared_reader(tmp_path / "separate", inbox).jobs
    history_df = filter_usable_events(
        create_df(spark, EDGE_CASE_HISTORY, schemas.EVENT), finite=True
    )
    for job in reader, *standalone_jobs:
        job.take_over(history_df)
    for payloads in EDGE_CASE_BATCHES:
        send_payloads(inbox, *payloads)
        run_jobs(spark, [reader, *standalone_jobs])
    for shared_job, standalone_job in zip(reader.jobs, standalone_jobs):
        outputs = collect_job_outputs(spark, shared_job)
        assert all(outputs) and outputs == collect_job_outputs(spark, standalone_job)


def test_jobs_keep_their_own_watermark_and_quarantine(spark, inbox, tmp_path):
    reader = create_shared_reader(tmp_path, inbox)
    reader.jobs[0].take_over(events(spark, [("z", 100_000, 0)]))
    reader.take_over(events(spark, []))
    send_payloads(inbox, None, event_payload("a", 0, 1), event_payload("a", 20_000, 2))
    reader.run(spark)
    assert [job.table(spark).read().count() for job in reader.jobs] == [0, 2, 0]
    assert [job.quarantine(spark).read().count() for job in reader.jobs] == [1, 1, 1]


def test_restart_after_one_job_fails_writes_no_duplicates(spark, inbox, tmp_path):
    reader = create_shared_reader(
        tmp_path, inbox, quarantine_path=f"{tmp_path}/quarantine"
    )
    failing_job = replace(
        reader.jobs[-1], log=fail_after_write(TextLogSink(f"{tmp_path}/log"))
    )
    send_payloads(inbox, None, event_payload("a", 0, 1), event_payload("b", 100_000, 2))
    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(reader, jobs=[*reader.jobs[:-1], failing_job]).run(spark)
    send_payloads(inbox, event_payload("b", 100_001, 4), event_payload("z", 200_000, 0))
    reader.run(spark)
    for job, num_windows in zip(reader.jobs, (1, 2, 1)):
        for results_df in job.published(spark), job.table(spark).read():
            assert (
                collect_sorted(results_df.select("result_key", "total"))
                == [("a", 1.0)] * num_windows + [("b", 6.0)] * num_windows
            )
        assert job.quarantine(spark).read().count() == 1


def test_moving_job_between_queries_requires_new_checkpoint(spark, inbox, tmp_path):
    reader = create_shared_reader(tmp_path / "shared", inbox)
    conflicting_reader = create_shared_reader(tmp_path / "separate", inbox)
    run_jobs(spark, [reader, conflicting_reader.jobs[0]])
    subset_reader = replace(reader, jobs=reader.jobs[1:])
    relocated_reader = replace(reader, checkpoint=f"{tmp_path}/other")
    for job in reader.jobs[1], subset_reader, relocated_reader, conflicting_reader:
        with pytest.raises(ValueError, match="use a new checkpoint"):
            job.run(spark)


@pytest.mark.parametrize(
    "change",
    [{"strict": True}, {"delay": timedelta(0)}, {"start_at": StartPosition.LATEST}],
)
def test_rejects_jobs_with_different_read_options(inbox, tmp_path, change):
    reader = create_shared_reader(tmp_path, inbox)
    with pytest.raises(ValueError, match="need the same"):
        replace(reader, jobs=[reader.jobs[0], replace(reader.jobs[1], **change)])
