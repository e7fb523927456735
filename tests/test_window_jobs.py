"""Tests for streaming window jobs: late data, restarts, crash recovery and starting offsets."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    FakeInputTopics,
    fail_after_write,
    event_payload,
    events,
    records_read,
    collect_sorted,
)
from windrow import schemas
from windrow.operators.decode import filter_valid, decode_events
from windrow.operators.encode import TimestampFormat
from windrow.operators.events import filter_usable_events
from windrow.operators.windows import SESSION, SLIDING, TUMBLING, Sliding
from windrow.plans import sql
from windrow.sources.folder import FolderTransport
from windrow.sources.logs import TextLogSink
from windrow.sources.transport import StartPosition
from windrow.streaming.carried import MicroBatchState
from windrow.streaming.reader_groups import ConsumerGroup
from windrow.streaming.watermarks import SlowestPartitionRule
from windrow.streaming.window_sums import WindowSumJob
from windrow.streaming.window_tables import DistinctSumJob, RollupJob

# Input batches of (user, event time in ms, value) and the expected (user, start, end, total) output.
# User z only advances the watermark.
LATE_EVENT_BATCHES = [
    [("a", 1_000, 1), ("a", 11_999, 2)],
    [("a", 3_000, 4), ("a", 12_000, 8)],
    [("a", 9_000, 16), ("z", 99_000, 0)],
]
CASES = {
    "tumbling drops an event only once its window has closed": (
        TUMBLING,
        LATE_EVENT_BATCHES,
        [("a", 0, 10_000, 5.0), ("a", 10_000, 20_000, 10.0)],
    ),
    "sliding counts a late event in its windows that are still open": (
        SLIDING,
        LATE_EVENT_BATCHES,
        [
            ("a", -5_000, 5_000, 1.0),
            ("a", 0, 10_000, 5.0),
            ("a", 5_000, 15_000, 26.0),
            ("a", 10_000, 20_000, 10.0),
        ],
    ),
    "odd durations stay aligned, also before 1970": (
        Sliding(timedelta(seconds=14), timedelta(seconds=7)),
        [[("a", -100_000, 1), ("z", -50_000, 0)]],
        [("a", -112_000, -98_000, 1.0), ("a", -105_000, -91_000, 1.0)],
    ),
    "an old event counts in a session that is still open": (
        SESSION,
        [
            [("a", 0, 1), ("a", 25_000, 2), ("a", 50_000, 4)],
            [("a", 10_000, 8), ("b", 10_000, 16), ("z", 200_000, 0)],
        ],
        [("a", 0, 80_000, 15.0)],
    ),
    "a late event joins two open sessions": (
        SESSION,
        [[("a", 0, 1), ("a", 31_000, 2)], [("a", 29_500, 4), ("z", 200_000, 0)]],
        [("a", 0, 61_000, 7.0)],
    ),
    "a published session is never reopened": (
        SESSION,
        [[("a", 0, 1), ("b", 32_000, 2)], [("a", 20_000, 4), ("z", 200_000, 0)]],
        [("a", 0, 30_000, 1.0), ("a", 20_000, 50_000, 4.0), ("b", 32_000, 62_000, 2.0)],
    ),
}


@pytest.fixture
def inbox(spark, tmp_path) -> FakeInputTopics:
    return FakeInputTopics(tmp_path)


@pytest.fixture
def job(inbox, tmp_path) -> WindowSumJob:
    return WindowSumJob(
        transport=inbox.transport,
        checkpoint=str(tmp_path / "job"),
        start_at=StartPosition.EARLIEST,
    )


def send_events(
    inbox: FakeInputTopics, *rows: tuple, partition: int = 0, arrived_ms: int = 0
) -> None:
    inbox.deliver(
        schemas.EVENT_TOPIC,
        [(arrived_ms, event_payload(*event)) for event in rows],
        partition,
    )


def published(spark, job: WindowSumJob) -> list[tuple]:
    bounds = ("unix_millis(window_start)", "unix_millis(window_end)")
    return collect_sorted(
        job.published(spark).selectExpr("result_key", *bounds, "total")
    )


@pytest.mark.parametrize("case", CASES)
def test_late_events_across_restarts(spark, inbox, job, case):
    window, batches, expected = CASES[case]
    job = replace(job, window=window)
    for event_batch in batches:
        send_events(inbox, *event_batch)
        job.run(spark)
    assert published(spark, job) == expected
    assert records_read(job.run(spark)) == 0
    assert published(spark, job) == expected


@pytest.mark.parametrize(
    ("case", "late"),
    [
        (
            "tumbling drops an event only once its window has closed",
            [("a", 16.0, 10_000)],
        ),
        (
            "sliding counts a late event in its windows that are still open",
            [("a", 4.0, 9_999), ("a", 16.0, 10_000)],
        ),
        ("an old event counts in a session that is still open", [("b", 16.0, 48_000)]),
    ],
)
def test_late_events_go_to_side_output_without_changing_results(
    spark, inbox, job, tmp_path, case, late
):
    window, batches, expected = CASES[case]
    job = replace(job, window=window, late_path=str(tmp_path / "late"))
    for event_batch in batches:
        send_events(inbox, *event_batch)
        job.run(spark)
    assert published(spark, job) == expected
    late_df = (
        job.late_events(spark)
        .read()
        .selectExpr("user_id", "event_value", "unix_millis(watermark_at)")
    )
    assert collect_sorted(late_df) == late


@pytest.mark.parametrize(
    ("idle_after", "total"), [(None, 7.0), (timedelta(minutes=1), 3.0)]
)
def test_lagging_partition_blocks_watermark_until_idle_timeout(
    spark, inbox, job, idle_after, total
):
    job = replace(job, follow=SlowestPartitionRule(idle_after))
    send_events(inbox, ("a", 1_000, 1), partition=1, arrived_ms=1_000)
    send_events(
        inbox, ("a", 2_000, 2), ("z", 90_000, 0), partition=0, arrived_ms=90_000
    )
    job.run(spark)
    send_events(
        inbox, ("a", 3_000, 4), ("z", 91_000, 0), partition=1, arrived_ms=91_000
    )
    job.run(spark)
    assert published(spark, job) == [("a", 0, 10_000, total)]


@pytest.mark.parametrize(
    ("idle_after", "total"), [(None, 7.0), (timedelta(minutes=1), 3.0)]
)
def test_empty_partition_blocks_watermark_until_idle_timeout(
    spark, job, tmp_path, idle_after, total
):
    inbox = FakeInputTopics(tmp_path / "two", partitions=(0, 1))
    job = replace(
        job, transport=inbox.transport, follow=SlowestPartitionRule(idle_after)
    )
    for arrived_ms, value in (0, 1), (60_001, 2):
        send_events(inbox, ("a", 1_000, value), ("z", 90_000, 0), arrived_ms=arrived_ms)
        job.run(spark)
    send_events(
        inbox, ("a", 3_000, 4), ("z", 91_000, 0), partition=1, arrived_ms=91_000
    )
    job.run(spark)
    assert published(spark, job) == [("a", 0, 10_000, total)]


def test_watermarked_jobs_read_each_record_once_and_reject_batch_limit(
    spark, inbox, job, tmp_path
):
    send_events(inbox, ("a", 0, 1), ("z", 100_000, 0))
    job = replace(job, group=ConsumerGroup("sums", str(tmp_path / "positions")))
    distinct_job = DistinctSumJob(
        transport=job.transport,
        checkpoint=str(tmp_path / "d"),
        table_path=str(tmp_path / "t"),
    )
    for watermarked_job in job, distinct_job:
        with pytest.raises(ValueError, match="batch_limit"):
            replace(
                watermarked_job,
                transport=replace(watermarked_job.transport, batch_limit=1),
            ).run(spark)
        assert records_read(watermarked_job.run(spark)) == 2
        assert watermarked_job.quarantine(spark).commits.head().number < 0


def test_overflowing_sum_goes_to_unpublishable_table(spark, inbox, job):
    send_events(inbox, ("a", 0, 1e308), ("a", 1, 1e308), ("b", 0, 1), ("z", 100_000, 0))
    job.run(spark)
    assert published(spark, job) == [("b", 0, 10_000, 1.0)]
    assert collect_sorted(
        job.unpublishable(spark).read().select("result_key", "reason")
    ) == [("a", "not_finite")]


def test_history_bootstrap_is_idempotent_and_must_precede_streaming(
    spark, inbox, job, tmp_path
):
    job = replace(job, window=SESSION)
    history_df = events(spark, [("a", 0, 1), ("a", 50_000, 2)])
    send_events(inbox, ("a", 60_000, 4), ("b", 1_000, 8), ("z", 200_000, 0))
    for _ in range(2):
        job.take_over(history_df)
        job.run(spark)
    assert published(spark, job) == [("a", 0, 30_000, 1.0), ("a", 50_000, 90_000, 6.0)]
    started_job = replace(job, checkpoint=str(tmp_path / "started"))
    started_job.run(spark)
    with pytest.raises(ValueError, match="already streamed"):
        started_job.take_over(history_df)


@pytest.mark.parametrize("window", [TUMBLING, SESSION], ids=lambda window: window.label)
def test_strict_mode_fails_on_invalid_record_without_publishing(
    spark, inbox, job, window
):
    job = replace(job, window=window, strict=True)
    send_events(inbox, ("a", 0, 1), ("z", 100_000, 0))
    inbox.deliver(schemas.EVENT_TOPIC, [(0, "not an event")])
    with pytest.raises(
        StreamingQueryException, match="partition 0, offset 2: not_object"
    ):
        job.run(spark)
    assert published(spark, job) == []


@pytest.mark.parametrize("window", [TUMBLING, SESSION], ids=lambda window: window.label)
def test_crash_after_writes_does_not_duplicate_output(
    spark, inbox, job, tmp_path, window
):
    log = TextLogSink(str(tmp_path / "log"))
    job = replace(
        job,
        window=window,
        log=log,
        table_path=str(tmp_path / "results"),
        time_form=TimestampFormat.EPOCH,
    )
    inbox.deliver(schemas.EVENT_TOPIC, [(0, "not an event")])
    send_events(inbox, ("a", 0, 1), ("b", 100_000, 2))
    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, log=fail_after_write(log)).run(spark)
    send_events(inbox, ("b", 100_001, 4), ("z", 200_000, 0))
    job.run(spark)

    assert [(user, total) for user, _, _, total in published(spark, job)] == [
        ("a", 1.0),
        ("b", 6.0),
    ]
    results_df = spark.read.parquet(job.table_path).select(
        "window_type", "result_key", "total"
    )
    assert collect_sorted(results_df) == [
        (window.label, "a", 1.0),
        (window.label, "b", 6.0),
    ]
    assert [line.partition(",")[0] for (line,) in collect_sorted(log.read(spark))] == [
        f'{window.label} Window Result> {{"key":"{user}"' for user in "ab"
    ]
    quarantined_df = (
        job.quarantine(spark)
        .read()
        .select("partition_id", "msg_offset", "payload", "reason")
    )
    assert collect_sorted(quarantined_df) == [(0, 0, b"not an event", "not_object")]


@pytest.mark.parametrize("window", [TUMBLING, SESSION], ids=lambda window: window.label)
def test_recomputes_rows_after_mid_batch_cache_eviction(
    spark, inbox, job, tmp_path, window
):
    log = TextLogSink(str(tmp_path / "log"))

    def clear_cache_and_log(df, batch) -> None:
        spark.catalog.clearCache()
        log(df, batch)

    job = replace(job, window=window, log=clear_cache_and_log)
    for event_batch in (
        [("a", 0, 1), ("b", 100_000, 2)],
        [("b", 100_001, 4), ("z", 200_000, 0)],
    ):
        send_events(inbox, *event_batch)
        job.run(spark)
    assert [(user, total) for user, _, _, total in published(spark, job)] == [
        ("a", 1.0),
        ("b", 6.0),
    ]
    assert log.read(spark).count() == 2


def test_open_window_state_is_saved_from_materialized_cache(
    spark, inbox, job, monkeypatch
):
    original_save = MicroBatchState.save
    cache_statuses = []

    def spy_on_save(state, df, watermark, batch) -> None:
        cached_relation = (
            df._jdf.queryExecution().withCachedData().collectLeaves().head()
        )
        cache_statuses.append(
            cached_relation.cacheBuilder().isCachedColumnBuffersLoaded()
        )
        original_save(state, df, watermark, batch)

    monkeypatch.setattr(MicroBatchState, "save", spy_on_save)
    for event_batch in [("a", 0, 1)], [("z", 100_000, 0)]:
        send_events(inbox, *event_batch)
        job.run(spark)
    assert cache_statuses == [True, True]
    assert published(spark, job) == [("a", 0, 10_000, 1.0)]


def test_checkpoint_rejects_incompatible_settings(spark, job):
    job.flows(spark)
    replace(job, delay=timedelta(minutes=1), strict=True).flows(spark)
    for overrides in ({"window": SLIDING}, {"follow": SlowestPartitionRule()}):
        with pytest.raises(ValueError, match="use a new checkpoint"):
            replace(job, **overrides).run(spark)


def test_latest_offsets_are_pinned_on_first_start(spark, inbox, job):
    job = replace(job, start_at=StartPosition.LATEST)
    send_events(inbox, ("a", 1_000, 1))
    job.run(spark)
    send_events(inbox, ("a", 2_000, 2), ("z", 50_000, 0))
    job.run(spark)
    assert published(spark, job) == [("a", 0, 10_000, 2.0)]


@pytest.mark.parametrize("keeps_late_events", [False, True])
def test_new_checkpoint_resumes_from_committed_offsets(
    spark, inbox, job, tmp_path, keeps_late_events
):
    group = ConsumerGroup("sums", str(tmp_path / "positions"))
    job = replace(
        job,
        group=group,
        late_path=str(tmp_path / "late") if keeps_late_events else None,
    )
    send_events(inbox, ("a", 1_000, 1), ("z", 20_000, 0))
    job.run(spark)
    offsets = group.positions(spark, schemas.EVENT_TOPIC)
    assert collect_sorted(offsets) == [(schemas.EVENT_TOPIC, 0, 2)]

    send_events(inbox, ("b", 31_000, 2), ("z", 50_000, 0))
    replace(job, checkpoint=str(tmp_path / "successor"), start_at=offsets).run(spark)
    assert published(spark, job) == [("a", 0, 10_000, 1.0), ("b", 30_000, 40_000, 2.0)]
    assert collect_sorted(group.positions(spark, schemas.EVENT_TOPIC)) == [
        (schemas.EVENT_TOPIC, 0, 4)
    ]


def test_failed_publish_does_not_commit_offsets(
    spark, inbox, job, tmp_path, monkeypatch
):
    job = replace(job, group=ConsumerGroup("sums", str(tmp_path / "positions")))
    send_events(inbox, ("a", 1_000, 1), ("z", 20_000, 0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(FolderTransport, "publish")
        job.run(spark)
    offsets = job.group.positions(spark, schemas.EVENT_TOPIC)
    assert collect_sorted(offsets) == []
    replace(job, checkpoint=str(tmp_path / "successor"), start_at=offsets).run(spark)
    assert published(spark, job) == [("a", 0, 10_000, 1.0)]


def test_deduplicates_events_until_window_closes(spark, inbox, tmp_path):
    job = DistinctSumJob(
        transport=inbox.transport,
        checkpoint=str(tmp_path / "job"),
        table_path=str(tmp_path / "sums"),
    )
    send_events(inbox, ("a", 1_000, 1), ("a", 1_000, 1), ("a", 9_000, 2))
    job.run(spark)
    send_events(inbox, ("a", 1_000, 1), ("a", 1_000, 4), ("z", 50_000, 0))
    job.run(spark)
    assert collect_sorted(job.table(spark).read()) == [("a", 0, 10_000_000, 7.0, 3)]


def test_rollup_restores_open_periods_after_restart(spark, inbox, tmp_path):
    records = inbox.transport.subscribe(
        spark, [schemas.EVENT_TOPIC], StartPosition.EARLIEST, str(tmp_path / "start")
    )
    stream = filter_usable_events(filter_valid(decode_events(records)))
    job = RollupJob(
        events=stream, checkpoint=str(tmp_path / "job"), folder=str(tmp_path / "rollup")
    )

    def run_and_collect(*rows: tuple) -> list[tuple]:
        send_events(inbox, *rows)
        job.run(spark)
        return collect_sorted(
            job.read(spark).select(
                "grain", "window_start", "active_windows", "total", "peak_total"
            )
        )

    first_minute = ("minute", 0, 2, 3.0, 2.0)
    assert run_and_collect(("a", 0, 1), ("a", 10_000, 2), ("a", 62_000, 4)) == [
        first_minute
    ]
    assert run_and_collect(("a", 63_000, 8), ("z", 3_602_000, 0)) == [
        ("hour", 0, 3, 15.0, 12.0),
        first_minute,
        ("minute", 60_000_000, 1, 12.0, 12.0),
    ]


def test_job_leaves_session_config_unchanged(spark, job):
    original_conf = spark.conf.getAll
    job.run(spark)
    assert spark.conf.getAll == original_conf
