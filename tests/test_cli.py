"""End-to-end CLI tests, from publishing a table to reading the report."""

import pytest

from tests.support import event_payload, create_df, create_records_df, collect_sorted
from windrow import plans, schemas
from windrow.cli import main
from windrow.operators.windows import TUMBLING
from windrow.sources.backfill import BackfillWindowTable
from windrow.sources.ingest import BadRecordError
from windrow.sources.logs import TextLogSink


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args) -> list[str]:
        main([*map(str, args), "--topic-folder", str(tmp_path / "topics")])
        return sorted(capsys.readouterr().out.splitlines())

    return run_command


@pytest.fixture
def events_path(spark, tmp_path) -> str:
    path = str(tmp_path / "events")
    create_df(
        spark, [("a", 1_000_000, 2.675), ("z", 99_000_000, 0.0)], schemas.EVENT
    ).write.parquet(path)
    return path


@pytest.fixture
def published_events(tmp_path, run, events_path) -> None:
    run("publish-events", events_path, "--unpublishable", tmp_path / "aside")


def once(checkpoint) -> list:
    return ["--checkpoint", checkpoint, "--start", "earliest", "--once"]


def test_all_windows_prints_combined_report(tmp_path, run, published_events):
    common_text = "Key: a, Value: 2.67, Window: 1970-01-01 00:00:0"
    assert run(
        "all-windows",
        *once(tmp_path / "jobs"),
        "--slide",
        10,
        "--gap",
        0.5,
        "--show",
        9,
    ) == [
        f"[session_window_out] Type: Session, {common_text}1 UTC -> 1970-01-01 00:00:01.500 UTC",
        f"[sliding_window_out] Type: Sliding, {common_text}0 UTC -> 1970-01-01 00:00:10 UTC",
        f"[tumbling_window_out] Type: Tumbling, {common_text}0 UTC -> 1970-01-01 00:00:10 UTC",
    ]


def test_slowest_partition_can_keep_window_open(spark, tmp_path, run, published_events):
    partition_ids_df = spark.read.parquet(
        str(tmp_path / "topics" / schemas.EVENT_TOPIC)
    ).select("partition_id")
    assert collect_sorted(partition_ids_df) == [(0,), (1,)]
    for watermark_policy, expected_count in [("newest", 1), ("slowest", 0)]:
        assert (
            len(
                run(
                    "window-sums",
                    "session",
                    *once(tmp_path / watermark_policy),
                    "--follow",
                    watermark_policy,
                    "--show",
                    9,
                )
            )
            == expected_count
        )


def test_window_results_are_upserted_into_table(spark, tmp_path, run, published_events):
    run(
        "window-sums",
        "tumbling",
        *once(tmp_path / "sums"),
        "--size",
        60,
        "--group",
        "g",
        tmp_path / "positions",
    )
    run("current-results", *once(tmp_path / "upsert"), "--table", tmp_path / "current")
    current_df = spark.read.parquet(str(tmp_path / "current")).select(
        "result_key", "window_end", "total"
    )
    assert collect_sorted(current_df) == [("a", 60_000_000, 2.675)]


def test_counts_text_messages(spark, tmp_path, run):
    create_df(spark, enumerate("abc"), "place INT, text STRING").write.parquet(
        str(tmp_path / "texts")
    )
    run("publish-texts", tmp_path / "texts", "--order", "place", "--text", "text")
    assert run("message-counter", *once(tmp_path / "counter"), "--show", 2) == [
        "... and 1 more in batch 0",
        "Analytics Result: count=1",
        "Analytics Result: count=2",
    ]
    assert TextLogSink(str(tmp_path / "counter" / "log")).read(spark).count() == 3
    assert run(
        "activity-counts", *once(tmp_path / "activity"), "--drain", "--show", 9
    ) == [
        *(f"Failed to parse JSON: {text}" for text in "abc"),
        "Session> SESSION [unknown, gap=30s]: events = 3",
        "Sliding> SLIDING [10s/5s]: Total events = 3",
        "Sliding> SLIDING [10s/5s]: Total events = 3",
        "Tumbling> TUMBLING [10s]: Total events = 3",
    ]


def test_load_events_fails_on_bad_records_unless_quarantined(spark, tmp_path):
    dump_path, table_path, quarantine_path = (
        str(tmp_path / name) for name in ("dump", "table", "aside")
    )
    create_records_df(spark, [event_payload("a", 0, 1), "not an event"]).write.parquet(
        dump_path
    )
    with pytest.raises(BadRecordError):
        main(["load-events", dump_path, "--table", table_path])
    main(
        [
            "load-events",
            dump_path,
            "--table",
            table_path,
            "--quarantine",
            quarantine_path,
        ]
    )
    assert [
        collect_sorted(spark.read.parquet(path).select("msg_offset"))
        for path in (table_path, quarantine_path)
    ] == [[(0,)], [(1,)]]


def test_exports_results_as_json(spark, tmp_path, events_path):
    main(
        [
            "export-results",
            events_path,
            "--output",
            str(tmp_path / "json"),
            "--time-form",
            "epoch",
        ]
    )
    lines = [
        line for (line,) in collect_sorted(spark.read.text(str(tmp_path / "json")))
    ]
    assert len(lines) == 8
    session_json = '{"key":"a","value":2.675,"windowStart":1.000000000,"windowEnd":31.000000000,"windowType":"Session"}'
    assert session_json in lines


def test_uploads_are_backfilled(spark, tmp_path, events_path):
    upload_path = str(tmp_path / "upload")
    output_path = str(tmp_path / "sums")
    create_df(spark, [("a", 2_000_000, 1.0)], schemas.EVENT).write.parquet(upload_path)
    main(
        [
            "backfill",
            "tumbling",
            "--archive",
            events_path,
            "--folder",
            output_path,
            "--uploads",
            upload_path,
        ]
    )
    windows = BackfillWindowTable(
        spark.read.parquet(events_path), output_path, TUMBLING
    )
    assert collect_sorted(
        windows.table.read().select("user_id", "event_count", "added_events")
    ) == [("a", 2, 1), ("z", 1, 0)]


def test_plan_writes_all_rows(spark, data_dir, tmp_path):
    main(["plan", "session_gap_sweep", data_dir, "--output", str(tmp_path / "sweep")])
    assert spark.read.parquet(str(tmp_path / "sweep")).count() == 6


def test_plan_prints_all_rows(spark, data_dir, capsys):
    main(["plan", "session_sum_batch", data_dir])
    assert (
        capsys.readouterr().out.count("\n")
        == plans.history.session_sum_batch(spark, data_dir).count()
        > 20
    )


def test_redriven_event_is_merged_into_historical_windows(
    spark, tmp_path, run, events_path
):
    dump_path = str(tmp_path / "dump")
    quarantine_path = str(tmp_path / "aside")
    create_records_df(
        spark,
        [
            f'{{"id":"z","timestamp":{timestamp},"value":5,"extra":1}}'
            for timestamp in (98, 200)
        ],
    ).write.parquet(dump_path)
    main(
        [
            "load-events",
            dump_path,
            "--table",
            str(tmp_path / "table"),
            "--quarantine",
            quarantine_path,
        ]
    )
    run("redrive", quarantine_path, "--folder", tmp_path / "redrive")
    lines = run(
        "window-sums",
        "tumbling",
        *once(tmp_path / "sums"),
        "--history",
        events_path,
        "--show",
        9,
    )
    assert [line.partition(',"windowStart"')[0] for line in lines] == [
        'Tumbling Window Result> {"key":"a","value":2.675',
        'Tumbling Window Result> {"key":"z","value":5.0',
    ]


def test_help_lists_all_plans(capsys):
    with pytest.raises(SystemExit):
        main(["plan", "--help"])
    assert set(plans.catalog()) <= set(capsys.readouterr().out.split())


def test_job_requires_transport(monkeypatch, capsys):
    monkeypatch.delenv("BOOTSTRAP_SERVERS", raising=False)
    with pytest.raises(SystemExit):
        main(["message-counter", "--checkpoint", "anywhere"])
    assert "--brokers" in capsys.readouterr().err
