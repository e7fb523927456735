"""Tests for backfilling stored windows: idempotency, crash recovery, and sessions that change date partition."""

import pytest

from tests.support import create_df, collect_sorted
from windrow import schemas
from windrow.operators.windows import SESSION, TUMBLING
from windrow.sources.backfill import BackfillWindowTable

MIDNIGHT_SECONDS = 86_400


def create_events_df(spark, *events: tuple[str, int, float | None]):
    return create_df(
        spark,
        [(user, seconds * 1_000_000, value) for user, seconds, value in events],
        schemas.EVENT,
    )


def read_stored_windows(windows: BackfillWindowTable) -> list[tuple]:
    columns = (
        "user_id",
        "unix_seconds(window_start)",
        "event_count",
        "added_events",
        "original_windows",
        "total",
    )
    return collect_sorted(windows.table.read().selectExpr(*columns))


def test_applying_upload_is_idempotent(spark, tmp_path):
    windows = BackfillWindowTable(
        create_events_df(spark, ("a", 1, 1.0), ("a", 1, 1.0), ("a", 2, None)),
        str(tmp_path),
        TUMBLING,
    )
    upload_df = create_events_df(
        spark,
        ("a", 1, 1.0),
        ("a", 2, 0.0),
        ("a", 3, 4.0),
        ("a", 3, 4.0),
        ("b", 50, 8.0),
    )
    for _ in range(2):
        windows.apply(upload_df)
        assert read_stored_windows(windows) == [
            ("a", 0, 4, 1, 1, 6.0),
            ("b", 50, 1, 1, 0, 8.0),
        ]


def test_crash_between_ledger_and_table_writes_loses_no_data(
    spark, tmp_path, monkeypatch
):
    archive_df = create_events_df(spark, ("a", 1, 1.0))
    failing_windows = BackfillWindowTable(archive_df, str(tmp_path), TUMBLING)
    failing_windows.build()

    def simulate_crash(*args):
        raise OSError("power cut")

    monkeypatch.setattr(failing_windows.table.commits, "draft", simulate_crash)
    with pytest.raises(OSError, match="power cut"):
        failing_windows.apply(create_events_df(spark, ("a", 2, 2.0)))
    windows = BackfillWindowTable(archive_df, str(tmp_path), TUMBLING)
    windows.apply(create_events_df(spark, ("a", 2, 2.0), ("a", 3, 4.0)))
    assert read_stored_windows(windows) == [("a", 0, 3, 2, 1, 7.0)]


def test_sessions_merge_across_midnight_without_rewriting_other_partitions(
    spark, tmp_path
):
    archive_df = create_events_df(
        spark,
        ("a", MIDNIGHT_SECONDS - 10, 1.0),
        ("a", MIDNIGHT_SECONDS + 40, 2.0),
        ("a", 5 * MIDNIGHT_SECONDS, 4.0),
    )
    windows = BackfillWindowTable(archive_df, str(tmp_path), SESSION)
    windows.build()
    initial_folders = set(windows.table.current_folders())
    for _ in range(2):
        windows.apply(create_events_df(spark, ("a", MIDNIGHT_SECONDS + 15, 8.0)))
        assert read_stored_windows(windows) == [
            ("a", MIDNIGHT_SECONDS - 10, 3, 1, 2, 11.0),
            ("a", 5 * MIDNIGHT_SECONDS, 1, 0, 1, 4.0),
        ]
    assert len(initial_folders & set(windows.table.current_folders())) == 1


def test_rejects_spark_session_that_writes_millisecond_timestamps(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MILLIS")
    with pytest.raises(ValueError, match="must keep microseconds"):
        BackfillWindowTable(create_events_df(session), str(tmp_path), TUMBLING)
