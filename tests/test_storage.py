"""Tests for atomic, idempotent writes to tables and file-backed topics."""

import os
from collections import defaultdict

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import (
    as_bytes,
    assert_same_rows,
    connect_duckdb,
    event_payload,
    create_df,
    create_records_df,
    collect_sorted,
)
from windrow import schemas
from windrow.operators.decode import decode_events
from windrow.plans import data, lateness, topics
from windrow.sources import ingest
from windrow.sources.commits import Batch, CommitLog
from windrow.sources.dumps import stream_table
from windrow.sources.files import FileSystemClient
from windrow.sources.folder import FolderTransport
from windrow.sources.publish import publish_events, publish_texts
from windrow.sources.redrive import QuarantineRedriver
from windrow.sources.tables import AppendTable, MergeOnReadTable, UpsertTable
from windrow.streaming.carried import MicroBatchState
from windrow.streaming.reader_groups import ConsumerGroup
from windrow.streaming.watermarks import Watermark

SCHEMA = "day INT, amount BIGINT"


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("amount").alias("amount"))


def failing(rows):
    return rows.filter(
        when(col("amount") < 9, True).otherwise(raise_error("out of disk"))
    )


def test_append_is_idempotent_per_writer_and_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, "day")
    df = create_df(spark, [(1, 5)], SCHEMA)
    assert collect_sorted(table.read()) == []
    for batch in (
        Batch("one", 0),
        Batch("two", 0),
        Batch("one", 0),
        Batch("one", 1),
        Batch("two", 0),
    ):
        table.append(df, batch)
    assert collect_sorted(table.read()) == [(1, 5)] * 3
    assert spark.read.parquet(str(tmp_path)).filter("day = 1").count() == 3


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, "day")
    table.merge(create_df(spark, [(1, 1), (2, 2)], SCHEMA), add_up)
    initial_dirs = set(table.current_folders())
    for _ in range(2):
        table.merge(create_df(spark, [(2, 4), (3, 8)], SCHEMA), add_up, Batch("job", 0))
    assert collect_sorted(table.read()) == [(1, 1), (2, 6), (3, 8)]
    assert len(initial_dirs & set(table.current_folders())) == 1


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, "day")
    table.merge(create_df(spark, [(1, 1), (2, 2)], SCHEMA), add_up)
    with pytest.raises(SparkRuntimeException, match="out of disk"):
        table.merge(
            create_df(spark, [(1, 4), (2, 9)], SCHEMA), failing, Batch("job", 0)
        )
    assert collect_sorted(table.read()) == [(1, 1), (2, 2)]
    table.merge(create_df(spark, [(1, 4), (2, 9)], SCHEMA), add_up, Batch("job", 0))
    assert collect_sorted(table.read()) == [(1, 5), (2, 11)]


def test_read_ignores_orphaned_staging_directory(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    df = create_df(spark, [(1, 5)], SCHEMA)
    df.write.parquet(str(tmp_path / "_draft-abandoned"))
    table.append(df)
    assert collect_sorted(table.read()) == [(1, 5)]


def test_rewrite_can_empty_partition_but_cannot_overwrite_unread_partition(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, "day")
    table.merge(create_df(spark, [(1, 1), (2, 2)], SCHEMA), add_up)
    with pytest.raises(ValueError, match="did not read"):
        table.rewrite(["2"], lambda rows: rows.withColumn("day", lit(1)))
    table.rewrite(["1", "2"], lambda rows: rows.withColumn("day", lit(1)))
    assert collect_sorted(table.read()) == [(1, 1), (1, 2)]


def test_merge_on_read_table_compacts_deltas(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(MergeOnReadTable, "_FOLDED_AT_ONCE", 3)
    table = MergeOnReadTable(spark, str(tmp_path), SCHEMA, add_up)
    df = create_df(spark, [(1, 1)], SCHEMA)
    dir_counts = []
    for batch_id in (*range(10), 9):
        table.add(df, Batch("job", batch_id))
        dir_counts.append(len(table.current_folders()))
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 2]
    assert collect_sorted(table.read()) == [(1, 10)]


def test_append_does_not_list_previous_commits(spark, tmp_path, monkeypatch):
    df = create_df(spark, [(1, 5)], SCHEMA)
    for _ in range(2):
        AppendTable(spark, str(tmp_path), SCHEMA).append(df)
    monkeypatch.delattr(FileSystemClient, "last_name")
    for _ in range(2):
        AppendTable(spark, str(tmp_path), SCHEMA).append(df)
    assert (
        collect_sorted(AppendTable(spark, str(tmp_path), SCHEMA).read()) == [(1, 5)] * 4
    )


def test_conflicting_concurrent_commit_fails(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    base_commit = commit_log.head()
    with pytest.raises(FileExistsError), commit_log.draft(
        base_commit, Batch("slow", 0)
    ):
        with commit_log.draft(base_commit, Batch("fast", 0)):
            pass
    assert commit_log.head().note == {"batches": {"fast": 0}}
    assert os.listdir(tmp_path) == ["commit=0000000000"]


def test_file_system_client_deletes_only_directories_it_owns(spark, tmp_path):
    fs = FileSystemClient(spark, str(tmp_path))
    owned_path = fs.new_path(str(tmp_path), prefix="draft-")
    fs.make_folder(owned_path)
    fs.move(owned_path, str(tmp_path / "moved"))
    fs.make_folder(str(tmp_path / "given"))
    fs.discard(str(tmp_path / "moved"))
    with pytest.raises(PermissionError):
        fs.discard(str(tmp_path / "given"))
    assert os.listdir(tmp_path) == ["given"]


def test_replayed_batch_starts_from_same_state(spark, tmp_path):
    state = MicroBatchState(spark, str(tmp_path), SCHEMA)
    for batch_id in range(4):
        state.save(
            create_df(spark, [(batch_id, 0)], SCHEMA),
            Watermark(batch_id * 10),
            Batch("job", batch_id),
        )
    restored_state = MicroBatchState(spark, str(tmp_path), SCHEMA)
    for batch_id, expected in [(3, ([(2, 0)], 20)), (4, ([(3, 0)], 30))]:
        state_df, watermark = restored_state.before(Batch("job", batch_id))
        assert (collect_sorted(state_df), watermark.at_ms) == expected
    assert len(os.listdir(tmp_path)) == 2


def test_consumer_group_offsets_in_shared_table_are_isolated_and_monotonic(
    spark, tmp_path
):
    leading_group, lagging_group = (
        ConsumerGroup(name, str(tmp_path)) for name in ("ahead", "behind")
    )
    for batch_id, (group, offset) in enumerate(
        [(leading_group, 7), (lagging_group, 1), (leading_group, 3)]
    ):
        group.commit(
            create_df(spark, [("t", 0, offset, 0)], schemas.POSITION),
            Batch(group.name, batch_id),
        )
    assert [
        collect_sorted(group.positions(spark))
        for group in (leading_group, lagging_group)
    ] == [[("t", 0, 8)], [("t", 0, 2)]]


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path / "mistyped"), SCHEMA)


def test_offsets_are_contiguous_and_preserve_per_key_order(spark, tmp_path):
    transport = FolderTransport(str(tmp_path))
    transport.create_topic(spark, "numbers", 3)
    for batch_id in (0, 1, 1):
        messages_df = spark.range(
            batch_id * 500, batch_id * 500 + 500, numPartitions=7
        ).selectExpr(
            "IF(id % 9 = 0, NULL, STRING(id % 9)) AS msg_key",
            "BINARY(STRING(id)) AS payload",
        )
        transport.publish(messages_df, "numbers", Batch("job", batch_id))

    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    values_by_key = defaultdict(list)
    stored_df = transport.read(spark, ["numbers"]).select(
        "partition_id", "msg_offset", "msg_key", "payload"
    )
    for partition, offset, key, payload in collect_sorted(stored_df):
        offsets_by_partition[partition].append(offset)
        partitions_by_key[key].add(partition)
        values_by_key[key].append(int(payload))
    assert [offsets_by_partition[partition] for partition in range(3)] == [
        list(range(end_offset))
        for end_offset in transport.end_offsets(spark, "numbers")
    ]
    assert sorted(sum(values_by_key.values(), [])) == list(range(1000))
    assert all(
        len(partitions_by_key[key]) == 1
        and values_by_key[key] == sorted(values_by_key[key])
        for key in values_by_key
        if key
    )
    assert partitions_by_key[None] == {0, 1, 2}


def test_events_with_null_user_or_time_are_stored_as_unpublishable(spark, tmp_path):
    transport = FolderTransport(str(tmp_path / "topics"))
    unpublishable_path = str(tmp_path / "aside")
    events_df = create_df(
        spark, [("a", 1, 1.0), (None, 2, 2.0), ("c", None, 3.0)], schemas.EVENT
    )
    publish_events(events_df, transport, unpublishable_path=unpublishable_path)
    assert collect_sorted(
        transport.read(spark, [schemas.EVENT_TOPIC]).select("msg_key", "payload")
    ) == [("a", b'{"id":"a","timestamp":"1970-01-01T00:00:00.000001Z","value":1.0}')]
    assert collect_sorted(
        AppendTable(spark, unpublishable_path, schemas.EVENT).read()
    ) == [(None, 2, 2.0), ("c", None, 3.0)]


def test_publishes_entire_outbox_partitioned_by_key(spark, data_dir):
    published_df = topics.event_publish_job(spark, data_dir)
    outbox_sql = """SELECT user_id AS msg_key, user_id, event_time, if(isfinite(event_value), event_value, NULL)
        FROM event_outbox WHERE user_id IS NOT NULL AND event_time IS NOT NULL"""
    expected = collect_sorted(connect_duckdb(data_dir).sql(outbox_sql).to_arrow_table())
    assert_same_rows(
        published_df.select("msg_key", "user_id", "event_time", "event_value"), expected
    )
    key_partitions = collect_sorted(
        published_df.select("msg_key", "partition_id").distinct()
    )
    assert len(key_partitions) == len(dict(key_partitions)) and set(
        dict(key_partitions).values()
    ) == {0, 1}


def test_redrive_publishes_recoverable_events_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    # Synthetic payloads: one with an extra field, one without a time zone, and two that are unrecoverable.
    payloads = [
        '{"id":7,"timestamp":1,"value":"2.5","Value":[]} junk',
        '{"id":"b","timestamp":"1970-01-01t00:00:02.0000019"}',
        '{"id":"c","timestamp":"1970-01-01 00:00:02"}',
        b"\xff",
    ]
    quarantined_df = create_records_df(spark, payloads)
    redriver = QuarantineRedriver(
        FolderTransport(str(tmp_path)), str(tmp_path / "redrive")
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(FolderTransport, "publish")
        redriver.run(quarantined_df.filter("msg_offset = 0"))
    for _ in range(2):
        redriver.run(quarantined_df.union(quarantined_df))
    republished_df = decode_events(
        redriver.transport.read(spark, [schemas.EVENT_TOPIC])
    )
    assert collect_sorted(
        republished_df.select(
            "msg_key", "user_id", "event_time", "reason", "event_value"
        )
    ) == [
        ("7", "7", 1_000_000, None, 2.5),
        ("b", "b", 2_000_001, None, 0.0),
    ]
    outcomes_df = (
        redriver.ledger(spark).read().select("msg_offset", "recovered", "payload")
    )
    assert collect_sorted(outcomes_df) == [
        (offset, offset < 2, as_bytes(payload))
        for offset, payload in enumerate(payloads)
    ]


def test_late_event_audit_writes_dropped_events(spark, data_dir, tmp_path):
    late_df = lateness.late_event_audit(spark, data_dir, dropped_path=str(tmp_path))
    dropped_df = late_df.filter("tumbling_dropped OR sliding_dropped > 0")
    expected_df = data.read_archived_events(spark, data_dir).join(
        dropped_df, "record_id", "semi"
    )
    columns = ["record_id", "user_id", "event_time", "event_value"]
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path)).select(columns))
        == collect_sorted(expected_df.select(columns))
        != []
    )


def test_duplicate_texts_get_unique_sequence_numbers(spark, tmp_path):
    transport = FolderTransport(str(tmp_path))
    texts_df = create_df(
        spark, [(2, "b")] * 300 + [(2, None), (1, "z")], "at TIMESTAMP, text STRING"
    )
    publish_texts(texts_df, transport, text="text", order=["at", "text"])
    stored_df = transport.read(spark, [schemas.TEXT_TOPIC]).selectExpr(
        "INT(msg_key)", "payload"
    )
    assert collect_sorted(stored_df) == list(enumerate([b"z", None, *[b"b"] * 300]))


def test_strict_load_is_atomic_and_reports_bad_record(spark, tmp_path):
    table = ingest.event_table(spark, str(tmp_path))
    valid_payloads = [event_payload("a", event_ms, 1) for event_ms in range(50)]
    with pytest.raises(
        ingest.BadRecordError, match="partition 0, offset 50: not_object"
    ):
        ingest.load_events_strictly(
            create_records_df(spark, [*valid_payloads, "hello"]).repartition(4), table
        )
    assert table.read().count() == 0
    ingest.load_events_strictly(create_records_df(spark, valid_payloads), table)
    assert table.read().count() == 50
