"""Test physical execution: scans, shuffles, broadcasts and executor requirements."""

import os
import re
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from tests.support import create_df, collect_sorted
from windrow import runtime, schemas
from windrow.functions import json_members
from windrow.functions.measures import count
from windrow.operators import decode
from windrow.operators.offsets import filter_from_offsets
from windrow.operators.sessions import sessionize
from windrow.plans import audits, data, history, lateness, topics
from windrow.plans import sessions as session_plans


@pytest.fixture
def physical_plan(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "plan", [history.tumbling_sum_batch, history.sliding_sum_batch]
)
def test_fixed_windows_prune_columns_and_shuffle_partial_sums_once(
    spark, data_dir, physical_plan, plan
):
    plan_text = physical_plan(plan(spark, data_dir))
    assert plan_text.count("Exchange") == 1
    assert plan_text.index("Exchange") < plan_text.index("partial_sum")
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(event_time)]" in plan_text
    assert "struct<user_id:string,event_time:timestamp,event_value:double>" in plan_text


def test_sessionize_pre_aggregates_hot_key_before_first_shuffle(spark, physical_plan):
    skewed_df = spark.range(300_000).selectExpr("'hot' AS key", "id AS at")
    sessions_df = sessionize(skewed_df, ["key"], "at", 30_000, {"size": count()})
    plan_text = physical_plan(sessions_df)
    assert "partial_sum" in plan_text[plan_text.rindex("Exchange") :]
    assert collect_sorted(sessions_df) == [("hot", 0, 329_999, 300_000)]


@pytest.mark.parametrize(
    "plan",
    [
        history.running_total_per_user,
        history.top_users_per_window,
        lateness.slowest_partition_replay,
        lateness.idle_partition_stalls,
        audits.consumer_lag,
        session_plans.event_session_labels,
        session_plans.capped_sessions,
    ],
)
def test_temporal_joins_avoid_cartesian_products(spark, data_dir, physical_plan, plan):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        physical_plan(plan(spark, data_dir)),
    )


def test_filters_do_not_duplicate_decoding(spark, data_dir, physical_plan):
    records_df = data.read_records(spark, data_dir, "event_log")
    for df in (
        decode.filter_valid(decode.decode_events(records_df)).filter("event_value > 1"),
        decode.extract_user_actions(records_df),
    ):
        assert physical_plan(df).count("read_fields(") == 1


def test_global_counts_prune_payload_column(spark, data_dir, physical_plan):
    plan_text = physical_plan(topics.activity_counts_batch(spark, data_dir))
    assert plan_text.count("ReadSchema: struct<arrived_at:timestamp>") == 2


def test_start_offsets_are_pushed_down_to_scan(spark, data_dir, physical_plan):
    offsets_df = create_df(spark, [("t", 0, 1234567)], schemas.START_OFFSET)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan_text = physical_plan(
        filter_from_offsets(data.read_records(spark, data_dir, "event_log"), offsets_df)
    )
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(msg_offset,1234567\)", plan_text
    )


@pytest.mark.parametrize("partitions", [5, 300])
def test_offset_pushdown_keeps_all_unread_records(spark, partitions):
    start_offsets = {
        ("a", partition): 1 + partition % 3
        for partition in range(1, partitions - 1)
        if partition % 50 != 2
    }
    positions = [
        (topic, partition, offset)
        for topic in "ab"
        for partition in range(partitions)
        for offset in range(4)
    ]
    offsets_df = create_df(
        spark,
        [(*partition, start) for partition, start in start_offsets.items()],
        schemas.START_OFFSET,
    )
    unread_df = filter_from_offsets(
        create_df(
            spark, positions, "topic STRING, partition_id BIGINT, msg_offset BIGINT"
        ),
        offsets_df,
    )
    assert collect_sorted(unread_df) == [
        position
        for position in positions
        if position[2] >= start_offsets.get(position[:2], 0)
    ]


def test_broadcasts_only_within_size_threshold(spark, physical_plan):
    def explain_join(max_bytes: int) -> str:
        return physical_plan(
            spark.range(1_000).join(
                runtime.broadcast_if_small(spark.range(100), max_bytes), "id"
            )
        )

    assert "BroadcastHashJoin" in explain_join(max_bytes=10_000)
    assert "Broadcast" not in explain_join(max_bytes=100)


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = runtime.materialize(spark.range(10))
    shared_folder = runtime.get_shared_folder(spark).removeprefix("file:")
    assert materialized_df.inputFiles() and all(
        shared_folder in path for path in materialized_df.inputFiles()
    )


def test_release_deletes_materialized_files(spark):
    materialized_df = runtime.materialize(spark.range(10))
    paths = [path.removeprefix("file://") for path in materialized_df.inputFiles()]
    assert all(map(os.path.exists, paths))
    runtime.release(materialized_df)
    assert not any(map(os.path.exists, paths))


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={runtime.SHARED_FOLDER_SETTING: "hdfs:///scratch/"}
    )
    assert runtime.get_shared_folder(configured_session) == "hdfs:///scratch"
    with pytest.raises(ValueError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_parallelism_ignores_low_core_count_during_cluster_startup():
    context = SimpleNamespace(master="yarn", defaultParallelism=2)
    assert (
        runtime.get_parallelism(SimpleNamespace(sparkContext=context, conf={})) == 200
    )


def test_json_reader_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['windrow'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(json_members.json_fields),
        check=True,
    )
