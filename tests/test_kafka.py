"""Test the Kafka transport's connector options and row conversion. No connector or broker is required."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from tests.support import create_df, collect_sorted
from windrow import schemas
from windrow.sources.kafka import KafkaTransport, as_records
from windrow.sources.transport import StartPosition

# The broker address is a test placeholder.
TRANSPORT = KafkaTransport(
    "broker.invalid:9092",
    client={"security.protocol": "SSL"},
    reader={"minPartitions": "64"},
)


def test_reader_options(spark):
    assert TRANSPORT.read_options(spark, ["a", "b"], StartPosition.LATEST) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "groupIdPrefix": "windrow",
        "minPartitions": "64",
    }


def test_max_offsets_per_trigger_can_only_be_set_via_batch_limit(spark):
    options = replace(TRANSPORT, batch_limit=500).read_options(
        spark, ["a"], StartPosition.EARLIEST
    )
    assert options["maxOffsetsPerTrigger"] == "500"
    with pytest.raises(ValueError, match="batch_limit"):
        replace(TRANSPORT, reader={"maxOffsetsPerTrigger": "500"})


def test_partitions_without_start_offset_default_to_earliest(spark, monkeypatch):
    monkeypatch.setattr(
        KafkaTransport, "partitions", lambda self, spark, topics: {"a": 3}
    )
    offsets_df = create_df(
        spark, [("a", 1, 5_000_000_000), ("other", 0, 7)], schemas.START_OFFSET
    )
    offsets_json = TRANSPORT.read_options(spark, ["a"], offsets_df)["startingOffsets"]
    assert json.loads(offsets_json) == {"a": {"0": -2, "1": 5_000_000_000, "2": -2}}


def test_writer_options_require_acks_all():
    assert TRANSPORT.write_options("a") == {
        "kafka.acks": "all",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
        "topic": "a",
    }


def test_converts_connector_rows_to_records(spark):
    schema = """key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
        timestamp TIMESTAMP, timestampType INT"""
    records_df = as_records(
        create_df(spark, [("é".encode(), b"\xff", "a", 1, 2, 3, 0)], schema)
    )
    assert records_df.schema == StructType.fromDDL(schemas.RECORD)
    assert collect_sorted(records_df) == [("a", 1, 2, 3, "é", b"\xff")]
