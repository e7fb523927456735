"""Helpers for building small test inputs and comparing results with SQL or brute-force references."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow import schemas
from windrow.operators.events import filter_usable_events
from windrow.plans import data
from windrow.runtime import materialize
from windrow.sources.commits import Batch
from windrow.sources.folder import FolderTransport
from windrow.sources.logs import Sink
from windrow.streaming.job import Running


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples. Timestamps are given as epoch microseconds."""
    # Materialize first; otherwise Spark evaluates simple expressions during planning and never exercises their runtime code.
    return materialize(
        spark.createDataFrame(
            create_arrow_table(rows, schema), StructType.fromDDL(schema)
        )
    )


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )


def events(spark: SparkSession, rows: Iterable[tuple[str, int, float]]) -> DataFrame:
    """Create usable events from (user, timestamp_ms, value) tuples, using the row index as `record_id`."""
    event_rows = [
        (index, user, timestamp_ms * 1000, float(value))
        for index, (user, timestamp_ms, value) in enumerate(rows)
    ]
    return filter_usable_events(
        create_df(spark, event_rows, f"record_id BIGINT, {schemas.EVENT}")
    )


def create_records_df(
    spark: SparkSession, payloads: Iterable[str | bytes | None]
) -> DataFrame:
    """Create one record per payload, using its index as the offset."""
    rows = [
        ("topic", 0, offset, 0, None, as_bytes(payload))
        for offset, payload in enumerate(payloads)
    ]
    return create_df(spark, rows, schemas.RECORD)


def as_bytes(payload: str | bytes | None) -> bytes | None:
    return payload.encode() if isinstance(payload, str) else payload


def event_payload(user: str, timestamp_ms: int, value: float) -> str:
    return f'{{"id":{json.dumps(user)},"timestamp":{timestamp_ms}e-3,"value":{value}}}'


class FakeInputTopics:
    """File-backed input topics that tests populate with explicit arrival times."""

    def __init__(self, folder: Path, partitions: Sequence[int] = (0,)):
        self._folders = {
            topic: folder / "inbox" / topic
            for topic in (schemas.EVENT_TOPIC, schemas.TEXT_TOPIC)
        }
        self._next_offset = dict.fromkeys(self._folders, 0)
        for path in self._folders.values():
            path.mkdir(parents=True)
        dump_paths = {topic: str(path) for topic, path in self._folders.items()}
        self.transport = FolderTransport(
            str(folder / "topics"), dump_paths, dict.fromkeys(dump_paths, partitions)
        )

    def deliver(
        self,
        topic: str,
        messages: Sequence[tuple[int, str | bytes | None]],
        partition: int = 0,
    ) -> None:
        """Append one record to the topic for each (arrival_ms, payload) pair."""
        start_offset = self._next_offset[topic]
        rows = [
            (topic, partition, offset, arrival_ms * 1000, None, as_bytes(payload))
            for offset, (arrival_ms, payload) in enumerate(messages, start_offset)
        ]
        staging_path = self._folders[topic] / "_incoming"
        pq.write_table(create_arrow_table(rows, schemas.RECORD), staging_path)
        staging_path.rename(staging_path.with_name(f"{start_offset}.parquet"))
        self._next_offset[topic] += len(rows)


def records_read(run: Running) -> int:
    """Return the total input row count across all queries. Uses `recentProgress`, so only suits short runs."""
    return sum(
        progress.numInputRows
        for query in run.queries
        for progress in query.recentProgress
    )


def fail_after_write(sink: Sink) -> Sink:
    """Wrap a sink so that it fails after writing, before Spark can commit the micro-batch."""

    def write_then_fail(df: DataFrame, batch: Batch) -> None:
        sink(df, batch)
        raise OSError("power cut")

    return write_then_fail


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return _sort_rows(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring row order and small floating-point differences."""
    if isinstance(expected, pa.Table):
        assert list(actual.schema.names) == expected.schema.names
    actual_rows = collect_sorted(actual)
    expected_rows = (
        collect_sorted(expected)
        if isinstance(expected, pa.Table)
        else _sort_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in data.TABLES:
        path = Path(data.path_of(data_dir, name))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float columns first so that floating-point error can't change the order."""

    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            (value is not None, type(value).__name__, value)
            for value in row
            if not isinstance(value, float)
        ]
        return non_float_keys, [
            (math.isnan(value), value) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)
