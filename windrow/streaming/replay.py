"""Run-level lineage: maps each record in a job's folder topics to the run that wrote it."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.sources.folder import FolderTransport

_OFFSET_RANGE_SCHEMA = (
    "topic STRING, partition_id BIGINT, first_offset BIGINT, end_offset BIGINT"
)


def track_run_offsets(
    spark: SparkSession,
    transport: FolderTransport,
    topics: Sequence[str],
    runs: Iterable[tuple],
    schema: str,
) -> DataFrame:
    """Iterate over `runs`, which executes one run per step and yields its metadata as a tuple matching `schema`.

    Returns each run's metadata with the offset range it wrote to each partition of `topics`.
    """

    def get_end_offsets() -> dict[tuple[str, int], int]:
        return {
            (topic, partition_id): end
            for topic in topics
            for partition_id, end in enumerate(transport.end_offsets(spark, topic))
        }

    ranges, end_offsets = [], get_end_offsets()
    for run_metadata in runs:
        start_offsets, end_offsets = end_offsets, get_end_offsets()
        ranges += [
            (*run_metadata, *partition, start_offsets[partition], end)
            for partition, end in end_offsets.items()
        ]
    output_schema = StructType.fromDDL(f"{schema}, {_OFFSET_RANGE_SCHEMA}")
    return spark.createDataFrame(
        pa.Table.from_struct_array(
            pa.array(ranges, pa.struct(to_arrow_schema(output_schema)))
        )
    )


def with_run_metadata(records: DataFrame, run_offsets: DataFrame) -> DataFrame:
    """Join each output record to the `track_run_offsets` metadata of the run that wrote it."""
    return (
        records.join(broadcast(run_offsets), ["topic", "partition_id"])
        .where("msg_offset >= first_offset AND msg_offset < end_offset")
        .drop("first_offset", "end_offset")
    )
