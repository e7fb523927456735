"""Read topic dumps (Parquet files or folders of records) in place, or replay them one day at a time."""

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, unix_date, unix_millis

from windrow import schemas
from windrow.functions.instants import utc_date
from windrow.sources.files import FileSystemClient

# Below this size, decoding a dump in a single task is faster than repartitioning it.
_MIN_REPARTITION_BYTES = 512 << 10
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20
_OFFSETS_PER_BLOCK = 256


def read_dump(
    spark: SparkSession, path: str, *, for_decoding: bool = False
) -> DataFrame:
    """Read a dump's records. With `for_decoding`, repartition them if the files have too few splits for the cores."""
    records = (
        spark.read.schema(schemas.RECORD)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )
    return _repartition_if_needed(records, path) if for_decoding else records


def stream_dump(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a dump's records as a stream."""
    return _repartition_if_needed(
        stream_table(spark, path, schemas.RECORD, files_per_batch), path
    )


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or folder. The path must exist, so that a typo isn't mistaken for an idle source."""
    if not FileSystemClient(spark, path).exists(path):
        raise FileNotFoundError(path)
    # The file source rejects a path to a single file, but accepts a glob pattern that matches one.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return stream_files(
        spark, f"{parent}{separator}{{{name}}}", schema, files_per_batch
    )


def stream_files(
    spark: SparkSession, pattern: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from the paths matching a glob pattern, including files added later."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(pattern)
    )


class DailyReplay:
    """Replays a dump's records into the `inbox` folder, one UTC day of `read_at` at a time."""

    def __init__(
        self,
        spark: SparkSession,
        dump: str,
        folder: str,
        read_at: Column | str = "arrived_at",
    ):
        self.inbox = f"{folder}/inbox"
        self._held = f"{folder}/held"
        self._files = FileSystemClient(spark, folder)
        day = unix_date(utc_date(unix_millis(read_at)))
        read_dump(spark, dump, for_decoding=True).withColumn(
            "day", day
        ).write.partitionBy("day").parquet(self._held)
        self._files.make_folder(self.inbox)
        self._waiting = sorted(
            int(name.partition("=")[2])
            for name in self._files.names(f"{self._held}/day=*")
        )

    def deliveries(self) -> Iterator[date]:
        """On each iteration, move the next day's partition into the inbox and yield its date."""
        while self._waiting:
            day = self._waiting.pop(0)
            self._files.move(f"{self._held}/day={day}", f"{self.inbox}/day{day}")
            yield date(1970, 1, 1) + timedelta(days=day)

    def deliver_next(self) -> None:
        """Replay the next day, if any remain."""
        next(self.deliveries(), None)

    def deliver_rest(self) -> None:
        """Replay all remaining days."""
        while self._waiting:
            self.deliver_next()


def _repartition_if_needed(records: DataFrame, path: str) -> DataFrame:
    """Repartition a dump whose scan would leave most cores idle, since a row group can't be split across tasks."""
    cores = records.sparkSession.sparkContext.defaultParallelism
    scan_tasks = total_bytes = 0
    for row_groups, file_size in FileSystemClient(
        records.sparkSession, path
    ).parquet_extents(path):
        scan_tasks += min(row_groups, file_size // _MIN_SPLIT_BYTES + 1)
        total_bytes += file_size
        if scan_tasks >= cores // 2:
            return records
    if total_bytes < _MIN_REPARTITION_BYTES:
        return records
    return records.repartition(
        cores, "partition_id", expr(f"msg_offset DIV {_OFFSETS_PER_BLOCK}")
    )
