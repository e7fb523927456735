"""Helpers for Spark sessions, scratch storage, and caching or materializing intermediate results."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

from windrow.sources.files import FileSystemClient

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES = 32 << 20

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_DEFAULT_SHUFFLE_PARTITIONS = 200
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized: WeakKeyDictionary[DataFrame, tuple[FileSystemClient, str]] = (
    WeakKeyDictionary()
)


def build_session(
    name: str = "windrow", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the library's jobs. Results never depend on these settings."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # A few concurrent jobs overflow the default codegen cache, which forces recompilation on every batch.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="windrow-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return _create_scratch(spark)[1]


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the number of cores.

    On a cluster the fallback is at least Spark's default partition count, as most executors may not have started yet.
    """
    if shuffle_partitions := spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None):
        return int(shuffle_partitions)
    cores = spark.sparkContext.defaultParallelism
    return cores if _is_local_mode(spark) else max(cores, _DEFAULT_SHUFFLE_PARTITIONS)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table on shared storage, so the result survives executor loss.

    Unlike a checkpoint, the table supports column pruning and predicate pushdown.
    Upstream shuffle files are cleaned up as soon as the write completes.
    """
    spark = rows.sparkSession
    fs, folder = _create_scratch(spark)
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(f"{folder}/rows")
    table = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _materialized[table] = fs, folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        fs, folder = _materialized.pop(table)
        fs.discard(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block, unless already cached. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def fits_broadcast(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether `rows`, serialized as JSON, fit in `max_bytes`. This evaluates the DataFrame an extra time."""
    return (
        rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= max_bytes


def broadcast_if_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast join if `fits_broadcast` is true, and a sort-merge join otherwise."""
    return rows.hint("broadcast" if fits_broadcast(rows, max_bytes) else "merge")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, and raise the first failure once all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def _create_scratch(spark: SparkSession) -> tuple[FileSystemClient, str]:
    parent = get_shared_folder(spark)
    fs = FileSystemClient(spark, parent)
    return fs, fs.new_temporary_folder(parent, prefix="windrow-")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless the session configures it explicitly."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
