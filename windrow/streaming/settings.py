"""Default Spark configuration for streaming queries. Values already set on the session take precedence."""

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from windrow.runtime import get_parallelism
from windrow.sources.files import FileSystemClient

_CLASSES = "org.apache.spark.sql.execution.streaming"

DEFAULTS = {
    # Keep state off-heap, checkpoint only the changelog, and skip the per-row lookup needed to track row counts.
    "spark.sql.streaming.stateStore.providerClass": f"{_CLASSES}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a hot key's sessions within each task before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Let AQE split skewed joins and coalesce small partitions even in plans that a sink caches.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# On a local filesystem, Spark's default checkpoint file manager spawns several processes per rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
}

_lock = threading.Lock()


@contextmanager
def stream_settings(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Apply the defaults within a `with` block. Queries started inside it keep their own copy of the configuration."""
    defaults = {**DEFAULTS, "spark.sql.shuffle.partitions": str(get_parallelism(spark))}
    if FileSystemClient(spark, checkpoint).is_local:
        defaults |= _LOCAL_DISK_DEFAULTS
    with _lock, ExitStack() as cleanup:
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                cleanup.callback(spark.conf.unset, key)
        yield
