"""Access to the tables in a data folder, each a Parquet file or directory named `<name>.parquet`.

event_log, action_log, result_log, metric_log   dumps of the event, text, result and metric topics
relay_log                                       a dump of an event topic with lagging partitions
offset_commits                                  offsets committed by consumer groups
event_archive                                   decoded events with arrival times
event_backfill                                  recovered events, by upload batch
event_outbox                                    events waiting to be published
events                                          site events with type and text fields
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, unix_millis

from windrow import schemas
from windrow.functions.instants import DAY_MS, floor_to
from windrow.operators import decode
from windrow.operators.events import filter_usable_events
from windrow.runtime import materialize, create_scratch_folder
from windrow.sources.dumps import DailyReplay, read_dump, stream_table
from windrow.sources.folder import FolderTransport

_SCHEMAS = {
    "offset_commits": schemas.OFFSET_COMMIT,
    "event_archive": schemas.ARCHIVED_EVENT,
    "event_backfill": schemas.UPLOADED_EVENT,
    "event_outbox": schemas.EVENT,
    "events": schemas.SITE_EVENT,
}
_TOPICS = {
    "event_log": [schemas.EVENT_TOPIC],
    "action_log": [schemas.TEXT_TOPIC],
    "result_log": list(schemas.RESULT_TOPICS.values()),
    "metric_log": [schemas.METRIC_TOPIC],
    "relay_log": [schemas.EVENT_TOPIC],
}
LOGS = tuple(_TOPICS)
TABLES = (*LOGS, *_SCHEMAS)


def path_of(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a typed table using its declared schema."""
    return spark.read.schema(_SCHEMAS[table_name]).parquet(
        path_of(data_dir, table_name)
    )


def read_records(
    spark: SparkSession, data_dir: str, log: str, *, for_decoding: bool = False
) -> DataFrame:
    """Read the records of a topic dump. Set `for_decoding` if every payload will be parsed."""
    return read_dump(spark, path_of(data_dir, log), for_decoding=for_decoding)


def read_archived_events(
    spark: SparkSession, data_dir: str, *, finite: bool = False
) -> DataFrame:
    """Read the event archive and apply `filter_usable_events`."""
    return filter_usable_events(table(spark, data_dir, "event_archive"), finite=finite)


def read_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event archive as a stream of usable events with finite values."""
    archive = stream_table(
        spark, path_of(data_dir, "event_archive"), schemas.ARCHIVED_EVENT
    )
    return filter_usable_events(archive, finite=True)


def read_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the actions of known users, materialized so that they are decoded only once."""
    return materialize(
        decode.extract_user_actions(
            read_records(spark, data_dir, "action_log", for_decoding=True)
        )
    )


def read_valid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the result log and return its valid records."""
    return decode.filter_valid(
        decode.decode_results(
            read_records(spark, data_dir, "result_log", for_decoding=True)
        )
    )


def last_day_ms(spark: SparkSession, data_dir: str, log: str) -> int:
    """Return the start of the log's last UTC arrival day (the model holdout) in epoch ms, or 0 for an empty log."""
    return (
        read_records(spark, data_dir, log)
        .agg(floor_to(unix_millis(F.max("arrived_at")), DAY_MS))
        .first()[0]
        or 0
    )


def stage_logs(
    spark: SparkSession, data_dir: str, *logs: str
) -> tuple[FolderTransport, str]:
    """Return a transport that reads the given logs in place as topics, along with its new scratch folder."""
    scratch_dir = create_scratch_folder(spark)
    dump_paths = {
        topic: path_of(data_dir, log) for log in logs for topic in _TOPICS[log]
    }
    return FolderTransport(f"{scratch_dir}/topics", dump_paths), scratch_dir


def partition_ids(spark: SparkSession, data_dir: str, log: str) -> list[int]:
    """Return the partition IDs of a topic dump in ascending order."""
    return sorted(
        read_records(spark, data_dir, log).agg(collect_set("partition_id")).first()[0]
    )


def stage_logs_by_day(
    spark: SparkSession, data_dir: str, log: str, read_at: Column | str = "arrived_at"
) -> tuple[FolderTransport, str, DailyReplay]:
    """Stage a log like `stage_logs`, but with empty partitions that the returned replay fills one day at a time."""
    scratch_dir = create_scratch_folder(spark)
    replay = DailyReplay(
        spark, path_of(data_dir, log), f"{scratch_dir}/replay", read_at
    )
    partitions = dict.fromkeys(_TOPICS[log], partition_ids(spark, data_dir, log))
    return (
        FolderTransport(
            f"{scratch_dir}/topics",
            dict.fromkeys(_TOPICS[log], replay.inbox),
            partitions,
        ),
        scratch_dir,
        replay,
    )
