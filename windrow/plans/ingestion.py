"""Plans that decode stored topics into typed tables, quarantine bad records and export results as JSON."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when

from windrow.operators import decode
from windrow.operators.encode import TimestampFormat
from windrow.operators.offsets import find_blocked_partitions
from windrow.operators.results import RESULT_KEYS, window_results
from windrow.plans import data
from windrow.runtime import materialize, create_scratch_folder, run_concurrently
from windrow.sources import ingest
from windrow.sources.exports import export_results, read_export
from windrow.sources.redrive import QuarantineRedriver
from windrow.sources.tables import quarantine

logger = logging.getLogger("windrow")


def event_ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event log into a typed table, quarantining bad records, and return the table."""
    scratch_dir = create_scratch_folder(spark)
    event_table = ingest.event_table(spark, f"{scratch_dir}/events")
    records = data.read_records(spark, data_dir, "event_log", for_decoding=True)
    ingest.load_events(
        records, event_table, quarantine(spark, f"{scratch_dir}/quarantine")
    )
    return event_table.read().select(
        "partition_id", "msg_offset", "user_id", "event_time", "event_value"
    )


def event_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the event log's bad records and list each with its rejection reason and payload size."""
    quarantine_table = quarantine(spark, f"{create_scratch_folder(spark)}/quarantine")
    records = data.read_records(spark, data_dir, "event_log", for_decoding=True)
    quarantine_table.append(decode.filter_rejected(decode.decode_events(records)))
    return quarantine_table.read().selectExpr(
        "partition_id",
        "msg_offset",
        "reason",
        "BIGINT(coalesce(octet_length(payload), 0)) AS payload_bytes",
    )


def event_ingest_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a fail-fast load of the event log and report where a bad record blocks each partition."""
    records = data.read_records(spark, data_dir, "event_log", for_decoding=True)
    rejected_records = decode.filter_rejected(decode.decode_events(records))
    blocked_partitions = find_blocked_partitions(
        data.read_records(spark, data_dir, "event_log"), rejected_records
    )
    try:
        ingest.load_events_strictly(
            records, ingest.event_table(spark, f"{create_scratch_folder(spark)}/events")
        )
    except ingest.BadRecordError as error:
        logger.warning("the load was abandoned: %s", error)
        return blocked_partitions.withColumn("load_failed", lit(True))
    return blocked_partitions.withColumn("load_failed", lit(False))


def action_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user and action from each action log record, using defaults for missing fields."""
    actions = decode.extract_actions(
        data.read_records(spark, data_dir, "action_log", for_decoding=True)
    )
    return actions.select("partition_id", "msg_offset", "user_id", "action")


def result_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the result log into a typed table and list each rejected record with its reason and payload."""
    scratch_dir = create_scratch_folder(spark)
    quarantine_table = quarantine(spark, f"{scratch_dir}/quarantine")
    records = data.read_records(spark, data_dir, "result_log", for_decoding=True)
    ingest.load_results(
        records, ingest.result_table(spark, f"{scratch_dir}/results"), quarantine_table
    )
    return quarantine_table.read().select(
        "topic",
        "partition_id",
        "msg_offset",
        "reason",
        decode.payload_text().alias("payload_text"),
    )


def result_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive's window sums with ISO and epoch timestamps, then read both exports back and join them."""
    scratch_dir = create_scratch_folder(spark)
    results = materialize(window_results(data.read_archived_events(spark, data_dir)))
    run_concurrently(
        spark,
        lambda: export_results(results, f"{scratch_dir}/iso", TimestampFormat.ISO),
        lambda: export_results(results, f"{scratch_dir}/epoch", TimestampFormat.EPOCH),
    )
    iso_export = read_export(spark, f"{scratch_dir}/iso", TimestampFormat.ISO).alias(
        "iso"
    )
    epoch_export = read_export(
        spark, f"{scratch_dir}/epoch", TimestampFormat.EPOCH
    ).alias("epoch")
    matching_total = when(col("iso.total") == col("epoch.total"), col("iso.total"))
    return iso_export.join(epoch_export, RESULT_KEYS, "full").select(
        "window_type",
        col("result_key").alias("user_id"),
        col("iso.start_text").alias("start_iso"),
        col("iso.end_text").alias("end_iso"),
        col("epoch.start_text").alias("start_epoch"),
        col("epoch.end_text").alias("end_epoch"),
        matching_total.otherwise(
            raise_error("the two exports of a result differ")
        ).alias("total"),
    )


def quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the event log's bad records, republish the repairable ones, and list each record's outcome."""
    transport, scratch_dir = data.stage_logs(spark, data_dir)
    quarantine_table = quarantine(spark, f"{scratch_dir}/quarantine")
    redriver = QuarantineRedriver(transport, f"{scratch_dir}/redrive")
    records = data.read_records(spark, data_dir, "event_log", for_decoding=True)
    quarantine_table.append(decode.filter_rejected(decode.decode_events(records)))
    redriver.run(quarantine_table.read())
    outcomes = redriver.ledger(spark).read()
    return outcomes.select(
        "partition_id",
        "msg_offset",
        "recovered",
        "user_id",
        "event_time",
        "event_value",
    )
