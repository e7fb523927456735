"""Health checks for stored topics, their consumers and published results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import counters, offsets, results, topic_health
from windrow.plans import data

_INPUT_LOGS = ("event_log", "action_log")


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps, which indicate lost records, in the event, action, result and metric logs."""
    return offsets.find_offset_gaps(
        _union_logs(spark, data_dir, (*_INPUT_LOGS, "result_log", "metric_log"))
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag at every offset commit and flag rewinds."""
    return offsets.reader_lag(
        data.table(spark, data_dir, "offset_commits"),
        _union_logs(spark, data_dir, _INPUT_LOGS),
    )


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event topic's partition skew and the most frequent key in each partition."""
    return topic_health.partition_skew(data.read_records(spark, data_dir, "event_log"))


def resent_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily duplicate event counts and resend delays, to show how producer retries inflate the sums."""
    return topic_health.duplicate_message_stats(
        data.read_records(spark, data_dir, "event_log")
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON fields and types seen on the input topics each day, to detect producer schema drift."""
    return topic_health.schema_drift(
        _union_logs(spark, data_dir, _INPUT_LOGS, for_decoding=True)
    )


def result_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published results whose window type, length or alignment doesn't match their topic."""
    return results.find_shape_violations(data.read_valid_results(spark, data_dir))


def result_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the tumbling and sliding jobs on the windows they share."""
    return results.cross_check(data.read_valid_results(spark, data_dir))


def result_session_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published sessions, merging any that were split by late events."""
    return results.coalesce_sessions(data.read_valid_results(spark, data_dir))


def metric_counter_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly throughput from the published cumulative counters, and report resets caused by restarts."""
    return counters.hourly_throughput(
        data.read_records(spark, data_dir, "metric_log", for_decoding=True)
    )


def _union_logs(
    spark: SparkSession,
    data_dir: str,
    logs: tuple[str, ...],
    *,
    for_decoding: bool = False
) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            data.read_records(spark, data_dir, log, for_decoding=for_decoding)
            for log in logs
        ),
    )
