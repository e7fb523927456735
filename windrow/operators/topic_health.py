"""Topic health reports: partition skew, duplicate messages and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    lit,
    octet_length,
    reverse,
    sha2,
    struct,
    unhex,
    unix_millis,
    when,
)

from windrow.functions.barrier import pushdown_barrier
from windrow.functions.instants import utc_date
from windrow.functions.json_members import JsonType, json_layout
from windrow.operators.decode import payload_text
from windrow.runtime import materialize


def partition_skew(records: DataFrame) -> DataFrame:
    """Report each partition's load relative to the mean, key count, shared key count and most frequent key."""
    key_stats = records.groupBy("partition_id", "msg_key").agg(
        count("*").alias("records"),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("bytes"),
    )
    is_keyed = col("msg_key").isNotNull()
    count_desc_order = struct((-col("records")).alias("negated_records"), "msg_key")
    partition_stats = materialize(
        key_stats.withColumn("homes", count("*").over(Window.partitionBy("msg_key")))
        .groupBy("partition_id")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("bytes").alias("payload_bytes"),
            F.sum(when(is_keyed, 0).otherwise(col("records"))).alias("unkeyed_records"),
            count("msg_key").alias("key_count"),
            count_if(is_keyed & (col("homes") > 1)).alias("shared_keys"),
            F.min(when(is_keyed, count_desc_order)).alias("top"),
        )
    )
    mean_load = partition_stats.agg(avg("record_count")).scalar()
    return partition_stats.withColumns(
        {
            "top_key": col("top.msg_key"),
            "top_key_records": coalesce(-col("top.negated_records"), lit(0)),
            "load_ratio": col("record_count") / mean_load,
        }
    ).drop("top")


def duplicate_message_stats(records: DataFrame) -> DataFrame:
    """Report resent messages, duplicate counts and resend lag by UTC date of first arrival.

    A message is identified by its key and non-empty payload. Each task pre-aggregates its duplicates, and the
    payload's digest is shuffled instead of the payload itself.
    """
    digest = unhex(sha2("payload", 256)).alias("digest")
    arrived_ms = unix_millis("arrived_at")
    messages = (
        records.filter(octet_length("payload") > 0)
        .groupBy("msg_key", digest)
        .agg(
            count("*").alias("copies"),
            F.min(arrived_ms).alias("first_ms"),
            F.max(arrived_ms).alias("last_ms"),
        )
    )
    lag_ms = when(col("copies") > 1, col("last_ms") - col("first_ms"))
    return messages.groupBy(utc_date("first_ms").alias("arrival_day")).agg(
        count("*").alias("message_count"),
        count(lag_ms).alias("resent_messages"),
        F.sum(col("copies") - 1).alias("extra_copies"),
        avg(lag_ms).alias("mean_lag_ms"),
        F.max(lag_ms).alias("max_lag_ms"),
    )


def schema_drift(records: DataFrame) -> DataFrame:
    """Count JSON objects per topic, day, top-level field and type, with the day each field and type first appeared.

    Payloads are grouped by layout first, so fields are exploded only once per distinct layout and day.
    """
    group_keys = ["topic", "arrival_day"]
    layout_counts = materialize(
        records.select(
            "topic",
            utc_date(unix_millis("arrived_at")).alias("arrival_day"),
            pushdown_barrier(layout=json_layout(payload_text())),
        )
        .filter("layout IS NOT NULL")
        .groupBy(*group_keys, "layout")
        .agg(count("*").alias("records"))
    )
    reversed_layout = reverse("layout")
    last_type = element_at(
        reversed_layout["type"],
        array_position(reversed_layout["name"], col("field_name")).cast("int"),
    )
    type_name = lit([json_type.name.lower() for json_type in JsonType])[last_type]
    field_counts = (
        layout_counts.withColumn("field_name", explode(array_distinct("layout.name")))
        .groupBy(*group_keys, "field_name", type_name.alias("json_type"))
        .agg(F.sum("records").alias("record_count"))
    )
    daily_counts = layout_counts.groupBy(*group_keys).agg(
        F.sum("records").alias("day_records")
    )
    return field_counts.join(daily_counts, group_keys).select(
        *field_counts.columns,
        (col("record_count") / col("day_records")).alias("share"),
        F.min("arrival_day")
        .over(Window.partitionBy("topic", "field_name", "json_type"))
        .alias("first_day"),
    )
