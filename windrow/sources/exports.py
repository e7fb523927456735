"""Write and read window results as JSON Lines, with ISO or epoch-second timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds

from windrow.operators.encode import TimestampFormat, result_json

# Window bounds are read as strings in both formats, so Spark preserves numeric values exactly as written.
_EXPORT_SCHEMA = (
    "key STRING, value DOUBLE, windowStart STRING, windowEnd STRING, windowType STRING"
)


def export_results(
    results: DataFrame, folder: str, timestamp_format: TimestampFormat
) -> None:
    """Write one JSON object per `schemas.WINDOW_RESULT` row to a folder that must not exist yet."""
    results.select(result_json(timestamp_format)).write.text(folder)


def read_export(
    spark: SparkSession, folder: str, timestamp_format: TimestampFormat
) -> DataFrame:
    """Read exported results, keeping the raw window bounds in `start_text` and `end_text`."""

    def parse_timestamp(column: str) -> Column:
        if timestamp_format is TimestampFormat.ISO:
            return col(column).cast("timestamp")
        return timestamp_seconds(col(column).cast("decimal(18, 6)"))

    return (
        spark.read.schema(_EXPORT_SCHEMA)
        .json(folder, mode="FAILFAST")
        .select(
            col("windowType").alias("window_type"),
            col("key").alias("result_key"),
            parse_timestamp("windowStart").alias("window_start"),
            parse_timestamp("windowEnd").alias("window_end"),
            col("value").alias("total"),
            col("windowStart").alias("start_text"),
            col("windowEnd").alias("end_text"),
        )
    )
