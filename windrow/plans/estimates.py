"""Estimates for dashboards and capacity planning: active users, alert thresholds, heavy hitters and traffic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis

from windrow.models.traffic import TrafficModel, build_minute_features
from windrow.operators import sketches
from windrow.operators.events import sum_and_count
from windrow.operators.windows import TUMBLING, Sliding, measure_windows
from windrow.plans import data
from windrow.runtime import materialize, create_scratch_folder
from windrow.sources.tables import AppendTable, empty_dataframe
from windrow.streaming.heavy_keys import HeavyKeysJob
from windrow.streaming.window_tables import AppendJob


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and estimate active users in one-hour windows that slide every five minutes."""
    window = Sliding(timedelta(hours=1), timedelta(minutes=5))
    estimates = sketches.active_users(data.read_archive_stream(spark, data_dir), window)
    scratch_dir = create_scratch_folder(spark)
    job = AppendJob(
        rows=estimates,
        checkpoint=f"{scratch_dir}/job",
        table_path=f"{scratch_dir}/active_users",
    )
    job.run(spark)
    return job.table(spark).read()


def approx_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly user sketches and estimate distinct users per hour, day and week from the sketches alone."""
    sketch_table = AppendTable(
        spark,
        f"{create_scratch_folder(spark)}/summaries",
        sketches.HOURLY_SKETCH_SCHEMA,
    )
    sketch_table.append(
        sketches.build_hourly_sketches(data.read_archived_events(spark, data_dir))
    )
    return sketches.estimate_users_by_period(sketch_table.read())


def approx_window_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly p50, p95 and p99 of per-user 10-second sums, for setting alert thresholds."""
    sums = measure_windows(
        data.read_archived_events(spark, data_dir, finite=True),
        TUMBLING,
        sum_and_count(),
    )
    return sketches.hourly_quantiles(sums, {"p50": 0.5, "p95": 0.95, "p99": 0.99})


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and find heavy hitters (keys with at least 0.2% of a day's records) in fixed memory."""
    transport, scratch_dir = data.stage_logs(spark, data_dir, "event_log")
    job = HeavyKeysJob(
        transport=transport,
        checkpoint=f"{scratch_dir}/job",
        table_path=f"{scratch_dir}/heavy_keys",
    )
    job.run(spark)
    return job.table(spark).read()


def traffic_forecast(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit a traffic model on the event log, holding out the last day, and forecast each minute of that day."""
    features = materialize(
        build_minute_features(data.read_records(spark, data_dir, "event_log"))
    )
    is_held_out = col("span_start") >= data.last_day_ms(spark, data_dir, "event_log")
    model = TrafficModel.fit(features.filter(~is_held_out))
    if model is None:
        return empty_dataframe(
            spark, "minute_start TIMESTAMP, actual_count BIGINT, forecast DOUBLE"
        )
    model_path = model_path or f"{create_scratch_folder(spark)}/traffic.json"
    model.save(spark, model_path)
    return features.filter(is_held_out).select(
        timestamp_millis("span_start").alias("minute_start"),
        col("event_count").alias("actual_count"),
        TrafficModel.load(spark, model_path).forecast().alias("forecast"),
    )
