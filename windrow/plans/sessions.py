"""Session reports over the event archive, and analyses for tuning the session gap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, struct

from windrow.models.gap_mixture import fit_gap_mixture
from windrow.models.session_segments import SessionSegments
from windrow.operators import session_reports
from windrow.operators.capped import sessions_with_cap
from windrow.operators.events import sum_and_count
from windrow.operators.windows import SESSION, aggregate_windows, with_bounds
from windrow.plans import data
from windrow.runtime import materialize, create_scratch_folder
from windrow.streaming.window_tables import AppendJob


def session_custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and compute each closed session's event count and mean, min, max, first and last value."""
    sortable_event = struct("event_ms", "record_id", "event_value")
    sessions = aggregate_windows(
        data.read_archive_stream(spark, data_dir),
        SESSION,
        [
            count("*").alias("event_count"),
            avg("event_value").alias("mean_value"),
            F.min("event_value").alias("min_value"),
            F.max("event_value").alias("max_value"),
            F.min(sortable_event)["event_value"].alias("opening_value"),
            F.max(sortable_event)["event_value"].alias("closing_value"),
        ],
    )
    scratch_dir = create_scratch_folder(spark)
    job = AppendJob(
        rows=sessions,
        checkpoint=f"{scratch_dir}/job",
        table_path=f"{scratch_dir}/sessions",
    )
    job.run(spark)
    return job.table(spark).read()


def event_session_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event with its session and position in it, to trace a session's result back to its events."""
    labelled_events = with_bounds(
        session_reports.label_events(data.read_archived_events(spark, data_dir))
    )
    return labelled_events.select(
        "record_id",
        "user_id",
        "session_number",
        "window_start",
        "window_end",
        "event_number",
        "gap_ms",
    )


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session starts, open sessions and peak concurrency per minute."""
    return session_reports.session_concurrency(
        data.read_archived_events(spark, data_dir)
    )


def session_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily engagement: sessions, users, new users, single-event share, session duration and value."""
    return session_reports.daily_engagement(
        data.read_archived_events(spark, data_dir, finite=True)
    ).select(
        "session_day",
        "session_count",
        "user_count",
        "new_users",
        "single_event_share",
        "median_active_ms",
        "p95_active_ms",
        "mean_total",
    )


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number and size of sessions for each candidate session gap."""
    return session_reports.sessions_by_gap(data.read_archived_events(spark, data_dir))


def capped_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sums over sessions capped at five minutes, so that continuously active users still get results."""
    return sessions_with_cap(
        data.read_archived_events(spark, data_dir), sum_and_count()
    ).selectExpr(
        "user_id",
        "timestamp_millis(first_ms) AS window_start",
        "timestamp_millis(last_ms) AS last_event_at",
        "total",
        "event_count",
        "continued",
    )


def session_gap_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model to all inter-event gaps to estimate the typical gap within and between sessions."""
    return fit_gap_mixture(data.read_archived_events(spark, data_dir))


def session_clusters(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster sessions into four segments by event count, duration and value, and save the model for new sessions."""
    profiles = session_reports.session_profiles(
        data.read_archived_events(spark, data_dir, finite=True)
    )
    sessions = materialize(
        with_bounds(profiles).selectExpr(
            "user_id",
            "window_start",
            "event_count",
            "active_ms",
            "total / event_count AS mean_value",
        )
    )
    model_path = model_path or f"{create_scratch_folder(spark)}/segments.json"
    SessionSegments.fit(sessions).save(spark, model_path)
    return sessions.withColumn(
        "cluster_id", SessionSegments.load(spark, model_path).segment()
    )
