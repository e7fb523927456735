"""User behavior reports and predictions based on the action log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from windrow.models.conversion import compute_goal_probabilities
from windrow.models.next_action import NextActionModel, build_examples
from windrow.operators import actions
from windrow.operators.decode import extract_actions
from windrow.plans import data
from windrow.runtime import materialize, create_scratch_folder
from windrow.streaming.attribution import AttributionJob
from windrow.streaming.carts import AbandonedCartsJob


def action_mix_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each action's record count, distinct users and share of records per 10-second window."""
    return actions.action_distribution(
        extract_actions(
            data.read_records(spark, data_dir, "action_log", for_decoding=True)
        )
    )


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive actions within sessions, with their probability and mean time gap."""
    return actions.count_transitions(data.read_user_actions(spark, data_dir)).select(
        "from_action",
        "to_action",
        "transition_count",
        "user_count",
        "probability",
        "mean_gap_ms",
    )


def action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel of sessions that reach view, cart, checkout and payment, in that order."""
    return actions.shopping_funnel(data.read_user_actions(spark, data_dir))


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the action log and emit an alert for each session that times out with an unpaid cart."""
    transport, scratch_dir = data.stage_logs(spark, data_dir, "action_log")
    job = AbandonedCartsJob(
        transport=transport,
        checkpoint=f"{scratch_dir}/job",
        table_path=f"{scratch_dir}/alerts",
    )
    job.drain(spark)
    return job.table(spark).read()


def stream_action_event_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both input logs and attribute each event to its user's latest action in the preceding 30 seconds."""
    transport, scratch_dir = data.stage_logs(spark, data_dir, "event_log", "action_log")
    job = AttributionJob(
        transport=transport,
        checkpoint=f"{scratch_dir}/job",
        table_path=f"{scratch_dir}/attributed",
    )
    job.drain(spark)
    return job.table(spark).read()


def action_payment_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each action leads to a payment before the session ends."""
    return compute_goal_probabilities(
        data.read_user_actions(spark, data_dir)
    ).withColumnRenamed("probability", "pay_probability")


def next_action_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a next-action model, holding out the last day, and return predictions for that day."""
    examples = materialize(build_examples(data.read_user_actions(spark, data_dir)))
    is_held_out = col("next_ms") >= data.last_day_ms(spark, data_dir, "action_log")
    model_path = model_path or f"{create_scratch_folder(spark)}/model"
    NextActionModel.fit(examples.filter(~is_held_out)).save(model_path)
    predictions = NextActionModel.load(spark, model_path).predict(
        examples.filter(is_held_out)
    )
    return predictions.select(
        "partition_id", "msg_offset", "action", "next_action", "predicted_action"
    )
