"""Predict a user's next action from their last two actions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from windrow.operators.actions import with_adjacent_actions
from windrow.operators.skew import lookup_join
from windrow.operators.windows import SESSION, Session
from windrow.runtime import materialize
from windrow.schemas import UNKNOWN

_RULE_SCHEMA = "previous_action STRING, action STRING, predicted_action STRING"

# Standard deviations by which a two-action context's top successor must outnumber the default to override it.
_MIN_MARGIN = 3


def build_examples(actions: DataFrame, window: Session = SESSION) -> DataFrame:
    """Return records that have a successor in their session, with `previous_action`, `next_action` and `next_ms`."""
    return (
        with_adjacent_actions(actions, window)
        .filter("next IS NOT NULL")
        .selectExpr(
            "partition_id",
            "msg_offset",
            "previous.action AS previous_action",
            "action",
            "next.action AS next_action",
            "next.arrived_ms AS next_ms",
        )
    )


@dataclass(frozen=True)
class NextActionModel:
    """Next-action prediction rules, stored as a DataFrame because action cardinality is unbounded.

    A rule with a null `previous_action` is the default prediction for its action. The others are overrides.
    """

    rules: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "NextActionModel":
        """Fit the rules on rows from `build_examples`. Ties go to the lexicographically smallest next action."""
        counts = materialize(
            examples.groupBy("previous_action", "action", "next_action").count()
        )
        most_frequent = expr("min(struct(-count, next_action)).next_action")
        default_rules = (
            counts.groupBy("action", "next_action")
            .agg(F.sum("count").alias("count"))
            .groupBy("action")
            .agg(most_frequent.alias("predicted_action"))
        )
        override_rules = (
            counts.filter("previous_action IS NOT NULL")
            .join(
                default_rules.withColumnRenamed("predicted_action", "usual"), "action"
            )
            .groupBy("previous_action", "action")
            .agg(
                most_frequent.alias("predicted_action"),
                expr("max(count) AS hits"),
                expr("sum(IF(next_action = usual, count, 0)) AS usual_hits"),
            )
            .filter(f"hits - usual_hits > {_MIN_MARGIN} * sqrt(hits + usual_hits)")
            .drop("hits", "usual_hits")
        )
        return cls(override_rules.unionByName(default_rules, allowMissingColumns=True))

    def save(self, path: str) -> None:
        """Write the rules as Parquet to a new folder."""
        self.rules.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NextActionModel":
        """Load a model written by `save`."""
        return cls(spark.read.schema(_RULE_SCHEMA).parquet(path))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add `predicted_action`, falling back to 'unknown' for actions not seen in training."""
        is_default = col("previous_action").isNull()
        default_rules = self.rules.filter(is_default).select(
            "action", col("predicted_action").alias("usual")
        )
        prediction = coalesce("predicted_action", "usual", lit(UNKNOWN))
        with_overrides = lookup_join(
            examples,
            self.rules.filter(~is_default),
            ["previous_action", "action"],
            "left",
        )
        with_defaults = lookup_join(with_overrides, default_rules, "action", "left")
        return with_defaults.select(
            *examples.columns, prediction.alias("predicted_action")
        )
