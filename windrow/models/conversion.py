"""Markov chain model of each action's probability of reaching a goal action before the session ends.

The probabilities are solved by fixed-point iteration, where each step is a join and an aggregation. Each iteration
runs several steps in one job, and the next starts from the linear combination of their results that minimizes the
residual (Anderson acceleration). Only a small Gram matrix is collected, regardless of the number of actions.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from windrow.operators.actions import PAY, with_adjacent_actions
from windrow.operators.windows import SESSION, Session
from windrow.runtime import materialize, release

# Convergence threshold on the largest change in any probability between consecutive steps.
TOLERANCE = 1e-12

_STEPS_PER_ITERATION = 8


def compute_goal_probabilities(
    actions: DataFrame, goal: str = PAY, window: Session = SESSION
) -> DataFrame:
    """Return each action's `record_count` and `probability` of reaching `goal`.

    `actions` should be materialized rows from `extract_user_actions`. Every observed session ends, so the chain
    is absorbing and the solution is unique.
    """
    transitions = materialize(_transition_probabilities(actions, goal, window))
    estimates = materialize(
        _propagate_estimates(
            transitions,
            transitions.filter("action = successor").selectExpr(
                "action", "reward AS step_0"
            ),
        )
    )
    residuals = [
        col(f"step_{step + 1}") - col(f"step_{step}")
        for step in range(_STEPS_PER_ITERATION)
    ]
    # A step never increases the error weighted by record count, so extrapolation is no worse than the last step.
    directions = [
        residuals[-1],
        *(residual - residuals[-1] for residual in residuals[:-1]),
    ]
    gram_exprs = [
        array(*(F.sum(col("record_count") * u * v) for v in directions))
        for u in directions
    ]
    while (estimates.agg(F.max(F.abs(residuals[-1]))).first()[0] or 0) > TOLERANCE:
        weights = _extrapolation_weights(np.array(estimates.agg(*gram_exprs).first()))
        extrapolated = sum(
            col(f"step_{step + 1}") * weight for step, weight in enumerate(weights)
        )
        estimates, prev_estimates = (
            materialize(
                _propagate_estimates(
                    transitions,
                    estimates.select("action", extrapolated.alias("step_0")),
                )
            ),
            estimates,
        )
        release(prev_estimates)
    release(transitions)
    return estimates.selectExpr(
        "action",
        "record_count",
        f"least(greatest(step_{_STEPS_PER_ITERATION}, 0), 1) AS probability",
    )


def _transition_probabilities(
    actions: DataFrame, goal: str, window: Session
) -> DataFrame:
    """Return the transition probability (`chance`) per action and `successor`, plus a zero-probability self-loop.

    Self-transitions only delay the outcome, so they are excluded and the remaining probabilities are renormalized.
    """
    pair_counts = materialize(
        with_adjacent_actions(actions, window)
        .groupBy("action", expr("next.action AS successor"))
        .count()
    )
    states = pair_counts.groupBy("action").agg(
        F.sum("count").alias("record_count"),
        expr("sum(count) FILTER (WHERE NOT action <=> successor) AS leaving"),
    )
    outgoing = pair_counts.filter(
        (col("action") != goal) & (col("action") != col("successor"))
    ).join(states, "action")
    return (
        outgoing.selectExpr(
            "action", "record_count", "successor", "count / leaving AS chance"
        )
        .union(states.selectExpr("action", "record_count", "action", "0D"))
        .withColumn("reward", (col("action") == goal).cast("double"))
    )


def _propagate_estimates(transitions: DataFrame, estimates: DataFrame) -> DataFrame:
    """Run one iteration from each action's `step_0` estimate, adding a `step_<n>` column for each step."""
    for completed_steps in range(_STEPS_PER_ITERATION):
        step_exprs = [
            f"max(reward) + sum(chance * step_{step}) AS step_{step + 1}"
            for step in range(completed_steps + 1)
        ]
        estimates = (
            transitions.join(
                estimates.drop("record_count").withColumnRenamed("action", "successor"),
                "successor",
            )
            .groupBy("action", "record_count")
            .agg(
                expr("max(step_0) FILTER (WHERE action = successor) AS step_0"),
                *map(expr, step_exprs),
            )
        )
    return estimates


def _extrapolation_weights(gram: np.ndarray) -> list[float]:
    """Solve for the Anderson weights, which sum to one and minimize the norm of the combined residual."""
    scale = np.sqrt(gram.diagonal()[1:]).clip(min=TOLERANCE**2)
    weights = (
        np.linalg.lstsq(
            gram[1:, 1:] / np.outer(scale, scale), -gram[0, 1:] / scale, 1e-13
        )[0]
        / scale
    )
    return [*weights.tolist(), float(1 - weights.sum())]
