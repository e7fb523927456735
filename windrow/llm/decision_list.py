"""Decision lists learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994)."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]
# Scores candidate splits from cumulative counts of bad and covered examples. The last entry covers all examples.
_GainFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: `statistic > threshold` if `above`, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the predicate on either Spark columns or NumPy arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rejection rule that matches when all of its conditions are true."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics):
        return reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Build a single CASE expression that returns the first matching rule as a string, or null if none match."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def learn_rules(
    examples: Examples,
    is_bad: np.ndarray,
    *,
    min_precision: float = 0.75,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that match the bad examples by sequential covering. The examples must be in random order.

    Each iteration grows two candidates on two thirds of the uncovered examples, one by purity and one by information
    gain, and prunes them on the held-out third. A candidate qualifies if it covers at least `min_support` bad
    examples and reaches `min_precision` on both splits. The more precise qualifying candidate is appended to the
    list. Training stops when neither qualifies.
    """
    rules, uncovered = [], np.ones(len(is_bad), bool)
    is_holdout = np.arange(len(is_bad)) % 3 == 2

    def meets_thresholds(rule: Rule) -> bool:
        split_labels = [
            is_bad[uncovered & split & rule.holds(examples)]
            for split in (is_holdout, ~is_holdout)
        ]
        return sum(map(np.sum, split_labels)) >= min_support and all(
            labels.sum() >= min_precision * len(labels) for labels in split_labels
        )

    def estimate_precision(rule: Rule) -> float:
        labels = is_bad[uncovered & rule.holds(examples)]
        return _laplace_precision(labels.sum(), len(labels))

    while True:
        candidates = (
            _grow(examples, is_bad, uncovered & ~is_holdout, gain_fn)
            for gain_fn in (_purity_gain, _information_gain)
        )
        pruned_rules = (
            _prune_rule(conditions, examples, is_bad, uncovered & is_holdout)
            for conditions in candidates
            if conditions
        )
        if not (
            rule := max(
                filter(meets_thresholds, pruned_rules),
                key=estimate_precision,
                default=None,
            )
        ):
            return rules
        rules.append(rule)
        uncovered &= ~rule.holds(examples)


def _laplace_precision(n_bad, n_covered):
    """Return Laplace-smoothed precision, which favours higher coverage among rules with no false positives."""
    return (n_bad + 1) / (n_covered + 2)


def _purity_gain(n_bad: np.ndarray, n_covered: np.ndarray) -> np.ndarray:
    return _laplace_precision(n_bad, n_covered) - _laplace_precision(
        n_bad[-1], n_covered[-1]
    )


def _information_gain(n_bad: np.ndarray, n_covered: np.ndarray) -> np.ndarray:
    return n_bad * np.log2(
        np.maximum(n_bad, 1) / n_covered / (n_bad[-1] / n_covered[-1])
    )


def _grow(
    examples: Examples, is_bad: np.ndarray, covered: np.ndarray, gain_fn: _GainFunction
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until no false positives remain or no condition has positive gain."""
    conditions = []
    while 0 < is_bad[covered].sum() < covered.sum():
        candidates = [
            _best_threshold(statistic, above, values[covered], is_bad[covered], gain_fn)
            for statistic, values in examples.items()
            for above in (True, False)
        ]
        best_gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if best_gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return tuple(conditions)


def _best_threshold(
    statistic: str,
    above: bool,
    values: np.ndarray,
    is_bad: np.ndarray,
    gain_fn: _GainFunction,
) -> tuple[float, Condition]:
    """Evaluate the midpoints between consecutive distinct values and return the best gain and its condition."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    n_bad = np.cumsum(is_bad[order])
    gains = np.where(n_bad > 0, gain_fn(n_bad, np.arange(len(values)) + 1), 0)[:-1]
    gains[np.isclose(values[:-1], values[1:], rtol=1e-12, atol=0)] = 0
    best_index = np.argmax(gains)
    return gains[best_index], Condition(
        statistic, above, float(values[best_index : best_index + 2].mean())
    )


def _prune_rule(
    conditions: tuple[Condition, ...],
    examples: Examples,
    is_bad: np.ndarray,
    is_holdout: np.ndarray,
) -> Rule:
    """Prune a rule to the shortest prefix of `conditions` that minimizes errors on the holdout set."""

    def score_rule(rule: Rule) -> int:
        labels = is_bad[is_holdout & rule.holds(examples)]
        return 2 * labels.sum() - len(labels)

    return max(
        (Rule(conditions[:length]) for length in range(1, len(conditions) + 1)),
        key=score_rule,
    )
