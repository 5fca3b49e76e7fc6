"""Decision lists of threshold conjunctions, learned by sequential covering.

Each rule is grown on two thirds of the examples that no earlier rule covers, pruned on the other third, and kept if
it meets the precision threshold (Cohen, "Fast effective rule induction", 1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self, features: Features) -> np.ndarray:
        return (features[self.feature] > self.threshold) == self.above


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string form is a valid Spark SQL predicate."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def covers(self, features: Features) -> np.ndarray:
        return np.logical_and.reduce(
            [condition.holds(features) for condition in self.conditions]
        )


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression over the feature columns that returns the first matching rule's text, or null."""
    if not rules:
        return lit(None).cast("string")
    return expr(
        "CASE " + " ".join(f"WHEN {rule} THEN '{rule}'" for rule in rules) + " END"
    )


def learn_rules(
    features: Features,
    is_target: np.ndarray,
    min_precision: float = 0.8,
    min_covered: int = 2,
    seed: int = 0,
) -> list[Rule]:
    """Learn an ordered list of rules for the target class. Examples that match no rule belong to the other class.

    Learning stops at the first rule that covers fewer than ``min_covered`` new targets, or whose precision on the
    held-out examples is below ``min_precision``. Returns no rules if all examples belong to one class.
    """
    rng = np.random.default_rng(seed)
    rules = []
    uncovered = np.ones(len(is_target), bool)
    while (uncovered & is_target).sum() >= min_covered:
        pruning_mask = np.zeros_like(uncovered)
        for class_mask in (uncovered & is_target, uncovered & ~is_target):
            pruning_mask[rng.permutation(np.flatnonzero(class_mask))[2::3]] = True
        conditions = _grow_rule(features, is_target, uncovered & ~pruning_mask)
        if not conditions:
            break
        rule = _prune_rule(conditions, features, is_target, pruning_mask)
        covered = rule.covers(features) & uncovered
        # A multi-condition rule can overfit a few examples, so it needs support from the held-out set.
        eval_labels = is_target[
            covered if len(rule.conditions) == 1 else covered & pruning_mask
        ]
        if eval_labels.sum() < min_covered or eval_labels.mean() < min_precision:
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _grow_rule(
    features: Features, is_target: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the condition with the highest information gain until only targets are covered."""
    conditions = []
    while not is_target[covered].all():
        candidates = (
            _best_threshold(name, above, values[covered], is_target[covered])
            for name, values in features.items()
            for above in (True, False)
        )
        (gain, _), condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _best_threshold(
    feature_name: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Return ``((gain, gap), condition)`` for a feature's best threshold in one direction. Gap width breaks ties."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    cum_targets = np.cumsum(is_target[order])
    split_indices = np.flatnonzero((values[:-1] != values[1:]) & (cum_targets[:-1] > 0))
    if not split_indices.size:
        return (0.0, 0.0), None
    gains = cum_targets[split_indices] * np.log2(
        cum_targets[split_indices] / (split_indices + 1) / is_target.mean()
    )
    low, high = sorted(values[split_indices[gains.argmax()] :][:2].tolist())
    return (gains.max(), (high - low) / np.ptp(values)), Condition(
        feature_name, above, _round_between(low, high)
    )


def _round_between(low: float, high: float) -> float:
    """Return a value with few significant digits near the midpoint of ``low`` and ``high``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    is_target: np.ndarray,
    pruning_mask: np.ndarray,
) -> Rule:
    """Drop trailing conditions, keeping the shortest prefix with the fewest errors on the pruning set."""

    def score_rule(rule: Rule) -> int:
        covered_labels = is_target[rule.covers(features) & pruning_mask]
        return 2 * covered_labels.sum() - covered_labels.size

    return max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=score_rule,
    )
