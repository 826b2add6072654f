"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the remaining examples by information gain and pruned on the
other third. The examples that it covers are then removed (Fürnkranz and Widmer, "Incremental
reduced error pruning", 1994; Cohen, "Fast effective rule induction", 1995).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Values = TypeVar("Values", Column, pd.Series)


class Condition(NamedTuple):
    """A threshold comparison (``>`` or ``<=``) on a single feature."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the condition on Spark columns or a pandas DataFrame."""
        value = features[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. The first matching rule applies."""

    rules: tuple[Rule, ...]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression that returns the text of the first matching rule, or null."""
        if not self.rules:
            return lit(None).cast("string")
        branches = [
            (_evaluate_rule(rule, features), _format_rule(rule)) for rule in self.rules
        ]
        return reduce(
            lambda acc, branch: acc.when(*branch), branches[1:], when(*branches[0])
        )

    def __str__(self) -> str:
        return "\n".join(map(_format_rule, self.rules))


def learn_decision_list(
    features: pd.DataFrame, is_positive: np.ndarray, min_precision: float = 0.8
) -> DecisionList:
    """Learn rules that cover the positive examples. The input must be in random order.

    Learning stops at the first rule whose precision is below ``min_precision`` or that covers too
    few positives. The minimum support is one per 2,000 examples, and at least two.
    """
    rules = []
    min_support = max(2, len(features) // 2000)
    while is_positive.any() and not is_positive.all():
        rank_in_class = np.where(
            is_positive, np.cumsum(is_positive), np.cumsum(~is_positive)
        )
        is_holdout = rank_in_class % 3 == 0
        rule = _grow_rule(features[~is_holdout], is_positive[~is_holdout])
        if not rule:
            break
        rule = _prune_rule(rule, features[is_holdout], is_positive[is_holdout])
        rule = _refit_last_threshold(rule, features, is_positive)
        is_covered = _evaluate_rule(rule, features).to_numpy()
        if is_positive[is_covered].sum() < max(
            min_support, min_precision * is_covered.sum()
        ):
            break
        rules.append(rule)
        features = features[~is_covered]
        is_positive = is_positive[~is_covered]
    return DecisionList(tuple(rules))


def _evaluate_rule(rule: Sequence[Condition], features: Mapping[str, Values]) -> Values:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))


def _grow_rule(features: pd.DataFrame, is_positive: np.ndarray) -> Rule:
    """Greedily add conditions until only positives are covered or there is no information gain."""
    rule = []
    while not is_positive.all():
        gain, _, condition = max(
            _find_best_threshold(features[name], is_above, is_positive)
            for name in features
            for is_above in (True, False)
        )
        if gain <= 0:
            break
        rule.append(condition)
        is_covered = condition.holds(features).to_numpy()
        features, is_positive = features[is_covered], is_positive[is_covered]
    return tuple(rule)


def _find_best_threshold(
    feature: pd.Series, is_above: bool, is_positive: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the best split's gain, relative gap between adjacent values, and condition."""
    values, value_indices = np.unique(feature.to_numpy(), return_inverse=True)
    if len(values) < 2:
        return 0.0, 0.0, Condition(feature.name, is_above, 0.0)
    num_covered, true_positives = (
        np.cumsum(np.bincount(value_indices, weights))[:-1]
        for weights in (None, is_positive)
    )
    if is_above:
        num_covered = len(value_indices) - num_covered
        true_positives = is_positive.sum() - true_positives
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / num_covered / is_positive.mean()
    )
    low, high = values[gains.argmax() :][:2]
    relative_gap = (high - low) / (abs(high) + abs(low))
    return (
        gains.max(),
        relative_gap,
        Condition(feature.name, is_above, _round_between(low, high)),
    )


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (value for value in candidates if abs(value - midpoint) < (high - low) / 4),
        float(low),
    )


def _prune_rule(rule: Rule, features: pd.DataFrame, is_positive: np.ndarray) -> Rule:
    """Return the shortest rule prefix that maximizes accuracy on the holdout set."""

    def score_prefix(length: int) -> int:
        covered_labels = is_positive[_evaluate_rule(rule[:length], features).to_numpy()]
        return covered_labels.sum() - (~covered_labels).sum()

    return rule[: max(range(1, len(rule) + 1), key=score_prefix)]


def _refit_last_threshold(
    rule: Rule, features: pd.DataFrame, is_positive: np.ndarray
) -> Rule:
    """Refit the last threshold on all examples once the rule's structure is fixed."""
    *prefix, last_condition = rule
    prefix_mask = _evaluate_rule(prefix, features).to_numpy() if prefix else slice(None)
    values = features[last_condition.statistic][prefix_mask]
    gain, _, condition = _find_best_threshold(
        values, last_condition.is_above, is_positive[prefix_mask]
    )
    return (*prefix, condition) if gain > 0 else rule
