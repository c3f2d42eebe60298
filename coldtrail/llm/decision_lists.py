"""Learn an ordered list of threshold rules by sequential covering (Cohen, "Fast effective rule induction", 1995).

Each rule is grown on two thirds of the examples and pruned on the held-out third. It is accepted if it reduces the
total description length of the rules and labels. The examples it covers are then removed before learning the next rule.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]

_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    """A predicate on one feature: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of feature names to arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features):
        """Evaluate the rule on a mapping of feature names to arrays or Spark columns."""
        return reduce(
            lambda a, b: a & b,
            (condition.holds(features) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    no_match = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(
        lambda case, rule: case.when(rule.holds(features), str(rule)), rules, no_match
    )


def learn_rules(examples: Examples, is_target: np.ndarray) -> list[Rule]:
    """Learn rules for the target class, in evaluation order. Returns no rules if only one class is present."""
    rules = []
    while is_target.any() and not is_target.all():
        # Stratify the folds: round-robin assignment puts a third of each class in every fold.
        fold = np.where(is_target, np.cumsum(is_target), np.cumsum(~is_target)) % _FOLDS
        candidates = [
            _grow_and_prune(examples, is_target, held_out=fold == index)
            for index in range(_FOLDS)
        ]
        gains = {
            rule: _description_length_gain(rule, examples, is_target)
            for rule in candidates
            if rule.conditions
        }
        if max(gains.values(), default=0) <= 0:
            break
        rules.append(max(gains, key=gains.get))
        examples, is_target = _subset(examples, is_target, ~rules[-1].holds(examples))
    return rules


def _subset(
    examples: Examples, is_target: np.ndarray, mask: np.ndarray
) -> tuple[Examples, np.ndarray]:
    return {name: values[mask] for name, values in examples.items()}, is_target[mask]


def _grow_and_prune(
    examples: Examples, is_target: np.ndarray, held_out: np.ndarray
) -> Rule:
    conditions = _grow_rule(*_subset(examples, is_target, ~held_out))
    examples, is_target = _subset(examples, is_target, held_out)
    prefixes = [Rule(conditions[:length]) for length in range(1, len(conditions) + 1)]
    return max(
        prefixes,
        key=lambda rule: np.sum(rule.holds(examples) == is_target),
        default=Rule(()),
    )


def _grow_rule(examples: Examples, is_target: np.ndarray) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until the rule covers only positives or no condition improves it."""
    conditions = []
    while is_target.any() and not is_target.all():
        splits = [
            _find_best_split(name, values, is_target, above)
            for name, values in examples.items()
            for above in (1, 0)
        ]
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(condition)
        examples, is_target = _subset(examples, is_target, condition.holds(examples))
    return tuple(conditions)


def _find_best_split(
    feature: str, values: np.ndarray, is_target: np.ndarray, above: int
) -> tuple[float, Condition | None]:
    """Find the threshold with the highest FOIL gain: true positives times the increase in log2 precision."""
    order = np.argsort(values)
    ordered = values[order]
    splits = np.flatnonzero(ordered[:-1] < ordered[1:])
    if not len(splits):
        return 0.0, None
    n_covered = splits + 1
    true_positives = np.cumsum(is_target[order])[splits]
    if above:
        n_covered = len(values) - n_covered
        true_positives = is_target.sum() - true_positives
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / n_covered / is_target.mean()
    )
    best = splits[gains.argmax()]
    return gains.max(), Condition(
        feature,
        bool(above),
        _round_between(float(ordered[best]), float(ordered[best + 1])),
    )


def _round_between(low: float, high: float) -> float:
    """Return the value with the fewest significant digits near the midpoint of ``low`` and ``high``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) < (high - low) / 4 and value < high
        ),
        low,
    )


def _description_length_gain(
    rule: Rule, examples: Examples, is_target: np.ndarray
) -> float:
    covered = rule.holds(examples)
    if is_target[covered].mean() <= 0.5:
        return 0.0
    rule_bits = len(rule.conditions) * math.log2(2 * len(examples) * len(is_target))
    return (
        _label_description_length(is_target)
        - _label_description_length(is_target[covered])
        - _label_description_length(is_target[~covered])
        - rule_bits
    )


def _label_description_length(is_target: np.ndarray) -> float:
    """Return the number of bits needed to encode which examples are positive."""
    total = len(is_target)
    positives = int(is_target.sum())
    return (
        math.lgamma(total + 1)
        - math.lgamma(positives + 1)
        - math.lgamma(total - positives + 1)
    ) / math.log(2)
