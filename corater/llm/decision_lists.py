"""Decision lists learned by sequential covering, with rules grown and pruned as in Cohen's RIPPER (1995).

All counts are computed by Spark aggregations; the driver only selects the next condition.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    desc,
    expr,
    lead,
    lit,
    try_divide,
    when,
)

from corater.functions.arithmetic import hash_bucket

# One fold is held out when growing a rule and used to prune it.
_NUM_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate (`>` or `<=`) on a feature column."""

    statistic: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        """Return the condition as a boolean column."""
        value = col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def covers(self) -> Column:
        """Return a boolean column that is true where all conditions hold."""
        return reduce(
            and_, (condition.holds() for condition in self.conditions), lit(True)
        )

    def simplified(self) -> "Rule":
        """Return the rule with only the last, and therefore tightest, condition for each feature and direction."""
        return Rule(
            tuple(
                {
                    (cond.statistic, cond.above): cond for cond in self.conditions
                }.values()
            )
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.covers(), str(rule))
    return case_expr


def learn_decision_list(
    examples: DataFrame, feature_cols: Sequence[str], *, min_precision: float = 0.8
) -> list[Rule]:
    """Learn ordered rules that predict the boolean `positive` label from non-null numeric features.

    Each rule is grown on two thirds of the examples not yet covered and pruned on the rest. It is accepted if its
    Laplace-smoothed precision reaches `min_precision` and it passes an overfitting check: either its holdout precision
    exceeds 0.5, or it saves more bits in encoding the labels than it costs (minimum description length). When a rule
    is rejected, the positive examples it covers are dropped so that the next attempt explores another region. There is
    no cap on the number of rules or conditions: training stops when no positive examples remain, or when all folds
    fail consecutively.

    Returns an empty list unless both classes are present. `examples` is scanned many times, so checkpoint it first.
    """
    rules: list[Rule] = []
    fold, n_failures = 0, 0
    while n_failures < _NUM_FOLDS and not examples.filter("positive").isEmpty():
        is_holdout = hash_bucket(_NUM_FOLDS, *feature_cols) == fold
        candidate = _grow_rule(examples.filter(~is_holdout), feature_cols)
        fold = (fold + 1) % _NUM_FOLDS
        n_failures = n_failures + 1
        if not candidate.conditions:
            continue
        if rule := _prune_rule(
            candidate, examples, is_holdout, len(feature_cols), min_precision
        ):
            rules.append(rule)
            examples = examples.filter(~rule.covers())
            n_failures = 0
        else:
            examples = examples.filter(
                ~(candidate.simplified().covers() & col("positive"))
            )
    return rules


def _grow_rule(examples: DataFrame, feature_cols: Sequence[str]) -> Rule:
    """Greedily add the highest-gain condition until the rule covers only positive examples or no gain remains."""
    rule = Rule()
    while True:
        candidates = _score_candidate_conditions(
            examples.filter(rule.covers()), feature_cols
        ).filter("gain > 1e-9")
        best = candidates.orderBy(
            desc(F.round("gain", 9)), desc("margin"), "statistic", "threshold"
        ).first()
        if best is None:
            break
        rule = Rule(
            (*rule.conditions, Condition(best.statistic, best.above, best.threshold))
        )
        if best.n_positive == best.n_covered:
            break
    return rule


def _score_candidate_conditions(
    examples: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute the FOIL `gain` for both sides of every midpoint split between adjacent values of each feature.

    `margin` is the gap between the two values, as a fraction of the feature's range.
    """
    unpivoted = examples.unpivot("positive", list(feature_cols), "statistic", "value")
    counts = unpivoted.groupBy("statistic", "value").agg(
        count_if("positive").alias("p"), count("*").alias("n")
    )
    feature_window = Window.partitionBy("statistic")
    ordered_window = feature_window.orderBy("value")
    gap = lead("value").over(ordered_window) - col("value")
    splits = counts.select(
        "statistic",
        (col("value") + gap / 2).alias("threshold"),
        try_divide(
            gap,
            F.max("value").over(feature_window) - F.min("value").over(feature_window),
        ).alias("margin"),
        *(F.sum(name).over(ordered_window).alias(f"{name}_below") for name in "pn"),
        *(F.sum(name).over(feature_window).alias(f"{name}_all") for name in "pn"),
    )
    split_sides = expr(
        "stack(2, false, p_below, n_below, true, p_all - p_below, n_all - n_below)"
    )
    conditions = splits.select(
        "*", split_sides.alias("above", "n_positive", "n_covered")
    )
    conditions = conditions.filter("threshold IS NOT NULL AND n_positive > 0")
    return conditions.withColumn(
        "gain",
        expr("n_positive * log2(try_divide(n_positive * n_all, n_covered * p_all))"),
    )


def _prune_rule(
    rule: Rule,
    examples: DataFrame,
    is_holdout: Column,
    n_features: int,
    min_precision: float,
) -> Rule | None:
    """Return the acceptable rule prefix with the best holdout precision (shortest on ties), or None if none exists."""
    outcomes = array(*(condition.holds() for condition in rule.conditions), lit(False))
    depth = (array_position(outcomes, False) - 1).alias("depth")
    counts = (
        examples.groupBy(depth, is_holdout.alias("held_back"), "positive")
        .agg(count("*").alias("n"))
        .collect()
    )

    def count_covered(length: int, holdout_only: bool = False) -> tuple[int, int]:
        covered = [
            row
            for row in counts
            if row.depth >= length and row.held_back >= holdout_only
        ]
        return sum(row.n * row.positive for row in covered), sum(
            row.n for row in covered
        )

    def is_acceptable(length: int) -> bool:
        precision = _smoothed_precision(*count_covered(length))
        n_conditions = len(prefixes[length].conditions)
        # Each condition encodes a direction, a feature and one example's value as the threshold.
        rule_bits = n_conditions * math.log2(2 * n_features * count_covered(0)[1])
        bits_saved = count_covered(length)[0] * math.log2(
            precision / _smoothed_precision(*count_covered(0))
        )
        return precision >= min_precision and (
            bits_saved > rule_bits
            or _smoothed_precision(*count_covered(length, True)) > 0.5
        )

    prefixes = {
        n: Rule(rule.conditions[:n]).simplified()
        for n in range(1, len(rule.conditions) + 1)
    }
    return prefixes.get(
        max(
            filter(is_acceptable, prefixes),
            key=lambda n: _smoothed_precision(*count_covered(n, True)),
            default=0,
        )
    )


def _smoothed_precision(n_positive: int, n_covered: int) -> float:
    return (n_positive + 1) / (n_covered + 2)
