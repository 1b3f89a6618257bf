"""Quality rules: a decision list learned from labelled statistics, run as a Spark expression.

Sequential covering: each rule is a conjunction of thresholds that is grown on
one part of the labelled rows, pruned on the other, and accepted if it rejects
almost only bad documents.  The rows it covers are removed before the next rule.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from ordermart.llm.statistics import FEATURES, document_statistics, labelled_sample

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows) -> np.ndarray:
        x = rows[self.feature].to_numpy(float)
        return x > self.threshold if self.above else x <= self.threshold

    def column(self) -> Column:
        x = F.col(self.feature).cast("double")
        return x > self.threshold if self.above else x <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


def _covered(rule: list[Condition], rows) -> np.ndarray:
    held = np.ones(len(rows), bool)
    for condition in rule:
        held &= condition.holds(rows)
    return held


def _grow(rows, bad: np.ndarray, steps: int, max_conditions: int) -> list[Condition]:
    """Add the condition with the largest information gain until only bad rows are covered."""
    rule, inside = [], np.ones(len(rows), bool)
    while len(rule) < max_conditions and (~bad[inside]).any():
        before = np.log2(bad[inside].mean() + 1e-9)
        best, chosen = 1e-6, None
        for feature in FEATURES:
            x = rows[feature].to_numpy(float)
            for threshold in np.unique(np.quantile(x[inside], np.linspace(0, 1, steps))):
                for above in (True, False):
                    held = inside & (x > threshold if above else x <= threshold)
                    hits = np.count_nonzero(bad & held)
                    if hits:
                        gain = hits * (np.log2(hits / np.count_nonzero(held)) - before)
                        if gain > best:
                            best, chosen = gain, Condition(feature, above, float(threshold))
        if chosen is None:
            break
        rule.append(chosen)
        inside &= chosen.holds(rows)
    return rule


def _worth(rule: list[Condition], rows, bad: np.ndarray) -> float:
    held = _covered(rule, rows)
    return (2 * np.count_nonzero(bad & held) - np.count_nonzero(held)) / max(1, np.count_nonzero(held))


def learn_rules(rows, max_rules: int = 12, max_conditions: int = 4, steps: int = 33,
                precision: float = 0.9, least_covered: int = 5) -> list[list[Condition]]:
    """Ordered rules that reject documents, from a pandas frame of statistics with ``quality`` 0 or 1.

    Every third row prunes and judges, the others grow.  Learning stops at the
    first rule that covers fewer than ``least_covered`` judged rows or of whose
    covered rows less than the share ``precision`` is bad.
    """
    rules = []
    judges = np.arange(len(rows)) % 3 == 0
    while len(rules) < max_rules:
        bad = rows["quality"].to_numpy() == 0
        if not bad[~judges].any():
            break
        rule = _grow(rows[~judges], bad[~judges], steps, max_conditions)
        shorter = [rule[:k] for k in range(1, len(rule) + 1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: (_worth(r, rows[judges], bad[judges]), -len(r)))
        held = _covered(rule, rows)
        judged = held & judges
        if np.count_nonzero(judged) < least_covered or bad[judged].mean() < precision:
            break
        rules.append(rule)
        rows, judges = rows[~held], judges[~held]
    return rules


def rules_column(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that rejects a document, from 1; 0 if none does."""
    verdict = F.lit(0)
    for k, rule in reversed(list(enumerate(rules, 1))):
        held = F.lit(True)
        for condition in rule:
            held = held & condition.column()
        verdict = F.when(held, F.lit(k)).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """``doc_id``, text statistics, ``base_failed``, ``rule`` and ``kept`` for every row of ``docs``.

    ``base_failed`` marks texts with under 10 words (null and empty ones too) or
    with over 20 % of their words in repeated passages.  Others are kept unless a
    learned rule rejects them; without usable labels no rule is learned.
    """
    statistics = document_statistics(docs).checkpoint()
    rules = learn_rules(labelled_sample(statistics, labels, max_labelled))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (statistics.withColumn("base_failed", failed)
            .withColumn("rule", rules_column(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))
