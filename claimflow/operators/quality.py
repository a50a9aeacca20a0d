"""Named data-quality rules: count violations, drop rows that break 'drop' rules.

A rule is a boolean column. A row violates it when the predicate is false or
NULL. All rules are counted on the same rows, before any row is dropped.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP = "keep"
DROP = "drop"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column
    action: str = KEEP

    def passes(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))


def violation_counts(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """One row per rule: rule_name, action, checked_rows, failed_rows (one pass over ``df``)."""
    rules = list(rules)
    aggs = [F.count(F.lit(1)).alias("checked_rows")]
    aggs += [F.count_if(~r.passes()).alias(f"failed_{i}") for i, r in enumerate(rules)]
    totals = df.agg(*aggs)
    per_rule = [
        F.struct(
            F.lit(r.name).alias("rule_name"),
            F.lit(r.action).alias("action"),
            F.col("checked_rows").alias("checked_rows"),
            F.col(f"failed_{i}").alias("failed_rows"),
        )
        for i, r in enumerate(rules)
    ]
    return totals.select(F.explode(F.array(*per_rule)).alias("r")).select("r.*")


def apply_rules(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Keep rows that pass every 'drop' rule; rows breaking 'keep' rules stay."""
    cond = F.lit(True)
    for r in rules:
        if r.action == DROP:
            cond = cond & r.passes()
    return df.where(cond)


def observe_rules(df: DataFrame, rules: Iterable[Rule], name: str = "quality") -> DataFrame:
    """Attach the violation counts as observed metrics, published with each run or micro-batch."""
    rules = list(rules)
    metrics = [F.count(F.lit(1)).alias("checked_rows")]
    metrics += [F.count_if(~r.passes()).alias(f"failed:{r.name}") for r in rules]
    return df.observe(name, *metrics)
