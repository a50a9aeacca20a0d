"""Claim amount reports over the current checked claims, plus table row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.aggregates import sum_by
from claimflow.plans.silver import current_claim_values

# Report name -> grouping columns.
REPORTS = {
    "city": ["incident_city"],
    "hobby": ["insured_hobbies"],
    "vehicle": ["auto_make", "auto_model"],
}


def claim_amount_by(silver: DataFrame, groups: list[str]) -> DataFrame:
    """Sum of total_claim_amount per exact group value (NULL is a group) as BIGINT ``claim_amount``."""
    return sum_by(silver, groups, "total_claim_amount", "claim_amount")


def combined_reports(silver: DataFrame) -> DataFrame:
    """All three reports in one table: report, group_1, group_2, claim_amount.

    One aggregation over grouping sets, so silver is computed and scanned once
    for all three; ``grouping_id`` tells the reports apart.
    """
    cols = [c for groups in REPORTS.values() for c in groups]
    sets = [[F.col(c) for c in groups] for groups in REPORTS.values()]
    agg = silver.groupingSets(sets, *[F.col(c) for c in cols]).agg(
        F.sum(F.col("total_claim_amount").cast("bigint")).alias("claim_amount"), F.grouping_id().alias("_gid")
    )
    full = (1 << len(cols)) - 1
    branches = []
    for name, groups in REPORTS.items():
        gid = full
        for c in groups:
            gid &= ~(1 << (len(cols) - 1 - cols.index(c)))
        g2 = F.col(groups[1]) if len(groups) > 1 else F.lit(None).cast("string")
        branches.append((gid, name, F.col(groups[0]), g2))
    report = F.lit(None).cast("string")
    group_1 = F.lit(None).cast("string")
    group_2 = F.lit(None).cast("string")
    for gid, name, g1, g2 in reversed(branches):
        hit = F.col("_gid") == gid
        report = F.when(hit, F.lit(name)).otherwise(report)
        group_1 = F.when(hit, g1).otherwise(group_1)
        group_2 = F.when(hit, g2).otherwise(group_2)
    return agg.select(report.alias("report"), group_1.alias("group_1"), group_2.alias("group_2"), "claim_amount")


def report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return claim_amount_by(current_claim_values(spark, folder, [*REPORTS[name], "total_claim_amount"]), REPORTS[name])


def by_city(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder, "city")


def by_hobby(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder, "hobby")


def by_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder, "vehicle")
