"""Grouped totals. Sums run as partial (map-side) plus final aggregation, so hot groups are cheap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, groups: Sequence[str], value: str, alias: str) -> DataFrame:
    """One row per group (exact values; NULL is a group) with the BIGINT sum of ``value``."""
    return df.groupBy(*groups).agg(F.sum(F.col(value).cast("bigint")).alias(alias))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
