"""Scalar feature expressions: weekend flag, whole months, age and the 0/1 label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekend_flag(day: Column | str) -> Column:
    """1 on Saturday or Sunday, otherwise 0; a NULL date gives 0."""
    return F.when(F.dayofweek(_col(day)).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def whole_months(end: Column | str, start: Column | str) -> Column:
    """Months from ``start`` to ``end`` (31-day month fractions), truncated toward zero."""
    return F.months_between(_col(end), _col(start)).cast("int")


def age_years(end: Column | str, birth: Column | str) -> Column:
    """Age at ``end``: the month difference divided by 12, truncated toward zero."""
    return (F.months_between(_col(end), _col(birth)) / F.lit(12)).cast("int")


def encode_label(text: Column | str, positive: str = "Y") -> Column:
    """1 for exactly ``positive``; anything else, NULL included, gives 0."""
    return F.when(_col(text) == F.lit(positive), F.lit(1)).otherwise(F.lit(0))
