"""Day/month/two-digit-year dates as a native column expression.

The conversion is a plain Catalyst expression (regex, arithmetic and a
null-returning date constructor), so it stays inside whole-stage code
generation and never needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Whole text: day and month of one or two digits, a two-digit year.
DAY_MONTH_YY = r"^\d{1,2}/\d{1,2}/\d{2}\z"

# Two-digit years below this value are 20yy, the rest 19yy.
DEFAULT_PIVOT = 30


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_month_year(text: Column | str, pivot: int = DEFAULT_PIVOT, strict: bool = False) -> Column:
    """Parse 'd/m/yy' text to a DATE; anything else (or an impossible date) gives NULL.

    With ``strict`` a non-NULL text that does not parse raises an error instead.
    """
    t = _col(text)
    day = F.substring_index(t, "/", 1).try_cast("int")
    month = F.substring_index(F.substring_index(t, "/", 2), "/", -1).try_cast("int")
    yy = F.substring_index(t, "/", -1).try_cast("int")
    year = yy + F.when(yy < F.lit(pivot), F.lit(2000)).otherwise(F.lit(1900))
    moment = F.try_make_timestamp_ntz(
        years=year, months=month, days=day, hours=F.lit(0), mins=F.lit(0), secs=F.lit(0)
    )
    parsed = F.when(t.rlike(DAY_MONTH_YY), F.to_date(moment))
    if strict:
        return F.when(t.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit("unparseable date: "), t))).otherwise(
            parsed
        ).cast("date")
    return parsed


def date_sql_body(param: str = "s", pivot: int = DEFAULT_PIVOT) -> str:
    """The same conversion as a SQL expression over the parameter ``param``."""
    rx = DAY_MONTH_YY.replace("\\", "\\\\")
    yy = f"TRY_CAST(substring_index({param}, '/', -1) AS INT)"
    month = f"TRY_CAST(substring_index(substring_index({param}, '/', 2), '/', -1) AS INT)"
    day = f"TRY_CAST(substring_index({param}, '/', 1) AS INT)"
    year = f"{yy} + CASE WHEN {yy} < {pivot} THEN 2000 ELSE 1900 END"
    return f"CASE WHEN {param} RLIKE '{rx}' THEN to_date(try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0)) END"


def register_date_function(spark: SparkSession, name: str = "parse_claim_date", pivot: int = DEFAULT_PIVOT) -> str:
    """Make the conversion callable by name from SQL, as a SQL function (no Python worker)."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS DATE RETURN {date_sql_body('s', pivot)}"
    )
    return name
