"""Claims typing, quality rules and the keyed silver table, as batch plans.

Raw claim rows hold 37 untyped text fields plus their delivery coordinates
(``source_file``, ``arrived_at``, ``line_no``). Typing parses three dates, casts
fifteen numbers and passes nineteen text fields through unchanged. Silver keeps
one row per claim key from the latest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import claims
from claimflow.functions.dates import parse_day_month_year, register_date_function
from claimflow.functions.numbers import BARE_FRACTION, DECIMAL_TEXT, WHOLE_PART, to_double, to_int
from claimflow.operators.columns import drop_incomplete, typed_projection
from claimflow.operators.keyed import dedupe_by_key, latest_per_key, upsert
from claimflow.operators.quality import DROP, KEEP, Rule, apply_rules, violation_counts
from claimflow.sources.tables import read_table, stored

DELIVERY = ["source_file", "arrived_at", "line_no"]

CONVERTERS = {"date": parse_day_month_year, "int": to_int, "double": to_double}


def type_claims(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed claim rows: the columns in ``keep`` (default the delivery columns present), then the 37 fields."""
    passthrough = keep if keep is not None else [c for c in DELIVERY if c in raw.columns]
    return typed_projection(raw, claims.TYPED_SCHEMA, CONVERTERS, passthrough=passthrough)


def typed_claims_sql(spark: SparkSession, raw: DataFrame, view: str = "claim_rows") -> DataFrame:
    """The same typed projection stated in SQL, calling the date conversion by name."""
    fn = register_date_function(spark)
    raw.createOrReplaceTempView(view)
    decimal, whole, fraction = (p.replace("\\", "\\\\") for p in (DECIMAL_TEXT, WHOLE_PART, BARE_FRACTION))

    def int_sql(c: str) -> str:
        return f"coalesce(TRY_CAST(nullif(regexp_extract({c}, '{whole}', 1), '') AS INT), CASE WHEN {c} RLIKE '{fraction}' THEN 0 END)"

    def double_sql(c: str) -> str:
        return f"CASE WHEN {c} RLIKE '{decimal}' THEN TRY_CAST({c} AS DOUBLE) END"

    exprs = []
    for f in claims.FIELDS:
        t = claims.field_type(f)
        if t == "date":
            exprs.append(f"{fn}({f}) AS {f}")
        elif t == "int":
            exprs.append(f"{int_sql(f)} AS {f}")
        elif t == "double":
            exprs.append(f"{double_sql(f)} AS {f}")
        else:
            exprs.append(f)
    passthrough = [c for c in DELIVERY if c in raw.columns]
    return spark.sql(f"SELECT {', '.join(passthrough + exprs)} FROM {view}")


def silver_rules() -> list[Rule]:
    """The two named silver rules, evaluated on typed rows."""
    return [
        Rule("valid_policy_number", F.col("policy_number").isNotNull(), DROP),
        Rule("valid_policy_report", F.col("police_report_available").isin("YES", "NO"), KEEP),
    ]


def checked(typed: DataFrame) -> DataFrame:
    """Typed rows that pass the drop rules; rows breaking keep rules stay."""
    return apply_rules(typed, silver_rules())


def latest_silver(typed: DataFrame) -> DataFrame:
    """One row per claim key (null-safe) from the latest delivery: arrived_at, source_file, line_no."""
    latest = latest_per_key(typed, claims.KEY, claims.DELIVERY_ORDER)
    return latest.select(*claims.FIELDS)


# Queries over a data folder ----------------------------------------------------------------


def raw_claims(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "claim_records")


def typed_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim row typed, with its delivery coordinates."""
    return type_claims(raw_claims(spark, folder))


def typed_claims_by_sql(spark: SparkSession, folder: str) -> DataFrame:
    return typed_claims_sql(spark, raw_claims(spark, folder))


def parsed_claim_dates(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_claims(spark, folder)
    return raw.select("source_file", "line_no", *[parse_day_month_year(c).alias(c) for c in claims.DATE_FIELDS])


def cast_claim_numbers(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_claims(spark, folder)
    nums = [(to_int(c) if claims.field_type(c) == "int" else to_double(c)).alias(c) for c in claims.NUMERIC_FIELDS]
    return raw.select("source_file", "line_no", *nums)


def silver_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    return violation_counts(typed_claims(spark, folder), silver_rules())


def checked_claims(spark: SparkSession, folder: str) -> DataFrame:
    return checked(typed_claims(spark, folder))


def complete_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows with no NULL (or NaN) in any of the 37 fields."""
    return drop_incomplete(typed_claims(spark, folder), subset=claims.FIELDS)


def one_row_per_claim(spark: SparkSession, folder: str) -> DataFrame:
    """One arbitrary typed row per claim key."""
    return dedupe_by_key(typed_claims(spark, folder).select(*claims.FIELDS), claims.KEY)


def silver_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Silver computed in one batch: the latest delivery of each claim key.

    Silver is a stored table in the pipeline; here it is written to the
    shared checkpoint folder, which both cuts the lineage and lets the plans
    built on it read only the columns they need.
    """
    return stored(latest_silver(typed_claims(spark, folder)), "silver")


def checked_silver_batch(spark: SparkSession, folder: str) -> DataFrame:
    return stored(latest_silver(checked(typed_claims(spark, folder))), "checked-silver")


def current_claim_values(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """``columns`` of the checked silver rows, typing and carrying only what they and the claim key need."""
    needed = [*claims.KEY, *[c for c in columns if c not in claims.KEY]]
    rows = checked(typed_claims(spark, folder)).select(*needed, *claims.DELIVERY_ORDER)
    return latest_per_key(rows, claims.KEY, claims.DELIVERY_ORDER).select(*columns)


SPLIT_INSTANT = "2026-02-15 00:00:00 UTC"


def upsert_late_deliveries(spark: SparkSession, folder: str, split_at: str = SPLIT_INSTANT, null_safe: bool = True) -> DataFrame:
    """Silver of deliveries before ``split_at``, merged with the latest of the later deliveries."""
    typed = typed_claims(spark, folder)
    cut = F.to_timestamp(F.lit(split_at))
    target = latest_silver(typed.where(F.col("arrived_at") < cut))
    source = latest_per_key(typed.where(F.col("arrived_at") >= cut), claims.KEY, claims.DELIVERY_ORDER)
    return upsert(target, source, claims.KEY, null_safe=null_safe)
