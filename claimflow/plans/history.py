"""Claims over time: deliveries accounted for, amended and late claims, what was known when.

All months and weeks are calendar ones in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow import claims
from claimflow.operators.changes import COMMIT_TIMESTAMP, COMMIT_VERSION
from claimflow.operators.components import connected_groups
from claimflow.operators.keyed import latest_per_key
from claimflow.plans.features import claim_features
from claimflow.plans.silver import checked, typed_claims
from claimflow.sources.catalog import replace_table
from claimflow.sources.tables import materialize, read_table

INCIDENT = ["policy_number", "incident_date", "incident_hour_of_the_day", "incident_location"]
RECENT_HOURS = 720
HISTORY_TABLE = "claim_history"


def utc_date(instant: str | Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))


def month_of(date: str | Column) -> Column:
    """The first day of a date's month."""
    return F.trunc(date, "month")


def month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def amended_incidents(rows: DataFrame) -> DataFrame:
    """Incidents that stand in silver as several claims, because an amended amount makes a new claim.

    ``rows`` are checked typed rows with their delivery. ``excess_amount`` is what totals
    count beyond the claim delivered last.
    """
    columns = dict.fromkeys([*claims.KEY, *INCIDENT, "total_claim_amount", *claims.DELIVERY_ORDER])
    current = latest_per_key(rows.select(*columns), claims.KEY, claims.DELIVERY_ORDER)
    amount = F.coalesce(F.col("total_claim_amount").cast("bigint"), F.lit(0))
    incidents = current.dropna(subset=INCIDENT).groupBy(*INCIDENT).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum(amount).alias("counted_amount"),
        F.max_by(amount, F.struct(*claims.DELIVERY_ORDER)).alias("latest_amount"),
    )
    return incidents.where("claim_count > 1").withColumn("excess_amount", F.col("counted_amount") - F.col("latest_amount"))


def development(rows: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Claims and amounts per incident month as they were known at the end of each month of ``arrivals``.

    Per claim the newest row of every month of arrival is kept. It enters its incident
    month then and leaves when the next one replaces it, so each month's state is a
    running sum over few rows and no state is computed twice.
    """
    month = month_of(utc_date("arrived_at"))
    slim = rows.select(*claims.KEY, "incident_date", "total_claim_amount", *claims.DELIVERY_ORDER, month.alias("month"))
    newest = latest_per_key(slim, [*claims.KEY, "month"], claims.DELIVERY_ORDER)
    replaced = F.lead("month").over(Window.partitionBy(*claims.KEY).orderBy("month"))
    spans = newest.select(month_of("incident_date").alias("incident_month"), F.col("total_claim_amount").cast("bigint").alias("amount"), "month", replaced.alias("until"))
    steps = spans.select("incident_month", "amount", F.explode(F.array(F.struct("month", F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))).alias("step"))
    sign = F.col("step.sign")
    changes = steps.where("step.month IS NOT NULL").groupBy("incident_month", F.col("step.month").alias("month")).agg(
        F.sum(sign).alias("claims"), F.sum(F.when(F.col("amount").isNotNull(), sign).otherwise(0)).alias("amounts"), F.sum(F.col("amount") * sign).alias("amount")
    )
    months = arrivals.select(month.alias("as_of_month")).distinct()
    state = changes.join(months, F.col("month") <= F.col("as_of_month")).groupBy("as_of_month", "incident_month").agg(
        F.sum("claims").alias("claim_count"), F.when(F.sum("amounts") > 0, F.sum("amount")).alias("claim_amount")
    )
    months_passed = (month_number("as_of_month") - month_number("incident_month")).cast("int")
    return state.where("claim_count > 0").select("as_of_month", "incident_month", months_passed.alias("development_months"), "claim_count", "claim_amount")


def recent_claims(rows: DataFrame, hours: int = RECENT_HOURS) -> DataFrame:
    """For each claim what its policy had claimed in the ``hours`` before it first arrived.

    A policy's claims are summed per instant of arrival first, so the window holds no more
    rows for a fleet than there are deliveries. A claim counts from just after it arrives
    and stops counting when ``hours`` have passed: both are steps of one running sum.
    """
    order = F.struct(*claims.DELIVERY_ORDER)
    first = rows.groupBy(*claims.KEY).agg(F.min("arrived_at").alias("first_arrived"), F.min_by("total_claim_amount", order).alias("amount"))
    first = materialize(first)
    at = F.unix_micros("first_arrived")
    arrived = first.groupBy("policy_number", "first_arrived").agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.col("amount").cast("bigint"), F.lit(0))).alias("amount"))
    added = arrived.select("policy_number", "first_arrived", at.alias("at"), "n", "amount")
    expired = arrived.select("policy_number", F.lit(None).cast("timestamp").alias("first_arrived"), (at + hours * 3_600_000_000).alias("at"), -F.col("n"), -F.col("amount"))
    before = Window.partitionBy("policy_number").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    sums = added.union(expired).select(
        "policy_number",
        "first_arrived",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("recent_claims"),
        F.coalesce(F.sum("amount").over(before), F.lit(0)).alias("recent_amount"),
        F.max("first_arrived").over(before).alias("previous_arrived"),
    )
    out = first.join(sums.where("first_arrived IS NOT NULL"), ["policy_number", "first_arrived"])
    return out.select(*claims.KEY, "first_arrived", "recent_claims", "recent_amount", "previous_arrived")


def delivery_account(typed: DataFrame) -> DataFrame:
    """What became of every delivered row, per file: repeated, rejected, superseded or current, and how many gave features."""
    lines = typed.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.min("arrived_at").alias("arrived_at"), F.max(F.col("policy_number").isNotNull()).alias("valid")
    )
    files = lines.groupBy("source_file").agg(
        F.min("arrived_at").alias("first_arrived"),
        F.sum("copies").alias("delivered_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(~F.col("valid")).alias("rejected_rows"),
    )
    current = materialize(latest_per_key(checked(typed), claims.KEY, claims.DELIVERY_ORDER))
    kept = current.groupBy("source_file").agg(F.count(F.lit(1)).alias("current_rows"))
    derived = claim_features(current, carry=["source_file"]).groupBy("source_file").agg(F.count(F.lit(1)).alias("feature_rows"))
    out = files.join(kept, "source_file", "left").join(derived, "source_file", "left").fillna(0, ["current_rows", "feature_rows"])
    superseded = F.col("delivered_rows") - F.col("repeated_rows") - F.col("rejected_rows") - F.col("current_rows")
    return out.select(
        "source_file", "first_arrived", "delivered_rows", "repeated_rows", "rejected_rows", superseded.alias("superseded_rows"), "current_rows", "feature_rows"
    )


def claim_versions(changes: DataFrame) -> DataFrame:
    """Every image of each claim with the commits, and their times, between which it was valid.

    The window that finds a version's end carries only keys and commits.
    """
    events = changes.where("_change_type <> 'update_preimage'").dropDuplicates([*claims.KEY, COMMIT_VERSION])
    following = Window.partitionBy(*claims.KEY).orderBy(COMMIT_VERSION)
    dated = events.select("*", F.lead(F.struct(COMMIT_VERSION, COMMIT_TIMESTAMP)).over(following).alias("_next"))
    return dated.where("_change_type <> 'delete'").select(
        *claims.FIELDS,
        F.col(COMMIT_VERSION).alias("from_version"),
        F.col(COMMIT_TIMESTAMP).alias("valid_from"),
        F.col(f"_next.{COMMIT_VERSION}").alias("to_version"),
        F.col(f"_next.{COMMIT_TIMESTAMP}").alias("valid_to"),
    )


def claims_as_of(history: DataFrame, version: int) -> DataFrame:
    """The claims table as it was after commit ``version``."""
    current = (F.col("from_version") <= version) & (F.col("to_version").isNull() | (F.col("to_version") > version))
    return history.where(current).select(*claims.FIELDS)


def policy_rings(silver: DataFrame) -> DataFrame:
    """Policies that claim for the same accident, directly or through other policies, as one ring.

    An accident is an incident date and an exact location that has a letter or digit.
    """
    place = F.when(F.col("incident_location").rlike(r"[\p{L}\p{N}]"), F.col("incident_location"))
    accident = F.when(F.col("incident_date").isNotNull() & place.isNotNull(), F.struct("incident_date", "incident_location"))
    counted = materialize(silver.groupBy("policy_number", accident.alias("accident")).agg(F.count(F.lit(1)).alias("n")))
    several = counted.where("accident IS NOT NULL").groupBy("accident").agg(F.count(F.lit(1)).alias("policies")).where("policies > 1")
    links = materialize(counted.join(several.select("accident"), "accident").select("policy_number", "accident", "n"))
    rings = connected_groups(links.select("policy_number", "accident"), "policy_number", "accident")
    sizes = rings.groupBy("group_id").agg(F.count(F.lit(1)).alias("ring_policies"))
    shared = links.groupBy("policy_number").agg(F.sum("n").alias("shared_claims"))
    policies = counted.groupBy("policy_number").agg(F.sum("n").alias("claim_count"))
    return policies.join(rings.join(sizes, "group_id").join(shared, "policy_number"), "policy_number", "left").select(
        "policy_number",
        F.coalesce("group_id", "policy_number").alias("ring_id"),
        F.coalesce("ring_policies", F.lit(1)).alias("ring_policies"),
        "claim_count",
        F.coalesce("shared_claims", F.lit(0)).alias("shared_claims"),
    )


# Queries over a data folder ----------------------------------------------------------------


def amended_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents counted several times because an amount was amended, with the excess in reports."""
    return amended_incidents(checked(typed_claims(spark, folder)))


def claims_development(spark: SparkSession, folder: str) -> DataFrame:
    """How the claimed total of each incident month grows as late and revised claims arrive."""
    return development(checked(typed_claims(spark, folder)), read_table(spark, folder, "claim_records"))


def recent_policy_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claims and amounts of the same policy in the 30 days before each claim arrived."""
    return recent_claims(checked(typed_claims(spark, folder)))


def trace_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row accounted for, file by file."""
    return delivery_account(typed_claims(spark, folder))


def claim_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the history table by all versions of all claims in the change feed, and return it."""
    return replace_table(claim_versions(read_table(spark, folder, "claim_changes")), HISTORY_TABLE)


def linked_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Possible fraud rings: policies connected by claims for the same accidents."""
    columns = [*claims.KEY, "incident_date", "incident_location", *claims.DELIVERY_ORDER]
    return policy_rings(latest_per_key(checked(typed_claims(spark, folder)).select(*columns), claims.KEY, claims.DELIVERY_ORDER))
