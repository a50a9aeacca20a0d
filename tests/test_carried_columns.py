"""Joining flags to silver moves no other feature columns, yet a delivery must be complete in all of them."""

from pyspark.sql import functions as F

from claimflow import claims
from claimflow.plans.features import latest_complete_features

WANTED = [*claims.KEY, "incident_weekend_flag"]


def test_few_columns_of_the_latest_complete_delivery(spark):
    values = {"date": F.lit("2026-01-03").cast("date"), "int": F.lit(1), "double": F.lit(1.0), "string": F.lit("x")}
    fields = [values[claims.field_type(c)].alias(c) for c in claims.FIELDS]
    rows = spark.range(3).select(*fields, F.timestamp_seconds("id").alias("arrived_at"), F.lit("a.csv").alias("source_file"), F.col("id").cast("int").alias("line_no"))
    # the last delivery lacks a field that isn't asked for
    rows = rows.withColumn("auto_make", F.when(F.col("line_no") < 2, "x"))
    found = latest_complete_features(rows, WANTED)
    assert found.columns == [*WANTED, *claims.DELIVERY_ORDER]
    assert [r.line_no for r in found.collect()] == [1]
