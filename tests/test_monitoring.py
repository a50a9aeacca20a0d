"""Rejected values, skew and outcome reports, and the feature table, on small hand-made rows."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from claimflow import claims
from claimflow.operators.changes import diff_snapshots
from claimflow.plans.features import latest_complete_features
from claimflow.streaming.feature_store import STORED_SCHEMA, create_feature_table, store_features

KEY_TYPES = ", ".join(f"{k} int" for k in claims.KEY)


def model_rows(spark, values):
    rows = spark.createDataFrame(values, "age int, insured_sex string, incident_location string")
    present = ("age", "insured_sex", "incident_location")
    return rows.select("*", *[F.lit(1).alias(c) for c in claims.MODEL_INPUTS if c not in present])


def feature_rows(spark, keys):
    rows = spark.createDataFrame(keys, "policy_number int, incident_weekend_flag int")
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit("1").cast(f.dataType).alias(f.name) for f in STORED_SCHEMA])


def test_feature_table_refuses_unsound_rows_and_survives_creation(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/features"
    table, progress = create_feature_table(spark, path)
    store_features(table, feature_rows(spark, [(1, 0), (2, 0)]))
    for bad in ([(3, 0), (3, 1)], [(None, 0)], [(4, None)]):
        with pytest.raises(ValueError):
            store_features(table, feature_rows(spark, bad))
    store_features(table, feature_rows(spark, [(2, 1), (5, 0)]))
    again, new_progress = create_feature_table(spark, path)
    assert sorted((r.policy_number, r.incident_weekend_flag) for r in again.read().collect()) == [(1, 0), (2, 1), (5, 0)]
    assert progress != new_progress


def test_incomplete_delivery_keeps_the_older_features(spark):
    rows = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "line_no int, incident_city string")
    filled = [F.lit("2020-01-01" if f in claims.DATE_FIELDS else "1").cast(claims.field_type(f)).alias(f) for f in claims.FIELDS if f != "incident_city"]
    typed = rows.select("*", *filled, F.lit("f").alias("source_file"), F.lit("2020-01-01").cast("timestamp").alias("arrived_at"))
    assert [r.incident_city for r in latest_complete_features(typed).collect()] == ["y"]


def test_ignored_columns_are_no_change(spark):
    before = spark.createDataFrame([(1, "a", 1), (2, "a", 1)], "k int, v string, line int")
    after = spark.createDataFrame([(1, "a", 9), (2, "b", 9)], "k int, v string, line int")
    got = diff_snapshots(before, after, ["k"], ignored=["line"]).collect()
    assert sorted((r.k, r.v, r["_change_type"]) for r in got) == [(2, "a", "update_preimage"), (2, "b", "update_postimage")]
