"""Scalar expressions on small hand-made values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from claimflow.functions.dates import parse_day_month_year, register_date_function
from claimflow.functions.features import age_years, encode_label, weekend_flag, whole_months
from claimflow.functions.numbers import to_double, to_int
from claimflow.operators.columns import normalize_column_names


def one_col(spark, values, fn, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_dates_pivot_and_invalid(spark):
    got = one_col(spark, ["31/12/29", "01/01/30", "15/06/68", "5/3/85", "29/02/00", "31/02/15", "12/13/20", "01/01/2015", "?", None, " 1/1/01"], parse_day_month_year)
    assert got == [dt.date(2029, 12, 31), dt.date(1930, 1, 1), dt.date(1968, 6, 15), dt.date(1985, 3, 5), dt.date(2000, 2, 29), None, None, None, None, None, None]


def test_date_sql_function_matches_column(spark):
    name = register_date_function(spark)
    values = ["7/3/26", "31/02/15", None, "29/02/00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    a = [r[0] for r in df.selectExpr(f"{name}(v)").collect()]
    assert a == one_col(spark, values, parse_day_month_year)


def test_int_and_double_casts(spark):
    ints = one_col(spark, ["+5", "12.7", "-12.7", ".5", "6510.00", " 42 ", "?", "", "1e3", "6,510", "2147483648", "N/A", None], to_int)
    assert ints == [5, 12, -12, 0, 6510, 42, None, None, None, None, None, None, None]
    dbl = one_col(spark, ["1246.30", " 7 ", "1e3", "?", None], to_double)
    assert dbl == [1246.30, 7.0, None, None, None]


def test_casts_ignore_ansi_setting(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert one_col(spark, ["12.7", "junk", "99999999999"], to_int) == [12, None, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_feature_scalars(spark):
    rows = [(dt.date(2015, 1, 24), dt.date(2015, 1, 31), dt.date(1996, 2, 29)), (dt.date(2015, 1, 26), dt.date(2015, 1, 30), dt.date(1996, 2, 29)), (None, None, None)]
    df = spark.createDataFrame(rows, "d date, bound date, born date")
    out = df.select(
        weekend_flag("d").alias("w"),
        whole_months(F.lit(dt.date(2015, 2, 28)), "bound").alias("m"),
        age_years(F.lit(dt.date(2016, 2, 28)), "born").alias("a"),
    ).collect()
    assert [r.w for r in out] == [1, 0, 0]
    assert [r.m for r in out] == [1, 0, None]
    assert [r.a for r in out] == [19, 19, None]
    assert one_col(spark, ["Y", "N", "y", "Yes", None, ""], encode_label) == [1, 0, 0, 0, 0, 0]


def test_normalize_names_and_collisions(spark):
    df = spark.createDataFrame([("a", "b")], "`capital-gains` string, `police report available?` string")
    assert normalize_column_names(df).columns == ["capital_gains", "police_report_available"]
    clash = spark.createDataFrame([("a", "b")], "`a b` string, `a-b` string")
    try:
        normalize_column_names(clash)
        raise AssertionError("expected a collision error")
    except ValueError:
        pass
