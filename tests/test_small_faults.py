"""Cases with results worked out by hand: term weights, one-class splits, dates and long quoted fields."""

import math

import pytest

from claimflow.functions.dates import parse_day_month_year
from claimflow.plans.model import fit_vocabulary


def test_document_frequency_counts_rows_once(spark):
    df = spark.createDataFrame([("elm st elm",), ("oak st",), (None,)], "place string")
    terms, idf, n = fit_vocabulary(df, "place")
    found = dict(zip(terms, idf, strict=True))
    assert n == 3 and set(terms[:2]) == {"elm", "st"}
    assert found["elm"] == pytest.approx(math.log(4 / 2) + 1)  # in one row, though twice
    assert found["st"] == pytest.approx(math.log(4 / 3) + 1)


def test_dates_refuse_a_line_end(spark):
    df = spark.createDataFrame([("7/3/26",), ("7/3/26\n",)], "t string")
    assert [str(r[0]) for r in df.select(parse_day_month_year("t")).collect()] == ["2026-03-07", "None"]
