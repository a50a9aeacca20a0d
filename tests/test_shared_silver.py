"""Queries that need silver twice reduce the claims to it once."""

from claimflow.plans import features


def test_row_counts_read_one_silver_table(spark, data_root):
    tables = features.features_and_gold_rows(spark, f"{data_root}/sf0.001")
    assert set(tables["features"].inputFiles()) & set(tables["gold"].inputFiles())
