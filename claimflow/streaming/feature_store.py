"""The keyed feature table: created once, and stored into only with sound keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow import claims
from claimflow.operators.keyed import upsert
from claimflow.plans.features import features_batch
from claimflow.sources.keyed_table import KeyedTable
from claimflow.sources.tables import materialize
from claimflow.sources.workspace import new_run_folder
from claimflow.streaming.stages import FEATURE_SCHEMA

STORED_SCHEMA = StructType([FEATURE_SCHEMA[c] for c in claims.FEATURE_TABLE_COLUMNS])

# Columns that a stored feature row must fill.
REQUIRED = [*claims.KEY, "incident_weekend_flag"]


def create_feature_table(spark: SparkSession, path: str) -> tuple[KeyedTable, str]:
    """The feature table at ``path``, created empty if absent, and a new checkpoint folder.

    An existing table keeps its rows. The feature stage starts from the new
    checkpoint folder, so it reads all its input again after each creation.
    """
    table = KeyedTable(spark, path, STORED_SCHEMA, claims.KEY)
    if table.current_version() is None:
        table.commit(1, table.read(), lambda stored, none: stored)
    return table, new_run_folder(spark, "feature-progress")


def refuse_unsound(rows: DataFrame, keys: Sequence[str], required: Sequence[str]) -> None:
    """Raise ValueError if a required column is NULL anywhere or a key occurs twice."""
    missing = F.greatest(*[F.col(c).isNull().cast("int") for c in required])
    per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum(missing).alias("_missing"))
    found = per_key.agg(F.count_if(F.col("_n") > 1).alias("repeated"), F.coalesce(F.sum("_missing"), F.lit(0)).alias("missing")).first()
    if found["repeated"] or found["missing"]:
        raise ValueError(f"refused: {found['repeated']} keys occur twice, {found['missing']} rows lack one of {', '.join(required)}")


def store_features(table: KeyedTable, rows: DataFrame) -> None:
    """Store ``rows`` whole or not at all; a claim that is stored already is replaced."""
    rows = materialize(rows.select(*table.schema.names))
    refuse_unsound(rows, table.keys, REQUIRED)
    table.commit((table.current_version() or 0) + 1, rows, lambda stored, new: upsert(stored, new, table.keys))


def stored_claim_features(spark: SparkSession, folder: str) -> DataFrame:
    """Create the table, store the features of the current claims, create it again and read it."""
    path = f"{new_run_folder(spark, 'feature-table')}/features"
    table, _ = create_feature_table(spark, path)
    store_features(table, features_batch(spark, folder))
    again, _ = create_feature_table(spark, path)
    return again.read()
