"""Catalog tables that are replaced as a whole, so that readers see the old rows or the new ones.

Every replacement writes a new folder and then points the table's name at it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimflow.sources.workspace import new_run_folder


def replace_table(rows: DataFrame, name: str) -> DataFrame:
    """Make ``rows`` the whole content of the table ``name``, and return that table."""
    spark = rows.sparkSession
    path = f"{new_run_folder(spark, 'tables')}/{name.rsplit('.', 1)[-1]}"
    rows.write.mode("overwrite").option("path", path).saveAsTable(name, format="parquet")
    return spark.table(name)


def publish(rows: DataFrame, table: str, view: str) -> DataFrame:
    """Replace ``table`` and let the session's view ``view`` show its present rows."""
    replace_table(rows, table).createOrReplaceTempView(view)
    return rows.sparkSession.table(view)


def recreate_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """Drop the table ``name`` if it exists and create it empty, with exactly ``schema``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return replace_table(spark.createDataFrame([], schema), name)


def merge_table(name: str, merged: DataFrame) -> DataFrame:
    """Replace the table ``name`` by rows that were derived from it.

    They are written once, to a folder of their own, before the table moves there.
    """
    spark = merged.sparkSession
    path = f"{new_run_folder(spark, 'tables')}/{name.rsplit('.', 1)[-1]}"
    merged.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=merged.schema)
    return spark.table(name)
