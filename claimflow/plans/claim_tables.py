"""The claims database: bronze, silver and gold tables with fixed schemas, recreated and filled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from claimflow import claims
from claimflow.operators.keyed import upsert
from claimflow.plans.features import scoring_request
from claimflow.plans.silver import silver_batch
from claimflow.sources.catalog import merge_table, recreate_table
from claimflow.sources.tables import read_table
from claimflow.sources.workspace import new_run_folder

DATABASE = "claims"
RESCUED = "_rescued_data"

SCHEMAS = {
    "bronze": StructType([StructField(c, StringType()) for c in (*claims.FIELDS, RESCUED)]),
    "silver": StructType(list(claims.TYPED_SCHEMA.fields)),
    "gold": StructType(list(claims.TYPED_SCHEMA.fields)).add("incident_weekend_flag", IntegerType()).add("prediction", IntegerType()),
}


def recreate_claim_tables(spark: SparkSession, database: str = DATABASE) -> dict[str, str]:
    """Empty bronze, silver and gold tables, whatever they held; the database is created if absent.

    Returns an unused checkpoint folder for each table's stage: a stage that starts
    from it reads all its input again.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, schema in SCHEMAS.items():
        recreate_table(spark, f"{database}.{name}", schema)
    return {name: new_run_folder(spark, f"{name}-progress") for name in SCHEMAS}


def fill_claim_tables(spark: SparkSession, records: DataFrame, silver: DataFrame, database: str = DATABASE) -> None:
    """Append ``records`` to bronze, and merge the typed claims into silver and, with a stand-in prediction, into gold."""
    raw = records.select(*claims.FIELDS, F.lit(None).cast("string").alias(RESCUED))
    raw.write.mode("append").insertInto(f"{database}.bronze")
    major = F.when(F.col("incident_severity") == "Major Damage", 1).otherwise(0)
    for name, rows in {"silver": silver, "gold": scoring_request(silver).withColumn("prediction", major)}.items():
        merge_table(f"{database}.{name}", upsert(spark.table(f"{database}.{name}"), rows, claims.KEY))


def column_counts(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """One row per table and column: its type, the table's rows and how many of them have a value."""
    parts = []
    for name in SCHEMAS:
        table = spark.table(f"{database}.{name}")
        counts = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in table.columns])
        columns = [
            F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f.name).alias("value_count"))
            for i, f in enumerate(table.schema.fields, start=1)
        ]
        one = counts.select("_rows", F.explode(F.array(*columns)).alias("c"))
        parts.append(one.select(F.lit(name).alias("table_name"), "c.position", "c.column_name", "c.data_type", F.col("_rows").alias("row_count"), "c.value_count"))
    return reduce(DataFrame.unionByName, parts)


def refilled_claim_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the tables, recreate them, fill them again and count: nothing of the first filling is left."""
    records, silver = read_table(spark, folder, "claim_records"), silver_batch(spark, folder)
    for _ in range(2):
        recreate_claim_tables(spark)
        fill_claim_tables(spark, records, silver)
    return column_counts(spark)
