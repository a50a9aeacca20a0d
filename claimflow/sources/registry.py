"""Model registry kept as a small Parquet table of versions.

A version row holds model_name, version, run_id, artifact_path, created_at,
aliases (ARRAY<STRING>) and status. An alias names at most one version of a
model. Resolution picks the version holding the requested alias, otherwise the
highest version; status is not considered.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.sources.workspace import exists

VERSIONS_SCHEMA = (
    "model_name string, version bigint, run_id string, artifact_path string, created_at timestamp, aliases array<string>, status string"
)


def resolve_versions(versions: DataFrame, aliases: Sequence[str | None]) -> DataFrame:
    """One row per model and requested alias: version and artifact path to score with."""
    spark = versions.sparkSession
    requested = spark.createDataFrame([(a,) for a in aliases], "requested_alias string")
    highest = versions.groupBy("model_name").agg(F.max("version").alias("_highest"))
    models = highest.crossJoin(F.broadcast(requested))
    holders = versions.select(
        F.col("model_name").alias("_m"), F.col("version").alias("_aliased"), F.explode("aliases").alias("_alias")
    )
    resolved = models.join(
        holders, on=(F.col("model_name") == F.col("_m")) & (F.col("requested_alias") == F.col("_alias")), how="left"
    ).select("model_name", "requested_alias", F.coalesce("_aliased", "_highest").alias("version"))
    return resolved.join(versions.select("model_name", "version", "artifact_path"), on=["model_name", "version"], how="inner").select(
        "model_name", "requested_alias", "version", "artifact_path"
    )


def resolve_one(versions: DataFrame, model_name: str, alias: str | None = None) -> tuple[int, str]:
    """The (version, artifact_path) to load for one model; resolved once, e.g. at stream start."""
    row = resolve_versions(versions.where(F.col("model_name") == model_name), [alias]).first()
    if row is None:
        raise LookupError(f"no registered version of model {model_name!r}")
    return int(row["version"]), row["artifact_path"]


def register_version(
    spark: SparkSession, registry_path: str, model_name: str, artifact_path: str, aliases: Sequence[str] = ()
) -> int:
    """Append a new version row (highest + 1) to the registry table and return its number.

    A new alias moves to the new version: older rows keep their other aliases.
    Assumes one writer per model at a time.
    """
    top = None
    if exists(spark, registry_path):
        top = spark.read.parquet(registry_path).where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
    version = int(top or 0) + 1
    row = spark.createDataFrame(
        [(model_name, version, uuid.uuid4().hex[:16], artifact_path, list(aliases), "READY")],
        "model_name string, version bigint, run_id string, artifact_path string, aliases array<string>, status string",
    ).withColumn("created_at", F.current_timestamp())
    row = row.select(*[c.split(" ")[0] for c in VERSIONS_SCHEMA.split(", ")])
    row.write.mode("append").parquet(registry_path)
    return version


def read_registry(spark: SparkSession, registry_path: str) -> DataFrame:
    """Registry rows; when several versions claim one alias, only the newest keeps it."""
    versions = spark.read.parquet(registry_path)
    owners = (
        versions.select("model_name", "version", F.explode("aliases").alias("_alias"))
        .groupBy("model_name", "_alias")
        .agg(F.max("version").alias("_owner"))
    )
    kept = (
        versions.select("model_name", "version", F.explode_outer("aliases").alias("_alias"))
        .join(owners, on=["model_name", "_alias"], how="left")
        .where(F.col("_alias").isNull() | (F.col("_owner") == F.col("version")))
        .groupBy("model_name", "version")
        .agg(F.array_compact(F.collect_list("_alias")).alias("_aliases"))
    )
    return versions.drop("aliases").join(kept, on=["model_name", "version"], how="left").withColumn(
        "aliases", F.coalesce("_aliases", F.array().cast("array<string>"))
    ).drop("_aliases")


def resolve_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the 'champion', 'challenger' and unaliased versions of every registered model."""
    versions = spark.read.parquet(f"{folder.rstrip('/')}/model_versions.parquet")
    return resolve_versions(versions, ["champion", "challenger", None])
