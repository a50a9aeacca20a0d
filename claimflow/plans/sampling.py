"""Ordinals, seeded shuffles, samples, column permutation and stand-in claim synthesis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow import claims
from claimflow.operators.keyed import dedupe_by_key
from claimflow.operators.ordering import permute_columns, random_six_digit_keys, row_ordinal, sample_rows, shuffle_rows
from claimflow.sources.tables import read_table

# Fields that the stand-in claim generator shuffles independently across rows.
PERMUTED_FIELDS = ["date_of_birth", "property_damage", "incident_severity", "insured_hobbies"]

DEFAULT_SEED = 46140523


def claim_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "claim_records")


def numbered_claims(spark: SparkSession, folder: str) -> DataFrame:
    return row_ordinal(claim_rows(spark, folder), "row_num")


def shuffled_claims(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return shuffle_rows(claim_rows(spark, folder), seed, "position")


def sampled_claims(spark: SparkSession, folder: str, n: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    return sample_rows(claim_rows(spark, folder), n, seed)


def permuted_claims(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The 37 claim fields with four fields independently shuffled across rows."""
    return permute_columns(df.select(*claims.FIELDS), PERMUTED_FIELDS, seed)


def rekeyed_claims(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The 37 claim fields with the four key fields replaced by random six-digit integers."""
    return random_six_digit_keys(df.select(*claims.FIELDS), claims.KEY, seed)


def stand_in_claims(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Permuted fields, random keys, then one arbitrary row per new key, all as text."""
    fresh = dedupe_by_key(rekeyed_claims(permuted_claims(df, seed), seed), claims.KEY)
    return fresh.select(*[fresh[c].cast("string").alias(c) for c in claims.FIELDS])


def permuted_claims_query(spark: SparkSession, folder: str) -> DataFrame:
    return permuted_claims(claim_rows(spark, folder))


def rekeyed_claims_query(spark: SparkSession, folder: str) -> DataFrame:
    return rekeyed_claims(claim_rows(spark, folder))
