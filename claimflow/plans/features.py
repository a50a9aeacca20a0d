"""Feature derivation, the response table, training sets and feature lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import claims
from claimflow.functions.features import age_years, encode_label, weekend_flag, whole_months
from claimflow.functions.numbers import to_int
from claimflow.operators.columns import drop_incomplete
from claimflow.operators.keyed import key_condition, latest_per_key
from claimflow.plans.silver import latest_silver, silver_batch, typed_claims
from claimflow.sources.catalog import publish, replace_table
from claimflow.sources.tables import read_table, stored


def date_features(df: DataFrame) -> dict:
    return {
        "incident_weekend_flag": weekend_flag("incident_date"),
        "months_as_customer": whole_months("incident_date", "policy_bind_date"),
        "age": age_years("incident_date", "date_of_birth"),
    }


def claim_features(silver: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Feature rows: the claim fields without dates, then the weekend flag, tenure and age.

    Rows with a NULL or NaN in any feature column are dropped. Columns in
    ``carry`` (such as a commit version) ride along last. Works unchanged on a
    batch or a streaming DataFrame.
    """
    derived = silver.withColumns(date_features(silver))
    out = derived.select(*claims.FEATURE_TABLE_COLUMNS, *carry)
    return drop_incomplete(out, subset=claims.FEATURE_TABLE_COLUMNS)


def labeled_claim_features(silver: DataFrame, response_text: DataFrame) -> DataFrame:
    """Silver rows matched to labels: birth date kept, bind and incident dates dropped,
    then the weekend flag and the 0/1 label last; incomplete rows are dropped."""
    labels = response_text.select(*[to_int(k).alias(k) for k in claims.KEY], F.col(claims.LABEL).alias("_label_text"))
    joined = silver.join(labels, on=key_condition(silver, labels, claims.KEY, null_safe=False), how="inner")
    kept = [c for c in claims.FIELDS if c not in ("policy_bind_date", "incident_date")]
    out = joined.select(
        *[silver[c] for c in kept],
        weekend_flag(silver["incident_date"]).alias("incident_weekend_flag"),
        encode_label(F.col("_label_text")).alias(claims.LABEL),
    )
    return drop_incomplete(out)


def response(labels: DataFrame) -> DataFrame:
    """Claim key as INT and the 0/1 label, one row per label row."""
    return labels.select(*[to_int(k).alias(k) for k in claims.KEY], encode_label(claims.LABEL).alias(claims.LABEL))


def training_set(resp: DataFrame, features: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Each response row with the non-key features of the feature row of equal key.

    A NULL key part matches nothing. By default rows with any NULL are dropped
    (so unmatched labels go); ``keep_unmatched`` keeps every label row instead.
    """
    feats = features.select(*claims.KEY, *claims.NON_KEY_FEATURES)
    joined = resp.join(feats, on=list(claims.KEY), how="left" if keep_unmatched else "inner")
    out = joined.select(*claims.KEY, claims.LABEL, *claims.NON_KEY_FEATURES)
    return out if keep_unmatched else drop_incomplete(out)


def lookup_missing(request: DataFrame, features: DataFrame, wanted: Sequence[str] = claims.LOOKUP_FEATURES) -> DataFrame:
    """Fetch by claim key the inputs ``request`` lacks; columns the request has are kept from it."""
    missing = [c for c in wanted if c not in request.columns]
    if not missing:
        return request
    feats = features.select(*claims.KEY, *missing)
    out = request.join(feats, on=list(claims.KEY), how="left")
    return out.select(*request.columns, *missing)


def scoring_request(silver: DataFrame) -> DataFrame:
    """A scoring request: silver's columns and the weekend flag."""
    return silver.withColumn("incident_weekend_flag", weekend_flag("incident_date"))


def join_changed_to_silver(changed: DataFrame, silver: DataFrame) -> DataFrame:
    """Each changed feature row with the silver row of equal key (no NULL part matches):
    silver's 37 columns and the feature row's weekend flag."""
    f = changed.select(*claims.KEY, "incident_weekend_flag")
    return silver.join(f, on=list(claims.KEY), how="inner").select(*claims.FIELDS, "incident_weekend_flag")


# Queries over a data folder ----------------------------------------------------------------


def features_batch(spark: SparkSession, folder: str) -> DataFrame:
    return claim_features(silver_batch(spark, folder))


def date_features_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    typed = typed_claims(spark, folder)
    return typed.select("source_file", "line_no", *[e.alias(n) for n, e in date_features(typed).items()])


def labeled_features_batch(spark: SparkSession, folder: str) -> DataFrame:
    return labeled_claim_features(silver_batch(spark, folder), read_table(spark, folder, "fraud_labels"))


def response_batch(spark: SparkSession, folder: str) -> DataFrame:
    return response(read_table(spark, folder, "fraud_labels"))


def published_response(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the response table by the present outcomes and show them through the view ``fraud_response``."""
    return publish(response_batch(spark, folder), "fraud_response_table", "fraud_response")


def stored_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the training table as a whole by the labelled claims with their features."""
    return replace_table(training_set(response_batch(spark, folder), features_batch(spark, folder)), "fraud_training_table")


def training_set_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The stored training table: written whole, then read back for fitting."""
    return stored(training_set(response_batch(spark, folder), features_batch(spark, folder)), "training-set")


def training_set_all_labels_batch(spark: SparkSession, folder: str) -> DataFrame:
    return stored(training_set(response_batch(spark, folder), features_batch(spark, folder), keep_unmatched=True), "labelled-claims")


def lookup_missing_batch(spark: SparkSession, folder: str) -> DataFrame:
    silver = silver_batch(spark, folder)
    return lookup_missing(scoring_request(silver), claim_features(silver))


def latest_complete_features(typed: DataFrame, columns: Sequence[str] = claims.FEATURE_TABLE_COLUMNS) -> DataFrame:
    """Per claim the features of its latest complete delivery: one that brings a NULL leaves the older row.

    Only ``columns``, the claim key among them, and the delivery are carried along.
    """
    complete = claim_features(typed, carry=claims.DELIVERY_ORDER).select(*columns, *claims.DELIVERY_ORDER)
    return latest_per_key(complete, claims.KEY, claims.DELIVERY_ORDER)


def current_claims_with_flags(typed: DataFrame, silver: DataFrame) -> DataFrame:
    """The silver rows of all claims that the feature table knows from some delivery in ``typed``."""
    return join_changed_to_silver(latest_complete_features(typed, [*claims.KEY, "incident_weekend_flag"]), silver)


def changed_features_join_silver_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table fed by every delivery, joined to the current silver row of each claim."""
    typed = stored(typed_claims(spark, folder), "typed-claims")
    return current_claims_with_flags(typed, stored(latest_silver(typed), "silver"))


def features_and_gold_rows(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The rows of the feature table and of gold, from claims that are typed and reduced to silver once."""
    typed = stored(typed_claims(spark, folder), "typed-claims")
    silver = stored(latest_silver(typed), "silver")
    return {"features": claim_features(silver), "gold": current_claims_with_flags(typed, silver)}
