"""The fraud model over time: how an earlier one would have done since, and what a new version changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import claims
from claimflow.plans.features import (
    claim_features,
    join_changed_to_silver,
    latest_complete_features,
    lookup_missing,
    response_batch,
    training_set,
)
from claimflow.plans.history import utc_date
from claimflow.plans.metrics import classification_metrics
from claimflow.plans.model import (
    MODEL_NAME,
    ForestParams,
    encode_rows,
    fit_encoders,
    fit_forest,
    fit_model,
    registered_model,
    save_model,
    score,
    stratified_split,
)
from claimflow.plans.silver import SPLIT_INSTANT, latest_silver, typed_claims
from claimflow.sources.registry import register_version
from claimflow.sources.tables import materialize
from claimflow.sources.workspace import new_run_folder

NEXT_VERSION = ForestParams(max_depth=8)


def backtest(typed: DataFrame, response: DataFrame, cut: str, params: ForestParams = ForestParams()) -> DataFrame:
    """Train on the claims delivered before ``cut`` and measure the model per week on those that first came later.

    ``typed`` are typed rows with their delivery. Weeks begin on Monday, in UTC.
    """
    before = F.col("arrived_at") < F.to_timestamp(F.lit(cut))
    known = training_set(response, claim_features(materialize(latest_silver(typed.where(before)))))
    model = fit_model(materialize(known), params)
    since = typed.groupBy(*claims.KEY).agg(F.min("arrived_at").alias("arrived_at")).where(~before)
    week = F.date_trunc("week", utc_date("arrived_at")).cast("date")
    labelled = training_set(response, claim_features(materialize(latest_silver(typed))))
    later = materialize(labelled.join(since.select(*claims.KEY, week.alias("week_start")), list(claims.KEY)))
    return classification_metrics(score(model, later), claims.LABEL, "prediction", "week_start").drop("accuracy")


def changed_predictions(gold: DataFrame, rescored: DataFrame) -> DataFrame:
    """By claim key the prediction in ``gold`` and the one that replaces it."""
    old = gold.select(*claims.KEY, F.col("prediction").alias("previous_prediction"))
    both = old.join(rescored.select(*claims.KEY, "prediction"), list(claims.KEY))
    return both.withColumn("changed", F.col("previous_prediction") != F.col("prediction"))


# Queries over a data folder ----------------------------------------------------------------


def backtest_fraud_model(spark: SparkSession, folder: str, params: ForestParams = ForestParams()) -> DataFrame:
    """The fraud model of a past date, measured week by week on the claims that came later."""
    return backtest(materialize(typed_claims(spark, folder)), response_batch(spark, folder), SPLIT_INSTANT, params)


def rescore_gold(spark: SparkSession, folder: str, first: ForestParams = ForestParams(), second: ForestParams = NEXT_VERSION) -> DataFrame:
    """Score all of gold again when a new version becomes champion, and show whose prediction changed.

    Both versions are fitted on the same training rows, saved, and loaded by the alias that the newer one takes over.
    """
    run = new_run_folder(spark, "model-versions")
    typed = materialize(typed_claims(spark, folder))
    silver, features = materialize(latest_silver(typed)), materialize(latest_complete_features(typed))
    request = materialize(lookup_missing(join_changed_to_silver(features, silver), features))
    labelled = training_set(response_batch(spark, folder), claim_features(silver))
    train = materialize(stratified_split(materialize(labelled))).where(F.col("split") == "train")
    encoders = fit_encoders(train)
    encoded = encode_rows(encoders, train)

    def scored_by_champion(params: ForestParams, rows: DataFrame) -> DataFrame:
        artifact = save_model(spark, fit_forest(encoders, encoded, params), f"{run}/depth-{params.max_depth}")
        register_version(spark, f"{run}/registry", MODEL_NAME, artifact, ["champion"])
        return materialize(score(registered_model(spark, f"{run}/registry"), rows))

    gold = scored_by_champion(first, request)
    return changed_predictions(gold, scored_by_champion(second, gold.drop("prediction")))
