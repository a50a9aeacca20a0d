"""Change-feed plans over the claims: replay, reduce, diff and maintained city totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import claims
from claimflow.operators.changes import (
    COMMIT_VERSION,
    changed_rows,
    current_state,
    diff_snapshots,
    fold_totals,
    signed_deltas,
    totals_view,
)
from claimflow.operators.keyed import latest_per_key
from claimflow.plans.silver import SPLIT_INSTANT, latest_silver, typed_claims
from claimflow.sources.tables import materialize, read_table


def claim_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "claim_changes")


def changed_claim_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts and post-images of the claims change feed, without change metadata."""
    return changed_rows(claim_changes(spark, folder)).select(*claims.FIELDS)


def applied_claim_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The claims table the change feed describes, with the commit version of each row."""
    return current_state(claim_changes(spark, folder), claims.KEY).select(*claims.FIELDS, COMMIT_VERSION)


def city_totals_from_feed(feed: DataFrame, batch_versions: int = 0) -> DataFrame:
    """City totals maintained incrementally from a raw change feed.

    The feed is cut into batches of commits. Each batch is first applied to the
    keyed claims state, then the state's effective changes (a diff of the
    touched keys, which removes retried deliveries and stale images) are folded
    into the stored totals: pre-images and deletes subtract, inserts and
    post-images add. With ``batch_versions`` 0 the whole feed is one batch.
    """
    spark = feed.sparkSession
    groups = ["incident_city"]
    image_cols = [c for c in claims.FIELDS]
    bounds = [None]
    if batch_versions > 0:
        lo, hi = feed.agg(F.min(COMMIT_VERSION), F.max(COMMIT_VERSION)).first()
        bounds = list(range(int(lo) + batch_versions - 1, int(hi), batch_versions)) + [int(hi)] if lo is not None else [None]
    state = spark.createDataFrame([], claims.TYPED_SCHEMA).withColumn(COMMIT_VERSION, F.lit(None).cast("bigint"))
    totals = spark.createDataFrame([], "incident_city string, _sum bigint, _nonnull bigint, _rows bigint")
    previous = None
    for upper in bounds:
        batch = feed
        if upper is not None:
            batch = feed.where(F.col(COMMIT_VERSION) <= upper)
            if previous is not None:
                batch = batch.where(F.col(COMMIT_VERSION) > previous)
        # Replay the batch on top of the current state, keeping the newest version per key.
        replayed = current_state(
            state.withColumn("_change_type", F.lit("insert")).withColumn("_commit_timestamp", F.lit(None).cast("timestamp")).unionByName(
                batch.select(*image_cols, "_change_type", COMMIT_VERSION, "_commit_timestamp")
            ),
            claims.KEY,
        )
        new_state = materialize(replayed)
        effective = diff_snapshots(state.select(*image_cols), new_state.select(*image_cols), claims.KEY)
        totals = materialize(fold_totals(totals, signed_deltas(effective, groups, "total_claim_amount"), groups))
        state, previous = new_state, upper
    return totals_view(totals, groups, "claim_amount")


def maintained_city_totals(spark: SparkSession, folder: str) -> DataFrame:
    return city_totals_from_feed(claim_changes(spark, folder), batch_versions=0)


def silver_snapshot_diff(spark: SparkSession, folder: str, split_at: str = SPLIT_INSTANT, with_commit: bool = False) -> DataFrame:
    """Change rows between silver before ``split_at`` (version 1) and silver over all deliveries (version 2).

    With ``with_commit`` the rows carry ``_commit_version`` 2 and the diff time as ``_commit_timestamp``.
    """
    typed = typed_claims(spark, folder)
    before = materialize(latest_silver(typed.where(F.col("arrived_at") < F.to_timestamp(F.lit(split_at)))))
    after = materialize(latest_silver(typed))
    if not with_commit:
        return diff_snapshots(before, after, claims.KEY)
    return diff_snapshots(before, after, claims.KEY, version=F.lit(2).cast("bigint"), timestamp=F.current_timestamp())


def latest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Newest event per user by (ts, event_id); NULLs rank lowest."""
    events = read_table(spark, folder, "events")
    return latest_per_key(events, ["user_id"], ["ts", "event_id"])
