"""Row-level change feeds: derive them, reduce them, replay them and fold them into totals.

A change row is a row image plus ``_change_type`` (insert, update_preimage,
update_postimage, delete), ``_commit_version`` and ``_commit_timestamp``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.keyed import latest_per_key

CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
CHANGE_COLUMNS = [CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP]

INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"


def diff_snapshots(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    version: int | Column | None = None,
    timestamp: Column | None = None,
    ignored: Sequence[str] = (),
) -> DataFrame:
    """Change rows that turn ``before`` into ``after`` (both keyed on ``keys``).

    A key only in ``after`` gives an insert, only in ``before`` a delete, and in
    both with any other column different (NULL equals NULL) a pre- and a
    post-image. Unchanged keys give nothing, nor do keys that differ only in the
    ``ignored`` columns. One full outer join on the keys.
    """
    keys = list(keys)
    cols = after.columns
    b = before.select(*[F.col(k).alias(f"_bk{i}") for i, k in enumerate(keys)], F.struct(*cols).alias("_b"))
    a = after.select(*[F.col(k).alias(f"_ak{i}") for i, k in enumerate(keys)], F.struct(*cols).alias("_a"))
    cond = None
    for i in range(len(keys)):
        c = b[f"_bk{i}"].eqNullSafe(a[f"_ak{i}"])
        cond = c if cond is None else cond & c
    joined = b.join(a, on=cond, how="full_outer")

    def image(kind: str, src: str) -> Column:
        return F.struct(F.lit(kind).alias(CHANGE_TYPE), F.col(src).alias("_img"))

    def compared(src: str) -> Column:
        return F.struct(*[F.col(src)[c] for c in cols if c not in ignored])

    # Unchanged keys fall through to NULL, which explodes to no rows.
    changes = (
        F.when(F.col("_b").isNull(), F.array(image(INSERT, "_a")))
        .when(F.col("_a").isNull(), F.array(image(DELETE, "_b")))
        .when(~compared("_b").eqNullSafe(compared("_a")), F.array(image(PREIMAGE, "_b"), image(POSTIMAGE, "_a")))
    )
    out = joined.select(F.explode(changes).alias("_c")).select("_c._img.*", F.col(f"_c.{CHANGE_TYPE}"))
    if version is not None:
        out = out.withColumn(COMMIT_VERSION, version if isinstance(version, Column) else F.lit(version).cast("bigint"))
    if timestamp is not None:
        out = out.withColumn(COMMIT_TIMESTAMP, timestamp)
    return out


def changed_rows(feed: DataFrame, keep_version: bool = False) -> DataFrame:
    """Inserts and post-images only, without change metadata (optionally keeping the version)."""
    kept = feed.where(F.col(CHANGE_TYPE).isin(INSERT, POSTIMAGE))
    drop = [c for c in CHANGE_COLUMNS if not (keep_version and c == COMMIT_VERSION)]
    return kept.drop(*drop)


def current_state(feed: DataFrame, keys: Sequence[str], version: str = COMMIT_VERSION) -> DataFrame:
    """Replay a change feed: per key the latest non-pre-image row decides; a delete removes the key.

    Output: the image columns and ``version``. The result does not depend on
    the order rows are read in; exact repeats collapse.
    """
    image_cols = [c for c in feed.columns if c not in CHANGE_COLUMNS]
    live = feed.where(F.col(CHANGE_TYPE) != PREIMAGE).select(*image_cols, version, CHANGE_TYPE)
    latest = latest_per_key(live, keys, [version])
    return latest.where(F.col(CHANGE_TYPE) != DELETE).select(*image_cols, version)


def signed_deltas(changes: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Per group: signed sum, signed count of non-NULL values and signed row count of a change set.

    Pre-images and deletes subtract, inserts and post-images add.
    """
    sign = F.when(F.col(CHANGE_TYPE).isin(PREIMAGE, DELETE), F.lit(-1)).otherwise(F.lit(1))
    return changes.groupBy(*groups).agg(
        F.sum(sign * F.col(value).cast("bigint")).alias("_sum"),
        F.sum(F.when(F.col(value).isNotNull(), sign).otherwise(0)).cast("bigint").alias("_nonnull"),
        F.sum(sign).cast("bigint").alias("_rows"),
    )


def fold_totals(totals: DataFrame, deltas: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add signed deltas to stored totals (``_sum``, ``_nonnull``, ``_rows`` per group).

    Groups whose row count reaches zero disappear; groups compare null-safely.
    """
    groups = list(groups)
    t = totals.select(*[F.col(g).alias(f"_t{i}") for i, g in enumerate(groups)], "_sum", "_nonnull", "_rows")
    d = deltas.select(
        *[F.col(g).alias(f"_d{i}") for i, g in enumerate(groups)],
        F.col("_sum").alias("_dsum"),
        F.col("_nonnull").alias("_dnonnull"),
        F.col("_rows").alias("_drows"),
    )
    cond = None
    for i in range(len(groups)):
        c = t[f"_t{i}"].eqNullSafe(d[f"_d{i}"])
        cond = c if cond is None else cond & c
    j = t.join(d, on=cond, how="full_outer")
    zero = F.lit(0).cast("bigint")
    merged = j.select(
        *[F.when(F.col("_drows").isNotNull(), F.col(f"_d{i}")).otherwise(F.col(f"_t{i}")).alias(g) for i, g in enumerate(groups)],
        (F.coalesce("_sum", zero) + F.coalesce("_dsum", zero)).alias("_sum"),
        (F.coalesce("_nonnull", zero) + F.coalesce("_dnonnull", zero)).alias("_nonnull"),
        (F.coalesce("_rows", zero) + F.coalesce("_drows", zero)).alias("_rows"),
    )
    return merged.where(F.col("_rows") > 0)


def totals_view(totals: DataFrame, groups: Sequence[str], alias: str) -> DataFrame:
    """Public view of stored totals: the sum, NULL when the group has no non-NULL value."""
    return totals.select(*groups, F.when(F.col("_nonnull") > 0, F.col("_sum")).cast("bigint").alias(alias))


def empty_totals(spark, groups_schema: str) -> DataFrame:
    return spark.createDataFrame([], f"{groups_schema}, _sum bigint, _nonnull bigint, _rows bigint")
