"""Keyed-table operators: latest row per key, upsert and deduplication.

Keys compare null-safely by default, which makes every merge idempotent: a row
with a NULL key part matches its own earlier delivery instead of piling up.

Latest-per-key is an aggregation (``max_by`` over an ordering struct) rather
than a ranking window, so a hot key is reduced map-side before the shuffle and
never has to sit whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.columns import cast_to


def key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = True) -> Column:
    """Join condition on equal keys; NULL matches NULL when ``null_safe``."""
    parts = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys]
    return reduce(lambda a, b: a & b, parts)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per distinct key (NULLs group together): the row with the highest ``order``.

    ``order`` is compared left to right; NULL ranks below any value. Ties between
    different rows are broken arbitrarily.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), ordering).alias("_latest"))
    return picked.select(*keys, "_latest.*").select(*df.columns)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``.

    Matched target rows are replaced by the source row in every column, new keys
    are inserted and unmatched target rows are kept. The source is cast to the
    target's columns and types; extra source columns are ignored. The source
    must hold at most one row per key (see :func:`latest_per_key`).
    """
    src = cast_to(source, target.schema)
    src_keys = src.select(*keys)
    kept = target.join(src_keys, on=key_condition(target, src_keys, keys, null_safe), how="left_anti")
    return kept.unionByName(src)


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key (NULLs group together)."""
    return df.dropDuplicates(list(keys))
