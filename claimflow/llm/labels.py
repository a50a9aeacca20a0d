"""Labelled documents for training, kept apart from those held out for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000  # most labelled rows a classifier is fitted on


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the crc32 of the id as text leaves the remainder ``fold``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of labelled documents outside the held-out fold.

    Where there are more than ``limit``, an even share of them is taken by a hash of the
    id. Documents labelled twice in different ways and null labels are left out.
    """
    known = (
        labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"), 5, 0))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("_most"))
        .filter("label = _most")
        .drop("_most")
    )
    share = min(1.0, limit / max(known.count(), 1))
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(known, "doc_id").select("text", "label")
