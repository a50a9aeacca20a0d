"""Ordinals, seeded shuffles, samples and column permutations without a single-partition step.

Global numbering works like a distributed zip-with-index: the rows are
(optionally range-sorted and) stored with their position inside their partition,
a running sum over the partitions' row counts gives each partition's offset, and
every row adds that offset. Only the offsets, one row per partition, are gathered
and broadcast; the rows themselves stay where they are.

Seeded orders use two 64-bit hashes of the seed and the row's values, NULLs included,
so they do not depend on partitioning or retries. Exact copies of a row tie; they
are told apart by the number that they get, and as they are equal it does not
matter which of them gets which.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.sources.tables import stored


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the given values: a reproducible random key."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def number_rows(df: DataFrame, name: str, order: Sequence[str] | None = None) -> DataFrame:
    """Add ``name``, a BIGINT from 1 to n, each used once.

    With ``order`` the numbers follow that ascending order (ties in any order);
    without it, they follow the scan order. Positions are stored with the rows, so a
    lost executor cannot renumber a partition.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    tagged = stored(df.withColumns({"_pid": F.spark_partition_id(), "_local": local}), "numbered")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), on="_pid", how="inner")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1)).drop("_pid", "_local", "_offset")


def row_ordinal(df: DataFrame, name: str = "row_num") -> DataFrame:
    """Number all rows 1..n in scan order without gathering them in one place."""
    return number_rows(df, name).select(*df.columns, name)


def seeded_order_keys(df: DataFrame, seed: int) -> DataFrame:
    """Add ``_key`` and ``_key2``, seeded hashes of the row that tell a NULL from a missing value."""
    cols = [c for name in df.columns for c in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())]
    return df.withColumns({"_key": seeded_hash(seed, *cols), "_key2": seeded_hash(seed, F.lit("second"), *cols)})


def number_by_values(df: DataFrame, seed: int, name: str) -> DataFrame:
    """Every row with a seeded random number 1..n that follows from the rows' values alone."""
    return number_rows(seeded_order_keys(df, seed), name, order=["_key", "_key2"]).select(*df.columns, name)


def shuffle_rows(df: DataFrame, seed: int, name: str = "position") -> DataFrame:
    """Every row with a seeded random position 1..n, stable under retries and repartitioning."""
    return number_by_values(df, seed, name)


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for a seed whatever the partitioning.

    A distributed top-k on a seeded hash: each partition keeps its n smallest keys.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    keyed = df.withColumn("_key", seeded_hash(seed, *cols))
    return keyed.orderBy("_key", *cols).limit(int(n)).drop("_key")


def permute_columns(df: DataFrame, columns: Sequence[str], seed: int) -> DataFrame:
    """Reorder each of ``columns`` independently across rows; the other columns stay together.

    Rows are numbered once by their values. Each permuted column is then put in a
    random order of those numbers, and paired back by position (an equi-join on a
    unique key, so no group can be hot). All of that moves the permuted columns alone;
    the rows themselves are moved once, when they get their new values.
    """
    tagged = number_rows(seeded_order_keys(df, seed), "_id")
    placed = number_rows(tagged.select("_id", "_key", "_key2", *columns), "_pos", order=["_key", "_key2"])
    drawn_values = placed.select("_id", "_pos")
    for i, c in enumerate(columns):
        drawn = placed.select(F.col(f"`{c}`"), F.col("_pos").alias("_row"), seeded_hash(seed, F.lit(f"{i}:{c}"), "_pos").alias("_key"))
        moved = number_rows(drawn, "_pos", order=["_key", "_row"]).select("_pos", F.col(f"`{c}`"))
        drawn_values = drawn_values.join(moved.hint("merge"), on="_pos")  # as long as the table, however small its file
    return tagged.drop(*columns).join(drawn_values.hint("merge"), on="_id").select(*df.columns)


def six_digit_draw(seed: int, salt: str, *cols: Column | str) -> Column:
    """A draw r uniform over 0..999999, written in decimal, left-padded with '9' to six digits, as INT."""
    r = F.pmod(seeded_hash(seed, F.lit(salt), *cols), F.lit(1_000_000))
    return F.lpad(r.cast("string"), 6, "9").cast("int")


def random_six_digit_keys(df: DataFrame, key_columns: Sequence[str], seed: int) -> DataFrame:
    """Replace each of ``key_columns`` with a fresh six-digit draw; repeated rows get draws of their own."""
    numbered = number_by_values(df, seed, "_row")
    return numbered.select(*[six_digit_draw(seed, c, "_row").alias(c) if c in key_columns else F.col(f"`{c}`") for c in df.columns])
