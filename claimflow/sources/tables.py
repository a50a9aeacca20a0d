"""Reading the stored tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads are
lazy, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from claimflow.sources.workspace import new_run_folder, stored_bytes

# Streams skip files older than this against the newest one; a late file must never be too old.
ANY_AGE = "36500d"

# Shuffles begin with a partition for this much of a stored table. Rows of low-entropy text
# take about ten times as much in a shuffle, and more in memory.
STORED_BYTES_PER_PARTITION = 4 << 20
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread_shuffles(spark: SparkSession, path: str) -> None:
    """Let the session's shuffles begin with enough partitions for the table at ``path``.

    Adaptive execution merges small partitions but never splits a large one, so with a
    fixed number of them, sorts of a grown table would spill. The number is only raised.
    """
    wanted = math.ceil(stored_bytes(spark, path) / STORED_BYTES_PER_PARTITION)
    if wanted > int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(FIRST_PARTITIONS, wanted)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = table_path(folder, name)
    spread_shuffles(spark, path)
    return spark.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used at the boundaries where the pipeline keeps a stored table: it cuts the
    lineage (a lost executor does not recompute upstream stages) and gives the
    optimizer a plain scan to plan against.
    """
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as compressed Parquet below the shared checkpoint folder and read it back.

    Later steps scan the table instead of recomputing it, also after executors are lost.
    Unlike :func:`materialize` it doesn't keep the partitions and their order.
    """
    path = f"{new_run_folder(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
