"""Groups of members that are connected through what they share, such as policies through accidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.sources.tables import materialize


def connected_groups(links: DataFrame, member: str, shared: str) -> DataFrame:
    """``member`` and ``group_id``, the smallest member that it is connected to through chains of ``shared`` values.

    ``links`` holds one row per member (a whole number) and value. In each round every
    value passes on the smallest group of its members, and every member follows its group
    to that group's own. Only minima meet, so a value shared by very many members is
    reduced before the shuffle. Each round is stored; it ends when no group changes.
    """
    groups = materialize(links.select(member, F.col(member).alias("group_id")).distinct())
    state = None
    while True:
        total = groups.agg(F.sum(F.col("group_id").cast("decimal(38,0)"))).first()[0]
        if total == state:
            return groups
        state = total
        least = links.join(groups, member).groupBy(shared).agg(F.min("group_id").alias("group_id"))
        reached = links.join(least, shared).groupBy(member).agg(F.min("group_id").alias("group_id"))
        further = reached.select(F.col(member).alias("group_id"), F.col("group_id").alias("_next"))
        groups = materialize(reached.join(further, "group_id").select(member, F.col("_next").alias("group_id")))
