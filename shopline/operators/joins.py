"""Joins of many rows with the one row that each of their keys has in another table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_parents(rows: DataFrame, parents: DataFrame, key: str, how: str) -> DataFrame:
    """``rows`` joined with ``parents`` on ``key``, which may hold any share of the rows; NULL keys match nothing.

    Adaptive execution splits the partition of a hot key over several tasks, but
    only if each side is shuffled for the join alone. Parents that were just
    deduplicated or grouped by the key would keep that shuffle. Their key's hash is therefore a part of the
    join condition: it changes no match, and gives both sides a shuffle of their own.
    """
    keyed = parents.withColumnRenamed(key, "_parent_key").withColumn("_parent_hash", F.xxhash64("_parent_key"))
    same = (F.xxhash64(rows[key]) == F.col("_parent_hash")) & (rows[key] == F.col("_parent_key"))
    return rows.join(keyed, same, how).drop("_parent_key", "_parent_hash")
