"""Rendering logged conversations, each once and at its full length.

A chat service logs a conversation anew after every turn, so most logged ones are the
beginning of a longer one. Every conversation gets a rolling hash of each of its
prefixes. One whose last prefix is an inner prefix of another is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``rendered`` of the conversations that no longer one starts with.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. Turns are in the order of
    ``turn``; a turn logged twice counts once, and turns with one number are ordered by role and text.
    Of equal conversations the smallest id is kept. A null role or text is not the same as an empty one but is
    rendered so; turns without number come first. Rows without ``conv_id`` belong to no conversation.
    """
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("n", F.row_number().over(in_order))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)

    def rolling(seed: int):
        """Grows by each turn's hash, in which its place counts, so equal beginnings have equal hashes."""
        nulls = F.concat(F.col("role").isNull().cast("string"), F.col("text").isNull().cast("string"))
        return F.bit_xor(F.xxhash64(F.lit(seed), "n", "role", "text", nulls)).over(so_far)

    prefixes = placed.select("conv_id", "n", rolling(1).alias("h1"), rolling(2).alias("h2"))
    prefixes = prefixes.withColumn("turns", F.count("*").over(Window.partitionBy("conv_id")))
    inner = prefixes.where("n < turns").select("n", "h1", "h2").distinct()
    whole = prefixes.where("n = turns").groupBy("n", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    kept = whole.join(inner, ["n", "h1", "h2"], "left_anti").select("conv_id", F.col("n").cast("long").alias("n_turns"))
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n"))
    lines = placed.join(kept, "conv_id").groupBy("conv_id", "n_turns").agg(F.array_sort(F.collect_list(F.struct("n", line.alias("line")))).alias("lines"))
    return lines.select("conv_id", "n_turns", F.array_join("lines.line", "").alias("rendered"))
