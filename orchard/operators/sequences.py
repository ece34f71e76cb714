"""Frequent sequences: items that many customers take in the same order on
different days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import stored


def _candidates(level: DataFrame, k: int) -> DataFrame:
    """``(sequence, next)`` of every longer sequence whose parts without one
    item are all in ``level``, the frequent sequences of ``k`` items."""
    ends = level.select(F.slice("sequence", 1, k - 1).alias("middle"), F.element_at("sequence", -1).alias("next"))
    joined = level.select("sequence", F.slice("sequence", 2, k).alias("middle")).join(ends, "middle").select("sequence", "next")
    # the parts without the first or the last item are where it came from
    whole = F.array_append("sequence", F.col("next"))
    others = F.transform(F.sequence(F.lit(2), F.lit(k)), lambda i: F.concat(F.slice(whole, 1, i - 1), F.slice(whole, i + 1, k)))
    rare = (joined.select("sequence", "next", F.explode(others).alias("part"))
            .join(level.select(F.col("sequence").alias("part")), "part", "left_anti"))
    return joined.join(rare, ["sequence", "next"], "left_anti")


def frequent_sequences(purchases: DataFrame, support: int) -> DataFrame:
    """``sequence``, ``k`` and ``support`` of every sequence that at least
    ``support`` customers follow, from rows ``(customer, day, item)``.

    A customer's state under a sequence is one row: the earliest day on which
    they can have completed it. A longer sequence needs the item on a later
    day, and all of its parts without one item must be frequent, so only such
    items are looked up in what the customer bought.
    """
    if support < 1:
        raise ValueError("support must be >= 1")
    bought = purchases.select("customer", "day", "item").distinct()
    items = (bought.groupBy("item").agg(F.count_distinct("customer").alias("n")).where(F.col("n") >= support).select("item"))
    bought = stored(bought.join(items, "item", "left_semi"), "purchases")
    later = bought.select("customer", F.col("item").alias("next"), F.col("day").alias("then"))
    reached = bought.groupBy("customer", F.array("item").alias("sequence")).agg(F.min("day").alias("day"))
    levels = []
    while True:
        reached = stored(reached, "sequence-days")
        level = stored(reached.groupBy("sequence").agg(F.count(F.lit(1)).alias("support"))
                       .where(F.col("support") >= support), "sequences")
        if level.isEmpty():
            break
        levels.append(level)
        if len(levels) == 1:
            state, on = reached.join(level.select("sequence"), "sequence", "left_semi"), ["customer"]
        else:
            state, on = reached.join(stored(_candidates(level, len(levels)), "longer-sequences"), "sequence"), ["customer", "next"]
        reached = (state.join(later, on).where(F.col("then") > F.col("day"))
                   .groupBy("customer", F.array_append("sequence", F.col("next")).alias("sequence"))
                   .agg(F.min("then").alias("day")))
    return reduce(DataFrame.unionByName, levels or [level]).select("sequence", F.size("sequence").alias("k"), "support")
