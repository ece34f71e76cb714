"""Counting and top-k with the feed's ordering rules: measure descending,
then key ascending by code point, null keys last; ties never extend k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import stored


def count_by_key(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per key, null being a key of its own (partial aggregation runs
    map-side before the shuffle)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def ranking_order(measure: str | list[str], key: str) -> list[Column]:
    measures = [measure] if isinstance(measure, str) else measure
    return [F.col(m).desc() for m in measures] + [F.col(key).asc_nulls_last()]


def top_k(df: DataFrame, measure: str | list[str], key: str, k: int) -> DataFrame:
    """The first ``k`` rows in ranking order with a 1-based ``rank``.

    ``orderBy(...).limit(k)`` plans as a TakeOrderedAndProject: each task
    keeps its own k best rows and only those reach the final merge, so no
    full sort or single-partition window over the whole input happens; the
    rank window then runs over at most k rows.
    """
    order = ranking_order(measure, key)
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: str, measure: str | list[str], key: str,
                    k: int) -> DataFrame:
    """The first ``k`` rows of each group in ranking order, with ``rank``.

    The ``rank <= k`` filter over ``row_number`` lets Spark insert a partial
    window group limit before the shuffle, so each task sends at most k rows
    per group.
    """
    w = Window.partitionBy(group).orderBy(*ranking_order(measure, key))
    return (df.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def rank_all(df: DataFrame, measure: str | list[str], key: str) -> DataFrame:
    """Gapless 1-based rank over every row (for small, already aggregated
    results such as one row per city or state)."""
    return df.withColumn(
        "rank", F.row_number().over(Window.orderBy(*ranking_order(measure, key))))


def top_entries(key: str, count: str, k: int) -> Column:
    """Aggregate expression: the k best (key, count) pairs of a grouped table
    as an array of ``{id, count}`` structs in ranking order.

    ``max_by``-style folding would need the whole table in one group; instead
    this is applied to an already-limited top-k table.
    """
    ordered = F.sort_array(F.collect_list(F.struct(
        (-F.col(count)).alias("neg"), F.col(key).isNull().alias("null_last"),
        F.col(key).alias("id"), F.col(count).alias("count"))))
    return F.slice(F.transform(ordered, lambda s: F.struct(
        s["id"].alias("id"), s["count"].alias("count"))), 1, k)


def with_positions(frame: DataFrame, *order: str) -> DataFrame:
    """Add ``position``: 1, 2, ... without gaps in the given order.

    Rows are sorted within ranges, one for each task, and numbered from where
    the range before ends, so no task holds all rows. Only the ranges' row
    counts meet in one place.
    """
    rows = stored(frame.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_at", F.monotonically_increasing_id()), "sorted")
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return (rows.withColumn("_part", part).join(F.broadcast(before), "_part")
            .select((F.col("_before") + within + 1).alias("position"), *frame.columns))
