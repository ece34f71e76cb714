"""Versions of records that are delivered again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import stored


def versions(deliveries: DataFrame, key: str, at: str) -> DataFrame:
    """One row for each delivery whose values differ from the key's delivery
    before it, with ``version`` (from 1), ``valid_from`` and ``valid_to``.

    There must be one delivery for each key and time. Rows are dealt to tasks by
    ranges of key and time, so a key with very many deliveries takes several
    tasks. What such a key needs from its neighbouring tasks is one small row
    for each task.
    """
    values = [c for c in deliveries.columns if c not in (key, at)]
    rows = stored(deliveries.repartitionByRange(key, at).select("*", F.spark_partition_id().alias("part")), "deliveries")
    here, across = Window.partitionBy(key, "part").orderBy(at), Window.partitionBy(key).orderBy("part")
    # keys that lie in several tasks: fewer than there are tasks
    split = F.broadcast(stored(rows.groupBy(key).agg(F.min("part").alias("low"), F.max("part").alias("high"))
                               .where("low < high").select(key), "split-keys"))
    last = (rows.join(split, key, "left_semi").groupBy(key, "part").agg(F.max_by(F.struct(*values), at).alias("last"))
            .select(key, "part", F.lag("last").over(across).alias("carried")))
    before = F.coalesce(F.lag(F.struct(*values)).over(here), F.col("carried"))
    starts = stored(rows.join(last, [key, "part"], "left").withColumn("before", before)
                    .where(F.col("before").isNull() | ~F.struct(*values).eqNullSafe(F.col("before")))
                    .select(key, "part", at, *values, F.row_number().over(here).alias("nth"), F.lead(at).over(here).alias("next")),
                    "version-starts")
    counts = starts.join(split, key, "left_semi").groupBy(key, "part").agg(F.count(F.lit(1)).alias("n"), F.min(at).alias("first"))
    offsets = counts.select(key, "part", (F.sum("n").over(across) - F.col("n")).alias("earlier"),
                            F.lead("first").over(across).alias("following"))
    return (starts.join(F.broadcast(offsets), [key, "part"], "left")
            .select(key, (F.coalesce("earlier", F.lit(0)) + F.col("nth")).cast("int").alias("version"), *values,
                    F.col(at).alias("valid_from"), F.coalesce("next", "following").alias("valid_to")))
