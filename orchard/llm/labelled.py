"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.text import utf8


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    allowed: Column, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, dict]:
    """At most ``per_class`` texts of each class (0 and 1), and the number of
    labelled rows of each class.

    ``allowed`` is a condition on the labels' ``key``: other rows teach
    nothing. Rows are picked by a hash of the key, so a run repeats exactly.
    Labels other than 0 and 1, null keys and labels without a text are left
    out. Returns columns ``key``, ``y`` and ``text`` (UTF-8).
    """
    usable = (labels.where(allowed).select(F.col(key).alias("key"), F.col(label).cast("int").alias("y"))
              .where(F.col("key").isNotNull() & F.col("y").isin(0, 1)))
    totals = {row["y"]: row["count"] for row in usable.groupBy("y").count().collect()}
    picked = None
    for y in (0, 1):
        part = usable.where(F.col("y") == y).orderBy(F.xxhash64("key"), "key").limit(per_class)
        picked = part if picked is None else picked.unionAll(part)
    texts = docs.select(F.col(key).alias("key"), utf8(text).alias("text"))
    # at most 2 * per_class rows of two numbers are broadcast
    return texts.join(F.broadcast(picked), "key"), totals
