"""The review feed: picking each review's current delivery and removing
stray header rows from CSV-born tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per review_id, the delivery with the greatest ``loaded_at``.

    Rows equal on (review_id, loaded_at) are identical copies, so any one of
    them is the current version. Only ``columns`` (plus the key) travel
    through the shuffle, which keeps long review texts out of it unless asked
    for. ``row_number() == 1`` lets Spark apply a per-partition group limit
    before the exchange, so repeated deliveries are thinned map-side.
    """
    keep = list(dict.fromkeys(["review_id", "loaded_at"] + list(columns or reviews.columns)))
    w = Window.partitionBy("review_id").orderBy(F.col("loaded_at").desc())
    return (reviews.select(*keep)
            .withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1")
            .drop("_rn"))


def drop_header_rows(df: DataFrame, header: dict[str, str]) -> DataFrame:
    """Drop every row whose columns all equal the header's names; a CSV that
    was concatenated from several files carries one such row per file."""
    is_header = reduce(lambda a, b: a & b,
                       [F.col(c).eqNullSafe(F.lit(v)) for c, v in header.items()])
    return df.where(~is_header)


def valid_stars(c="stars"):
    """Stars that are non-null and between 1 and 5."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & c.between(1.0, 5.0)


def merge_deliveries(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Fold new deliveries into a review table keyed by review_id.

    ``current`` carries ``n_deliveries``; each ``incoming`` row counts as one
    delivery. The row kept per review_id is the one with the greatest
    ``loaded_at`` (copies equal on (review_id, loaded_at) are identical, so
    ties are harmless) and ``n_deliveries`` is the sum. Both are aggregates
    with map-side partial aggregation, so even a review delivered a huge
    number of times is folded per task before the shuffle; a maximum and a
    sum also make the merge independent of load order.
    """
    cols = [c for c in current.columns if c != "n_deliveries"]
    return latest_deliveries(current.unionByName(one_delivery_each(incoming, cols)))


def one_delivery_each(incoming: DataFrame, columns: list[str]) -> DataFrame:
    """Feed rows as rows of a review table."""
    return incoming.select(*columns, F.lit(1).cast("long").alias("n_deliveries"))


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per review_id of the rows of one or more review tables."""
    rest = [c for c in rows.columns if c not in ("review_id", "n_deliveries")]
    merged = rows.groupBy("review_id").agg(
        F.max_by(F.struct(*rest), "loaded_at").alias("_v"),
        F.sum("n_deliveries").alias("n_deliveries"))
    return merged.select("review_id", *[F.col("_v")[c].alias(c) for c in rest], "n_deliveries")
