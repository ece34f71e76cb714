"""Mergeable rating totals and review-weighted group means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.columns import clean_label
from orchard.operators.feed import valid_stars


def rating_totals(reviews: DataFrame, key: str = "business_id",
                  value: str = "stars") -> DataFrame:
    """Sum and count of valid stars per key: the mergeable form of a mean.

    Aggregating before any join shrinks the review side to one row per key,
    so the join that follows moves totals, not reviews.
    """
    return (reviews.where(valid_stars(value))
            .groupBy(key)
            .agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("n")))


def cleaned_directory(businesses: DataFrame, column: str = "city",
                      alias: str | None = None) -> DataFrame:
    """(business_id, cleaned label) for every directory row whose label is
    non-empty after stripping white space. Duplicate rows are kept on
    purpose: each matching row counts a review again."""
    alias = alias or column
    return (businesses.select("business_id", clean_label(column).alias(alias))
            .where(F.col(alias).isNotNull()))


def weighted_group_mean(totals: DataFrame, labels: DataFrame, group: str) -> DataFrame:
    """Join per-business totals to labelled directory rows and merge them
    into a review-weighted mean per label: sum(total) / sum(n).

    Both inputs are already one row per business (or per directory row), so
    Spark is free to broadcast whichever side AQE finds small at run time.
    """
    return (totals.join(labels, "business_id", "inner")
            .groupBy(group)
            .agg((F.sum("total") / F.sum("n")).alias("stars"),
                 F.sum("n").alias("n")))
