"""Odd values that must not change a result."""
import unicodedata

import pytest
from pyspark.sql import functions as F

from orchard.functions.columns import parse_review_time, scaled_support
from orchard.sources import tables


def test_a_line_break_after_a_date_makes_it_unreadable(spark):
    rows = spark.createDataFrame([("2020-01-02 03:04:05",), ("2020-01-02 03:04:05\n",)], "date string")
    assert [r.t is None for r in rows.select(parse_review_time("date").alias("t")).collect()] == [False, True]


def test_chunk_thresholds_of_billions_are_exact(spark):
    support, chunk, total = 3_000_000_000, 2_999_999_999, 3_000_000_000
    row = spark.range(1).select(scaled_support(F.lit(support), F.lit(chunk), F.lit(total)).alias("c")).first()
    assert row.c == -(-support * chunk // total)
