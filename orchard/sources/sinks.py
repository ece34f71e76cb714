"""Report writers. Each writes a Spark output folder, replacing earlier
output at the same path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.columns import render_itemset
from orchard.sources.tables import CSV_FORMAT


def write_json_record(record: DataFrame, path: str) -> None:
    """Write a small result (one row, or a few) as JSON objects, one per
    line, in a single file."""
    (record.select(F.to_json(F.struct(*record.columns)).alias("value"))
     .coalesce(1).write.mode("overwrite").text(path))


def write_ranked_csv(ranked: DataFrame, path: str, columns: list[str],
                     order: str = "rank") -> None:
    """Write rows in ``order`` as a headed CSV, quoting fields that need it.

    The global sort range-partitions the rows, so part files are written in
    rank order and can be concatenated by name.
    """
    (ranked.orderBy(order).select(*columns)
     .write.mode("overwrite").option("header", True).option("quote", '"')
     .option("escape", '"').csv(path))


def write_pairs_csv(pairs: DataFrame, path: str) -> None:
    """Export (basket_id, item) pairs as CSV headed ``DATE-CUSTOMER_ID,PRODUCT_ID``
    with null written as ``None``."""
    (pairs.select(F.col("basket_id").alias("DATE-CUSTOMER_ID"),
                  F.col("item").alias("PRODUCT_ID"))
     .write.mode("overwrite").option("header", True).option("nullValue", "None").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_pairs_export(spark, path: str) -> DataFrame:
    """Read an export written by :func:`write_pairs_csv` back as
    ``basket_id string, item bigint``."""
    return (spark.read.schema("`DATE-CUSTOMER_ID` string, PRODUCT_ID bigint")
            .csv(path, header=True, nullValue="None", **CSV_FORMAT)
            .select(F.col("`DATE-CUSTOMER_ID`").alias("basket_id"),
                    F.col("PRODUCT_ID").alias("item")))


def itemset_report_lines(candidates: DataFrame | None, frequent: DataFrame,
                         quote: bool) -> DataFrame:
    """The lines of the two-section itemset report, with a ``line_no``.

    Sections are ``Candidates:`` and ``Frequent Itemsets:``; each itemset size
    is one line of rendered itemsets joined by ``, `` (ordered by their
    rendered text) followed by a blank line. One line per size is one group
    per size, so a level's line is built in one task; the report is meant
    for results of reviewable size.
    """
    parts = []
    sections = [(0, "Candidates:", candidates), (1, "Frequent Itemsets:", frequent)]
    spark = frequent.sparkSession
    for section, title, table in sections:
        if table is None:
            continue
        level_lines = (table.select(F.col("k"), render_itemset("itemset", quote).alias("r"))
                       .groupBy("k")
                       .agg(F.array_join(F.array_sort(F.collect_list("r")), ", ").alias("text")))
        parts.append(spark.createDataFrame([(section, 0, 0, title)],
                                           "section int, k int, sub int, text string"))
        parts.append(level_lines.select(F.lit(section).alias("section"), F.col("k"),
                                        F.lit(0).alias("sub"), "text"))
        parts.append(level_lines.select(F.lit(section).alias("section"), F.col("k"),
                                        F.lit(1).alias("sub"), F.lit("").alias("text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_itemset_report(candidates: DataFrame | None, frequent: DataFrame, path: str,
                         quote: bool) -> None:
    lines = itemset_report_lines(candidates, frequent, quote)
    (lines.orderBy("section", "k", "sub").select("text").coalesce(1)
     .write.mode("overwrite").text(path))
