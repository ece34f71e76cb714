"""Loads of delivered text files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import numeric_id, parse_us_date
from orchard.operators.feed import current_reviews, drop_header_rows
from orchard.plans.reviews import review_summary_of
from orchard.session import scratch_path
from orchard.sources import sinks, tables


def load_grocery_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load receipt files into the typed table ``grocery_sales`` below
    ``out_dir`` (a fresh folder by default) and return it.

    One row for each line that isn't a copy of the header, repeats included.
    Dates and whole numbers that can't be read are null; other columns keep
    their text exactly, but for empty text, which reads as null.
    """
    lines = drop_header_rows(tables.read_grocery_csv(spark, path), tables.GROCERY_HEADER)
    text = [F.nullif(F.col(c), F.lit("")).alias(c) for c in ("customer_id", "age_group", "pin_code", "product_subclass")]
    sales = lines.select(parse_us_date("transaction_dt").alias("txn_date"), *text,
                         *(numeric_id(c).alias(c) for c in ("product_id", "amount", "asset", "sales_price")))
    out = f"{out_dir or scratch_path(spark, 'grocery-load')}/grocery_sales"
    sales.write.mode("overwrite").parquet(out)
    return spark.read.schema(sales.schema).parquet(out)


def load_review_json(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load review files of JSON lines into the typed table ``reviews`` below
    ``out_dir`` (a fresh folder by default), write the summary of the loaded
    reviews beside it, and return the table.

    Nothing is repaired or dropped; a line that isn't a JSON object fails the
    load.
    """
    out = out_dir or scratch_path(spark, "review-load")
    tables.read_reviews_json(spark, path).write.mode("overwrite").parquet(f"{out}/reviews")
    loaded = spark.read.schema(tables.REVIEW_SCHEMA).parquet(f"{out}/reviews")
    current = current_reviews(loaded, ["user_id", "business_id", "date"])
    sinks.write_json_record(review_summary_of(current), f"{out}/review_summary")
    return loaded
