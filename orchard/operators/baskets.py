"""From raw visit and grocery rows to baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.columns import composite_key, numeric_id, parse_us_date, strip_ws, year_month
from orchard.operators.feed import drop_header_rows
from orchard.sources.tables import GROCERY_HEADER, VISIT_HEADER


# --- visits -----------------------------------------------------------------

def clean_visit_pairs(visits: DataFrame) -> DataFrame:
    """Visit rows without header copies, nulls read as empty text; repeats
    are kept. Values are compared as exact text."""
    return (drop_header_rows(visits, VISIT_HEADER)
            .select(F.coalesce("user_id", F.lit("")).alias("user_id"),
                    F.coalesce("business_id", F.lit("")).alias("business_id")))


def distinct_visit_pairs(visits: DataFrame) -> DataFrame:
    """One row per distinct (user_id, business_id) with ``n_copies``."""
    return (clean_visit_pairs(visits).groupBy("user_id", "business_id")
            .agg(F.count(F.lit(1)).alias("n_copies")))


def orient_pairs(pairs: DataFrame, case: int) -> DataFrame:
    """(basket_id, item): case 1 makes one basket per user holding
    businesses, case 2 one basket per business holding users."""
    if case == 1:
        return pairs.select(F.col("user_id").alias("basket_id"), F.col("business_id").alias("item"))
    if case == 2:
        return pairs.select(F.col("business_id").alias("basket_id"), F.col("user_id").alias("item"))
    raise ValueError(f"case must be 1 or 2, not {case!r}")


def set_baskets(edges: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """(group..., basket_id, items, n_items): each basket's distinct items
    sorted ascending (code point order for text)."""
    return (edges.groupBy(*group_cols, "basket_id")
            .agg(F.array_sort(F.collect_set("item")).alias("items"))
            .withColumn("n_items", F.size("items")))


def visit_baskets(visits: DataFrame, case: int = 1) -> DataFrame:
    """Set baskets of the visit table in either direction."""
    return set_baskets(orient_pairs(clean_visit_pairs(visits), case))


# --- grocery lines ------------------------------------------------------------

def purchase_pairs(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(basket_id, item) per grocery line, header copies dropped and repeats
    kept. basket_id is 'date-customer' as given; item is the product id as a
    bigint when it is plain ASCII digits after stripping, else null."""
    return (drop_header_rows(lines, GROCERY_HEADER)
            .select(composite_key("transaction_dt", "customer_id").alias("basket_id"),
                    numeric_id("product_id").alias("item"), *keep))


def dated_purchases(lines: DataFrame) -> DataFrame:
    """Distinct ``(customer, day, item)`` of the lines with a readable day and a
    valid product."""
    return (drop_header_rows(lines, GROCERY_HEADER)
            .select(F.col("customer_id").alias("customer"), parse_us_date("transaction_dt").alias("day"),
                    numeric_id("product_id").alias("item"))
            .where("day is not null and item is not null").distinct())


def customer_products(lines: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, item)`` of the lines with a valid product."""
    return (drop_header_rows(lines, GROCERY_HEADER)
            .select("customer_id", numeric_id("product_id").alias("item"))
            .where(F.col("item").isNotNull()).distinct())


def valid_pairs(lines: DataFrame, threshold: int = 0,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Pairs with a valid item, limited to baskets with more than
    ``threshold`` such lines (repeated lines count), by a per-basket count
    (partial aggregation) and a semi join."""
    pairs = purchase_pairs(lines, keep).where(F.col("item").isNotNull())
    if threshold <= 0:
        return pairs
    sizes = pairs.groupBy("basket_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.join(sizes.where(F.col("_n") > threshold).select("basket_id"), "basket_id",
                      "left_semi")


def multiset_baskets(lines: DataFrame, threshold: int = 0) -> DataFrame:
    """Daily customer baskets keeping repeats: (basket_id, items ascending,
    n_lines, n_distinct), only baskets with more than ``threshold`` lines."""
    pairs = purchase_pairs(lines).where(F.col("item").isNotNull())
    return (pairs.groupBy("basket_id")
            .agg(F.array_sort(F.collect_list("item")).alias("items"))
            .withColumn("n_lines", F.size("items"))
            .where(F.col("n_lines") > threshold)
            .withColumn("n_distinct", F.size(F.array_distinct("items"))))


def kept_set_baskets(lines: DataFrame, threshold: int = 0,
                     group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Baskets with more than ``threshold`` valid lines, each as its sorted
    set of distinct products: (group..., basket_id, items, n_items)."""
    pairs = purchase_pairs(lines).where(F.col("item").isNotNull())
    return (pairs.groupBy("basket_id")
            .agg(F.array_sort(F.array_distinct(F.collect_list("item"))).alias("items"),
                 F.count(F.lit(1)).alias("n_lines"))
            .where(F.col("n_lines") > threshold)
            .withColumn("n_items", F.size("items"))
            .drop("n_lines"))


def basket_attributes(lines: DataFrame) -> DataFrame:
    """Per basket of valid lines: its month (from a readable M/D/YYYY date)
    and its age group (smallest stripped value on its lines; null or empty is
    'unknown')."""
    pairs = (drop_header_rows(lines, GROCERY_HEADER)
             .where(numeric_id("product_id").isNotNull())
             .select(composite_key("transaction_dt", "customer_id").alias("basket_id"),
                     "transaction_dt", strip_ws("age_group").alias("age")))
    return (pairs.groupBy("basket_id")
            .agg(F.first("transaction_dt").alias("transaction_dt"), F.min("age").alias("age"))
            .select("basket_id",
                    year_month(parse_us_date("transaction_dt")).alias("month"),
                    F.when(F.coalesce(F.col("age"), F.lit("")) == "", F.lit("unknown"))
                    .otherwise(F.col("age")).alias("age_group")))



# --- edges: one row per (basket, item) ------------------------------------------

def visit_edges(visits: DataFrame, case: int = 1) -> DataFrame:
    """(basket_id, item) edges of the visit table in either direction;
    repeats are left for the miners to drop."""
    return orient_pairs(clean_visit_pairs(visits), case)


def kept_edges(lines: DataFrame, threshold: int = 0) -> DataFrame:
    """(basket_id, item) edges of daily baskets with more than ``threshold``
    valid lines (repeated lines count). Line counts are a per-basket
    aggregate with map-side partial aggregation, so even a basket holding a
    large share of the lines is counted without gathering it in one task."""
    pairs = purchase_pairs(lines).where(F.col("item").isNotNull())
    if threshold <= 0:
        return pairs.select("basket_id", "item")
    sizes = pairs.groupBy("basket_id").agg(F.count(F.lit(1)).alias("n_lines"))
    keep = sizes.where(F.col("n_lines") > threshold).select("basket_id")
    return pairs.join(keep, "basket_id", "left_semi").select("basket_id", "item")


def basket_count(edges: DataFrame) -> int:
    return edges.select("basket_id").distinct().count()
