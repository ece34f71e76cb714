"""Declared schemas of the four raw tables and their readers.

Every reader passes an explicit schema, so scans never infer types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.StringType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("categories", T.StringType()),
    T.StructField("hours", T.StringType()),
])

VISIT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
])

GROCERY_SCHEMA = T.StructType([
    T.StructField(name, T.StringType()) for name in (
        "transaction_dt", "customer_id", "age_group", "pin_code",
        "product_subclass", "product_id", "amount", "asset", "sales_price")
])

SCHEMAS = {
    "review_records": REVIEW_SCHEMA,
    "business_records": BUSINESS_SCHEMA,
    "visit_pairs": VISIT_SCHEMA,
    "grocery_lines": GROCERY_SCHEMA,
}

# The header line of each CSV-born table: a data row equal to it is a stray
# copy of the header and is dropped by the mining jobs.
VISIT_HEADER = {"user_id": "user_id", "business_id": "business_id"}
GROCERY_HEADER = {name: name.upper() for name in GROCERY_SCHEMA.fieldNames()}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the raw Parquet tables under ``base_dir`` with its
    declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_records")


def businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "business_records")


def visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "visit_pairs")


def grocery(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "grocery_lines")


# --- text formats -----------------------------------------------------------

#: Quoted values may hold commas, line breaks and doubled quotes, so a file is
#: read by one task; large deliveries should come as many files.
CSV_FORMAT = {"quote": '"', "escape": '"', "multiLine": True,
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A missing key reads as null; a line that isn't a JSON object fails the
    job."""
    line = F.when(F.col("value").rlike(r"^\s*\{"), F.col("value")).otherwise(
        F.raise_error(F.concat(F.lit("Not a JSON object: "), F.substring("value", 1, 100))))
    return spark.read.text(path).select(F.from_json(line, schema, {"mode": "FAILFAST"}).alias("row")).select("row.*")


def read_reviews_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines reviews."""
    return _json_lines(spark, path, REVIEW_SCHEMA)


def read_businesses_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines business directory, including the nested attribute map."""
    return _json_lines(spark, path, BUSINESS_SCHEMA)


def read_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed two-column CSV of (user_id, business_id) text values.

    Stray header copies further down stay in the data and are removed by
    :func:`orchard.operators.baskets.clean_visit_pairs`.
    """
    return spark.read.schema(VISIT_SCHEMA).csv(path, header=True, **CSV_FORMAT)


def read_grocery_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files of grocery lines, columns taken by position and all as text.
    The header lines stay in the data, also the first one of a file."""
    return spark.read.schema(GROCERY_SCHEMA).csv(path, header=False, **CSV_FORMAT)


def read_transactions_csv(spark: SparkSession, path: str,
                          positions: tuple[int, int, int] = (0, 1, 5),
                          names: tuple[str, str, str] = (
                              "transaction_dt", "customer_id", "product_id"),
                          ) -> DataFrame:
    """A wide CSV of grocery lines in any number of columns; picks date,
    customer and product by column position, all as text, and drops every copy
    of the header."""
    raw = spark.read.csv(path, header=True, inferSchema=False, **CSV_FORMAT)
    cols = raw.columns
    headed = reduce(lambda a, b: a & b, [raw[c].eqNullSafe(F.lit(c)) for c in cols])
    return raw.where(~headed).select(*[raw[cols[p]].alias(n) for p, n in zip(positions, names)])
