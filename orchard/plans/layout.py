"""How reviewed businesses spread over partitions: the skew profile of a
per-business count under Spark's own layout and under n CRC-32 key buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import crc32_bucket
from orchard.operators.feed import current_reviews
from orchard.operators.ranking import count_by_key, top_k, top_k_per_group
from orchard.session import scratch_path
from orchard.sources import sinks, tables

DEFAULT_BUCKETS = 10


def _business_counts(spark, base_dir):
    cur = current_reviews(tables.reviews(spark, base_dir), ["business_id"])
    return count_by_key(cur, "business_id", "n_review")


def _per_partition(spark, parts: DataFrame, n: int, extra=()) -> DataFrame:
    """Left-join measured partitions onto ids 0..n-1 so empty ones show."""
    ids = spark.range(n).select(F.col("id").cast("int").alias("partition_id"))
    cols = ["n_items", *extra]
    return (ids.join(parts, "partition_id", "left")
            .select("partition_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]))


def business_partition_profile(spark: SparkSession, base_dir: str,
                               n: int = DEFAULT_BUCKETS) -> DataFrame:
    """Distinct reviewed businesses and their current reviews in each of
    ``n`` CRC-32 buckets of the business id (null in bucket 0)."""
    if n < 1:
        raise ValueError("n must be >= 1")
    counts = _business_counts(spark, base_dir)
    parts = (counts.groupBy(crc32_bucket("business_id", n).alias("partition_id"))
             .agg(F.count(F.lit(1)).alias("n_items"), F.sum("n_review").alias("n_review")))
    return _per_partition(spark, parts, n, ("n_review",))


def business_partition_report(spark: SparkSession, base_dir: str, n: int = DEFAULT_BUCKETS,
                              out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Businesses per partition of the per-business review counts, under the
    layout Spark picks by itself ('default') and under ``n`` CRC-32 buckets
    ('customized', placed with ``repartitionById`` so the bucket is the
    physical partition). The report, with the ``k`` most-reviewed businesses of
    each layout, is also written as JSON, to ``out_dir`` or a fresh folder."""
    if n < 1:
        raise ValueError("n must be >= 1")
    counts = _business_counts(spark, base_dir)
    layouts = {}
    default = counts
    n_default = default.rdd.getNumPartitions()
    layouts["default"] = (default, n_default)
    custom = counts.repartitionById(n, crc32_bucket("business_id", n))
    layouts["customized"] = (custom, n)
    frames = []
    for name, (df, n_parts) in layouts.items():
        parts = (df.groupBy(F.spark_partition_id().alias("partition_id"))
                 .agg(F.count(F.lit(1)).alias("n_items")))
        frames.append(_per_partition(spark, parts, n_parts)
                      .select(F.lit(name).alias("layout"), "partition_id",
                              F.lit(n_parts).alias("n_partition"), "n_items"))
    report = frames[0].unionByName(frames[1])
    tops = []
    for name, (df, _) in layouts.items():
        tops.append(top_k(df, "n_review", "business_id", k)
                    .select(F.lit(name).alias("layout"), "rank", "business_id", "n_review"))
    summary = (report.groupBy("layout", "n_partition")
               .agg(F.sort_array(F.collect_list(F.struct("partition_id", "n_items")))
                    .alias("parts"))
               .select("layout", "n_partition",
                       F.transform("parts", lambda p: p["n_items"]).alias("n_items")))
    top_lists = (tops[0].unionByName(tops[1]).groupBy("layout")
                 .agg(F.transform(F.sort_array(F.collect_list(
                     F.struct("rank", "business_id", "n_review"))),
                     lambda s: F.struct(s["business_id"].alias("id"),
                                        s["n_review"].alias("count"))).alias("top_businesses")))
    sinks.write_json_record(summary.join(top_lists, "layout"),
                            f"{out_dir or scratch_path(spark, 'report')}/business_partition_report")
    return report


def partition_top_businesses(spark: SparkSession, base_dir: str, n: int = DEFAULT_BUCKETS,
                             k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed businesses within each of ``n`` CRC-32 buckets,
    with their place among all businesses where that is at most ``k``."""
    if n < 1:
        raise ValueError("n must be >= 1")
    counts = _business_counts(spark, base_dir).withColumn("partition_id", crc32_bucket("business_id", n))
    local = top_k_per_group(counts, "partition_id", "n_review", "business_id", k)
    overall = top_k(counts, "n_review", "business_id", k).select(
        F.col("business_id").alias("top_id"), F.col("rank").alias("overall_rank"))
    return (local.join(F.broadcast(overall), F.col("business_id").eqNullSafe(F.col("top_id")), "left")  # k rows
            .select("partition_id", F.col("rank").alias("local_rank"), "business_id", "n_review", "overall_rank"))
