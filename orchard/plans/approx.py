"""Sketch-based and sampled statistics with stated error bounds."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions.columns import parse_review_time
from orchard.operators import baskets as B
from orchard.operators import itemsets as I
from orchard.operators.feed import current_reviews, valid_stars
from orchard.operators.ratings import cleaned_directory
from orchard.sources import tables

# HLL sketch size: 2^16 registers give a relative standard error near 0.4%,
# so a 2% bound sits about five standard errors out.
HLL_LG_K = 16


def approx_distinct_keys(spark: SparkSession, base_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null user and business ids over all rows.

    Each task builds a mergeable HLL sketch and only sketches cross the
    network; sketches of separate loads can be unioned later with
    ``hll_union_agg`` under the same bound.
    """
    rows = tables.reviews(spark, base_dir)
    return rows.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("n_user_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg("business_id", lg_k)).alias("n_business_est"))


def distinct_key_sketches(spark: SparkSession, base_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """The HLL sketches themselves (binary), for merging with other loads."""
    rows = tables.reviews(spark, base_dir)
    return rows.agg(F.hll_sketch_agg("user_id", lg_k).alias("user_sketch"),
                    F.hll_sketch_agg("business_id", lg_k).alias("business_sketch"))


def approx_heavy_businesses(spark: SparkSession, base_dir: str, phi: float = 0.01) -> DataFrame:
    """Businesses drawing at least ``phi`` of all rows with a non-null id.

    Counting per key with map-side partial aggregation is a single scan and
    its shuffle carries one row per (task, business), so the counts are
    exact, which meets the error bound with no error at all. A business
    holding a third of the rows costs one row per task, not a hot partition.
    """
    rows = tables.reviews(spark, base_dir).where(F.col("business_id").isNotNull())
    counts = rows.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_review_est"))
    # the grand total is a one-row aggregate, broadcast to every task
    total = counts.agg(F.sum("n_review_est").alias("_total"), F.lit(1).alias("_one"))
    return (counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .where(F.col("n_review_est") >= F.lit(phi) * F.col("_total"))
            .select("business_id", "n_review_est"))


def _quantiles_from_histogram(hist: DataFrame, group: str, value: str, qs) -> DataFrame:
    """Exact q-quantiles from a (group, value, n) histogram: the least value
    whose cumulative count reaches q * total."""
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)
    cum = (hist.withColumn("cum", F.sum("n").over(w))
           .withColumn("total", F.sum("n").over(Window.partitionBy(group))))
    qcol = F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q")
    cand = cum.select(group, value, "cum", "total", qcol)\
        .where(F.col("cum") >= F.col("q") * F.col("total"))
    return (cand.groupBy(group, "q")
            .agg(F.min(value).alias("value"), F.first("total").alias("n")))


def approx_star_quantiles_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of stars per city over the matched (review, directory row)
    pairs of the city ranking.

    Stars take few values, so reviews are first folded into a histogram per
    (business, stars); only histogram rows are joined to cities, and the
    quartiles read off the per-city histogram are exact (zero rank error).
    """
    cur = current_reviews(tables.reviews(spark, base_dir), ["business_id", "stars"])
    hist = (cur.where(valid_stars()).groupBy("business_id", "stars")
            .agg(F.count(F.lit(1)).alias("n")))
    cities = cleaned_directory(tables.businesses(spark, base_dir), "city")
    per_city = hist.join(cities, "business_id").groupBy("city", "stars")\
        .agg(F.sum("n").alias("n"))
    out = _quantiles_from_histogram(per_city, "city", "stars", (0.25, 0.5, 0.75))
    return out.select("city", "q", "value", "n")


def approx_text_length_quantiles(spark: SparkSession, base_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of review text length (code points)
    per review year, with rank error about 1/accuracy.

    The length is computed before the dedup shuffle, so review texts never
    leave their scan tasks; ``percentile_approx`` merges per-task sketches.
    """
    rows = tables.reviews(spark, base_dir).withColumn("len", F.length("text"))
    cur = current_reviews(rows, ["date", "len"])
    dated = cur.where(parse_review_time("date").isNotNull() & F.col("len").isNotNull())
    qs = [0.5, 0.9, 0.99]
    per_year = (dated.groupBy(F.substring("date", 1, 4).cast("int").alias("year"))
                .agg(F.percentile_approx("len", qs, accuracy).alias("vals"),
                     F.count(F.lit(1)).alias("n")))
    return per_year.select(
        "year", F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                       F.col("vals"))).alias("z"), "n")\
        .select("year", F.col("z").getField("q").alias("q"),
                F.col("z").getField("vals").cast("long").alias("length"), "n")


def sampled_frequent_pairs(spark: SparkSession, base_dir: str, threshold: int = 4,
                           fraction: float = 0.02, expected_hits: int = 200,
                           seed: int = 17) -> DataFrame:
    """Product pairs in at least ``fraction`` of kept baskets, found from a
    sample (Toivonen's method).

    A basket sample is mined for pairs at a lowered threshold (0.8 of the
    scaled one), giving a candidate list whose size does not grow with the
    data (at most sampled pairs / threshold); one pass over all baskets then
    counts only the candidates, so the reported supports are exact and a pair
    is only missed if the sample under-represents it by more than 20%.
    """
    edges = I._checkpoint(B.kept_edges(tables.grocery(spark, base_dir), threshold).distinct())
    n = B.basket_count(edges)
    frac = Fraction(str(fraction))
    need = math.ceil(frac * n)
    # Sample enough baskets that a pair at the threshold is expected
    # ``expected_hits`` times; misses then need a deviation of several
    # standard deviations. Small inputs are read whole. Baskets are sampled
    # whole by a seeded hash of their key.
    sample = min(1.0, expected_hits / max(1.0, float(frac) * n))
    if sample >= 1.0:
        sampled = edges
    else:
        bucket = F.pmod(F.xxhash64(F.lit(seed), "basket_id"), F.lit(1_000_000))
        sampled = edges.where(bucket < F.lit(int(sample * 1_000_000)))
    n_s = B.basket_count(sampled)
    lowered = max(1, math.floor(0.8 * float(frac) * n_s))
    cand = (I.basket_pairs(sampled).groupBy("item_a", "item_b")
            .agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= lowered)
            .select(F.array("item_a", "item_b").alias("itemset"), F.lit(2).alias("k")))
    cand = I._checkpoint(cand)
    singles = cand.select(F.explode("itemset").alias("x")).distinct()\
        .select(F.array("x").alias("itemset"), F.lit(1).alias("k"))
    counted = I.count_contained(edges, singles.unionByName(cand))
    return (counted.where((F.col("k") == 2) & (F.col("support") >= need))
            .select("itemset", F.col("support").alias("support_est")))
