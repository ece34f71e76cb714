"""Review analytics: totals, distinct keys, most active users and businesses,
and ratings per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.feed import current_reviews
from orchard.operators.ranking import count_by_key, rank_all, top_entries, top_k
from orchard.operators.ratings import cleaned_directory, rating_totals, weighted_group_mean
from orchard.session import checkpoint_root, scratch_path
from orchard.sources import sinks, tables


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _one_row_join(*frames: DataFrame) -> DataFrame:
    """Join one-row results side by side on a constant key."""
    keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
    out = keyed[0]
    for f in keyed[1:]:
        out = out.join(F.broadcast(f), "_one")
    return out.drop("_one")


def summary_counts(cur: DataFrame, year: int) -> DataFrame:
    """Current reviews per user, per business and in all, as rows (user_id,
    business_id, gid, n, n_year) from a single GROUPING SETS aggregation.

    ``gid`` is 1 for a user's row, 2 for a business's and 3 for the totals.
    """
    sets = cur.groupingSets([["user_id"], ["business_id"], []], "user_id", "business_id")
    return sets.agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("date").contains(str(year))).alias("n_year"),
                    F.grouping_id().cast("int").alias("gid"))


def summary_record(counts: DataFrame, k: int = 10) -> DataFrame:
    """The summary record of :func:`summary_counts`. The counts are
    checkpointed, so every part of the record reads the small table."""
    parts_of = _checkpoint(counts)
    totals = parts_of.where(F.col("gid") == 3).select(F.col("n").alias("n_review"),
                                                      F.col("n_year").alias("n_review_year"))
    parts = [totals]
    for key, gid, n_col, top_col in (("user_id", 1, "n_user", "top_users"),
                                     ("business_id", 2, "n_business", "top_businesses")):
        counts = parts_of.where(F.col("gid") == gid).select(key, "n")
        parts.append(counts.agg(F.count(F.lit(1)).alias(n_col)))
        parts.append(top_k(counts, "n", key, k).agg(top_entries(key, "n", k).alias(top_col)))
    out = _one_row_join(*parts)
    return out.select("n_review", "n_review_year", "n_user", "top_users",
                      "n_business", "top_businesses")


def review_summary_of(cur: DataFrame, year: int = 2018, k: int = 10) -> DataFrame:
    """One summary record of current reviews; they are read and shuffled once."""
    return summary_record(summary_counts(cur, year), k)


def review_summary(spark: SparkSession, base_dir: str, year: int = 2018, k: int = 10,
                   out_dir: str | None = None) -> DataFrame:
    """Totals, reviews in ``year``, distinct users and businesses, and the
    ``k`` most active of each, over current reviews. The record is also written
    as JSON, to ``out_dir`` or a fresh folder."""
    cur = current_reviews(tables.reviews(spark, base_dir), ["user_id", "business_id", "date"])
    out = review_summary_of(cur, year, k)
    sinks.write_json_record(out, f"{out_dir or scratch_path(spark, 'report')}/review_summary")
    return out


def _current(spark, base_dir, cols):
    return current_reviews(tables.reviews(spark, base_dir), cols)


def top_users(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` reviewers with the most current reviews."""
    counts = count_by_key(_current(spark, base_dir, ["user_id"]), "user_id", "n_review")
    return top_k(counts, "n_review", "user_id", k).select("rank", "user_id", "n_review")


def top_businesses(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the most current reviews."""
    counts = count_by_key(_current(spark, base_dir, ["business_id"]), "business_id",
                          "n_review")
    return top_k(counts, "n_review", "business_id", k).select("rank", "business_id",
                                                              "n_review")


def reviews_per_business(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reviews for every business id, null and empty included."""
    return count_by_key(_current(spark, base_dir, ["business_id"]), "business_id",
                        "n_review")


def business_rating_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum, count and mean of valid stars per business."""
    totals = rating_totals(_current(spark, base_dir, ["business_id", "stars"]))
    return totals.select("business_id", "total", "n", (F.col("total") / F.col("n")).alias("mean"))


def review_count_in_year(spark: SparkSession, base_dir: str,
                         years: tuple[int, ...] = (2018,)) -> DataFrame:
    """Current reviews whose date text contains each requested year.

    One pass: every year becomes a conditional count in a single
    aggregation, then the one-row result is unpivoted.
    """
    cur = _current(spark, base_dir, ["date"])
    years = list(dict.fromkeys(int(y) for y in years))
    agg = cur.agg(*[F.count_if(F.col("date").contains(f"{y:04d}")).alias(f"y{i}")
                    for i, y in enumerate(years)])
    stacked = F.explode(F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"y{i}").alias("n_review"))
                                  for i, y in enumerate(years)]))
    return agg.select(stacked.alias("s")).select("s.year", "s.n_review")


def distinct_review_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct user_id and business_id values among current reviews,
    null counting as one value."""
    cur = _current(spark, base_dir, ["user_id", "business_id"])

    def n_distinct(c):
        return F.count_distinct(c) + F.coalesce(F.max(F.col(c).isNull().cast("long")), F.lit(0))

    return cur.agg(n_distinct("user_id").alias("n_user"),
                   n_distinct("business_id").alias("n_business"))


# --- ratings per city -------------------------------------------------------

def city_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review-weighted mean stars per cleaned city (case-sensitive)."""
    cur = _current(spark, base_dir, ["business_id", "stars"])
    totals = rating_totals(cur)
    cities = cleaned_directory(tables.businesses(spark, base_dir), "city")
    return weighted_group_mean(totals, cities, "city")


def city_ratings(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 k: int = 10) -> DataFrame:
    """Every city ranked by review-weighted mean stars, best first, then city
    by code point. The ranking is also written as CSV and its first ``k``
    cities as JSON, to ``out_dir`` or a fresh folder."""
    ranked = _checkpoint(rank_all(city_means(spark, base_dir), "stars", "city")
                         .select("rank", "city", "stars"))
    out = out_dir or scratch_path(spark, "report")
    sinks.write_ranked_csv(ranked, f"{out}/city_ratings_csv", ["city", "stars"])
    best = ranked.where(F.col("rank") <= k).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "city", "stars"))),
                    lambda s: F.struct(s["city"].alias("city"), s["stars"].alias("stars")))
        .alias("top_cities"))
    sinks.write_json_record(best, f"{out}/city_ratings_top")
    return ranked


def top_cities(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-rated cities."""
    return top_k(city_means(spark, base_dir), "stars", "city", k)\
        .select("rank", "city", "stars")
