"""Profiles of the review feed: per month, per reviewer, per business, per
city, state and category, and how late rows land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions.columns import clean_label, parse_review_time, utc_date, year_month
from orchard.operators.feed import current_reviews, valid_stars
from orchard.operators.ranking import count_by_key, rank_all, top_k, top_k_per_group
from orchard.operators.ratings import cleaned_directory, rating_totals, weighted_group_mean
from orchard.sources import tables

MICROS_PER_DAY = 86_400_000_000


def _current(spark, base_dir, cols):
    return current_reviews(tables.reviews(spark, base_dir), cols)


def _mean_valid(c="stars"):
    return F.avg(F.when(valid_stars(c), F.col(c)))


def reviews_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly volume and mean valid stars of current reviews with a
    well-formed date."""
    cur = _current(spark, base_dir, ["stars", "date"])
    dated = cur.where(parse_review_time("date").isNotNull())
    return (dated.groupBy(F.substring("date", 1, 7).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_review"),
                 F.count_if(valid_stars()).alias("n_rated"),
                 _mean_valid().alias("mean_stars")))


def _n_distinct_with_null(c):
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("long"))


def user_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reviewer: reviews, distinct businesses, mean valid stars, first
    and last well-formed review time."""
    cur = _current(spark, base_dir, ["user_id", "business_id", "stars", "date"])\
        .where(F.col("user_id").isNotNull())
    good_date = F.when(parse_review_time("date").isNotNull(), F.col("date"))
    return (cur.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_review"),
                 _n_distinct_with_null("business_id").alias("n_business"),
                 _mean_valid().alias("mean_stars"),
                 F.min(good_date).alias("first_date"),
                 F.max(good_date).alias("last_date")))


def _agreed(c):
    """The column's value when every row of the group agrees on it (nulls
    included), else null."""
    return F.when((F.count_if(F.col(c).isNull()) == 0) & (F.min(c) == F.max(c)), F.min(c))


def business_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reviewed business: reviews, mean valid stars, five-star share, and
    its city and directory stars when its directory rows agree."""
    cur = _current(spark, base_dir, ["business_id", "stars"])\
        .where(F.col("business_id").isNotNull())
    per_business = (cur.groupBy("business_id")
                    .agg(F.count(F.lit(1)).alias("n_review"),
                         _mean_valid().alias("mean_stars"),
                         (F.count_if(F.col("stars") == 5.0)
                          / F.when(F.count_if(valid_stars()) > 0,
                                   F.count_if(valid_stars()))).alias("five_star_share")))
    directory = (tables.businesses(spark, base_dir)
                 .select("business_id", clean_label("city").alias("city"), "stars")
                 .groupBy("business_id")
                 .agg(_agreed("city").alias("city"), _agreed("stars").alias("directory_stars")))
    return (per_business.join(directory, "business_id", "left")
            .select("business_id", "n_review", "mean_stars", "five_star_share", "city",
                    "directory_stars"))


def city_ratings_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review-weighted mean stars per cleaned city and review year."""
    cur = _current(spark, base_dir, ["business_id", "stars", "date"])
    dated = cur.where(parse_review_time("date").isNotNull())\
        .withColumn("year", F.substring("date", 1, 4).cast("int"))
    totals = (dated.where(valid_stars())
              .groupBy("business_id", "year")
              .agg(F.sum("stars").alias("total"), F.count(F.lit(1)).alias("n")))
    cities = cleaned_directory(tables.businesses(spark, base_dir), "city")
    return (totals.join(cities, "business_id")
            .groupBy("city", "year")
            .agg((F.sum("total") / F.sum("n")).alias("stars"), F.sum("n").alias("n")))


def top_businesses_per_city(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Each city's ``k`` most-reviewed businesses (any stars)."""
    counts = count_by_key(_current(spark, base_dir, ["business_id"]), "business_id", "n_review")
    cities = cleaned_directory(tables.businesses(spark, base_dir), "city").distinct()
    joined = counts.join(cities, "business_id")
    return top_k_per_group(joined, "city", "n_review", "business_id", k)\
        .select("city", "rank", "business_id", "n_review")


def _label_ratings(spark, base_dir, column):
    totals = rating_totals(_current(spark, base_dir, ["business_id", "stars"]))
    labels = cleaned_directory(tables.businesses(spark, base_dir), column)
    return weighted_group_mean(totals, labels, column)


def state_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review-weighted mean stars per state, ranked."""
    return rank_all(_label_ratings(spark, base_dir, "state"), "stars", "state")\
        .select("rank", "state", "stars", "n")


def category_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review-weighted mean stars per category of the directory rows."""
    totals = rating_totals(_current(spark, base_dir, ["business_id", "stars"]))
    cats = (tables.businesses(spark, base_dir)
            .select("business_id", F.array_distinct(F.filter(
                F.transform(F.split("categories", ","), lambda x: clean_label(x)),
                lambda x: x.isNotNull())).alias("cats"))
            .select("business_id", F.explode("cats").alias("category")))
    return (totals.join(cats, "business_id")
            .groupBy("category")
            .agg((F.sum("total") / F.sum("n")).alias("stars"), F.sum("n").alias("n"),
                 F.count_distinct("business_id").alias("n_business")))


def rating_distribution_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star histogram (1 to 5, zero counts included) per city over whole-star
    reviews matched to directory rows."""
    cur = _current(spark, base_dir, ["business_id", "stars"])
    whole = cur.where(F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0))
    per_star = (whole.groupBy("business_id", F.col("stars").cast("int").alias("stars"))
                .agg(F.count(F.lit(1)).alias("n")))
    cities = cleaned_directory(tables.businesses(spark, base_dir), "city")
    counts = (per_star.join(cities, "business_id")
              .groupBy("city", "stars").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("city").agg(F.sum("n").alias("city_n"))
    grid = totals.select("city", "city_n", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("stars"))
    return (grid.join(counts, ["city", "stars"], "left")
            .select("city", "stars", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    (F.coalesce("n", F.lit(0)) / F.col("city_n")).alias("share")))


def late_review_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC month of landing: rows, rows over a day late, over 30 days
    late, and the greatest lag in whole days (all rows, repeats included)."""
    rows = tables.reviews(spark, base_dir).select("date", "loaded_at")
    written = parse_review_time("date")
    lag = F.unix_micros("loaded_at") - F.unix_micros(written)
    timed = rows.where(written.isNotNull()).select(
        year_month(utc_date("loaded_at")).alias("load_month"), lag.alias("lag"))
    return (timed.groupBy("load_month")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("lag") > MICROS_PER_DAY).alias("n_late"),
                 F.count_if(F.col("lag") > 30 * MICROS_PER_DAY).alias("n_very_late"),
                 F.floor(F.max("lag") / MICROS_PER_DAY).cast("long").alias("max_lag_days")))


def vote_leaders(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Reviewers whose current reviews collected the most useful votes."""
    cur = _current(spark, base_dir, ["user_id", "useful"]).where(F.col("user_id").isNotNull())
    per_user = cur.groupBy("user_id").agg(F.sum("useful").alias("useful_votes"),
                                         F.count(F.lit(1)).alias("n_review"))
    return top_k(per_user, "useful_votes", "user_id", k)\
        .select("rank", "user_id", "useful_votes", "n_review")


def orphan_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reviews per business id that no directory row carries
    (exact match; a null id is an orphan key of its own)."""
    counts = count_by_key(_current(spark, base_dir, ["business_id"]), "business_id", "n_reviews")
    known = tables.businesses(spark, base_dir).select("business_id")
    return counts.join(known, "business_id", "left_anti")


def business_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean stars of each business per month, beside the mean of all its
    ratings in that month and the eleven calendar months before it."""
    rated = (current_reviews(tables.reviews(spark, base_dir), ["business_id", "stars", "date"])
             .where(valid_stars() & F.col("business_id").isNotNull() & parse_review_time("date").isNotNull()))
    months = (rated.groupBy("business_id", F.substring("date", 1, 7).alias("month"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total")))
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    # by calendar month, so that months without ratings count as passed
    year = Window.partitionBy("business_id").orderBy(number).rangeBetween(-11, 0)
    return months.select("business_id", "month", "n", (F.col("total") / F.col("n")).alias("mean_stars"),
                         F.sum("n").over(year).alias("n_year"),
                         (F.sum("total").over(year) / F.sum("n").over(year)).alias("mean_year"))


_CJK = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}\p{IsBopomofo}"
#: What a text holds at least one character of; letters that scripts share count for none.
_KINDS = {"latin": r"[\p{L}&&\p{IsLatin}]", "cjk": rf"[\p{{L}}&&[{_CJK}]]",
          "other": rf"[\p{{L}}&&[^\p{{IsLatin}}{_CJK}\p{{IsCommon}}\p{{IsInherited}}]]",
          "emoji": r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}]"}


def review_text_language_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per review year, the shares of current reviews whose text has Latin,
    CJK or other letters, and emoji. A mixed text counts for each kind."""
    texts = (current_reviews(tables.reviews(spark, base_dir), ["text", "date"])
             .where(F.col("text").isNotNull() & parse_review_time("date").isNotNull()))
    return (texts.groupBy(F.substring("date", 1, 4).cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_review"),
                 *(F.avg(F.col("text").rlike(kind).cast("int")).alias(f"{name}_share") for name, kind in _KINDS.items())))
