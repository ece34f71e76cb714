"""Frequent-itemset jobs over visit pairs and grocery lines.

Where a support is not given it is derived from the data as a share of the
baskets (``ceil(share * N)``, at least 2), so the result size stays stable
as the tables grow instead of exploding under a fixed absolute count.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions.columns import crc32_bucket, scaled_support
from orchard.operators import baskets as B
from orchard.operators import itemsets as I
from orchard.operators.ranking import with_positions
from orchard.operators.sequences import frequent_sequences
from orchard.session import scratch_path
from orchard.sources import sinks, tables

VISIT_SHARE = 0.02
GROCERY_SHARE = 0.01
GROCERY_THRESHOLD = 4
#: The two-pass method mines this many chunks of baskets by default. In a chunk
#: with a threshold of 1, every subset of every basket is a candidate (2**n for
#: n items), so its jobs ask for a support of at least SON_LEAST_SUPPORT.
SON_CHUNKS = 2
SON_LEAST_SUPPORT = 6
#: Most products of a basket whose subsets may all be listed.
SUBSETS_OF = 20
#: A sequence is frequent if this share of the customers follow it.
SEQUENCE_SHARE = 0.05


def share_support(n_baskets: int, share: float, floor: int = 2) -> int:
    """ceil(share * N) in exact decimal arithmetic, at least ``floor``."""
    return max(floor, math.ceil(Fraction(str(share)) * n_baskets))


def _resolve_support(edges: DataFrame, support: int | None, share: float, floor: int = 2) -> int:
    if support is not None:
        if support < 1:
            raise ValueError("support must be >= 1")
        return support
    return share_support(B.basket_count(edges), share, floor)


# --- visits -----------------------------------------------------------------

def visit_pairs_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct visit pairs without header copies, nulls read as empty, with
    the number of input rows behind each."""
    return B.distinct_visit_pairs(tables.visits(spark, base_dir))


def user_baskets(spark: SparkSession, base_dir: str, case: int = 1) -> DataFrame:
    """One sorted set basket per visitor (case 1) or per venue (case 2)."""
    return B.visit_baskets(tables.visits(spark, base_dir), case)


def _visit_edges(spark, base_dir, case):
    return I._checkpoint(B.visit_edges(tables.visits(spark, base_dir), case).distinct())


def _visit_itemsets(spark, base_dir, case, support, share, out_dir, report_name, chunks):
    edges = _visit_edges(spark, base_dir, case)
    s = _resolve_support(edges, support, share)
    frequent = I.frequent_itemsets(edges, s)
    _write_report(spark, edges, s, chunks, frequent, out_dir, report_name, quote=True)
    return frequent


def _write_report(spark, edges, support, chunks, frequent, out_dir, name, quote) -> None:
    """The two-section report, by default in a fresh folder. With one chunk the
    candidates are the frequent sets themselves."""
    candidates = frequent if chunks == 1 else son_candidate_sets(edges, support, chunks)
    sinks.write_itemset_report(candidates, frequent, f"{out_dir or scratch_path(spark, 'report')}/{name}", quote)


def son_candidate_sets(edges: DataFrame, support: int, chunks: int) -> DataFrame:
    """SON candidates with chunks assigned by CRC-32 of the basket key."""
    return I.son_candidates(edges, support, crc32_bucket("basket_id", chunks))


def frequent_business_sets(spark: SparkSession, base_dir: str, support: int | None = None,
                           share: float = VISIT_SHARE, out_dir: str | None = None,
                           chunks: int = 1) -> DataFrame:
    """Sets of venues that at least ``support`` visitors all visited, every
    size. The two-section text report goes to ``out_dir`` or a fresh folder;
    its candidates come from ``chunks`` chunks of the baskets."""
    return _visit_itemsets(spark, base_dir, 1, support, share, out_dir,
                           "frequent_business_sets", chunks)


def frequent_user_sets(spark: SparkSession, base_dir: str, support: int | None = None,
                       share: float = VISIT_SHARE, out_dir: str | None = None,
                       chunks: int = 1) -> DataFrame:
    """Sets of visitors sharing at least ``support`` venues, every size."""
    return _visit_itemsets(spark, base_dir, 2, support, share, out_dir,
                           "frequent_user_sets", chunks)


def repeat_visitor_rate(spark: SparkSession, base_dir: str, support: int | None = None, m: int = 3, k: int = 1,
                        share: float = VISIT_SHARE) -> DataFrame:
    """Per venue, the most frequent set of ``m`` venues with it, and the share
    of its visitors who went to at least ``k`` others of that set.

    Sets need ``support`` visitors; ties go to the first set by its sorted
    items. Venues in no such set have nulls."""
    if not 1 <= k < m:
        raise ValueError("k must be from 1 to m - 1")
    edges = _visit_edges(spark, base_dir, 1)
    sets = I.apriori(edges, _resolve_support(edges, support, share), max_k=m).where(F.size("itemset") == m)
    best = (sets.select(F.explode("itemset").alias("item"), F.struct((-F.col("support")).alias("rare"), "itemset").alias("s"))
            .groupBy("item").agg(F.min("s")["itemset"].alias("itemset")))
    others = best.select("item", F.explode("itemset").alias("other")).where(F.col("item") != F.col("other"))
    repeats = (others.join(edges.withColumnRenamed("item", "other"), "other")
               .join(edges, ["basket_id", "item"], "left_semi")
               .groupBy("item", "basket_id").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("item").agg(F.count_if(F.col("n") >= k).alias("n_repeat")))
    return (edges.groupBy("item").agg(F.count(F.lit(1)).alias("n_visitors"))
            .join(best, "item", "left").join(repeats, "item", "left")
            .withColumn("n_repeat", F.when(F.col("itemset").isNotNull(), F.coalesce("n_repeat", F.lit(0))))
            .select(F.col("item").alias("business_id"), "n_visitors", "itemset", "n_repeat",
                    (F.col("n_repeat") / F.col("n_visitors")).alias("rate")))


def _son_edges(spark, base_dir, support, share):
    edges = _visit_edges(spark, base_dir, 1)
    return edges, _resolve_support(edges, support, share, SON_LEAST_SUPPORT)


def son_candidates(spark: SparkSession, base_dir: str, support: int | None = None,
                   share: float = VISIT_SHARE, chunks: int = SON_CHUNKS) -> DataFrame:
    """Itemsets of user baskets frequent within at least one CRC-32 chunk
    under the chunk's scaled threshold."""
    edges, s = _son_edges(spark, base_dir, support, share)
    return son_candidate_sets(edges, s, chunks)


def son_frequent_itemsets(spark: SparkSession, base_dir: str, support: int | None = None,
                          share: float = VISIT_SHARE, chunks: int = SON_CHUNKS) -> DataFrame:
    """Frequent venue sets by the two-pass method (candidates per chunk, then
    one exact count over all baskets); equals frequent_business_sets at the
    same support."""
    edges, s = _son_edges(spark, base_dir, support, share)
    _, frequent = I.son(edges, s, crc32_bucket("basket_id", chunks))
    return frequent


def son_candidate_audit(spark: SparkSession, base_dir: str, support: int | None = None,
                        share: float = VISIT_SHARE, chunks: int = SON_CHUNKS) -> DataFrame:
    """All candidates of the two-pass method, smaller sets first and then item
    by item, with the number of baskets that hold them and whether they proved
    frequent."""
    edges, s = _son_edges(spark, base_dir, support, share)
    candidates = I._checkpoint(son_candidate_sets(edges, s, chunks))
    counted = I.count_contained(edges, candidates)
    audit = counted.select("itemset", "k", F.col("support").alias("n_baskets"), (F.col("support") >= s).alias("is_frequent"))
    return with_positions(audit, "k", "itemset")


def prune_infrequent_items(spark: SparkSession, base_dir: str, support: int | None = None,
                           share: float = VISIT_SHARE) -> DataFrame:
    """User baskets keeping only venues held by at least ``support`` baskets."""
    edges = _visit_edges(spark, base_dir, 1)
    s = _resolve_support(edges, support, share)
    frequent = (edges.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
                .where(F.col("support") >= s).select("item"))
    sizes = edges.groupBy("basket_id").agg(F.count(F.lit(1)).alias("n_items"))
    kept = (edges.join(frequent, "item", "left_semi")
            .groupBy("basket_id").agg(F.array_sort(F.collect_list("item")).alias("items")))
    return (kept.join(sizes, "basket_id")
            .select("basket_id", "items",
                    (F.col("n_items") - F.size("items")).cast("int").alias("n_removed")))


def _frequent_visit_sets(spark, base_dir, support, share):
    edges = _visit_edges(spark, base_dir, 1)
    s = _resolve_support(edges, support, share)
    return I.frequent_itemsets(edges, s)


def maximal_frequent_itemsets(spark: SparkSession, base_dir: str, support: int | None = None,
                              share: float = VISIT_SHARE) -> DataFrame:
    """Frequent venue sets contained in no larger frequent set. Frequent sets
    are closed under subsets, so checking supersets one item larger is
    enough."""
    freq = _frequent_visit_sets(spark, base_dir, support, share)
    return I.maximal(freq)


def closed_frequent_itemsets(spark: SparkSession, base_dir: str, support: int | None = None,
                             share: float = VISIT_SHARE) -> DataFrame:
    """Frequent venue sets with no superset of equal support."""
    freq = _frequent_visit_sets(spark, base_dir, support, share)
    return I.closed(freq)


# --- grocery lines ------------------------------------------------------------

def daily_purchase_pairs(spark: SparkSession, base_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """(date-customer basket, numeric product) per grocery line, exported as
    CSV headed ``DATE-CUSTOMER_ID,PRODUCT_ID`` (null written ``None``) and
    read back from the export, which is what mining consumes. The export goes
    to ``out_dir`` or, by default, to a fresh folder under the checkpoint
    directory."""
    pairs = B.purchase_pairs(tables.grocery(spark, base_dir))
    path = f"{out_dir}/daily_purchase_pairs" if out_dir else scratch_path(spark, "pairs-export")
    sinks.write_pairs_csv(pairs, path)
    return sinks.read_pairs_export(spark, path)


def daily_baskets(spark: SparkSession, base_dir: str, threshold: int = 0) -> DataFrame:
    """Daily customer baskets of valid products with repeats, more than
    ``threshold`` lines."""
    return B.multiset_baskets(tables.grocery(spark, base_dir), threshold)


def basket_size_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many baskets have each line count, and how many have at most it."""
    lines = B.kept_edges(tables.grocery(spark, base_dir), 0)
    sizes = (lines.groupBy("basket_id").agg(F.count(F.lit(1)).cast("int").alias("n_lines"))
             .groupBy("n_lines").agg(F.count(F.lit(1)).alias("n_baskets")))
    # one row per distinct basket size: a small table
    w = Window.orderBy("n_lines").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sizes.select("n_lines", "n_baskets", F.sum("n_baskets").over(w).alias("cum_baskets"))


def item_support(spark: SparkSession, base_dir: str, threshold: int = 0) -> DataFrame:
    """Per product: kept baskets containing it and its valid lines."""
    pairs = B.valid_pairs(tables.grocery(spark, base_dir), threshold)
    return (pairs.groupBy("item")
            .agg(F.count_distinct("basket_id").alias("support"),
                 F.count(F.lit(1)).alias("n_lines")))


def item_pair_counts(spark: SparkSession, base_dir: str, threshold: int = 0,
                     min_count: int = 1) -> DataFrame:
    """Baskets holding both products, for every pair bought together in at
    least ``min_count`` kept baskets. A daily basket is small, so its pairs
    are enumerated inside the row and counted with map-side partial
    aggregation."""
    pairs = I.basket_pairs(B.kept_edges(tables.grocery(spark, base_dir), threshold))
    return (pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= min_count))


def itemset_support(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support, over all daily baskets, of each distinct basket of 2 to 4
    distinct products taken as a pattern."""
    edges = I._checkpoint(B.kept_edges(tables.grocery(spark, base_dir), 0).distinct())
    sizes = edges.groupBy("basket_id").agg(F.count(F.lit(1)).alias("n"))
    small = edges.join(sizes.where(F.col("n").between(2, 4)), "basket_id", "left_semi")
    patterns = (small.groupBy("basket_id")
                .agg(F.array_sort(F.collect_list("item")).alias("itemset"))
                .select("itemset").distinct())
    return I.support_of_patterns(edges, patterns)


def _kept_edges(spark, base_dir, threshold):
    return I._checkpoint(B.kept_edges(tables.grocery(spark, base_dir), threshold).distinct())


def frequent_product_sets(spark: SparkSession, base_dir: str,
                          threshold: int = GROCERY_THRESHOLD, support: int | None = None,
                          share: float = GROCERY_SHARE, out_dir: str | None = None,
                          chunks: int = 1) -> DataFrame:
    """Frequent product sets among daily baskets with more than ``threshold``
    valid lines. The pairs are exported first and mining reads the export
    back; the two-section report goes to ``out_dir`` or a fresh folder."""
    pairs = daily_purchase_pairs(spark, base_dir, out_dir).where(F.col("item").isNotNull())
    sizes = pairs.groupBy("basket_id").agg(F.count(F.lit(1)).alias("n_lines"))
    keep = sizes.where(F.col("n_lines") > threshold).select("basket_id")
    edges = I._checkpoint(pairs.join(keep, "basket_id", "left_semi")
                          .select("basket_id", "item").distinct())
    s = _resolve_support(edges, support, share)
    frequent = I.frequent_itemsets(edges, s)
    _write_report(spark, edges, s, chunks, frequent, out_dir, "frequent_product_sets", quote=False)
    return frequent


def apriori_itemsets(spark: SparkSession, base_dir: str, threshold: int = GROCERY_THRESHOLD,
                     support: int | None = None, share: float = GROCERY_SHARE,
                     max_k: int | None = None) -> DataFrame:
    """Frequent product sets grown level by level, up to ``max_k`` items."""
    edges = _kept_edges(spark, base_dir, threshold)
    s = _resolve_support(edges, support, share)
    return I.apriori(edges, s, max_k=max_k)


def candidate_triples(spark: SparkSession, base_dir: str, threshold: int = GROCERY_THRESHOLD,
                      support: int | None = None, share: float = GROCERY_SHARE) -> DataFrame:
    """Triples whose three pairs are all frequent, flagged when the triple
    itself is frequent."""
    edges = _kept_edges(spark, base_dir, threshold)
    s = _resolve_support(edges, support, share)
    levels = I._checkpoint(I.apriori(edges, s, max_k=3))
    return I.triples_from_pairs(levels.where("k = 2"), levels.where("k = 3"))


def frequent_set_candidates(spark: SparkSession, base_dir: str, threshold: int = GROCERY_THRESHOLD,
                            support: int | None = None, share: float = GROCERY_SHARE) -> DataFrame:
    """Product sets of two or more whose smaller parts are all frequent, with
    the kept baskets that hold them and whether they are frequent too."""
    edges = _kept_edges(spark, base_dir, threshold)
    frequent = I.frequent_itemsets(edges, _resolve_support(edges, support, share))
    candidates = I._checkpoint(I.join_candidates(frequent))
    known = frequent.select("itemset", "support", F.lit(True).alias("is_frequent"))
    rest = candidates.join(known, "itemset", "left_anti")
    counts = known.unionByName(I.support_of_patterns(edges, rest).select("itemset", "support", F.lit(False).alias("is_frequent")))
    return (candidates.join(counts, "itemset", "left")
            .select("itemset", "k", F.coalesce("support", F.lit(0)).alias("n_baskets"),
                    F.coalesce("is_frequent", F.lit(False)).alias("is_frequent")))


def frequent_purchase_sequences(spark: SparkSession, base_dir: str, support: int | None = None,
                                share: float = SEQUENCE_SHARE) -> DataFrame:
    """Products that at least ``support`` customers bought in the same order on
    different days, other purchases between them or not."""
    bought = I._checkpoint(B.dated_purchases(tables.grocery(spark, base_dir)))
    if support is None:
        support = share_support(bought.select("customer").distinct().count(), share)
    return frequent_sequences(bought, support)


def association_rules(spark: SparkSession, base_dir: str, threshold: int = GROCERY_THRESHOLD,
                      support: int | None = None, share: float = GROCERY_SHARE,
                      min_confidence: float = 0.5) -> DataFrame:
    """Rules S minus y => y among frequent product sets, with support,
    confidence and lift."""
    edges = _kept_edges(spark, base_dir, threshold)
    n = B.basket_count(edges)
    s = support if support is not None else share_support(n, share)
    freq = I.frequent_itemsets(edges, s)
    return I.rules(freq, n, min_confidence)


def cross_sell_suggestions(spark: SparkSession, base_dir: str, threshold: int = GROCERY_THRESHOLD,
                           support: int | None = None, share: float = GROCERY_SHARE,
                           min_confidence: float = 0.5) -> DataFrame:
    """For every customer, the products that rules suggest: they have bought a
    rule's whole antecedent, on whatever days, but never its consequent."""
    rules = I._checkpoint(association_rules(spark, base_dir, threshold, support, share, min_confidence)
                          .select("antecedent", F.col("consequent").alias("item"), "confidence"))
    in_rules = rules.select(F.explode(F.array_append("antecedent", F.col("item"))).alias("item")).distinct()
    # in one row, a customer has at most the products that occur in rules
    owned = (B.customer_products(tables.grocery(spark, base_dir)).join(in_rules, "item", "left_semi")
             .groupBy("customer_id").agg(F.collect_list("item").alias("owned")))
    by_first = I._maybe_broadcast(rules.withColumn("first", F.col("antecedent")[0]), rules.count())
    # a customer without an id is also offered what they have
    is_new = F.col("customer_id").isNull() | ~F.array_contains("owned", F.col("item"))
    return (owned.withColumn("first", F.explode("owned")).join(by_first, "first")
            .where(is_new & (F.size(F.array_except("antecedent", "owned")) == 0))
            .groupBy("customer_id", "item")
            .agg(F.count(F.lit(1)).alias("n_rules"), F.max("confidence").alias("confidence")))


def _grouped_frequent(edges: DataFrame, group: str, fraction: float, max_k=None,
                      ) -> DataFrame:
    """Mine each group with its own threshold ceil(fraction * N_group).

    Integer arithmetic on the fraction's numerator and denominator keeps the
    ceiling exact."""
    frac = Fraction(str(fraction))
    if not 0 < frac <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sizes = (edges.select(group, "basket_id").distinct()
             .groupBy(group).agg(F.count(F.lit(1)).alias("n_g")))
    num, den = frac.numerator, frac.denominator
    thresholds = sizes.select(
        group, scaled_support(num, "n_g", den).alias("min_count"))
    return I.apriori(edges, thresholds, (group,), max_k=max_k)


def frequent_pairs_by_month(spark: SparkSession, base_dir: str,
                            threshold: int = GROCERY_THRESHOLD,
                            fraction: float = 0.02) -> DataFrame:
    """Product pairs frequent within each calendar month's kept baskets."""
    lines = tables.grocery(spark, base_dir)
    edges = (B.kept_edges(lines, threshold).distinct()
             .join(B.basket_attributes(lines).where(F.col("month").isNotNull()), "basket_id")
             .select("month", "basket_id", "item"))
    mined = _grouped_frequent(I._checkpoint(edges), "month", fraction, max_k=2)
    return mined.where("k = 2").select("month", "itemset", "support")


def frequent_sets_by_age_group(spark: SparkSession, base_dir: str,
                               threshold: int = GROCERY_THRESHOLD,
                               fraction: float = 0.1) -> DataFrame:
    """Frequent product sets mined separately within each age group: those in
    at least ceil(fraction * N) of the group's N kept baskets.

    In a group of at most 1 / fraction baskets the threshold is 1, and every
    subset of a basket is frequent: 2**n sets for n products. If n is over
    ``SUBSETS_OF`` there, the job fails instead of running without end."""
    lines = tables.grocery(spark, base_dir)
    edges = (B.kept_edges(lines, threshold).distinct()
             .join(B.basket_attributes(lines), "basket_id")
             .select("age_group", "basket_id", "item"))
    edges = I._checkpoint(edges)
    sizes = edges.groupBy("age_group", "basket_id").agg(F.count(F.lit(1)).alias("n"))
    groups = sizes.groupBy("age_group").agg(F.count(F.lit(1)).alias("baskets"), F.max("n").alias("n"))
    tiny = groups.where((F.col("baskets") * fraction <= 1) & (F.col("n") > SUBSETS_OF)).first()
    if tiny:
        raise ValueError(f"age group {tiny['age_group']!r} has {tiny['baskets']} baskets, so all 2**{tiny['n']} subsets "
                         "of one would be frequent; ask for a larger fraction")
    return _grouped_frequent(edges, "age_group", fraction)\
        .select("age_group", "itemset", "k", "support")
