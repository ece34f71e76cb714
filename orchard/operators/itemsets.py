"""Exact frequent-itemset mining on Spark.

Baskets are edge rows ``(group..., basket_id, item)``: one row per item in a
basket, never one array per basket, so a basket holding a large share of
the data is spread over tasks like any other key. Itemsets are sorted
arrays, usable as group and join keys. The miners:

* :func:`apriori` grows itemsets level by level *inside each basket*: a
  state row is (basket, frequent k-itemset it contains); it is extended by
  joining the basket's frequent items that sort after the itemset's last
  item, counted with one ``groupBy`` (map-side partial aggregation), and
  pruned by a semi join to that level's frequent itemsets. Only frequent
  items take part, so the work per basket is bounded by (frequent itemsets)
  x (frequent items) whatever the basket's size, and a hot basket's join is
  split by AQE. Optional group columns mine many partitions of the data
  (chunks, months, age groups) in the same jobs, each with its own
  threshold.
* :func:`son` is the two-pass method: per-chunk Apriori under scaled
  thresholds gives candidates; one pass over all baskets counts them.
* :func:`fpgrowth` wraps Spark ML's parallel FP-Growth (one array row per
  basket), kept as an independent cross-check for bounded baskets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.functions.columns import scaled_support
from orchard.session import checkpoint_root

# Broadcast a lookup table only when its row count is known and below this;
# above it the same join runs as a shuffle join.
BROADCAST_ROWS = 200_000
# Baskets up to this many distinct (frequent) items may be held as one array
# row; larger ones are processed as edge rows.
ARRAY_BASKET_LIMIT = 10_000


def _maybe_broadcast(df: DataFrame, n_rows: int) -> DataFrame:
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS else df


def _checkpoint(df: DataFrame) -> DataFrame:
    """Materialise in the session's checkpoint folder and cut the lineage,
    so each level's plan stays short and survives executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _persist_level(df: DataFrame) -> tuple[DataFrame, int]:
    """Keep one level's frequent itemsets (small: bounded by the output) in
    memory and disk and count them in the same job. Their lineage is short
    (the previous checkpointed state, one join, one aggregation), so a lost
    block is recomputed cheaply; the per-basket state, which is large, is
    the part that gets checkpointed."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    return kept, kept.count()


def _threshold_column(thresholds, group_cols):
    """Return (frame-or-None, min_count column)."""
    if isinstance(thresholds, int):
        return None, F.lit(thresholds)
    return thresholds.select(*group_cols, F.col("min_count").alias("_min")), F.col("_min")


def _apply_threshold(counts: DataFrame, thresholds, group_cols, n_groups: int | None):
    frame, min_col = _threshold_column(thresholds, group_cols)
    if frame is None:
        return counts.where(F.col("support") >= min_col)
    frame = _maybe_broadcast(frame, n_groups or 0)
    return (counts.join(frame, list(group_cols), "inner")
            .where(F.col("support") >= F.col("_min")).drop("_min"))


def apriori(edges: DataFrame, thresholds, group_cols: tuple[str, ...] = (),
            max_k: int | None = None, array_limit: int = ARRAY_BASKET_LIMIT) -> DataFrame:
    """Frequent itemsets of every size (up to ``max_k``) per group.

    ``edges`` are ``(group..., basket_id, item)`` rows (repeats are ignored).
    ``thresholds`` is an absolute minimum count, or a frame
    ``(group..., min_count)``. Returns ``(group..., itemset, k, support)``
    where support counts baskets of the group containing the itemset.

    The extension step is picked by a checked size: when no basket holds
    more than ``array_limit`` frequent items, each basket's frequent items
    become a sorted array and a state row carries the items after its
    itemset's last one (its tail), so extending is a narrow ``posexplode``;
    otherwise state rows are joined to the basket's frequent-item rows by
    basket key, which never puts a basket in one row.
    """
    g = list(group_cols)
    e = edges.select(*g, "basket_id", "item")
    if not g:
        # one implicit group, so every join below is an equi-join on it
        e = e.withColumn("_all", F.lit(0))
        g = ["_all"]
        if not isinstance(thresholds, int):
            thresholds = thresholds.withColumn("_all", F.lit(0))
    n_groups = None
    if not isinstance(thresholds, int):
        # one row per group; materialised once instead of being re-derived
        # from the edges inside every level's plan
        thresholds = _checkpoint(thresholds)
        n_groups = thresholds.count()
    e = e.distinct()
    c1 = e.groupBy(*g, "item").agg(F.count(F.lit(1)).alias("support"))
    l1, n_l1 = _persist_level(_apply_threshold(c1, thresholds, g, n_groups))
    cached = [l1]
    levels = [l1.select(*g, F.array("item").alias("itemset"), F.lit(1).alias("k"), "support")]
    if n_l1 == 0 or max_k == 1:
        return _finish(levels, group_cols, cached)

    # frequent items only, laid out by basket once for every level
    e1 = _checkpoint(e.join(_maybe_broadcast(l1.select(*g, "item"), n_l1), g + ["item"],
                            "left_semi")
                     .repartition(*g, "basket_id"))
    largest = (e1.groupBy(*g, "basket_id").agg(F.count(F.lit(1)).alias("n"))
               .agg(F.max("n")).collect()[0][0] or 0)
    use_arrays = largest <= array_limit
    if use_arrays:
        baskets = e1.groupBy(*g, "basket_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
        state = _checkpoint(
            baskets.select(*g, F.posexplode("items").alias("pos", "item"), "items")
            .select(*g, F.array("item").alias("itemset"),
                    F.slice("items", F.col("pos") + 2, F.size("items")).alias("tail"))
            .where(F.size("tail") > 0))
    else:
        ext = e1.select(*g, "basket_id", F.col("item").alias("x"))
        state = e1.select(*g, "basket_id", F.array("item").alias("itemset"),
                          F.col("item").alias("last"))
    k = 1
    while max_k is None or k < max_k:
        k += 1
        if use_arrays:
            cand = (state.select(*g, "itemset", F.posexplode("tail").alias("pos", "x"), "tail")
                    .select(*g, F.array_append("itemset", F.col("x")).alias("itemset"),
                            F.slice("tail", F.col("pos") + 2, F.size("tail")).alias("tail")))
        else:
            cand = (state.join(ext, g + ["basket_id"]).where(F.col("x") > F.col("last"))
                    .select(*g, "basket_id",
                            F.array_append("itemset", F.col("x")).alias("itemset"),
                            F.col("x").alias("last")))
        counts = cand.groupBy(*g, "itemset").agg(F.count(F.lit(1)).alias("support"))
        lk, n_lk = _persist_level(_apply_threshold(counts, thresholds, g, n_groups))
        cached.append(lk)
        if n_lk == 0:
            break
        levels.append(lk.select(*g, "itemset", F.lit(k).alias("k"), "support"))
        if max_k is not None and k >= max_k:
            break
        keys = _maybe_broadcast(lk.select(*g, "itemset"), n_lk)
        nxt = cand.where(F.size("tail") > 0) if use_arrays else cand
        state = _checkpoint(nxt.join(keys, g + ["itemset"], "left_semi"))
    return _finish(levels, group_cols, cached)


def _finish(levels: list[DataFrame], group_cols, cached=()) -> DataFrame:
    """Union the levels into one checkpointed result and release the
    per-level caches, so nothing stays pinned in executor memory."""
    out = _union(levels)
    out = _checkpoint(out if group_cols else out.drop("_all"))
    for df in cached:
        df.unpersist()
    return out


def _union(levels: list[DataFrame]) -> DataFrame:
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def count_contained(edges: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Support over the baskets of ``edges`` of each itemset in ``itemsets``
    ``(itemset, k)``, which must be closed under subsets (as SON candidates
    are). Baskets are expanded level by level but only along listed
    itemsets (a broadcast semi join per level when the list is small), and
    all levels are counted in one aggregation. Itemsets found in no basket
    get no row."""
    sizes = itemsets.groupBy("k").count().collect()
    if not sizes:
        return itemsets.select("itemset", "k", F.lit(0).cast("long").alias("support")).limit(0)
    by_k = {r["k"]: r["count"] for r in sizes}
    max_k = max(by_k)
    singles = itemsets.where(F.col("k") == 1).select(F.col("itemset")[0].alias("item"))
    e1 = _checkpoint(edges.select("basket_id", "item").distinct()
                     .join(_maybe_broadcast(singles, by_k.get(1, 0)), "item", "left_semi")
                     .repartition("basket_id"))
    ext = e1.select("basket_id", F.col("item").alias("x"))
    rows = e1.select("basket_id", F.array("item").alias("itemset"), F.col("item").alias("last"))
    expanded = [rows.select("itemset")]
    for k in range(2, max_k + 1):
        keys = _maybe_broadcast(itemsets.where(F.col("k") == k).select("itemset"), by_k.get(k, 0))
        rows = (rows.join(ext, "basket_id").where(F.col("x") > F.col("last"))
                .select("basket_id", F.array_append("itemset", F.col("x")).alias("itemset"),
                        F.col("x").alias("last"))
                .join(keys, "itemset", "left_semi"))
        expanded.append(rows.select("itemset"))
    out = _union(expanded)
    return (out.groupBy("itemset").agg(F.count(F.lit(1)).alias("support"))
            .withColumn("k", F.size("itemset")).select("itemset", "k", "support"))


def chunk_thresholds(baskets: DataFrame, support: int, chunk_col: str = "chunk") -> DataFrame:
    """Per chunk, the least count c with c * N >= support * n_chunk, where N
    is the number of baskets and n_chunk the chunk's share of them. Integer
    arithmetic, so a threshold never lands just above an integer."""
    from pyspark.sql import Window
    sizes = baskets.groupBy(chunk_col).agg(F.count(F.lit(1)).alias("n_c"))
    # one row per chunk, so a whole-table window here is a handful of rows
    n_all = F.sum("n_c").over(Window.partitionBy())
    return (sizes.withColumn("n_all", n_all)
            .select(chunk_col, scaled_support(support, "n_c", "n_all").alias("min_count")))


def son_candidates(edges: DataFrame, support: int, chunk: Column) -> DataFrame:
    """Itemsets frequent in at least one chunk under its scaled threshold:
    ``(itemset, k)``. ``chunk`` is an expression of ``basket_id``; chunks are
    a grouping column, not physical partitions, so the result does not depend
    on how the input is laid out."""
    chunked = edges.withColumn("chunk", chunk)
    sizes = chunked.select("chunk", "basket_id").distinct()
    per_chunk = apriori(chunked, chunk_thresholds(sizes, support), ("chunk",))
    return per_chunk.select("itemset", "k").distinct()


def son(edges: DataFrame, support: int, chunk: Column) -> tuple[DataFrame, DataFrame]:
    """Both SON passes: (candidates, frequent itemsets with support)."""
    cands = _checkpoint(son_candidates(edges, support, chunk))
    counted = count_contained(edges, cands)
    return cands, counted.where(F.col("support") >= support)


def fpgrowth(baskets: DataFrame, support: int, num_partitions: int | None = None) -> DataFrame:
    """Frequent itemsets of every size via Spark ML's parallel FP-Growth, on
    ``(basket_id, items)`` rows with distinct items.

    FP-Growth takes a fraction; ``(support - 0.5) / N`` makes its internal
    ``ceil(fraction * N)`` equal ``support`` exactly. The frequent single
    items it gathers on the driver number at most (total basket items) /
    support.
    """
    from pyspark.ml.fpm import FPGrowth

    if support < 1:
        raise ValueError("support must be >= 1")
    data = baskets.select("items")
    n = data.count()
    spark = baskets.sparkSession
    item_type = baskets.schema["items"].dataType.elementType
    if n == 0 or support > n:
        from pyspark.sql import types as T
        schema = T.StructType([T.StructField("itemset", T.ArrayType(item_type)),
                               T.StructField("k", T.IntegerType()),
                               T.StructField("support", T.LongType())])
        return spark.createDataFrame([], schema)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = FPGrowth(itemsCol="items", minSupport=(support - 0.5) / n, minConfidence=1.0,
                     numPartitions=parts).fit(data)
    return model.freqItemsets.select(F.array_sort("items").alias("itemset"),
                                     F.size("items").alias("k"),
                                     F.col("freq").cast("long").alias("support"))


def basket_pairs(edges: DataFrame) -> DataFrame:
    """Every unordered pair (item_a < item_b) of items sharing a basket, one
    row per (basket, pair), by a self-join of the edges on the basket."""
    e = edges.select("basket_id", "item").distinct()
    a = e.select("basket_id", F.col("item").alias("item_a"))
    b = e.select("basket_id", F.col("item").alias("item_b"))
    return a.join(b, "basket_id").where(F.col("item_a") < F.col("item_b"))


#: (basket, item) rows and patterns that one task compares.
_ROWS, _PATTERNS = 500_000, 500_000


def _baskets_with(rows: pd.DataFrame, patterns: pd.Series) -> np.ndarray:
    """For each pattern, how many baskets of ``rows`` hold all its items.

    A pattern is looked for only in the baskets that hold its rarest item. There
    each item is a row of bits, one for each basket."""
    out = np.zeros(len(patterns), np.int64)
    if rows.empty or patterns.empty:
        return out
    items, names = pd.factorize(rows["item"])
    rank = np.empty(len(names), np.int64)
    rank[np.argsort(np.bincount(items), kind="stable")] = np.arange(len(names))
    baskets = pd.factorize(rows["basket_id"])[0]
    by_basket = np.argsort(baskets, kind="stable")
    items, baskets = rank[items][by_basket], baskets[by_basket]
    begin, size = np.searchsorted(baskets, np.arange(baskets[-1] + 1)), np.bincount(baskets)
    by_item = np.argsort(items, kind="stable")
    holders = np.split(baskets[by_item], np.cumsum(np.bincount(items))[:-1])

    sizes = patterns.map(len).to_numpy()
    starts = np.cumsum(sizes) - sizes
    known = pd.Index(names).get_indexer(np.concatenate(patterns.to_list()))
    present = np.flatnonzero(np.minimum.reduceat(known, starts) >= 0)
    if not len(present):
        return out
    # shorter patterns repeat their last item, which changes nothing
    place = starts[present, None] + np.minimum(np.arange(sizes[present].max()), sizes[present, None] - 1)
    wanted = np.sort(rank[known[place]], axis=1)
    order = np.argsort(wanted[:, 0], kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(wanted[order, 0])) + 1):
        local, columns = np.unique(wanted[group], return_inverse=True)
        columns = columns.reshape(len(group), -1)
        inside = holders[local[0]]
        for some in np.split(inside, range(8192, len(inside), 8192)):
            n = size[some]
            column = np.repeat(np.arange(len(some)), n)
            held = items[np.repeat(begin[some] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            row = np.minimum(np.searchsorted(local, held), len(local) - 1)
            found = local[row] == held
            bits = np.zeros((len(local), -(-len(some) // 64) * 64), bool)
            bits[row[found], column[found]] = True
            bits = np.packbits(bits, axis=1).view(np.uint64)
            for at in range(0, len(group), 8192):
                part = columns[at:at + 8192]
                all_held = bits[part[:, 0]]
                for other in part.T[1:]:
                    all_held &= bits[other]
                out[present[group[at:at + 8192]]] += np.bitwise_count(all_held).sum(axis=1, dtype=np.int64)
    return out


def support_of_patterns(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Support over the baskets of ``edges`` of each given itemset
    ``(itemset)``.

    Each task counts a part of the patterns in a part of the baskets. Only
    baskets, patterns and counts travel: the pairs of a pattern and a basket that
    holds it grow with the product of both, and would fill the disk.
    """
    e = _checkpoint(edges.select("basket_id", "item").dropna().distinct())
    wanted = _checkpoint(patterns.select("itemset").where(
        (F.size("itemset") > 0) & ~F.exists("itemset", lambda x: x.isNull())).distinct())
    n_i, n_j = max(1, -(-wanted.count() // _PATTERNS)), max(1, -(-e.count() // _ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    left = wanted.withColumn("i", part("itemset", n_i)).withColumn("j", every(n_j)).groupBy("i", "j")
    right = e.withColumn("j", part("basket_id", n_j)).withColumn("i", every(n_i)).groupBy("i", "j")

    def counted(some: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = some[["itemset"]].assign(support=_baskets_with(rows, some["itemset"]))
        return found[found["support"] > 0]

    schema = T.StructType([wanted.schema["itemset"], T.StructField("support", T.LongType())])
    return (left.cogroup(right).applyInPandas(counted, schema)
            .groupBy("itemset").agg(F.sum("support").alias("support"))
            .select("itemset", F.size("itemset").alias("k"), "support"))


def _one_smaller(freq: DataFrame) -> DataFrame:
    """For each itemset of size >= 2, its subsets one item smaller, with the
    parent's support."""
    return (freq.where(F.col("k") >= 2)
            .select(F.explode(F.transform("itemset", lambda x: F.array_except(
                F.col("itemset"), F.array(x)))).alias("itemset"),
                F.col("support").alias("parent_support")))


def maximal(freq: DataFrame) -> DataFrame:
    """Frequent itemsets with no frequent superset one item larger (and so
    none at all, frequent sets being closed under subsets)."""
    return freq.join(_one_smaller(freq).select("itemset"), "itemset", "left_anti")\
        .select("itemset", "k", "support")


def closed(freq: DataFrame) -> DataFrame:
    """Frequent itemsets none of whose one-larger supersets has the same
    support (a proper superset of equal support implies one of size k+1)."""
    same = _one_smaller(freq).select("itemset", F.col("parent_support").alias("support"))
    return freq.join(same, ["itemset", "support"], "left_anti").select("itemset", "k", "support")


def join_candidates(frequent: DataFrame) -> DataFrame:
    """``(itemset, k)`` for every set of two or more items whose subsets one
    item smaller are all in ``frequent`` ``(itemset, k)``.

    Two sorted sets that agree in all but the last item make a candidate one
    item larger; it stays if its other subsets are found too.
    """
    last = F.element_at("itemset", -1)
    parts = frequent.select("k", F.slice("itemset", 1, F.col("k") - 1).alias("head"), last.alias("last"))
    joined = (parts.join(parts.withColumnRenamed("last", "next"), ["k", "head"]).where("last < next")
              .select(F.concat("head", F.array("last", "next")).alias("itemset"), (F.col("k") + 1).alias("k")))
    # the subsets without one of the last two items are where the set came from
    others = F.transform(F.sequence(F.lit(1), F.col("k") - 2), lambda i: F.concat(
        F.slice("itemset", 1, i - 1), F.slice("itemset", i + 1, F.col("k"))))
    larger = joined.where("k > 2").select("itemset", "k", F.explode(others).alias("part"))
    known = frequent.select(F.col("itemset").alias("part"))
    complete = (larger.join(known, "part", "left_semi").groupBy("itemset", "k").agg(F.count(F.lit(1)).alias("n"))
                .where("n = k - 2").select("itemset", "k"))
    return joined.where("k = 2").unionByName(complete)


def triples_from_pairs(pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """Size-3 candidates whose three sub-pairs are all in ``pairs``, flagged
    by membership in ``triples``. Joins run over frequent pairs only."""
    p = pairs.select(F.col("itemset")[0].alias("a"), F.col("itemset")[1].alias("b"))
    q = p.select(F.col("a"), F.col("b").alias("c"))
    abc = p.join(q, "a").where(F.col("b") < F.col("c"))
    closing = p.select(F.col("a").alias("b"), F.col("b").alias("c"))
    cands = abc.join(closing, ["b", "c"], "left_semi")\
        .select(F.array("a", "b", "c").alias("itemset"))
    frequent = triples.select("itemset", F.lit(True).alias("is_frequent"))
    return (cands.join(frequent, "itemset", "left")
            .select("itemset", F.coalesce("is_frequent", F.lit(False)).alias("is_frequent")))


def rules(freq: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """Association rules (S minus y) => y for frequent S with k >= 2."""
    whole = freq.where(F.col("k") >= 2).select(
        F.col("itemset").alias("s"), F.col("support"), F.explode("itemset").alias("consequent"))
    with_ante = whole.select("s", "support", "consequent",
                             F.array_except("s", F.array("consequent")).alias("antecedent"))
    ante = freq.select(F.col("itemset").alias("antecedent"), F.col("support").alias("sup_a"))
    single = freq.where(F.col("k") == 1).select(F.col("itemset")[0].alias("consequent"),
                                                F.col("support").alias("sup_y"))
    out = (with_ante.join(ante, "antecedent").join(single, "consequent")
           .withColumn("confidence", F.col("support") / F.col("sup_a"))
           .withColumn("lift", F.col("confidence") / (F.col("sup_y") / F.lit(float(n_baskets)))))
    return out.where(F.col("confidence") >= min_confidence)\
        .select("antecedent", "consequent", "support", "confidence", "lift")



def frequent_itemsets(edges: DataFrame, support: int,
                      array_limit: int = ARRAY_BASKET_LIMIT) -> DataFrame:
    """Exact frequent itemsets of every size, choosing the plan by a checked
    size: when the largest basket holds at most ``array_limit`` distinct
    items, baskets become array rows for Spark ML's FP-Growth (no per-level
    jobs); otherwise the edge-based :func:`apriori` runs, which never puts a
    basket in one row. Both give the same result."""
    e = _checkpoint(edges.select("basket_id", "item").distinct())
    largest = (e.groupBy("basket_id").agg(F.count(F.lit(1)).alias("n"))
               .agg(F.max("n")).collect()[0][0])
    if largest is None:
        return apriori(e, support)
    if largest <= array_limit:
        baskets = e.groupBy("basket_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
        return _checkpoint(fpgrowth(baskets, support))
    return apriori(e, support)
