"""Cross-checks of the miners: Apriori, SON and FP-Growth agree with each
other and with brute-force enumeration on random small baskets; SON
candidates match a brute-force per-chunk count."""
import itertools
import random
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from orchard.functions.columns import crc32_bucket
from orchard.operators import itemsets as I
from orchard.plans import mining as M
from tests.conftest import data_root


def brute_force(baskets, support):
    counts = Counter()
    for items in baskets.values():
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), k):
                counts[combo] += 1
    return {c: n for c, n in counts.items() if n >= support}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_miners_agree_with_brute_force(spark, seed):
    rnd = random.Random(seed)
    items = [f"i{j}" for j in range(8)]
    baskets = {f"b{i}": set(rnd.sample(items, rnd.randint(1, 6))) for i in range(30)}
    df = spark.createDataFrame([(b, sorted(s)) for b, s in baskets.items()],
                               "basket_id string, items array<string>")
    support = rnd.randint(2, 6)
    expect = brute_force(baskets, support)
    edges = df.select("basket_id", F.explode("items").alias("item"))
    for got_df in (I.apriori(edges, support), I.apriori(edges, support, array_limit=0),
                   I.fpgrowth(df, support),
                   I.son(edges, support, crc32_bucket("basket_id", 3))[1]):
        got = {tuple(r.itemset): r.support for r in got_df.collect()}
        assert got == expect
    cands = {tuple(r.itemset) for r in I.son_candidates(edges, support,
                                                          crc32_bucket("basket_id", 3)).collect()}
    assert set(expect) <= cands


def test_max_k_limits_levels(spark):
    rnd = random.Random(9)
    items = list(range(10))
    baskets = {f"b{i}": set(rnd.sample(items, 5)) for i in range(25)}
    df = spark.createDataFrame([(b, sorted(s)) for b, s in baskets.items()],
                               "basket_id string, items array<bigint>")
    edges = df.select("basket_id", F.explode("items").alias("item"))
    full = {tuple(r.itemset): r.support for r in I.apriori(edges, 3).collect()}
    two = {tuple(r.itemset): r.support for r in I.apriori(edges, 3, max_k=2).collect()}
    assert two == {k: v for k, v in full.items() if len(k) <= 2}
    two_edges = {tuple(r.itemset): r.support
                 for r in I.apriori(edges, 3, max_k=2, array_limit=0).collect()}
    assert two_edges == two


def test_son_candidates_match_per_chunk_brute_force(spark):
    base = f"{data_root()}/sf0.01"
    rows = duckdb.sql(f"""SELECT DISTINCT coalesce(user_id, '') u, coalesce(business_id, '') b
        FROM '{base}/visit_pairs.parquet'
        WHERE NOT coalesce(user_id = 'user_id' AND business_id = 'business_id', false)""").fetchall()
    baskets = defaultdict(set)
    for u, b in rows:
        baskets[u].add(b)
    n = len(baskets)
    support = M.share_support(n, M.VISIT_SHARE, M.SON_LEAST_SUPPORT)
    chunks = M.SON_CHUNKS
    by_chunk = defaultdict(dict)
    for u, items in baskets.items():
        by_chunk[zlib.crc32(u.encode()) % chunks][u] = items
    expect = set()
    for members in by_chunk.values():
        need = -(-support * len(members) // n)
        level = {(i,) for items in members.values() for i in items}
        k = 1
        while level:
            counts = Counter()
            for items in members.values():
                s = sorted(items)
                for combo in itertools.combinations(s, k):
                    if combo in level:
                        counts[combo] += 1
            freq = {c for c, v in counts.items() if v >= need}
            expect |= freq
            k += 1
            level = {a + (b[-1],) for a in freq for b in freq if a[:-1] == b[:-1] and a[-1] < b[-1]}
    got = {tuple(r.itemset) for r in M.son_candidates(spark, base).collect()}
    assert got == expect


def test_crc32_bucket_matches_zlib(spark):
    keys = ["", "a", "YQHhVeoEV-AitoRyAbUtuL", "é", None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.b for r in df.select(crc32_bucket("k", 7).alias("b")).collect()]
    assert got == [0 if k is None else zlib.crc32(k.encode("utf-8")) % 7 for k in keys]
    assert df.select(F.col("k")).count() == len(keys)


@pytest.mark.parametrize("limit", [0, 10_000])
def test_frequent_itemsets_same_under_both_plans(spark, limit):
    """Forcing the edge-based plan (limit 0) or the array plan gives the
    same itemsets."""
    base = f"{data_root()}/sf0.01"
    from orchard.operators.baskets import visit_edges
    from orchard.sources import tables
    edges = visit_edges(tables.visits(spark, base), 1)
    got = {tuple(r.itemset): r.support for r in I.frequent_itemsets(edges, 8, limit).collect()}
    expect = {tuple(r.itemset): r.support for r in I.apriori(edges, 8).collect()}
    by_edges = {tuple(r.itemset): r.support
                for r in I.apriori(edges, 8, array_limit=0).collect()}
    assert got == expect == by_edges and got


def test_support_of_patterns_in_many_parts(spark, monkeypatch):
    """Parts of the patterns meet parts of the baskets, and the counts add up."""
    monkeypatch.setattr(I, "_ROWS", 100)
    monkeypatch.setattr(I, "_PATTERNS", 20)
    rng = random.Random(7)
    baskets = {f"b{i}": {f"p{min(rng.randrange(12), rng.randrange(12))}" for _ in range(rng.randint(1, 8))} for i in range(80)}
    patterns = sorted({tuple(sorted(rng.sample(sorted(b), min(len(b), rng.randint(1, 5))))) for b in baskets.values()})
    edges = spark.createDataFrame([(b, p) for b, items in baskets.items() for p in items] + [(None, "p1"), ("b1", None)],
                                  "basket_id string, item string")
    asked = spark.createDataFrame([(list(p),) for p in patterns + [("p1", "unknown"), ("p1", None)]], "itemset array<string>")
    got = {tuple(r.itemset): (r.k, r.support) for r in I.support_of_patterns(edges, asked).collect()}
    assert got == {p: (len(p), sum(set(p) <= b for b in baskets.values())) for p in patterns}
