"""Documents whose sets of word shingles nearly agree, by an exact join.

Two sets link when their intersection has at least ``percent`` hundredths of
their union. The smaller part of a set that can't be missing from such an
intersection is its prefix: under any fixed order of all shingles, two linked
sets share a shingle among the first ones of each. A pair is compared only if
this holds under three orders at once: rarest first, by rising hash and by
falling hash. Before that, each set's shingles are dealt to 512 bits that hold
their parity: two sets differ in at least as many shingles as bits.

The first order does most of the work. A shingle that no other text has comes
first in it, so a text with a prefix of such shingles links with nothing. A
quarter of the shingles is enough to show this for most texts; only the others
are looked at whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.ppm import small_batches
from orchard.llm.text import give_back_memory, utf8
from orchard.operators.graph import smallest_reachable
from orchard.session import stored

#: Texts that a group's members are first compared with.
_LEADERS = 3
_WORDS = 8  # of 64 parity bits


def shingles(text: bytes, size: int) -> np.ndarray:
    """The ascending 64-bit hashes of a text's distinct word shingles, A to Z
    in lower case; a shorter text is one shingle, one without words has none."""
    words = text.lower().split()
    if len(words) <= size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)
    runs = zip(*(words[at:] for at in range(size)))
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(b" ".join(run)) for run in runs), np.uint64, len(words) - size + 1))


def _hashed(texts: pd.Series, size: int, below: int) -> pd.DataFrame:
    """``n_shingles``, ``node`` (a hash of the whole set), ``tokens`` (the
    shingles whose hash has no bit set at or above ``below``) and their
    ``parity`` bits, for each text."""
    rows = []
    for each in texts:
        found = shingles(each, size)
        some = found if below == 64 else found[:np.searchsorted(found, np.uint64(1 << below))].copy()
        odd = np.bincount((some % np.uint64(64 * _WORDS)).astype(np.int64), minlength=64 * _WORDS) & 1
        rows.append((len(found), xxhash.xxh3_64_intdigest(found.tobytes()), some.view(np.int64),
                     np.packbits(odd.astype(np.uint8)).view(np.int64)))
    n, nodes, tokens, parity = zip(*rows) if rows else ((), (), (), ())
    return pd.DataFrame({"n_shingles": np.array(n, np.int64), "node": np.array(nodes, np.uint64).view(np.int64),
                         "tokens": pd.Series(tokens, dtype=object), "parity": pd.Series(parity, dtype=object)})


def _some_shingles(text: str, size: int) -> Column:
    """A text's ``n_shingles``, ``node`` and a quarter of its ``tokens``."""

    @F.pandas_udf("n_shingles long, node long, tokens array<long>")
    def some(texts: pd.Series) -> pd.DataFrame:
        return _hashed(texts, size, 62).drop(columns="parity")

    return some(utf8(text))


def _whole_sets(texts: DataFrame, text: str, size: int) -> DataFrame:
    """``node``, ``tokens`` and ``parity`` of every text, a few megabytes of
    text at a time."""

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        give_back_memory()
        for part in small_batches(batches, 1 << 21):
            yield _hashed(part["text"], size, 64).drop(columns="n_shingles")
        give_back_memory()

    return texts.select(utf8(text).alias("text")).mapInPandas(whole, "node long, tokens array<long>, parity array<long>")


def _needed(n: Column, percent: int) -> Column:
    """Shingles that a set of ``n`` must share with any set it links with."""
    return F.ceil(n * percent / F.lit(100)).cast("int")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that share a shingle in both hash orders'
    prefixes and then link, as (src, dst)."""
    side = lambda name: sets.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("tokens", "low", "high")))
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.arrays_overlap("low_a", "low_b") & F.arrays_overlap("high_a", "high_b"))
            .select(F.col("a").alias("src"), F.col("b").alias("dst"), both.alias("both"),
                    (F.size("tokens_a") + F.size("tokens_b")).alias("sizes"))
            .where(F.col("both") * 100 >= (F.col("sizes") - F.col("both")) * percent)
            .select("src", "dst"))


def set_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) that connect whatever is linked among different sets
    ``(node, tokens, parity)``.

    In a group of sets with a common prefix shingle, each is first compared
    with a few members only. Then pairs are formed between sets that are still
    apart, so a large group of near copies doesn't multiply.
    """
    tokens = sets.select("node", F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    shared = (tokens.join(common, "token").groupBy("node")
              .agg(F.array_sort(F.collect_list(F.struct("texts", "token"))).alias("shared")))
    n = F.size("tokens")
    length = n - _needed(n, percent) + 1
    # shingles of one text come first, so the shared ones get what is left
    rare = F.slice("shared", 1, F.greatest(F.size("shared") - _needed(n, percent) + 1, F.lit(0)))
    ranked = stored(sets.join(shared, "node")
                    .select("node", "tokens", "parity", F.slice("tokens", 1, length).alias("low"),
                            F.slice("tokens", n - length + 1, length).alias("high"),
                            (n - F.size("shared")).alias("own"), F.transform(rare, lambda s: s["token"]).alias("rare"))
                    .where(F.size("rare") > 0), "shingle-sets")
    rows = ranked.select("node", F.size("tokens").alias("n"), "own", "parity", F.explode("rare").alias("token"))
    # the one with the fewest shingles of its own, likely the source of the others, and random ones
    picks = [F.struct("own", "node"), *(F.struct(F.xxhash64("node", F.lit(i))) for i in range(1, _LEADERS))]
    leaders = rows.groupBy("token").agg(F.array(*(F.min_by("node", pick) for pick in picks)).alias("first"))
    pairs = (rows.join(leaders, "token").select("node", F.explode("first").alias("first")).where("node <> first")
             .select(F.least("node", "first").alias("a"), F.greatest("node", "first").alias("b")).distinct())
    links = stored(_verified(pairs, ranked, percent), "set-links")

    placed = (rows.join(smallest_reachable(links), "node", "left")
              .select("node", "n", "parity", "token", F.coalesce("root", "node").alias("group")))
    apart = placed.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("token")
    placed = stored(placed.join(apart, "token", "left_semi"), "sets-apart")
    one, two = (placed.select("token", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "parity", "group"))) for side in "ab")
    odd = sum(F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(_WORDS))
    near = ((F.col("group_a") != F.col("group_b")) & (F.col("node_a") < F.col("node_b"))
            & (F.col("n_a") * 100 >= F.col("n_b") * percent) & (F.col("n_b") * 100 >= F.col("n_a") * percent)
            & (odd * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)))
    rest = (one.join(two, "token").where(near)
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())
    return links.unionByName(_verified(rest, ranked, percent))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, percent: int = 90) -> DataFrame:
    """Every row's key, ``n_shingles`` (distinct ones) and ``component_id``:
    the smallest key reachable over links, its own included.

    Null and empty texts have no shingles and link with nothing, not even each
    other. Texts with equal sets are one node of the join, told apart from
    others by a 64-bit hash. Rows that repeat a key get one row each; an empty
    table gives an empty result.
    """
    named = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    every = stored(named.select("id", _some_shingles("text", shingle).alias("s")).select("id", "s.*"), "shingles")
    some = every.where("n_shingles > 0")
    own = (some.select("node", F.explode("tokens").alias("token")).groupBy("token")
           .agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
           .groupBy("node").agg(F.count(F.lit(1)).alias("own")))
    n = F.col("n_shingles")
    nodes = stored(some.groupBy("node", "n_shingles").agg(F.min("id").alias("id")).join(own, "node", "left")
                   .select("node", "id", (F.coalesce("own", F.lit(0)) < n - _needed(n, percent) + 1).alias("open")), "shingle-nodes")

    # written on its own, so that Spark knows its size when it picks a join
    asked = stored(nodes.where("open").select(F.col("id").alias("asked")).distinct(), "open-keys")
    open_texts = named.join(asked, F.col("id").eqNullSafe(F.col("asked")), "left_semi")
    # written before repeats go, so that no task holds tokens beside a shuffle's memory
    sets = stored(_whole_sets(open_texts, "text", shingle).where(F.size("tokens") > 0), "open-sets")
    groups = smallest_reachable(set_links(stored(sets.dropDuplicates(["node"]), "open-sets"), percent))
    placed = nodes.join(groups, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    firsts = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    named_groups = placed.join(firsts, "root").select("node", "component_id")
    return (every.select("id", "n_shingles", "node").join(named_groups, "node", "left")
            .select(F.col("id").alias(key), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
