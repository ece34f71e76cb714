"""Mix sources to target weights.

The sources' documents fall into blocks of about equal numbers of words.
Every source draws whole passes over its blocks and then, in a random order,
as many further blocks as its target needs; the last of them is cut at the
exact word. A splitting tree deals the drawn blocks to output shards: each
node sends a random half of its blocks, drawn without replacement, to the
left, so that the sources' shares in the two halves follow the multivariate
hypergeometric distribution and every drawn block lands in one shard. The
rows of a shard are shuffled by a hash.

All of it is DataFrame operations. The block table has about
``shards * blocks_per_shard`` rows at any size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from orchard.session import stored
from orchard.llm.text import WORD

#: Hash cells of a source; blocks are unions of cells.
CELLS = 1 << 14


def word_count(text: str) -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_passes: int = 3) -> DataFrame:
    """``target`` words of each source (columns ``source``, ``source_size``).

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share the words of all of them. A target stops at ``max_passes`` times its
    source's size, and the others share the excess by weight. With the sources
    sorted by the share at which they stop, those that stop come first, so
    running sums settle all rounds of sharing at once.
    """
    everything = W.Window.partitionBy(F.lit(0))  # one row for each source
    rank = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sources.withColumn("weight", F.element_at(cycle, (rank - 1) % len(weights) + 1))
              .withColumn("cap", F.lit(float(max_passes)) * F.col("source_size")))
    before = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source")).rowsBetween(
        W.Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything)
    stops = (F.col("cap") / F.col("weight") <=
             (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    settled = ranked.withColumn("total", total).withColumn("stops", stops)
    free_words = F.col("total") - F.coalesce(F.sum(F.when(F.col("stops"), F.col("cap"))).over(everything), F.lit(0.0))
    free_weight = F.sum(F.when(~F.col("stops"), F.col("weight"))).over(everything)
    return settled.withColumn("target", F.when(F.col("stops"), F.col("cap"))
                              .otherwise(F.col("weight") * free_words / free_weight)) \
        .select("source", "source_size", "target", "total")


def _deal(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Give each drawn block a ``shard`` by the splitting tree."""
    dealt = blocks.withColumn("first", F.lit(0)).withColumn("width", F.lit(shards))
    for level in range(max(0, shards - 1).bit_length()):
        node = W.Window.partitionBy("first")
        left = F.floor(F.col("width") / 2).cast("int")
        place = F.row_number().over(node.orderBy(F.xxhash64("source", "block", "turn", F.lit(seed + level)),
                                                 "source", "block", "turn"))
        goes_left = (F.col("width") > 1) & (place <= F.round(F.count(F.lit(1)).over(node) * left / F.col("width")))
        dealt = (dealt.withColumn("left", left).withColumn("goes_left", goes_left)
                 .withColumn("first", F.when((F.col("width") > 1) & ~F.col("goes_left"), F.col("first") + F.col("left"))
                             .otherwise(F.col("first")))
                 .withColumn("width", F.when(F.col("width") == 1, 1).when(F.col("goes_left"), F.col("left"))
                             .otherwise(F.col("width") - F.col("left"))))
    return dealt.withColumnRenamed("first", "shard")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), key: str = "doc_id",
                source: str = "source", text: str = "text", carry: tuple[str, ...] = (),
                max_passes: int = 3, shards: int = 16, blocks_per_shard: int = 64,
                seed: int = 11) -> DataFrame:
    """Decide how often and how far every document enters the mix.

    One row per input row: ``doc`` (a struct of the key and the columns named
    in ``carry``), ``size`` and ``source_size`` in words, the source's
    ``target``, ``taken`` words, and ``copies``: an array of (turn, shard,
    words) with one entry for each time that the document is drawn, at most
    ``max_passes`` of them. Null texts have size 0 and follow their block; a
    null source is a source of its own; repeated rows are drawn alike.
    """
    cell = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(CELLS)).cast("int")
    rows = docs.select(F.struct(*[F.col(c) for c in dict.fromkeys((key, *carry))]).alias("doc"),
                       F.col(key).alias("key"), F.col(source).alias("source"),
                       word_count(text).alias("size"), cell.alias("cell"))
    cells = stored(rows.groupBy("source", "cell").agg(F.sum("size").alias("words")), "mix-cells")
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_passes)
    # block counts are powers of two, so that a block is the cells of one remainder
    wanted = F.col("source_size") * F.lit(float(shards * blocks_per_shard)) / F.greatest("total", F.lit(1))
    sources = stored(targets.withColumn("n_blocks", F.least(F.lit(CELLS), F.pow(
        F.lit(2), F.round(F.log2(F.greatest(wanted, F.lit(1.0)))))).cast("int")).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size")))
        .otherwise(0).cast("long")).withColumn(
        "rest", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))
        .drop("total"), "mix-sources")

    named = sources.withColumnRenamed("source", "its_source")
    in_source = F.col("source").eqNullSafe(F.col("its_source"))
    blocks = (cells.join(named, in_source).withColumn("block", F.col("cell") % F.col("n_blocks"))
              .groupBy("source", "block").agg(F.sum("words").alias("words"), F.first("whole").alias("whole"),
                                              F.first("rest").alias("rest")))
    order = W.Window.partitionBy("source").orderBy(F.xxhash64("block", F.lit(seed)), "block")
    blocks = blocks.withColumn("before", F.sum("words").over(order) - F.col("words"))
    left = F.least(F.col("words"), F.greatest(F.lit(0), F.col("rest") - F.col("before")))
    drawn = (blocks.withColumn("left", left)
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("whole"))))
             .withColumn("block_words", F.when(F.col("turn") < F.col("whole"), F.col("words")).otherwise(F.col("left")))
             .where((F.col("turn") < F.col("whole")) | (F.col("left") > 0))
             .select("source", "block", "turn", "words", "block_words"))
    plan = (_deal(drawn, shards, seed).groupBy("source", "block")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "shard"))).alias("turns"),
                 F.max(F.when(F.col("block_words") < F.col("words"), F.col("block_words"))).alias("cut"))
            .withColumnsRenamed({"source": "block_source", "block": "drawn_block"}))
    placed = (rows.join(named, in_source).withColumn("block", F.col("cell") % F.col("n_blocks"))
              # about shards * blocks_per_shard rows, whatever the corpus holds
              .join(F.broadcast(stored(plan, "mix-blocks")), F.col("source").eqNullSafe(F.col("block_source"))
                    & (F.col("block") == F.col("drawn_block")), "left"))

    n_turns = F.coalesce(F.size("turns"), F.lit(0))
    whole = placed.where(F.col("cut").isNull()).withColumn("last_words", F.col("size"))
    within = W.Window.partitionBy("source", "block").orderBy(F.xxhash64("key", F.lit(seed + 1)), "key", "size") \
        .rowsBetween(W.Window.unboundedPreceding, W.Window.currentRow)
    partly = placed.where(F.col("cut").isNotNull()).withColumn("last_words", F.greatest(F.lit(0), F.least(
        F.col("size"), F.col("cut") - (F.sum("size").over(within) - F.col("size")))))
    words = lambda t, at: F.when(at == n_turns - 1, F.col("last_words")).otherwise(F.col("size"))
    copies = F.when(n_turns > 0, F.transform("turns", lambda t, at: F.struct(
        t["turn"].alias("turn"), t["shard"].alias("shard"), words(t, at).alias("words"))))
    return (whole.unionByName(partly)
            .withColumn("taken", F.when(n_turns > 0, F.col("size") * (n_turns - 1) + F.col("last_words")).otherwise(0).cast("long"))
            .select("doc", "size", "source_size", "target", "taken",
                    F.filter(F.coalesce(copies, F.array()), lambda c: (c["words"] > 0) | (F.col("size") == 0)).alias("copies")))


def mixed_documents(docs: DataFrame, text: str = "text", seed: int = 11, shards: int = 16, **options) -> DataFrame:
    """The mix itself: the input's columns, one row for each time that a
    document is drawn, dealt to ``shards`` partitions and shuffled there.

    A document that the mix takes only in part ends after its last taken word.
    """
    mixed = mix_sources(docs, text=text, carry=tuple(docs.columns), seed=seed, shards=shards, **options)
    drawn = mixed.withColumn("copy", F.explode("copies")).withColumn("order", F.xxhash64("doc", "copy", F.lit(seed)))
    pieces = F.regexp_extract_all(F.col(f"doc.{text}"), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.when(F.col("copy.words") < F.col("size"), F.array_join(F.slice(pieces, 1, F.col("copy.words").cast("int")), "")) \
        .otherwise(F.col(f"doc.{text}"))
    return (drawn.repartition(shards, "copy.shard").sortWithinPartitions("copy.shard", "order")
            .select(*[cut.alias(c) if c == text else F.col(f"doc.{c}").alias(c) for c in docs.columns]))
