"""Score texts by prediction by partial matching over bytes.

A model of order n predicts each byte from the n bytes before it. Where that
context has never been followed by the byte, the model pays for an escape and
turns to the context that is one byte shorter, leaving out the bytes that the
longer one would have predicted. Each kind of byte that followed a context
gives half a count to the escape (method D). A text's score is the log10 probability
of all of its bytes and its end.

Tasks count the runs of n + 1 bytes of all training texts; the shorter
contexts follow from them. The counts stay in a table that grows with the
corpus. Tasks that score texts hold the most frequent runs; the others are
looked up by joins, each distinct one once, which gives the same scores.

For comparison each text also gets a smoothed unigram score over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.text import give_back_memory, utf8
from orchard.session import stored

#: Bytes that UTF-8 never has: what stands before a text, and its end.
BEFORE, END = 0xFE, 0xFF
_PIECE = 1 << 20
#: A word's code is the sum of its bytes' numbers, each times a power of _STEP.
_BYTES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: The code of a text's end: a line break is in no word.
_END_CODE = _BYTES[10]


class LongTable:
    """Positions of distinct 64-bit keys, found for whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, (4 * len(keys) // 3).bit_length())
        slot = self._slots(keys)
        order = np.argsort(slot, kind="stable")
        # each key takes its own slot or the next free one after it
        place = np.arange(len(keys)) + np.maximum.accumulate(slot[order] - np.arange(len(keys))) if len(keys) else slot
        size = max(1 << self.bits, int(place[-1]) + 1 if len(keys) else 0) + 1
        self.keys, self.at = np.zeros(size, np.uint64), np.full(size, -1, np.int32)
        self.keys[place], self.at[place] = keys[order], order

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        slot = self._slots(keys)
        at = self.at[slot]
        wrong = np.flatnonzero((self.keys[slot] != keys) & (at >= 0))
        slot = slot[wrong]
        while len(wrong):
            slot = slot + 1
            found = self.at[slot]
            at[wrong] = found
            again = (self.keys[slot] != keys[wrong]) & (found >= 0)
            wrong, slot = wrong[again], slot[again]
        return at


def token_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(codes, owner): a 64-bit code for each word and for the end of every
    text, and the text that each belongs to."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))  # a space follows every text
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    letters, first = data[~space], np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(initial=0), _STEP))
    codes = [np.empty(0, np.uint64)]
    cuts = np.flatnonzero(np.diff(first // _PIECE, prepend=-1))  # words by the megabyte
    for low, high in zip(cuts, [*cuts[1:], len(first)]):
        size, begin = lengths[low:high], first[low:high] - first[low]
        place = np.arange(size.sum()) - np.repeat(begin, size)
        terms = _BYTES[letters[first[low]:first[low] + len(place)]] * powers[place]
        codes.append(np.add.reduceat(terms, begin))
    number = np.arange(len(texts))
    before = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    return (np.concatenate([*codes, np.full(len(texts), _END_CODE)]),
            np.concatenate([np.repeat(number, np.diff(before, prepend=0)), number]))


def grams(texts: list[bytes], order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(keys, owner): the ``order`` + 1 bytes up to each byte and to the end
    of every text as one number, in pieces of about a megabyte, and the text
    that each belongs to."""
    parts, owners, held = [], [], 0

    def windows() -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(parts), np.uint8)
        keys = np.zeros(len(data) - order, np.uint64)
        for at in range(order + 1):
            keys = (keys << np.uint64(8)) | data[at:at + len(keys)]
        owner = np.repeat(np.array(owners), [len(p) for p in parts])[order:]
        # the first windows of a later part reach into the part before it
        starts = np.cumsum([len(p) for p in parts])[:-1]
        real = np.ones(len(keys), bool)
        for at in range(order):
            real[starts - order + at] = False
        return keys[real], owner[real]

    for number, text in enumerate(texts):
        text = bytes([BEFORE]) * order + text + bytes([END])
        for at in range(0, len(text) - order, _PIECE):
            parts.append(text[at:at + _PIECE + order])
            owners.append(number)
            held += len(parts[-1])
            if held >= _PIECE:
                yield windows()
                parts, owners, held = [], [], 0
    if parts:
        yield windows()


def small_batches(batches: Iterator[pd.DataFrame], size: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """The same rows in frames of about ``size`` bytes of text, A to Z in lower case."""
    for batch in batches:
        group = batch["text"].map(len).cumsum() // size
        for _, part in batch.groupby(group, sort=False):
            yield part.assign(text=part["text"].map(bytes.lower))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, at = np.unique(keys, return_inverse=True)
    return unique, np.bincount(at, counts, len(unique)).astype(np.int64)


class HeldRuns:
    """log10 probabilities of frequent runs. Only keys and numbers travel; a
    worker builds the tables when it first needs them and keeps them."""

    def __init__(self, keys: np.ndarray, logs: np.ndarray, counts: np.ndarray):
        # most bytes end one of a few runs; their table stays in the processor's cache
        self.keys, self.logs, self.most = keys, logs, np.argsort(-counts, kind="stable")[:1 << 16]

    @cached_property
    def tables(self) -> tuple[LongTable, LongTable]:
        return LongTable(self.keys[self.most]), LongTable(self.keys)

    def log10(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the runs are held, and the probability of the last byte of
        each after the others (0 for those that aren't)."""
        first_look, all_runs = self.tables
        at = first_look.find(keys)
        rare = np.flatnonzero(at < 0)
        if len(self.most):
            at = self.most[at]
        at[rare] = all_runs.find(keys[rare])
        known, out = at >= 0, np.zeros(len(keys))
        out[known] = self.logs[at[known]]
        return known, out


def escaped(new: DataFrame, runs: DataFrame, order: int) -> DataFrame:
    """``run`` and ``log10``, the probability of its last byte after the
    others, for distinct runs that the corpus doesn't have."""
    byte = lambda run: F.col(run).bitwiseAND(255)
    context = lambda run, length: F.shiftright(run, 8).bitwiseAND((1 << 8 * length) - 1)
    lengths = range(order, 1, -1)
    tables = []
    for length in lengths:
        shorter = runs.select("key", "count") if length == order else (
            runs.groupBy(F.col("key").bitwiseAND((1 << 8 * (length + 1)) - 1).alias("key")).agg(F.sum("count").alias("count")))
        tables.append(shorter.withColumn("context", context("key", length))
                      .join(new.select(context("run", length).alias("context")).distinct(), "context", "left_semi")
                      .groupBy("context").agg(F.collect_list(F.col("count") * 256 + byte("key")).alias("next"))  # 256 at most
                      .withColumn("length", F.lit(length)))
    if tables:
        followers = stored(reduce(DataFrame.unionAll, tables), "followers")
        for length in lengths:
            own = followers.where(F.col("length") == length).select("context", F.col("next").alias(f"next{length}"))
            new = new.withColumn("context", context("run", length)).join(own, "context", "left").drop("context")
    # contexts of one byte and of none: at most 65,536 rows
    rows = runs.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("key")).agg(F.sum("count").alias("count")).toArrow().to_pandas()
    pairs = np.zeros((256, 256), np.int64)
    pairs.ravel()[rows["key"].to_numpy()] = rows["count"]

    def priced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.iloc[at:at + 4096]
                run, each = part["run"].to_numpy(), np.arange(len(part))
                out, free, todo = np.zeros(len(part)), np.ones((len(part), 256), bool), np.ones(len(part), bool)
                for length in range(order, -1, -1):
                    if length > 1:
                        found = part[f"next{length}"]
                        sizes = [0 if x is None else len(x) for x in found]
                        seen = np.zeros((len(part), 256), np.int64)
                        if any(sizes):
                            values = np.concatenate([x for x in found if x is not None])
                            seen[np.repeat(each, sizes), values & 255] = values >> 8
                    else:
                        seen = pairs[run >> 8 & 255] if length else np.broadcast_to(pairs.sum(0), free.shape)
                    left = np.where(free, seen, 0)
                    total, kinds, own = left.sum(1), (left > 0).sum(1), left[each, run & 255]
                    hit, miss = todo & (own > 0), todo & (own == 0) & (kinds > 0)  # nothing new to predict: the escape is certain
                    out[hit] += np.log10((own[hit] - 0.5) / total[hit])
                    out[miss] += np.log10(0.5 * kinds[miss] / total[miss])
                    todo &= ~hit
                    free &= seen == 0
                out[todo] -= np.log10(np.maximum(1, free[todo].sum(1)))
                yield pd.DataFrame({"run": run, "log10": out})

    return new.mapInPandas(priced, "run long, log10 double")


@dataclass
class CorpusCounts:
    """What the training texts hold: ``runs`` and ``words`` are tables of
    (key, count), and runs have the ``log10`` probability of their last byte;
    ``n_tokens`` and ``n_words`` count tokens, ends included."""

    runs: DataFrame
    words: DataFrame
    order: int
    n_tokens: int
    n_words: int


def count_corpus(docs: DataFrame, text: str = "text", order: int = 5) -> CorpusCounts:
    """Count runs of bytes and words in all texts, A to Z in lower case."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        give_back_memory()
        held: dict[bool, list] = {True: [], False: []}

        def table(kind: bool) -> pd.DataFrame:
            keys, counts = _summed(*(np.concatenate(x) for x in zip(*held[kind])))
            held[kind] = [(keys, counts)]
            return pd.DataFrame({"is_word": kind, "key": keys.view(np.int64), "count": counts})

        for batch in small_batches(batches):
            texts = batch["text"].tolist()
            for keys, _ in grams(texts, order):
                held[False].append(np.unique(keys, return_counts=True))
            held[True].append(np.unique(token_codes(texts)[0], return_counts=True))
            for kind in (True, False):
                if sum(len(k) for k, _ in held[kind]) > 2_000_000:
                    yield table(kind)
                    held[kind] = []
        for kind in (True, False):
            if held[kind]:
                yield table(kind)
                held[kind] = []
        give_back_memory()

    counts = stored(docs.select(utf8(text).alias("text"))
                    .mapInPandas(counted, "is_word boolean, key long, count long")
                    .groupBy("is_word", "key").agg(F.sum("count").alias("count")), "corpus-counts")
    runs, words = (counts.where(F.col("is_word") == kind).drop("is_word") for kind in (False, True))
    size = words.agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("v")).first()
    after = Window.partitionBy(F.shiftright("key", 8))  # 256 rows at most
    runs = stored(runs.withColumn("log10", F.log10((F.col("count") - 0.5) / F.sum("count").over(after)).cast("float")), "runs")
    return CorpusCounts(runs, words, order, int(size["n"] or 0), int(size["v"]))


def score_texts(docs: DataFrame, corpus: CorpusCounts, key: str = "doc_id", text: str = "text",
                common: int = 1 << 19, held: int = 1 << 20) -> DataFrame:
    """One row per input row: the key, ``n_tokens`` (words and the end),
    ``n_known`` (tokens that the corpus has), ``base_score`` and ``score``.

    The unigram probability of a token with count c is (c + 0.1) / (N + 0.1 *
    (V + 1)). The words that make up at least 1 / ``common`` of the corpus, of
    which there can't be more than ``common``, go to every task; only other
    words are looked up by a join. So are runs of bytes that aren't among the
    ``held`` most frequent ones. Null texts score as empty ones.
    """
    spark = docs.sparkSession
    # how many runs occur how often; very frequent ones count as one kind
    kinds = (corpus.runs.groupBy(F.least("count", F.lit(1 << 16)).alias("count")).agg(F.count(F.lit(1)).alias("n"))
             .toArrow().to_pandas().sort_values("count", ascending=False))
    fitting = kinds["count"][kinds["n"].cumsum() <= held]
    numbers = corpus.runs.where(F.col("count") >= int(fitting.min() if len(fitting) else 1 << 62)).toArrow().to_pandas()  # at most held rows
    model = HeldRuns(numbers["key"].to_numpy(np.int64).view(np.uint64), numbers["log10"].to_numpy(np.float32), numbers["count"].to_numpy(np.int64))
    del numbers
    least = -(-corpus.n_tokens // common)
    heavy = corpus.words.where(F.col("count") >= max(1, least)).toArrow().to_pandas()
    shared = spark.sparkContext.broadcast((model, LongTable(heavy["key"].to_numpy(np.int64).view(np.uint64)),
                                           heavy["count"].to_numpy(np.int64)))
    kind, order = docs.schema[key].dataType.simpleString(), corpus.order

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        give_back_memory()
        model, table, counts = shared.value
        logs = np.log10(counts + 0.1)
        nothing = {"key": None, "n_tokens": 0, "n_known": 0, "logs": 0.0, "score": 0.0}
        row = TaskContext.get().partitionId() << 33
        for batch in small_batches(batches):
            texts = batch["text"].tolist()
            total, others = np.zeros(len(texts)), []
            for keys, owner in grams(texts, order):
                known, logs_here = model.log10(keys)
                total += np.bincount(owner, logs_here, len(texts))
                others.append(pd.DataFrame({"row": row + owner[~known], **nothing, "word": None, "run": keys[~known].view(np.int64)}))
            words, owner = token_codes(texts)
            at = table.find(words)
            known = at >= 0
            yield pd.DataFrame({
                "row": row + np.arange(len(texts)), "key": batch["key"].array, "n_tokens": np.bincount(owner, minlength=len(texts)),
                "n_known": np.bincount(owner, known, len(texts)).astype(np.int64),
                "logs": np.bincount(owner[known], logs[at[known]], len(texts)), "score": total, "word": None, "run": None})
            yield from others
            yield pd.DataFrame({"row": row + owner[~known], **nothing, "word": words[~known].view(np.int64), "run": None})
            row += len(texts)
        give_back_memory()

    rows = stored(docs.select(F.col(key).alias("key"), utf8(text).alias("text")).mapInPandas(
        scored, f"row long, key {kind}, n_tokens long, n_known long, logs double, score double, word long, run long"), "scores")
    shared.unpersist()  # the written rows don't need it any more
    rare = corpus.words.withColumnRenamed("key", "word").where(F.col("count") < max(1, least))
    looked_up = (rows.where(F.col("word").isNotNull()).select("row", "word").join(rare, "word", "left")
                 .groupBy("row").agg(F.count("count").alias("rare_known"),
                                     F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.1)).alias("rare_logs")))
    asked = rows.where(F.col("run").isNotNull()).select("row", "run")
    tried = stored(asked.select("run").distinct().join(corpus.runs.select(F.col("key").alias("run"), "log10"), "run", "left"), "asked-runs")
    new = escaped(tried.where(F.col("log10").isNull()).select("run"), corpus.runs, order)
    priced = (asked.join(tried.where(F.col("log10").isNotNull()).unionByName(new), "run")
              .groupBy("row").agg(F.sum("log10").alias("rare_score")))
    scale = float(np.log10(corpus.n_tokens + 0.1 * (corpus.n_words + 1)))
    return (rows.where(F.col("word").isNull() & F.col("run").isNull())
            .join(looked_up, "row", "left").join(priced, "row", "left")
            .select(F.col("key").alias(key), "n_tokens",
                    (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
                    (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score")))
