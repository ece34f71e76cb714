"""Near-duplicate documents by SimHash fingerprints.

Fingerprints link when at most two of their 64 bits differ. Candidates come
from fuzzy hashing with the binary Golay code: it fills the space of 23-bit
words with spheres of radius 3 around its 4096 codewords, and of any two words
that differ in at most two bits, both lie within distance 4 of a common
codeword. A word has at most six codewords that near.

A fingerprint is cut into three segments of 22, 21 and 21 bits. Two errors
leave at least one segment untouched, and the segment after it has two errors
at most. So each fingerprint gets, for every segment, keys of that segment's
exact bits with each codeword near the next segment: 18 keys at most, spread
over 2**33 values. Fingerprints that share a key are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import stored
from orchard.llm.text import utf8
from orchard.operators.graph import smallest_reachable

MAX_BITS = 2
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
#: Runs up to this length are compared pair by pair, longer ones by looking
#: up each fingerprint's 2080 neighbours.
_PAIRWISE = 2048


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the text's word shingles, A to Z in lower case: a bit is 1
    if it is set in over half of the shingles' XXH64 values."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    runs = zip(*(words[at:] for at in range(shingle)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs),
                         "<u8", len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@cache
def _remainder_parts() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the words made of the lower 12 and of the upper 11 bits."""
    parts = np.arange(1 << 12, dtype=np.uint32), np.arange(1 << 11, dtype=np.uint32) << np.uint32(12)
    for words in parts:
        for bit in range(22, 10, -1):
            words ^= ((words >> np.uint32(bit)) & np.uint32(1)) * np.uint32(_GENERATOR << (bit - 11))
    return parts


def rem(words: np.ndarray) -> np.ndarray:
    """What is left of 23-bit words by the generator: it names the errors
    that lead to a codeword. The code is linear, so parts add up."""
    low, high = _remainder_parts()
    return low[words & np.uint32(4095)] ^ high[words >> np.uint32(12)]


@cache
def codewords_near() -> np.ndarray:
    """For each remainder, the errors of a word with it against the codewords
    within distance 4: six columns, filled up with the lightest one."""
    singles = 1 << np.arange(23, dtype=np.uint32)
    leaders = np.zeros(2048, np.uint32)  # the lightest error of each remainder
    three = [int(a | b | c) for i, a in enumerate(singles) for j, b in enumerate(singles[:i]) for c in singles[:j]]
    two = [int(a | b) for i, a in enumerate(singles) for b in singles[:i]]
    for errors in (three, two, singles.tolist(), [0]):
        errors = np.array(errors, np.uint32)
        leaders[rem(errors)] = errors
    four = np.array([t | int(d) for t in three for d in singles if d > t], np.uint32)  # d above t's highest bit
    order = np.argsort(rem(four), kind="stable")
    four, of = four[order], rem(four)[order]
    near = np.repeat(leaders[:, None], 6, axis=1)
    weight3 = np.isin(leaders, np.array(three, np.uint32))
    for r in np.flatnonzero(weight3):
        errors = four[np.searchsorted(of, r):np.searchsorted(of, r, "right")]
        near[r, 1:1 + len(errors)] = errors
    return near


def fuzzy_keys(prints: np.ndarray) -> np.ndarray:
    """The keys of each fingerprint (unsigned 64-bit): 18 columns, with
    repeats where a segment has fewer codewords near."""
    near = codewords_near()
    parts = [((prints >> np.uint64(at)) & np.uint64((1 << size) - 1)) for at, size in _SEGMENTS]
    columns = []
    for which in range(3):
        word = parts[(which + 1) % 3].astype(np.uint32)
        codes = (word[:, None] ^ near[rem(word)]) >> np.uint32(11)
        exact = (np.uint64(which) << np.uint64(62)) | (parts[which] << np.uint64(12))
        columns.append(exact[:, None] | codes.astype(np.uint64))
    return np.concatenate(columns, axis=1)


def linked_runs(prints: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each of some distinct, ascending fingerprints, the first one that it
    reaches through links among them."""
    n, parent = len(prints), list(range(len(prints)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(left: np.ndarray, right: np.ndarray) -> None:
        for a, b in zip(left.tolist(), right.tolist()):
            if (a := root(a)) != (b := root(b)):
                parent[max(a, b)] = min(a, b)

    if n <= _PAIRWISE:
        for i in range(n - 1):
            hits = np.flatnonzero(np.bitwise_count(prints[i + 1:] ^ prints[i]) <= max_bits) + i + 1
            join(np.full(len(hits), i), hits)
    else:
        bits = [np.uint64(1 << b) for b in range(64)]
        flips = bits + [a | b for i, a in enumerate(bits) for b in bits[:i]] if max_bits == 2 else bits
        for flip in flips:
            other = prints ^ flip
            at = np.minimum(np.searchsorted(prints, other), n - 1)
            hits = np.flatnonzero((prints[at] == other) & (at > np.arange(n)))
            join(hits, at[hits])
    return np.array([root(i) for i in range(n)])


def _links(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From (key, print) rows sorted so, links that connect whatever is
    linked under a key: at most one for each row."""

    def found(keys: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        edges_a, edges_b = [], []
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, int)
        sizes = np.diff(np.append(starts, len(keys)))
        pairs = starts[sizes == 2]
        near = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= MAX_BITS
        edges_a.append(prints[pairs[near]])
        edges_b.append(prints[pairs[near] + 1])
        for at, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            run = np.unique(prints[at:at + size])
            first = linked_runs(run)
            apart = first != np.arange(len(run))
            edges_a.append(run[first[apart]])
            edges_b.append(run[apart])
        return pd.DataFrame({"a": np.concatenate(edges_a).view(np.int64), "b": np.concatenate(edges_b).view(np.int64)})

    held: list[pd.DataFrame] = []  # the run that may go on in the next batch
    for batch in rows:
        if not len(batch):
            continue
        last = batch["key"].iloc[-1]
        if batch["key"].iloc[0] == last and (not held or held[0]["key"].iloc[0] == last):
            held.append(batch)
            continue
        rest = batch["key"] == last
        whole = pd.concat([*held, batch[~rest]])
        held = [batch[rest]]
        yield found(whole["key"].to_numpy(), whole["print"].to_numpy().view(np.uint64))
    if held:
        whole = pd.concat(held)
        yield found(whole["key"].to_numpy(), whole["print"].to_numpy().view(np.uint64))


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """The key and the signed 64-bit ``print`` of every row; texts without a
    word, null ones included, have fingerprint 0."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return docs.select(F.col(key), hashed(utf8(text)).alias("print"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Every row's key, its ``fingerprint`` (16 hex digits) and
    ``component_id``: the smallest key reachable over links, its own included.

    Equal fingerprints are merged before anything is compared, so a large
    group of copies is one fingerprint. Rows that repeat a key get one row
    each; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, key, text, shingle), "simhash")
    nodes = prints.groupBy("print").agg(F.min(key).alias("node"))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy()
            for at in range(0, len(values), 50_000):
                part = values[at:at + 50_000]
                keys = np.sort(fuzzy_keys(part.view(np.uint64)), axis=1)
                fresh = np.append(np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1], axis=1)
                yield pd.DataFrame({"key": keys[fresh].view(np.int64), "print": np.repeat(part, fresh.sum(1))})

    keys = nodes.select("print").mapInPandas(keyed, "key long, print long")
    links = (keys.repartition("key").sortWithinPartitions("key", "print")
             .mapInPandas(_links, "a long, b long").distinct())
    named = lambda column: nodes.select(F.col("print").alias(column), F.col("node").alias(f"node_{column}"))
    edges = links.join(named("a"), "a").join(named("b"), "b").select(F.col("node_a").alias("src"), F.col("node_b").alias("dst"))
    groups = smallest_reachable(edges)
    classes = (nodes.join(groups, "node", "left")
               .select("print", F.coalesce("root", "node").alias("component_id")))
    return (prints.join(classes, "print")
            .select(key, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_first_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """The input's rows without those that are near-duplicates of a row with a
    smaller key; all columns stay."""
    later = (near_duplicates(docs.select(key, text), key, text, shingle).where(F.col(key) != F.col("component_id"))
             .select(key).distinct())
    return docs.join(later, key, "left_anti").select(*docs.columns)
