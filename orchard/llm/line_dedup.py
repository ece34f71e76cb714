"""Remove lines that nearly repeat an earlier line of the corpus.

Lines are sets of words, and two lines match at a Jaccard similarity of 0.8 or
more. A line goes if any earlier one (by document key, then line number)
matches it.

The join is exact. With the words of every line ordered from rare to frequent,
two matching lines share a word among their first few, so lines only meet
under those. Length, the position of the common word and a bitmap of the words
rule out most pairs; the closest of the others are compared word by word. A
line that matches none of them although it has more candidates is compared
with all of them in a second step.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text import give_back_memory, utf8
from orchard.session import stored

_SLOTS = 1 << 17
_FILTER_BITS = 1 << 24
_MEMO_LIMIT = 200_000
_BLOCK = 500_000
#: Words of lines that a task holds at once.
_WORDS = 500_000
#: Candidates of a line that are compared at once, nearest first.
_AT_ONCE = 3
#: Lines under one word that are compared in one piece; more are cut into blocks.
_RUN = 20_000
_ID = "doc long, line int"


class _Codes(dict):
    """A 64-bit hash of each word, remembered for a while."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code


def line_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per line with a word: ``doc``, ``line`` (from 0), ``content`` (the
    sum of the distinct words' 64-bit hashes, which tells sets apart) and
    ``words``: the lower halves of the hashes, ascending, as unsigned 32-bit
    numbers."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _Codes()
        doc, line, sizes, found = [], [], [], []

        def rows_held() -> pd.DataFrame:
            hashes = np.array(found, np.uint64)
            content = np.add.reduceat(hashes, np.cumsum([0, *sizes[:-1]])) if sizes else hashes
            # sorted by line, then code
            rows = np.sort(np.repeat(np.arange(len(doc), dtype=np.uint64), sizes) << np.uint64(32)
                           | hashes & np.uint64(0xFFFFFFFF))
            ends = np.searchsorted(rows, np.arange(1, len(doc) + 1, dtype=np.uint64) << np.uint64(32)) * 4
            data = rows.astype("<u4").tobytes()
            words = [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
            frame = pd.DataFrame({"doc": doc, "line": line, "words": words, "content": content.view(np.int64)})
            for values in (doc, line, sizes, found):
                values.clear()
            return frame

        for batch in batches:
            for k, text in zip(batch["key"], batch["text"]):
                for number, line_words in enumerate(map(bytes.split, text.lower().split(b"\n"))):
                    if line_words:
                        words = set(line_words)
                        doc.append(k)
                        line.append(number)
                        sizes.append(len(words))
                        found.extend(map(codes.__getitem__, words))
                if len(found) > _WORDS:
                    yield rows_held()
            if len(codes) > _MEMO_LIMIT:
                codes.clear()
        yield rows_held()
        codes.clear()
        give_back_memory()

    return docs.select(F.col(key).cast("long").alias("key"), utf8(text).alias("text")).mapInPandas(
        cut, f"{_ID}, content long, words binary")


def word_frequencies(lines: DataFrame) -> np.ndarray:
    """How many lines hold the words of each hash slot: a table of fixed size.
    Words that share a slot are ordered by their codes, so any corpus gets a
    fixed order that is close to the order by rarity."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["words"]), "<u4") % _SLOTS, minlength=_SLOTS)
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slots, "n": total[slots]})

    rows = (lines.select("words").mapInPandas(counted, "slot int, n long")
            .groupBy("slot").agg(F.sum("n").alias("n")).toArrow().to_pandas())  # at most _SLOTS rows
    counts = np.zeros(_SLOTS, np.int64)
    counts[rows["slot"]] = rows["n"]
    return counts


def shared_words(lines: DataFrame) -> np.ndarray:
    """Bits by word code: 0 if no two different lines hold such a word.

    The table has a fixed size. Codes that share a bit may leave it 1 without
    need, which costs work but loses nothing.
    """
    part_bits = 1 << 17

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(_FILTER_BITS, np.uint8)
        for batch in batches:
            words = np.frombuffer(b"".join(batch.drop_duplicates("content")["words"]), "<u4") % _FILTER_BITS
            unique, times = np.unique(words, return_counts=True)
            counts[unique] = np.minimum(counts[unique] + np.minimum(times, 2), 2)
        for part in range(_FILTER_BITS // part_bits):
            own = counts[part * part_bits:(part + 1) * part_bits]
            if own.any():
                yield pd.DataFrame({"part": [part], "once": [np.packbits(own == 1).tobytes()], "twice": [np.packbits(own > 1).tobytes()]})

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, once, twice in zip(batch["part"], batch["once"], batch["twice"]):
                once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                seen = found.setdefault(part, [np.zeros_like(once), np.zeros_like(once)])
                seen[1] |= twice | seen[0] & once
                seen[0] |= once
        yield pd.DataFrame({"part": list(found), "twice": [twice.tobytes() for _, twice in found.values()]})

    rows = (lines.select("content", "words").mapInPandas(marked, "part int, once binary, twice binary")
            .repartition("part").mapInPandas(merged, "part int, twice binary").toArrow().to_pandas())  # _FILTER_BITS bits
    bits = np.zeros((_FILTER_BITS // part_bits, part_bits // 8), np.uint8)
    for part, twice in zip(rows["part"], rows["twice"]):
        bits[part] = np.frombuffer(twice, np.uint8)
    return bits.ravel()


def bits_of_words(firsts: DataFrame) -> np.ndarray:
    """The same table with a 1 for every ``word`` of the rows."""
    place = F.col("word") % _FILTER_BITS + 1
    rows = (firsts.groupBy(F.bitmap_bucket_number(place).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow().to_pandas())
    bits = np.zeros((_FILTER_BITS // 32768, 4096), np.uint8)
    for part, own in zip(rows["part"], rows["bits"]):
        bits[part - 1] = np.frombuffer(own, np.uint8)
    return np.packbits(np.unpackbits(bits.ravel(), bitorder="little"))


def least_overlap(a: np.ndarray, b: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Common words that sets of these sizes need for the similarity."""
    p, q = similarity.numerator, similarity.denominator + similarity.numerator
    return -(-p * (a + b) // q)


def first_words(lines: DataFrame, frequencies: np.ndarray, filled: np.ndarray, similarity: Fraction) -> DataFrame:
    """The rarest words of each line, as many as a match has to share one of:
    ``word``, ``place`` in the order, the line's id, size ``n`` and a bitmap of
    128 bits (``low``, ``high``) in which every word flips one: two sets differ
    in no fewer words than bits.

    Words that no other line has are left out. Equal sets within a batch
    appear once, by their first line."""
    shared = lines.sparkSession.sparkContext.broadcast(
        (np.minimum(np.log2(frequencies + 1.0) * 8, 255).astype(np.uint64), filled))
    p, q = similarity.numerator, similarity.denominator

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rarity, filled = shared.value
        for batch in batches:
            batch = batch.sort_values(["doc", "line"]).drop_duplicates("content")
            for at in range(0, len(batch), 1 << 16):
                part = batch.iloc[at:at + (1 << 16)]
                n = part["words"].map(len).to_numpy() // 4
                words = np.frombuffer(b"".join(part["words"]), "<u4").astype(np.uint64)
                row = np.repeat(np.arange(len(part), dtype=np.uint64), n)
                starts = np.cumsum(n) - n
                bit = words * np.uint64(0x9E3779B1) >> np.uint64(20) & np.uint64(127)
                low, high = (np.bitwise_xor.reduceat(np.where(half, np.uint64(1) << (bit & np.uint64(63)), np.uint64(0)), starts)
                             .view(np.int64) for half in (bit < 64, bit >= 64))
                order = np.sort(row << np.uint64(40) | rarity[(words % np.uint64(_SLOTS)).astype(np.int64)] << np.uint64(32) | words)
                place = np.arange(len(order)) - np.repeat(starts, n)
                wanted = place < np.repeat(n - -(-p * n // q) + 1, n)
                at = ((order & np.uint64(0xFFFFFFFF)) % np.uint64(_FILTER_BITS)).astype(np.int64)
                wanted &= (filled[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
                of = np.repeat(np.arange(len(part)), n)[wanted]
                yield pd.DataFrame({"word": (order[wanted] & np.uint64(0xFFFFFFFF)).astype(np.int64), "place": place[wanted],
                                    "doc": part["doc"].to_numpy()[of], "line": part["line"].to_numpy()[of],
                                    "n": n[of], "low": low[of], "high": high[of]})

    # sets of fewer words than q / (q - p) match only equal sets
    return lines.where(F.length("words") >= 4 * -(-p // (q - p))).select("doc", "line", "content", "words").mapInPandas(
        cut, f"word long, place int, {_ID}, n int, low long, high long")


def _pairs(rows: pd.DataFrame, similarity: Fraction, most: int | None) -> Iterator[pd.DataFrame]:
    """Earlier candidates of each row among those of the same word (rows are
    ordered by word, doc and line) that the filters let pass: the nearest
    ``most`` by bitmap, or all. About ``_BLOCK`` pairs are held at a time."""
    word, doc, line = (rows[c].to_numpy() for c in ("word", "doc", "line"))
    n, place, low, high = (rows[c].to_numpy() for c in ("n", "place", "low", "high"))
    p, q = similarity.numerator, similarity.denominator
    starts = np.append(True, word[1:] != word[:-1])
    earlier = np.arange(len(rows)) - np.maximum.accumulate(np.where(starts, np.arange(len(rows)), 0))
    side = rows["side"].to_numpy()
    if "asks" in rows:
        earlier[~rows["asks"].to_numpy()] = 0
    upto = np.cumsum(earlier)
    at = 0
    while at < len(rows):
        end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + _BLOCK, "right")))
        counts = earlier[at:end]
        x = np.repeat(np.arange(at, end), counts)
        y = x - 1 - (np.arange(len(x)) - np.repeat(np.cumsum(counts) - counts, counts))
        at = end
        near = (q * np.minimum(n[x], n[y]) >= p * np.maximum(n[x], n[y])) & (side[x] + side[y] == 0)
        x, y = x[near], y[near]
        need = least_overlap(n[x], n[y], similarity)
        apart = sum(np.bitwise_count((half[x] ^ half[y]).view(np.uint64)).astype(np.int32) for half in (low, high))
        fits = (np.minimum(n[x] - place[x], n[y] - place[y]) >= need) & (apart <= n[x] + n[y] - 2 * need)
        x, y, apart = x[fits], y[fits], apart[fits]
        more = np.zeros(len(x), bool)
        if most is not None:
            order = np.lexsort((y, apart, x))
            x, y = x[order], y[order]
            first, last = np.searchsorted(x, x), np.searchsorted(x, x, "right")
            taken = np.arange(len(x)) - first < most
            x, y, more = x[taken], y[taken], (last - first > most)[taken]
        yield pd.DataFrame({"doc": doc[x], "line": line[x], "doc2": doc[y], "line2": line[y], "more": more})


def dealt_runs(firsts: DataFrame) -> DataFrame:
    """The rows with a ``word`` of their own for each pair of blocks of a long
    run, so that different tasks compare them. ``side`` tells the two blocks of
    a pair apart (-1 and 1); it is 0 where a block meets itself."""
    blocks = F.least(F.ceil(F.col("rows") / _RUN), F.lit((1 << 15) - 1)).cast("int")
    long = (firsts.groupBy("word").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > _RUN)
            .select("word", blocks.alias("blocks")))  # one row for _RUN rows at most
    own, other = F.col("own"), F.col("other")
    return (firsts.join(F.broadcast(long), "word", "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("own", F.pmod(F.xxhash64("doc", "line"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("word", F.shiftleft("word", 30) + F.least(own, other) * (1 << 15) + F.greatest(own, other))
            .withColumn("side", F.signum(own - other).cast("byte")).drop("blocks", "own", "other"))


def candidate_pairs(firsts: DataFrame, similarity: Fraction, most: int | None) -> DataFrame:
    """Pairs of a line and an earlier one that may match; ``more`` says that
    the line has further candidates."""
    schema = f"{_ID}, doc2 long, line2 int, more boolean"

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        for batch in batches:
            if not len(batch):
                continue
            last = batch["word"].iloc[-1]
            rest = batch["word"] == last
            if not rest.all() or held and held[0]["word"].iloc[0] != last:
                yield from _pairs(pd.concat([*held, batch[~rest]]), similarity, most)
                held = []
            held.append(batch[rest])
        if held:
            yield from _pairs(pd.concat(held), similarity, most)
        held = []
        give_back_memory()

    return (dealt_runs(firsts).repartition("word").sortWithinPartitions("word", "doc", "line").mapInPandas(compare, schema)
            .groupBy("doc", "line", "doc2", "line2").agg(F.max("more").alias("more")))


def _marked(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines with ``marked``: true if their ids are in ``wanted`` and, by
    chance, for a few others. A bitmap of fixed size tells them apart where
    they are read."""
    place = lambda doc, line: F.pmod(F.xxhash64(doc, line), F.lit(_FILTER_BITS))
    part, bit = F.bitmap_bucket_number("place"), F.bitmap_bit_position("place")
    wanted = (wanted.select(place("doc", "line").alias("place"))
              .groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (lines.withColumn("place", place("doc", "line"))
            .join(F.broadcast(wanted), part == F.col("part"), "left")
            .select(*lines.columns, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)).alias("marked")))


def only_some(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines whose ids are in ``wanted`` and, by chance, a few others, so
    that only those travel."""
    return _marked(lines, wanted).where("marked").drop("marked")


def without(lines: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The lines whose ids aren't in ``unwanted``; most of them don't travel."""
    rest = only_some(lines, unwanted).join(unwanted, ["doc", "line"], "left_anti").select(*lines.columns)
    return _marked(lines, unwanted).where(~F.col("marked")).drop("marked").unionByName(rest)


def matching(pairs: DataFrame, lines: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs, with ``matches``: whether their sets reach the similarity."""
    second = pairs.select(F.col("doc2").alias("doc"), F.col("line2").alias("line"))
    words = only_some(lines.select("doc", "line", "words"), pairs.select("doc", "line").unionAll(second))
    other = words.withColumnsRenamed({"doc": "doc2", "line": "line2", "words": "words2"})
    p, q = similarity.numerator, similarity.denominator

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = np.empty(len(a), bool)
        for i, (x, y) in enumerate(zip(a, b)):
            common = len(set(memoryview(x).cast("I")).intersection(memoryview(y).cast("I")))
            out[i] = q * common >= p * ((len(x) + len(y)) // 4 - common)
        return pd.Series(out)

    return (pairs.join(words, ["doc", "line"]).join(other, ["doc2", "line2"])
            .select("doc", "line", "more", similar("words", "words2").alias("matches")))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   similarity: Fraction = Fraction(4, 5)) -> tuple[DataFrame, DataFrame]:
    """All lines that have a word, and (``doc``, ``line``) of those that match
    an earlier line."""
    lines = stored(line_sets(docs, key, text), "lines")
    place = F.struct("doc", "line")
    copied = (lines.groupBy("content").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).select("content", "first"))
    copies = stored(lines.select("doc", "line", "content").join(copied, "content")
                    .where(place != F.col("first")).select("doc", "line"), "copies")
    # whatever matches a copy matches the first line of its kind too
    kinds = without(lines, copies)
    frequencies, filled = word_frequencies(lines), shared_words(lines)
    pairs = stored(candidate_pairs(first_words(kinds, frequencies, filled, similarity), similarity, _AT_ONCE), "line-pairs")
    tried = stored(matching(pairs, lines, similarity)
                   .groupBy("doc", "line").agg(F.max("matches").alias("matches"), F.max("more").alias("more")), "line-matches")
    near = tried.where("matches").select("doc", "line")
    open_lines = tried.where(~F.col("matches") & F.col("more")).select("doc", "line")
    if not open_lines.isEmpty():
        # only runs of the open lines' words are gone through again
        firsts = first_words(only_some(lines, open_lines), frequencies, filled, similarity)
        busy = filled & bits_of_words(firsts.join(open_lines, ["doc", "line"], "left_semi"))
        asked = (first_words(kinds, frequencies, busy, similarity)
                 .join(open_lines.withColumn("asks", F.lit(True)), ["doc", "line"], "left")
                 .withColumn("asks", F.coalesce("asks", F.lit(False))))
        pairs = stored(candidate_pairs(asked, similarity, None), "line-pairs")
        near = near.unionByName(matching(pairs, lines, similarity).where("matches").select("doc", "line"))
    return lines, copies.unionByName(near).distinct()


def lines_to_cut(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with a repeated line: ``doc`` and ``cut``, the
    ascending numbers (from 0) of the lines that match an earlier one."""
    _, removed = repeated_lines(docs, key, text)
    return removed.groupBy("doc").agg(F.sort_array(F.collect_list("line")).alias("cut"))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The input's rows and columns, with repeated lines cut from the text.

    Lines without a word stay, and so does every document, be it empty. A null
    text stays null. Rows that share a key are taken for one document, so the
    same lines go from each of them.
    """
    numbered = lines_to_cut(docs, key, text).withColumnsRenamed({"doc": "cut from", "cut": "cut lines"})
    kept = F.array_join(F.filter(F.split(F.col(text), "\n", -1),
                                 lambda line, at: ~F.array_contains("cut lines", at)), "\n")
    joined = docs.join(numbered, docs[key] == F.col("cut from"), "left")
    return joined.select(*[F.when(F.col("cut lines").isNull(), docs[c]).otherwise(kept).alias(c) if c == text else docs[c]
                           for c in docs.columns])
