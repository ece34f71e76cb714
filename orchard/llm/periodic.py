"""Stretches of a text that repeat with a fixed period, by maximal pairs.

Two places of a text form a maximal pair when the same words follow both, as
far as possible, and different words precede them. If those words reach at
least twice as far as the places lie apart, the stretch from the first place to
the end of the second one's words is periodic, and no neighbouring word
continues it. So runs are read off the intervals of equal prefixes in the
sorted suffixes, from the deepest interval upwards.

An interval keeps its places in text order with the word to the left of each.
When two intervals meet, every place of the smaller one looks up its
neighbours of another left word in the larger one.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text import utf8

#: Texts are searched together up to this many words.
_WORDS = 400_000


def sorted_suffixes(codes: np.ndarray) -> np.ndarray:
    """The order of all suffixes, by sorting on twice as many words each time.
    The last code of every text must be unique."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    fresh = np.append(True, codes[order[1:]] != codes[order[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    step = 1
    while True:
        tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
        if not len(tied):
            return order
        at = order[tied]
        both = rank[at] * n + rank[at + step]
        by = np.argsort(both, kind="stable")
        order[tied], both = at[by], both[by]
        fresh[tied] = np.append(True, both[1:] != both[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(fresh[tied], tied, 0))
        step *= 2


def common_words(codes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many codes each suffix in the order shares with the one before it.

    Where the codes to the left of both agree too, the answer is one less than
    that of the place to the left; only the other places are compared.
    """
    n = len(codes)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    left = np.append(-1, codes[:-1])
    alone = (left != left[before]) | (before < 0)
    padded = np.append(codes, np.full(4096, -2))
    shared = np.zeros(n, np.int64)
    live, width = np.flatnonzero(alone & (before >= 0)), 4
    while len(live):
        width = min(2 * width, max(8, 2_000_000 // len(live)), 4096)
        ahead = shared[live, None] + np.arange(width)
        apart = padded[live[:, None] + ahead] != padded[before[live][:, None] + ahead]
        ended = apart.any(1)
        shared[live] += np.where(ended, apart.argmax(1), width)
        live = live[~ended]
    source = np.maximum.accumulate(np.where(alone, np.arange(n), 0))
    return (shared[source] - (np.arange(n) - source))[order]


def periodic_pairs(order: list[int], depth: list[int], left: np.ndarray, least: int, times: int) -> dict:
    """Runs as {(start, end): period} from places in suffix order, the words
    that each shares with the next one (fewer than the least depth at the end
    of a group), and the code to the left of every place."""
    found: dict[tuple[int, int], int] = {}

    def joined(one: list[int], two: list[int], deep: int) -> list[int]:
        small, large = (one, two) if len(one) < len(two) else (two, one)
        reach = deep // (times - 1)
        for place in small:
            at = bisect_left(large, place)
            for other in large[max(at - 1, 0):at + 1]:
                a, b = (place, other) if place < other else (other, place)
                if b - a <= reach and b - a + deep >= least and left[a] != left[b]:
                    found[a, b + deep] = min(b - a, found.get((a, b + deep), b - a))
        if len(small) < 64:
            for place in small:
                insort(large, place)
        else:
            large += small
            large.sort()
        return large

    open_intervals: list[tuple[int, list[int]]] = []
    shallow = least - least // times
    for place, deep in zip(order, depth):
        held = [place]
        while open_intervals and open_intervals[-1][0] >= max(deep, shallow):
            above, others = open_intervals.pop()
            held = joined(others, held, above)
        if deep >= shallow:
            open_intervals.append((deep, held))
    return found


def _may_repeat(codes: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """For each text, whether some ``size`` codes may occur twice in it."""
    if len(codes) < size:
        return np.zeros(len(ends), bool)
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    factor, total, done = 0xD6E8FEB86659FD93, None, 0
    power, span = mixed, 1
    while True:  # sums over 1, 2, 4, ... codes make up one over ``size``
        if size & span:
            shift = np.uint64(pow(factor, done, 1 << 64))
            total = power.copy() if total is None else total[:len(power) - done] + power[done:done + len(total)] * shift
            done += span
        if done == size:
            break
        power = power[:-span] + power[span:] * np.uint64(pow(factor, span, 1 << 64))
        span *= 2
    text = np.searchsorted(ends, np.arange(len(total)), side="right")
    inside = np.arange(len(total)) + size <= ends[text]
    total, text = total[inside] + text[inside].astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9), text[inside]
    order = np.argsort(total)
    twice = total[order[1:]] == total[order[:-1]]
    out = np.zeros(len(ends), bool)
    out[text[order[1:][twice]]] = True
    return out


def runs_of(texts: list[list[bytes]], least: int = 24, times: int = 3) -> list[list[tuple[int, int, int]]]:
    """For each list of words, its runs as ascending (start, period, length):
    of ``least`` words and ``times`` periods at least."""
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(word, len(ids)) for words in texts for word in words), np.int64)
    sizes = np.array([len(words) for words in texts], np.int64)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    shallow = least - least // times
    ends = np.cumsum(sizes)
    chosen = np.flatnonzero(_may_repeat(codes, ends, shallow)) if len(codes) else []
    if not len(chosen):
        return out
    # each text gets codes of its own, and an end that sorts before them
    parts = [np.append(codes[ends[i] - sizes[i]:ends[i]] + 1, 0) + at * (len(ids) + 1) for at, i in enumerate(chosen)]
    whole, starts = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
    order = sorted_suffixes(whole)
    depth = np.append(common_words(whole, order)[1:], 0)
    near = (depth >= shallow) | np.append(False, depth[:-1] >= shallow)
    left = np.append(-1, whole[:-1])
    found = periodic_pairs(order[near].tolist(), depth[near].tolist(), left, least, times)
    for (start, end), period in sorted(found.items()):
        at = int(np.searchsorted(starts, start, side="right")) - 1
        out[chosen[at]].append((start - int(starts[at]), period, end - start))
    return [sorted(runs) for runs in out]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of each run only the first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, period, length in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 24, times: int = 3) -> DataFrame:
    """Every row's key, its ``runs`` (start, period and length in words,
    ascending) and ``collapsed``, the text with one period of each run and
    single spaces.

    A run has ``least`` words and ``times`` (2 or more) periods at least, its
    period is the smallest one, and no neighbouring word continues it. Null and
    empty texts have no runs and collapse to the empty text. Repeated rows get
    a row each; an empty table gives an empty result.
    """
    @F.pandas_udf("runs array<struct<start: long, period: long, length: long>>, collapsed string")
    def searched(column: pd.Series) -> pd.DataFrame:
        runs, collapsed, held = [], [], []

        def search() -> None:
            found = runs_of(held, least, times)
            runs.extend([dict(zip(("start", "period", "length"), run)) for run in each] for each in found)
            collapsed.extend(without_repeats(*pair).decode() for pair in zip(held, found))
            held.clear()

        size = 0
        for content in column:
            words = content.split()
            if held and size + len(words) > _WORDS:
                search()
                size = 0
            held.append(words)
            size += len(words)
        search()
        return pd.DataFrame({"runs": pd.Series(runs, dtype=object), "collapsed": pd.Series(collapsed, dtype=object)})

    return docs.select(F.col(key), searched(utf8(text)).alias("found")).select(key, "found.runs", "found.collapsed")
