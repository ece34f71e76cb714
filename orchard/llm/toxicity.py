"""Toxicity by the nearest labelled examples.

A text is the set of its informative terms, weighted by TF-IDF. Terms are
words and runs of letters at the start of words, so that endings don't matter;
those are kept whose presence differs between the classes far more than chance
allows. The nearest examples by exact cosine vote with their similarity, and a
curve turns votes into scores; it is fitted on a fifth of the examples, which
join the index afterwards.

The examples sit in an inverted index whose postings fall into blocks of
neighbouring examples. Each term knows its largest weight in every block. A
search adds these up to bound what a block can hold, visits the blocks from
the highest bound down, and stops when no other block can reach the worst of
the neighbours found.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.labelled import labelled_sample
from orchard.llm.nbsvm import fit_logistic
from orchard.llm.text import utf8

_WORD = re.compile(r"[^\W\d_]+")
_STEMS = (4, 5, 6)
_MEMO_LIMIT = 500_000
#: Votes for "not toxic" that are always there; they win if all neighbours are far.
_DOUBT = 0.5
#: How much more frequent a term has to be in toxic texts than in others.
LEAST_LIFT = 4


def terms_of(word: str) -> list[str]:
    """A word in lower case, and its first 4, 5 and 6 letters if it has more."""
    return [word, *(word[:size] + "-" for size in _STEMS if len(word) > size)]


def informative_terms(documents: list[Counter], y: np.ndarray, least_g: float, most: int) -> list[str]:
    """Terms by the G statistic of presence against class, highest first,
    ties in alphabetical order."""
    counts = [Counter(), Counter()]
    for words, label in zip(documents, y):
        counts[label].update({term for word in words for term in terms_of(word)})
    sizes = np.array([(y == 0).sum(), (y == 1).sum()], float)
    terms = sorted(t for t in counts[0].keys() | counts[1].keys() if counts[0][t] + counts[1][t] >= 3)
    seen = np.array([[counts[0][t], counts[1][t]] for t in terms], float).reshape(-1, 2)
    share = seen.sum(1, keepdims=True) / sizes.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        g = 2 * (np.nan_to_num(seen * np.log(seen / (share * sizes)))
                 + np.nan_to_num((sizes - seen) * np.log((sizes - seen) / ((1 - share) * sizes)))).sum(1)
    rates = seen / np.maximum(sizes, 1)
    g[rates[:, 1] <= LEAST_LIFT * rates[:, 0]] = 0
    order = np.argsort(-g, kind="stable")[:most]
    return [terms[i] for i in order if g[i] >= least_g]


class _TermNumbers(dict):
    """The kept terms of each word, remembered for a while."""

    def __init__(self, vocabulary: dict[str, int]):
        super().__init__()
        self.vocabulary = vocabulary
        self.heads = {term[:_STEMS[0]].rstrip("-") for term in vocabulary}

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = ()
        if word[:_STEMS[0]] in self.heads:
            found = tuple(self.vocabulary[t] for t in terms_of(word) if t in self.vocabulary)
        self[word] = found
        return found


class ExampleIndex:
    """Block-max inverted index of labelled examples."""

    def __init__(self, keys: np.ndarray, y: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]],
                 n_terms: int, block: int = 64):
        self.keys, self.y, self.block = keys, y, block
        self.n_blocks = -(-len(keys) // block)
        example = np.repeat(np.arange(len(keys)), [len(t) for t, _ in vectors])
        term = np.concatenate([t for t, _ in vectors]) if vectors else np.empty(0, int)
        weight = np.concatenate([w for _, w in vectors]) if vectors else np.empty(0)
        cell = term * self.n_blocks + example // block  # postings by term, then block
        order = np.argsort(cell, kind="stable")
        self.example, self.weight = example[order], weight[order]
        self.cells, self.starts = np.unique(cell[order], return_index=True)
        self.highest = np.maximum.reduceat(self.weight, self.starts) if len(order) else np.empty(0)
        self.starts = np.append(self.starts, len(order))
        self.of_term = np.searchsorted(self.cells, np.arange(n_terms + 1) * self.n_blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the k nearest examples with a common term,
        nearest first, ties to the earlier example."""
        cells = [np.arange(self.of_term[t], self.of_term[t + 1]) for t in terms]
        own = np.repeat(weights, [len(c) for c in cells])
        cells = np.concatenate(cells) if cells else np.empty(0, int)
        blocks = self.cells[cells] % max(1, self.n_blocks)
        bound = np.bincount(blocks, own * self.highest[cells], self.n_blocks)
        order = np.argsort(blocks, kind="stable")
        cells, own = cells[order], own[order]
        first = np.searchsorted(blocks[order], np.arange(self.n_blocks + 1))
        best, scores = np.empty(0, int), np.empty(0)
        for b in np.argsort(-bound, kind="stable"):
            if not bound[b] or len(best) == k and bound[b] < scores[-1] - 1e-12:
                break
            here = cells[first[b]:first[b + 1]]
            lengths = self.starts[here + 1] - self.starts[here]
            at = np.repeat(self.starts[here] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            sums = np.bincount(self.example[at] - b * self.block,
                               np.repeat(own[first[b]:first[b + 1]], lengths) * self.weight[at], self.block)
            found = np.flatnonzero(sums)
            best, scores = np.append(best, found + b * self.block), np.append(scores, sums[found])
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
        return best, scores


class NeighbourVotes:
    """The fitted classifier: terms, index and the curve for votes."""

    def __init__(self, documents: list[Counter], keys: np.ndarray, y: np.ndarray, totals: dict[int, int],
                 k: int = 15, least_g: float = 20.0, most_terms: int = 8192, seed: int = 3):
        self.k, self.slope, self.shift = k, 0.0, 0.0
        names = informative_terms(documents, y, least_g, most_terms) if len(set(y)) == 2 else []
        self.vocabulary = {term: number for number, term in enumerate(names)}
        numbers = _TermNumbers(self.vocabulary)
        seen = Counter(t for words in documents for t in {t for word in words for t in numbers[word]})
        self.idf = np.array([np.log((1 + len(y)) / (1 + seen[t])) + 1 for t in range(len(names))])
        vectors = [self.vector(words, numbers) for words in documents]
        check = np.random.default_rng(seed).random(len(y)) < 0.2 if len(y) >= 50 else np.zeros(len(y), bool)
        shares = np.array([totals.get(c, 0) / max(1, (y == c).sum()) for c in (0, 1)])
        self.weight = shares  # labelled rows behind each example of a class
        total = max(1, sum(totals.values()))
        # with no example near, only the share of toxic texts among those without a known term speaks
        bare = np.array([not len(t) for t, _ in vectors], bool)
        self.alone = (shares[1] * (bare & (y == 1)).sum() + totals.get(1, 0) / total) / (
            (shares[y] * bare).sum() + 1) if len(y) else 0.5
        kept = np.flatnonzero(~check & ~bare)
        self.index = ExampleIndex(keys[kept], y[kept], [vectors[i] for i in kept], len(names))
        held = np.flatnonzero((check if check.any() else ~check) & ~bare)
        if len(held):
            votes = np.array([self.vote(*vectors[i])[0] for i in held])
            self.slope, self.shift = fit_logistic(votes, y[held], shares[y[held]] / shares[y[held]].mean())
            # the curve is fitted, so its texts can serve as examples too
            every = np.flatnonzero(~bare)
            self.index = ExampleIndex(keys[every], y[every], [vectors[i] for i in every], len(names))

    def vector(self, words: Counter, numbers: _TermNumbers) -> tuple[np.ndarray, np.ndarray]:
        """Ascending terms and their TF-IDF weights, of length 1."""
        counts = Counter()
        for word, times in words.items():
            for term in numbers[word]:
                counts[term] += times
        terms = np.array(sorted(counts), int)
        weights = np.array([1 + np.log(counts[t]) for t in terms]) * self.idf[terms] if len(terms) else np.empty(0)
        return terms, weights / max(1e-12, np.sqrt((weights * weights).sum()))

    def vote(self, terms: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """The toxic share (0 to 1) of the neighbours' votes, and who voted."""
        best, scores = self.index.nearest(terms, weights, self.k)
        votes = scores ** 2 * self.weight[self.index.y[best]]
        return float((votes * self.index.y[best]).sum() / (votes.sum() + _DOUBT)), self.index.keys[best]

    def score(self, words: Counter, numbers: _TermNumbers) -> tuple[float, list[int]]:
        terms, weights = self.vector(words, numbers)
        if not len(terms) or not len(self.index.keys):
            return float(self.alone), []
        share, voters = self.vote(terms, weights)
        return float(1 / (1 + np.exp(-np.clip(self.slope * share + self.shift, -35, 35)))), voters.tolist()


def train(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, key: str = "doc_id",
          text: str = "text", per_class: int = 3000, **options) -> NeighbourVotes:
    """Build the index from at most ``per_class`` labelled texts of each
    class; the driver gets their words with counts."""
    sample, totals = labelled_sample(docs, labels, label, per_class, allowed, key, text)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [Counter(_WORD.findall(t.decode("utf-8", "replace").lower())) for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "y": batch["y"],
                                "words": [" ".join(w) for w in words],
                                "times": [np.fromiter(w.values(), np.uint32, len(w)).tobytes() for w in words]})

    rows = sample.mapInPandas(counted, "key long, y int, words string, times binary").toArrow().to_pandas()
    rows = rows.sort_values(["key", "y"], kind="stable")
    documents = [Counter(dict(zip(w.split(" "), np.frombuffer(t, np.uint32).tolist()))) if w else Counter()
                 for w, t in zip(rows["words"], rows["times"])]
    return NeighbourVotes(documents, rows["key"].to_numpy(np.int64), rows["y"].to_numpy(np.int64), totals, **options)


def score_texts(docs: DataFrame, model: NeighbourVotes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``score`` and ``evidence`` (keys of the examples that voted,
    nearest first) of every row. Null and empty texts have no evidence and get
    the score of texts without a known term."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most 2 * per_class examples

    @F.pandas_udf("score double, evidence array<long>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        numbers = _TermNumbers(model.vocabulary)
        for texts in batches:
            rows = []
            for t in texts:
                words = _WORD.findall(t.decode("utf-8", "replace").lower())
                rows.append(model.score(Counter(w for w in words if numbers[w]), numbers))
            if len(numbers) > _MEMO_LIMIT:
                numbers.clear()
            yield pd.DataFrame(rows, columns=["score", "evidence"])

    return docs.select(F.col(key), scored(utf8(text)).alias("s")).select(key, "s.*")
