"""Quality classifier: a linear support vector machine on n-gram indicators
scaled by Naive Bayes log-count ratios.

Each text becomes the set of its hashed word and word-pair forms. The
log-count ratio of a feature between the two classes scales its indicator,
and dual coordinate descent fits a hinge-loss model to the scaled vectors. A
logistic curve fitted on texts that the model hasn't seen turns margins into
scores from 0 to 1.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.labelled import labelled_sample
from orchard.llm.text import utf8

_FORM = re.compile(r"\w+|[^\w\s]+")
#: Forms kept in a worker's memory before it starts afresh.
_MEMO_LIMIT = 500_000
_SAME = 0x5BD1E995


class _Codes(dict):
    """Hash code of each form, computed when it is first looked up."""

    def __missing__(self, form: str) -> int:
        kind = form.lower()
        if form.isdigit():
            kind = "<number>"
        elif len(form) > 1 and form.isupper():
            kind = "<capitals>"
        code = self[form] = zlib.crc32(kind.encode("utf-8", "surrogatepass"))
        return code


class NgramHasher:
    """Hashed one- and two-word features of a text.

    A form is a word in lower case, a run of punctuation, or one of the marks
    for a number, a word in capitals and a form that repeats the one before.
    """

    def __init__(self, bits: int):
        self.bits, self.codes = bits, _Codes()

    def features(self, text: bytes) -> np.ndarray:
        """The distinct features, ascending; empty for a text without words."""
        if len(self.codes) > _MEMO_LIMIT:
            self.codes.clear()
        forms = _FORM.findall(text.decode("utf-8", "replace"))
        if not forms:
            return np.empty(0, np.int64)
        codes = np.fromiter(map(self.codes.__getitem__, forms), np.uint64, len(forms))
        codes[1:][codes[1:] == codes[:-1]] = _SAME
        pairs = codes[:-1] * np.uint64(0x9E3779B1) + codes[1:] * np.uint64(0x85EBCA77) + np.uint64(1)
        both = np.concatenate([codes, pairs]) * np.uint64(0x9E3779B97F4A7C15)
        both = np.sort((both >> np.uint64(64 - self.bits)).astype(np.uint32))
        return both[np.append(True, both[1:] != both[:-1])].astype(np.int64)


@dataclass
class NbSvmModel:
    """Feature weights with the log-count ratios and the margins' scale
    folded in; ``slope`` and ``shift`` turn a margin into a score."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float
    bits: int

    def margin(self, features: np.ndarray) -> float:
        if not len(features):
            return self.bias
        return float(self.weights[features].sum() / np.sqrt(len(features)) + self.bias)

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.shift, -35, 35))))


def log_count_ratios(rows: list[np.ndarray], y: np.ndarray, size: int, alpha: float = 1.0) -> np.ndarray:
    """log of a feature's smoothed share among the class-1 indicators over
    its share among those of class 0."""
    counts = [np.full(size, alpha), np.full(size, alpha)]
    for features, label in zip(rows, y):
        counts[label][features] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_hinge(rows: list[np.ndarray], y: np.ndarray, ratios: np.ndarray, weight: np.ndarray,
              c: float, epochs: int, seed: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the L2-regularised hinge loss; ``weight``
    scales ``c`` for each row. Returns the weights and the bias."""
    w, bias = np.zeros(len(ratios)), 0.0
    alpha, rng = np.zeros(len(rows)), np.random.default_rng(seed)
    sign = 2.0 * y - 1
    scaled = [ratios[r] / np.sqrt(max(1, len(r))) for r in rows]
    norms = [float(x @ x) + 1.0 for x in scaled]
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            gradient = sign[i] * (float(w[rows[i]] @ scaled[i]) + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), c * weight[i])
            if step := new - alpha[i]:
                w[rows[i]] += step * sign[i] * scaled[i]
                bias += step * sign[i]
                alpha[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-4:
            break
    return w, bias


def fit_logistic(margin: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve by Newton's method, with the
    targets pulled a little towards the middle so that the fit stays finite."""
    up, down = (weight * y).sum(), (weight * (1 - y)).sum()
    target = np.where(y == 1, (up + 1) / (up + 2), 1 / (down + 2))
    x = np.stack([margin, np.ones_like(margin)])
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(beta @ x, -35, 35)))
        gradient = x @ (weight * (p - target)) + 1e-6 * beta
        hessian = (x * (weight * p * (1 - p))) @ x.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def fit(rows: list[np.ndarray], y: np.ndarray, totals: dict[int, int], bits: int,
        c: float = 1.0, epochs: int = 20, seed: int = 7) -> NbSvmModel:
    """Fit on four fifths of the rows and scale the scores on the rest.

    ``totals`` holds how many rows of each class exist, so that scores follow
    their real shares although the sample has as many of each as it can. With
    one class only, every score is near that class; with none, 0.5.
    """
    size = 1 << bits
    if len(set(y)) < 2:
        shift = 0.0 if not len(y) else 5.0 * (2 * int(y[0]) - 1)
        return NbSvmModel(np.zeros(size, np.float32), 0.0, 0.0, shift, bits)
    order = np.random.default_rng(seed).permutation(len(y))
    check = order[: len(y) // 5] if len(y) >= 50 else order
    learn = order[len(y) // 5:] if len(y) >= 50 else order
    shares = np.array([totals[k] / max(1, (y == k).sum()) for k in (0, 1)])
    weight = shares[y] / shares[y].mean()
    part = [rows[i] for i in learn]
    ratios = log_count_ratios(part, y[learn], size)
    w, bias = fit_hinge(part, y[learn], ratios, np.ones(len(learn)), c, epochs, seed)
    model = NbSvmModel((w * ratios).astype(np.float32), bias, 1.0, 0.0, bits)
    margins = np.array([model.margin(rows[i]) for i in check])
    model.slope, model.shift = fit_logistic(margins, y[check], weight[check])
    return model


def train(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, key: str = "doc_id",
          text: str = "text", per_class: int = 4000, bits: int = 18) -> NbSvmModel:
    """Fit on at most ``per_class`` labelled texts of each class.

    The tasks hash the texts; the driver gets the distinct features of the
    sample and fits the model.
    """
    sample, totals = labelled_sample(docs, labels, label, per_class, allowed, key, text)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = NgramHasher(bits)
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "y": batch["y"], "features": [
                hasher.features(t).astype(np.uint32).tobytes() for t in batch["text"]]})

    rows = sample.mapInPandas(hashed, "key long, y int, features binary").toArrow().to_pandas()
    rows = rows.sort_values(["key", "y"], kind="stable")
    return fit([np.frombuffer(f, np.uint32).astype(np.int64) for f in rows["features"]],
               rows["y"].to_numpy(np.int64), totals, bits)


def score_texts(docs: DataFrame, model: NbSvmModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``score`` of every row; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 ** bits numbers

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        hasher = NgramHasher(model.bits)
        for texts in batches:
            yield pd.Series([model.score(hasher.features(t)) for t in texts], dtype=float)

    return docs.select(F.col(key), scored(utf8(text)).alias("score"))
