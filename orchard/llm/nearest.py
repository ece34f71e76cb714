"""Approximate nearest neighbours by cosine with randomly rotated one-bit codes.

A fixed random rotation spreads every unit vector evenly over its dimensions.
The signs of the rotated vector are its code; with the code's own inner
product with the vector as a correction, packed bits estimate the inner
product with any query, and the estimate's error has a known bound. A search
scores the best estimates exactly, and then every vector whose estimate plus
its bound still reaches the worst of them.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W


@cache
def rotation(dims: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))).astype(np.float32)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id``, ``v`` (doubles) and ``dims`` of the rows that can have a cosine:
    not null, not zero, every component finite."""
    v = F.col(vector).cast("array<double>")
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(key).cast("long").alias("id"), v.alias("v"))
            .where(F.col("id").isNotNull() & F.coalesce(fine, F.lit(False)) & F.exists("v", lambda x: x != 0))
            .withColumn("dims", F.size("v")))


def with_codes(vectors: DataFrame, seed: int) -> DataFrame:
    """Add ``code`` (a bit for each dimension) and ``match``, the code's inner
    product with its unit vector."""

    @F.pandas_udf("code binary, match float")
    def coded(v: pd.Series) -> pd.DataFrame:
        codes, match = np.empty(len(v), object), np.empty(len(v), np.float32)
        sizes = v.map(len).to_numpy()
        for dims in np.unique(sizes):
            at = np.flatnonzero(sizes == dims)
            turned = _units(np.stack(v.iloc[at])) @ rotation(int(dims), seed)
            match[at] = np.abs(turned).sum(1) / np.sqrt(dims)
            codes[at] = [row.tobytes() for row in np.packbits(turned > 0, axis=1)]
        return pd.DataFrame({"code": codes, "match": match})

    return vectors.withColumn("c", coded("v")).select("*", "c.code", "c.match").drop("c")


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, in double precision; equal rows give equal results."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int, seed: int, sigmas: float) -> pd.DataFrame:
    """The k nearest of ``rows`` to each query by exact cosine, among those
    that the one-bit estimates and their error bounds don't rule out."""
    ids, own = rows["id"].to_numpy(), queries["id"].to_numpy()
    vectors, asked = np.stack(rows["v"]), np.stack(queries["v"])
    dims, match = vectors.shape[1], rows["match"].to_numpy()
    bits = np.unpackbits(np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1), axis=1, count=dims)
    signs = bits.astype(np.float32) * 2 - 1
    slack = sigmas * np.sqrt(np.maximum(0, 1 - match ** 2)) / match / np.sqrt(max(1, dims - 1)) + 1e-5
    turned = _units(asked) @ rotation(dims, seed)
    out = []
    step = max(1, 4_000_000 // len(rows))
    for at in range(0, len(own), step):
        part = own[at:at + step]
        guess = (turned[at:at + step] @ signs.T) / (np.sqrt(dims) * match)
        guess[part[:, None] == ids] = -np.inf
        first = np.argpartition(-guess, min(k, len(ids)) - 1, axis=1)[:, :k]
        for i in range(len(part)):
            worst = cosines(np.repeat(asked[at + i][None], first.shape[1], 0), vectors[first[i]]).min() \
                if len(ids) > k and np.isfinite(guess[i, first[i]]).all() else -np.inf
            near = np.flatnonzero((guess[i] + slack >= worst) & (guess[i] > -np.inf))
            score = cosines(asked[at + i][None], vectors[near])
            best = np.lexsort((ids[near], -score))[:k]
            out.append(pd.DataFrame({"query_id": part[i], "vec_id": ids[near[best]], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
                    k: int = 5, seed: int = 5, sigmas: float = 3.0, rows_per_block: int = 8192,
                    queries_per_block: int = 4096) -> DataFrame:
    """The k nearest other rows of every row for which ``is_query`` (a
    condition on ``key``) holds: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Rows without a usable vector take no part, and vectors of different
    lengths don't meet. Ties go to the smaller id; if there are fewer than k
    candidates, all are returned. Every query meets every row once, in blocks
    of bounded size dealt by a hash of the ids.
    """
    rows = usable(vectors, key, vector)
    queries = usable(vectors.where(is_query), key, vector)
    n_rows, n_queries = rows.count(), queries.count()
    row_blocks, query_blocks = -(-n_rows // rows_per_block) or 1, -(-n_queries // queries_per_block) or 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = (with_codes(rows, seed).withColumn("row_block", block(row_blocks))
            .withColumn("query_block", every(query_blocks)))
    queries = queries.withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))

    def search(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(r):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(q, r, k, seed, sigmas)

    keys = ("dims", "row_block", "query_block")
    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
