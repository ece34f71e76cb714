"""Centroid clustering of vectors in exact whole numbers, split by dimension.

Vectors are cut into blocks of columns. A task that holds a block of some
vectors knows only the same columns of the centroids: it computes its part of
the squared distances, the parts of a vector's blocks are added up, and the
nearest centroid goes back to the blocks, which average their own columns. So
neither vectors nor centroids have to fit a task whole, and a vector's columns
are dealt to tasks once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import stored

#: Scaled components are held within this, so that squared distances of up to
#: 64 components fit a long.
_LARGEST = 1 << 27


def scaled_vectors(vectors: DataFrame, key: str, vector: str, dims: int, scale: int) -> DataFrame:
    """``id`` and ``cells``, floor(scale * x) of every component, of the rows
    with exactly ``dims`` components, none null or non-finite."""
    v = F.col(vector).cast("array<double>")
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    cell = lambda x: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), F.floor(x * scale))).cast("int")
    return (vectors.select(F.col(key).alias("id"), v.alias("v"))
            .where(F.col("id").isNotNull() & (F.size("v") == dims) & fine)
            .select("id", F.transform("v", cell).alias("cells")))


def _column_blocks(rows: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """One row for each block of columns of each batch of vectors."""
    task = TaskContext.get().partitionId() << 32
    for batch in rows:
        if not len(batch):
            continue
        cells = np.stack(batch["cells"]).astype(np.int32)
        blocks = [cells[:, at:at + width] for at in range(0, cells.shape[1], width)]
        yield pd.DataFrame({"chunk": task, "block": range(len(blocks)), "cells": [b.tobytes() for b in blocks],
                            "ids": [batch["id"].tolist()] + [None] * (len(blocks) - 1)})
        task += 1


def _distances(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of rows to centroids, exactly."""
    out = np.empty((len(cells), len(centroids)), np.int64)
    for i, centroid in enumerate(centroids):
        apart = cells - centroid
        out[:, i] = (apart * apart).sum(1)
    return out


def _nearest(blocks: RDD, centroids: dict[int, np.ndarray], parts: int) -> RDD:
    """(chunk, (cluster, distance)) of whole vectors; ties go to the smaller
    cluster."""

    def partial(row):
        (chunk, block), cells = row
        return chunk, _distances(cells, centroids[block])

    def best(total: np.ndarray):
        cluster = total.argmin(1)
        return cluster.astype(np.int32), total[np.arange(len(total)), cluster]

    return blocks.map(partial).reduceByKey(np.add, parts).mapValues(best)


def _moved(blocks: RDD, nearest: RDD, centroids: dict[int, np.ndarray], parts: int) -> dict[int, np.ndarray]:
    """Each block's columns of the centroids after every non-empty cluster
    moved to the floor of its mean."""
    which = list(centroids)
    told = nearest.flatMap(lambda row: [((row[0], block), row[1][0]) for block in which]).partitionBy(parts)

    def sums(row):
        (_, block), (cells, cluster) = row
        total = np.zeros((len(centroids[block]), cells.shape[1] + 1), np.int64)  # the last column counts
        for i in np.unique(cluster):
            mine = cells[cluster == i]
            total[i, :-1], total[i, -1] = mine.sum(0), len(mine)
        return block, total

    def mean(row):
        block, total = row
        count = total[:, -1:]
        return block, np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids[block])

    return blocks.join(told, parts).map(sums).reduceByKey(np.add, len(which)).map(mean).collectAsMap()


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", dims: int = 64, k: int = 8,
                    rounds: int = 10, scale: int = 1024, seed: int = 3, width: int = 32,
                    rows_per_task: int = 1 << 18) -> DataFrame:
    """``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid_sha256`` of every usable vector after ``rounds``
    rounds of Lloyd's algorithm.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<key>``; fewer than k vectors make fewer clusters. Vectors that
    are null, of another length or hold a null or non-finite component have no
    row, and neither have rows without a key. Repeated rows count as often as they occur. Scaled components beyond
    2**27 count as 2**27. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    kept = scaled_vectors(vectors, key, vector, dims, scale)
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.select(named.alias("hash"), "cells").orderBy(F.col("hash").asc_nulls_last(), "cells").limit(k).collect()
    chunk = f"chunk long, block int, cells binary, ids array<{kept.schema['id'].dataType.simpleString()}>"
    table = stored(kept.mapInPandas(lambda rows: _column_blocks(rows, width), chunk), "column-blocks")

    whole = np.array([row["cells"] for row in first], np.int64).reshape(len(first), dims)
    centroids = {i: whole[:, at:at + width] for i, at in enumerate(range(0, dims, width))}
    size = table.where("block = 0").agg(F.sum(F.length("cells"))).first()[0] or 0
    parts = len(centroids) * (1 + size // (4 * min(width, dims) * rows_per_task))

    def cells(row) -> tuple:
        columns = min(width, dims - row["block"] * width)
        return (row["chunk"], row["block"]), np.frombuffer(row["cells"], np.int32).reshape(-1, columns).astype(np.int64)

    blocks = table.select("chunk", "block", "cells").rdd.map(cells).partitionBy(parts)
    for _ in range(rounds if first else 0):
        centroids = _moved(blocks, _nearest(blocks, centroids, parts), centroids, parts)

    rows = _nearest(blocks, centroids, parts).map(lambda row: (row[0], row[1][0].tolist(), row[1][1].tolist())) \
        if first else spark.sparkContext.emptyRDD()
    found = spark.createDataFrame(rows, "chunk long, cluster array<int>, distance array<long>", verifySchema=False)
    placed = stored(table.where("block = 0").join(found, "chunk")
                    .select(F.explode(F.arrays_zip("ids", "cluster", "distance")).alias("row"))
                    .select(F.col("row.ids").alias("id"), "row.cluster", "row.distance"), "clusters")

    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())  # k rows at most
    final = np.concatenate([centroids[i] for i in sorted(centroids)], axis=1)
    facts = [(i, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, final[i])).encode()).hexdigest())
             for i, total in inertia.items()]
    clusters = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (placed.join(F.broadcast(clusters), "cluster")
            .select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
