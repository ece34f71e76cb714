"""The review table: the feed merged by review_id, keeping each review's
latest delivery and counting its deliveries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.operators.feed import merge_deliveries
from orchard.session import scratch_path
from orchard.sources import tables
from orchard.streaming.state import VersionedState

REVIEW_TABLE_SCHEMA = T.StructType(
    list(tables.REVIEW_SCHEMA.fields) + [T.StructField("n_deliveries", T.LongType())])


DELIVERY_SCHEMA = T.StructType([T.StructField("review_id", T.StringType()),
                                T.StructField("loaded_at", T.TimestampType()),
                                T.StructField("n_copies", T.LongType())])


def review_table_state(spark: SparkSession, root: str) -> VersionedState:
    return VersionedState(spark, root, {"reviews": REVIEW_TABLE_SCHEMA, "deliveries": DELIVERY_SCHEMA})


def upsert_load(state: VersionedState, load: DataFrame, load_id: str) -> bool:
    """Merge one load into the review table unless a load with this id was
    applied before. Returns whether anything was written.

    Deliveries are known by review and landing time, so a load that overlaps
    earlier ones counts nothing twice. A load must hold all copies that landed
    at the same time.
    """
    if state.applied(load_id):
        return False
    load = load.select(*tables.REVIEW_SCHEMA.fieldNames())
    deliveries = (load.groupBy("review_id", "loaded_at").agg(F.count(F.lit(1)).alias("n_copies"))
                  .unionByName(state.table("deliveries"))
                  .groupBy("review_id", "loaded_at").agg(F.max("n_copies").alias("n_copies")))
    counts = deliveries.groupBy("review_id").agg(F.sum("n_copies").alias("n_deliveries"))
    merged = merge_deliveries(state.table("reviews"), load).drop("n_deliveries").join(counts, "review_id")
    state.commit(load_id, {"reviews": merged, "deliveries": deliveries})
    return True


def load_cuts(feed: DataFrame, n_loads: int) -> list:
    """Landing-time cut points splitting the feed into ``n_loads`` loads of
    similar size (approximate quantiles of loaded_at)."""
    if n_loads <= 1:
        return []
    secs = feed.select(F.unix_micros("loaded_at").alias("t"))
    return secs.approxQuantile("t", [i / n_loads for i in range(1, n_loads)], 0.001)


def landing_loads(feed: DataFrame, n_loads: int) -> list[tuple[str, DataFrame]]:
    """The feed in ``n_loads`` named loads by landing time."""
    bounds = [None, *map(int, load_cuts(feed, n_loads)), None]
    t, loads = F.unix_micros("loaded_at"), []
    for low, high in zip(bounds, bounds[1:]):
        inside = F.lit(True) if low is None else t > low
        loads.append((f"landed-{low}-{high}-{uuid.uuid4().hex[:8]}", feed.where(inside if high is None else inside & (t <= high))))
    return loads


def review_feed_upsert(spark: SparkSession, base_dir: str, n_loads: int = 3,
                       table_root: str | None = None) -> DataFrame:
    """Deliver the feed in ``n_loads`` landing-time loads and merge each into a
    persistent review table; returns the final table. Running it again on a
    kept table adds only what has landed since, and any load order gives the
    same table."""
    state = review_table_state(spark, table_root or scratch_path(spark, "review-table"))
    for name, load in landing_loads(tables.reviews(spark, base_dir), n_loads):
        upsert_load(state, load, name)
    return state.table("reviews")
