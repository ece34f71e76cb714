"""The edit history of reviews, kept in a persistent table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.operators.history import versions
from orchard.plans.feed_table import landing_loads
from orchard.session import scratch_path, stored
from orchard.sources import tables
from orchard.streaming.state import VersionedState

HISTORY_SCHEMA = T.StructType(
    [T.StructField("review_id", T.StringType()), T.StructField("version", T.IntegerType())]
    + [f for f in tables.REVIEW_SCHEMA.fields if f.name not in ("review_id", "loaded_at")]
    + [T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())])


def history_state(spark: SparkSession, root: str) -> VersionedState:
    return VersionedState(spark, root, {"deliveries": tables.REVIEW_SCHEMA, "history": HISTORY_SCHEMA})


def add_to_history(state: VersionedState, load: DataFrame, load_id: str) -> bool:
    """Bring the history up to date with a load. Deliveries are known by review
    and landing time, so a load may overlap earlier ones, come late or come
    twice. Only reviews with new deliveries get new versions. Returns whether
    anything was new."""
    known = state.table("deliveries")
    fresh = stored(load.select(*tables.REVIEW_SCHEMA.fieldNames()).dropDuplicates(["review_id", "loaded_at"])
                   .join(known.select("review_id", "loaded_at"), ["review_id", "loaded_at"], "left_anti")
                   .select(*tables.REVIEW_SCHEMA.fieldNames()), "new-deliveries")
    if fresh.isEmpty():
        return False
    # often few reviews come again: the joins below then move no other rows
    again = stored(known.select("review_id").join(fresh, "review_id", "left_semi").distinct(), "reviews-again")
    changed = known.join(again, "review_id", "left_semi").unionByName(fresh.where(F.col("review_id").isNotNull()))
    deliveries = known.unionByName(fresh)
    history = (state.table("history").join(again, "review_id", "left_anti")
               .unionByName(versions(changed, "review_id", "loaded_at")))
    state.commit(load_id, {"deliveries": deliveries, "history": history})
    return True


def review_version_history(spark: SparkSession, base_dir: str, n_loads: int = 3,
                           table_root: str | None = None) -> DataFrame:
    """Every version of every review, with the time span in which it was
    current. The feed is applied in ``n_loads`` loads by landing time to the
    history under ``table_root``; running it again adds only what is new."""
    state = history_state(spark, table_root or scratch_path(spark, "review-history"))
    for name, load in landing_loads(tables.reviews(spark, base_dir), n_loads):
        add_to_history(state, load, name)
    return state.table("history")
