"""Streaming jobs over the review feed and the grocery lines.

Sources are Parquet folders read with ``readStream`` and a declared schema;
``max_files`` sets the micro-batch size, by default one that drains what is
there in at most 16 batches. Every job runs with an
``availableNow`` trigger by default (drain what is there, then stop) and
keeps its progress in a checkpoint folder, so running it again resumes where
it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.functions.columns import parse_review_time, utc_date
from orchard.operators.baskets import purchase_pairs
from orchard.operators.feed import latest_deliveries, one_delivery_each, valid_stars
from orchard.operators.ranking import rank_all, top_k_per_group
from orchard.operators.ratings import cleaned_directory
from orchard.plans.feed_table import REVIEW_TABLE_SCHEMA
from orchard.plans.reviews import review_summary_of, summary_counts, summary_record
from orchard.session import scratch_path, stored
from orchard.sources import sinks, tables
from orchard.streaming.state import VersionedState

DAY_MICROS = 86_400_000_000
#: Batches that drain a folder, at most. Each batch goes through the kept state
#: once, so their number must not grow with the files.
BACKLOG_BATCHES = 16


def feed_stream(spark: SparkSession, source_dir: str, name: str = "review_records",
                schema: T.StructType = tables.REVIEW_SCHEMA,
                max_files: int | None = None) -> DataFrame:
    """The Parquet files named ``name`` (or ``name``/part files) under
    ``source_dir`` as a stream with a declared schema, ``max_files`` to a batch
    or else as many as leave at most ``BACKLOG_BATCHES`` batches."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    files = spark.read.schema(schema).parquet(path).inputFiles()
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files or max(1, -(-len(files) // BACKLOG_BATCHES)))
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        # a single-file table: stream its folder, keeping only that file
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, trigger_once: bool = True) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    query.awaitTermination()


def _folders(spark, state_root, checkpoint, name):
    """The state's folder, and the stream's progress below it unless told
    otherwise, so that both are kept or lost together."""
    state_root = state_root or scratch_path(spark, f"{name}-state")
    return state_root, checkpoint or f"{state_root.rstrip('/')}/_progress"


def _batch_key(batch: DataFrame, state: VersionedState, batch_id: int) -> str:
    """A name for the batch that no other stream uses. A state holds what one
    stream has delivered; progress that starts anew would deliver it again."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if any(not known.startswith(f"{stream}-") for known in state.batches()):
        raise RuntimeError(f"{state.root} was filled by a stream with other progress; give its checkpoint or a new folder")
    return f"{stream}-{batch_id}"


# --- review table -------------------------------------------------------------

def review_feed_stream_ingest(spark: SparkSession, base_dir: str, state_root: str | None = None,
                              checkpoint: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Stream the feed into the deduplicated review table (latest delivery
    per review_id, deliveries counted) and return the table once drained."""
    state_root, checkpoint = _folders(spark, state_root, checkpoint, "ingest")
    state = VersionedState(spark, state_root, {"reviews": REVIEW_TABLE_SCHEMA}, {"reviews": latest_deliveries})

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(batch, state, batch_id)
        if state.applied(key):
            return
        state.commit(key, {"reviews": latest_deliveries(one_delivery_each(batch, tables.REVIEW_SCHEMA.fieldNames()))})

    _run(feed_stream(spark, base_dir, max_files=max_files), handle, checkpoint)
    return state.table("reviews")


# --- first arrivals -------------------------------------------------------------

FIRST_SCHEMA = T.StructType([T.StructField("review_id", T.StringType()),
                             T.StructField("loaded_at", T.TimestampType()),
                             T.StructField("k1", T.StringType()),
                             T.StructField("k2", T.DateType()),
                             T.StructField("counted", T.BooleanType())])


def _earliest(rows: DataFrame) -> DataFrame:
    """The first arrival of each review."""
    return rows.groupBy("review_id").agg(
        F.min_by(F.struct("loaded_at", "k1", "k2", "counted"), "loaded_at").alias("_f")).select("review_id", "_f.*")


def _first_arrival_deltas(batch: DataFrame, state: VersionedState, k1, k2, counted):
    """Compare a batch with the table of first arrivals and return
    (its new first arrivals, count deltas per (k1, k2)).

    A review's first arrival is its earliest delivery by ``loaded_at``, so
    the result does not depend on the order batches are processed in: when a
    batch brings an earlier delivery of a known review, the old arrival's
    contribution is taken back (-1) and the new one added (+1).
    """
    keyed = batch.select("review_id", "loaded_at", k1.alias("k1"), k2.alias("k2"),
                         F.coalesce(counted, F.lit(False)).alias("counted"))
    # written once, so that its size is known and a small batch doesn't make the known arrivals travel
    cand = stored(_earliest(keyed), "arrivals")
    old = state.table("first", among=cand.select("review_id")).select(
        "review_id", F.col("loaded_at").alias("old_at"), F.col("k1").alias("old_k1"),
        F.col("k2").alias("old_k2"), F.col("counted").alias("old_counted"))
    winners = stored(cand.join(old, "review_id", "left")
                     .where(F.col("old_at").isNull() | (F.col("loaded_at") < F.col("old_at"))), "arrivals")
    plus = winners.where("counted").select("k1", "k2", F.lit(1).cast("long").alias("n_review"))
    minus = winners.where(F.col("old_counted") == True)\
        .select(F.col("old_k1").alias("k1"), F.col("old_k2").alias("k2"),
                F.lit(-1).cast("long").alias("n_review"))
    return winners.select(*FIRST_SCHEMA.fieldNames()), plus.unionByName(minus)


DAILY_SCHEMA = T.StructType([T.StructField("business_id", T.StringType()),
                             T.StructField("day", T.DateType()),
                             T.StructField("n_review", T.LongType()),
                             T.StructField("closed", T.BooleanType())])
CLOCK_SCHEMA = T.StructType([T.StructField("max_loaded", T.TimestampType())])


def _summed_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("business_id", "day").agg(F.sum("n_review").alias("n_review"),
                                                  F.bool_or("closed").alias("closed"))


def stream_daily_business_counts(spark: SparkSession, base_dir: str, lateness_days: int = 7,
                                 state_root: str | None = None, checkpoint: str | None = None,
                                 max_files: int | None = None) -> DataFrame:
    """Reviews per (business, review day) from the stream, counting a review
    once (its first arrival), and only if it lands before the end of its day
    plus ``lateness_days``. A day is closed (final) once the feed's landing
    time passes that limit; closed days are flagged in the table."""
    state_root, checkpoint = _folders(spark, state_root, checkpoint, "daily")
    state = VersionedState(spark, state_root, {"first": FIRST_SCHEMA, "counts": DAILY_SCHEMA,
                                               "clock": CLOCK_SCHEMA},
                           {"first": _earliest, "counts": _summed_days})
    written = parse_review_time("date")
    day_end = F.unix_micros(written) - F.pmod(F.unix_micros(written), F.lit(DAY_MICROS)) \
        + DAY_MICROS
    counted = (written.isNotNull() & F.col("business_id").isNotNull()
               & (F.unix_micros("loaded_at") < day_end + lateness_days * DAY_MICROS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(batch, state, batch_id)
        if state.applied(key):
            return
        first, delta = _first_arrival_deltas(batch, state, F.col("business_id"), utc_date(written), counted)
        before = state.table("clock").agg(F.max(F.unix_micros("max_loaded"))).first()[0]
        landed = batch.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
        now = max((t for t in (before, landed) if t is not None), default=None)

        def closed(at: int | None):
            limit = F.lit(at).cast("long")
            return F.coalesce((F.unix_date("day").cast("long") + 1 + lateness_days) * DAY_MICROS <= limit, F.lit(False))

        counts = _summed_days(delta.select(F.col("k1").alias("business_id"), F.col("k2").alias("day"), "n_review")
                              .withColumn("closed", closed(now)))
        # each day is appended as closed once, when the clock passes its limit
        ended = (state.table("counts").where(closed(now) & ~closed(before))
                 .select("business_id", "day", F.lit(0).cast("long").alias("n_review"), F.lit(True).alias("closed")))
        clock = spark.range(1).select(F.timestamp_micros(F.lit(now).cast("long")).alias("max_loaded"))
        state.commit(key, {"first": first, "counts": counts.unionByName(ended), "clock": clock})

    _run(feed_stream(spark, base_dir, max_files=max_files), handle, checkpoint)
    return state.table("counts").where(F.col("n_review") != 0).select("business_id", "day", "n_review")


LOAD_DAY_SCHEMA = T.StructType([T.StructField("load_day", T.DateType()),
                                T.StructField("business_id", T.StringType()),
                                T.StructField("n_review", T.LongType())])


def _summed_load_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("load_day", "business_id").agg(F.sum("n_review").alias("n_review")).where(F.col("n_review") != 0)


def stream_trending_businesses(spark: SparkSession, base_dir: str, k: int = 5,
                               state_root: str | None = None, checkpoint: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Per UTC landing day, the ``k`` businesses receiving the most new
    reviews (first arrivals with a business id)."""
    state_root, checkpoint = _folders(spark, state_root, checkpoint, "trending")
    state = VersionedState(spark, state_root, {"first": FIRST_SCHEMA, "counts": LOAD_DAY_SCHEMA},
                           {"first": _earliest, "counts": _summed_load_days})

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(batch, state, batch_id)
        if state.applied(key):
            return
        first, delta = _first_arrival_deltas(batch, state, F.col("business_id"),
                                             utc_date("loaded_at"),
                                             F.col("business_id").isNotNull())
        delta = delta.select(F.col("k2").alias("load_day"), F.col("k1").alias("business_id"),
                             "n_review")
        state.commit(key, {"first": first, "counts": _summed_load_days(delta)})

    _run(feed_stream(spark, base_dir, max_files=max_files), handle, checkpoint)
    return top_k_per_group(state.table("counts"), "load_day", "n_review", "business_id", k)\
        .select("load_day", "rank", "business_id", "n_review")


LATE_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()),
                            T.StructField("n_rows", T.LongType()),
                            T.StructField("n_late", T.LongType())])


def _summed_years(rows: DataFrame) -> DataFrame:
    return rows.groupBy("year").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late"))


def stream_late_review_counts(spark: SparkSession, base_dir: str,
                              checkpoint: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Running count per review year of rows with a well-formed date, and of
    those landing more than 24 hours after it (every row, repeats included).

    Each batch adds its counts per year to a small table beside the
    checkpoint, where later runs without new rows find it.
    """
    checkpoint = checkpoint or scratch_path(spark, "late-checkpoint")
    state = VersionedState(spark, f"{checkpoint.rstrip('/')}-counts", {"years": LATE_SCHEMA}, {"years": _summed_years})
    written = parse_review_time("date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(batch, state, batch_id)
        if state.applied(key):
            return
        late = F.unix_micros("loaded_at") - F.unix_micros(written) > DAY_MICROS
        rows = batch.where(written.isNotNull()).select(
            F.substring("date", 1, 4).cast("int").alias("year"), F.lit(1).cast("long").alias("n_rows"),
            F.coalesce(late, F.lit(False)).cast("long").alias("n_late"))
        state.commit(key, {"years": _summed_years(rows)})

    _run(feed_stream(spark, base_dir, max_files=max_files), handle, checkpoint)
    return state.table("years")


# --- derived from the review table ----------------------------------------------

def _slim_schema(columns: list[str]) -> T.StructType:
    """The review table's schema restricted to ``columns`` (plus the
    delivery count): derived jobs keep only what they read, so long review
    texts never enter their state."""
    keep = set(columns) | {"review_id", "loaded_at", "n_deliveries"}
    return T.StructType([f for f in REVIEW_TABLE_SCHEMA.fields if f.name in keep])


CITY_COLUMNS = ["business_id", "stars"]
SUMMARY_COLUMNS = ["user_id", "business_id", "date"]

TOTALS_SCHEMA = T.StructType([T.StructField("business_id", T.StringType()),
                              T.StructField("total", T.DoubleType()),
                              T.StructField("n", T.LongType())])


def _changed_versions(state: VersionedState, batch: DataFrame):
    """Compare a batch with the review table and return (its own rows for the
    table, old rows of the touched ids, new rows of the touched ids)."""
    columns = [c for c in state.schemas["reviews"].fieldNames() if c != "n_deliveries"]
    # written once, so that its size is known and a small batch doesn't make the table travel
    fresh = stored(latest_deliveries(one_delivery_each(batch, columns)), "deliveries")
    old = stored(state.table("reviews", among=fresh.select("review_id")), "deliveries")
    return fresh, old, latest_deliveries(old.unionByName(fresh))


def _summed_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("business_id").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def stream_city_ratings(spark: SparkSession, base_dir: str, state_root: str | None = None,
                        checkpoint: str | None = None, max_files: int | None = None,
                        out_dir: str | None = None,
                        directory_dir: str | None = None) -> DataFrame:
    """A city ranking kept current by the review stream (the business
    directory is read from ``directory_dir``, by default the feed's folder).

    Each batch merges into the review table, turns the replaced and the new
    versions of the touched reviews into per-business deltas of (stars sum,
    count), adds them to a per-business totals table and publishes the
    ranking computed from those totals and the directory.
    """
    state_root, checkpoint = _folders(spark, state_root, checkpoint, "city")
    slim = _slim_schema(CITY_COLUMNS)
    state = VersionedState(spark, state_root, {"reviews": slim, "totals": TOTALS_SCHEMA},
                           {"reviews": latest_deliveries, "totals": _summed_totals})
    cities = cleaned_directory(tables.businesses(spark, directory_dir or base_dir), "city")

    def ranking(totals: DataFrame) -> DataFrame:
        means = (totals.where(F.col("n") != 0).join(cities, "business_id")
                 .groupBy("city").agg((F.sum("total") / F.sum("n")).alias("stars")))
        return rank_all(means, "stars", "city").select("rank", "city", "stars")

    def contribution(rows: DataFrame, sign: int) -> DataFrame:
        return (rows.where(valid_stars())
                .groupBy("business_id")
                .agg((F.sum("stars") * sign).alias("total"), (F.count(F.lit(1)) * sign).alias("n")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(batch, state, batch_id)
        if state.applied(key):
            return
        fresh, old, new = _changed_versions(state, batch)
        delta = contribution(new, 1).unionByName(contribution(old, -1))
        state.commit(key, {"reviews": fresh, "totals": _summed_totals(delta)})
        sinks.write_ranked_csv(ranking(state.table("totals")), f"{out_dir or state_root}/city_ratings_live",
                               ["city", "stars"])

    _run(feed_stream(spark, base_dir, max_files=max_files), handle, checkpoint)
    return ranking(state.table("totals"))


COUNTS_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()),
                              T.StructField("business_id", T.StringType()),
                              T.StructField("gid", T.IntegerType()),
                              T.StructField("year", T.IntegerType()),
                              T.StructField("n", T.LongType()),
                              T.StructField("n_year", T.LongType())])


def _summed_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "business_id", "gid", "year").agg(F.sum("n").alias("n"), F.sum("n_year").alias("n_year"))


def stream_review_summary(spark: SparkSession, base_dir: str, year: int = 2018, k: int = 10,
                          state_root: str | None = None, checkpoint: str | None = None,
                          max_files: int | None = None, out_dir: str | None = None) -> DataFrame:
    """The review summary record kept current by the stream; the JSON report
    is rewritten after every batch.

    The reviews that a batch touches change the counts per user and business,
    and the report comes from these counts. If the kept counts are for another
    ``year``, it comes from the whole review table.
    """
    state_root, checkpoint = _folders(spark, state_root, checkpoint, "summary")
    slim = _slim_schema(SUMMARY_COLUMNS)
    state = VersionedState(spark, state_root, {"reviews": slim, "counts": COUNTS_SCHEMA},
                           {"reviews": latest_deliveries, "counts": _summed_counts})
    one_year = state.table("counts").where(F.col("year") != year).isEmpty()

    def record() -> DataFrame:
        if one_year:
            return summary_record(state.table("counts").where(F.col("n") != 0), k)
        return review_summary_of(state.table("reviews"), year, k)

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(batch, state, batch_id)
        if state.applied(key):
            return
        fresh, old, new = _changed_versions(state, batch)
        gone = summary_counts(old, year).withColumns({"n": -F.col("n"), "n_year": -F.col("n_year")})
        delta = summary_counts(new, year).unionByName(gone).withColumn("year", F.lit(year))
        state.commit(key, {"reviews": fresh, "counts": _summed_counts(delta)})
        sinks.write_json_record(record(), f"{out_dir or state_root}/review_summary_live")

    _run(feed_stream(spark, base_dir, max_files=max_files), handle, checkpoint)
    return record()


# --- grocery baskets -------------------------------------------------------------

BASKET_SCHEMA = T.StructType([T.StructField("basket_id", T.StringType()),
                              T.StructField("items", T.ArrayType(T.LongType())),
                              T.StructField("n_lines", T.IntegerType()),
                              T.StructField("n_distinct", T.IntegerType())])


def _joined_baskets(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("basket_id").agg(F.array_sort(F.flatten(F.collect_list("items"))).alias("items"))
            .select("basket_id", "items", F.size("items").alias("n_lines"),
                    F.size(F.array_distinct("items")).alias("n_distinct")))


def stream_grocery_baskets(spark: SparkSession, base_dir: str, state_root: str | None = None,
                           checkpoint: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Daily customer baskets built from grocery lines arriving as a stream.

    Each batch's valid lines are grouped per basket and folded into the
    basket table by basket id (items concatenated, then re-sorted), so any
    cut of the stream into batches gives the same baskets.
    """
    state_root, checkpoint = _folders(spark, state_root, checkpoint, "baskets")
    state = VersionedState(spark, state_root, {"baskets": BASKET_SCHEMA}, {"baskets": _joined_baskets})

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(batch, state, batch_id)
        if state.applied(key):
            return
        pairs = purchase_pairs(batch).where(F.col("item").isNotNull())
        fresh = pairs.groupBy("basket_id").agg(F.collect_list("item").alias("items"))
        state.commit(key, {"baskets": _joined_baskets(fresh)})

    stream = feed_stream(spark, base_dir, name="grocery_lines", schema=tables.GROCERY_SCHEMA,
                         max_files=max_files)
    _run(stream, handle, checkpoint)
    return state.table("baskets")
