"""Streaming jobs: one drained run matches the reference SQL over the whole
table, and a run stopped half way and resumed gives the same result."""
import glob
import os
import shutil
import tempfile

import pytest

from orchard.plans import reference_sql
from orchard.streaming import jobs as J
from tests.compare import assert_same, normalized
from tests.conftest import data_root

REVIEW_JOBS = [J.review_feed_stream_ingest, J.stream_daily_business_counts,
               J.stream_trending_businesses, J.stream_late_review_counts,
               J.stream_city_ratings, J.stream_review_summary]


def _split_source(spark, base, name, order, parts):
    """Write a table as several files in landing order, in a fresh folder."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    (spark.read.parquet(f"{base}/{name}.parquet").repartitionByRange(parts, order)
     .sortWithinPartitions(order).write.parquet(f"{src}/{name}.parquet"))
    return src, sorted(glob.glob(f"{src}/{name}.parquet/part-*.parquet"))


def _resume_case(spark, job, name, order):
    base = f"{data_root()}/sf0.01"
    _, files = _split_source(spark, base, name, order, 4)
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{feed}/{name}.parquet")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    kwargs = {"checkpoint": f"{ckpt}/c"}
    if "state_root" in job.__code__.co_varnames:
        kwargs["state_root"] = f"{state}/s"
    if "directory_dir" in job.__code__.co_varnames:
        kwargs["directory_dir"] = base
    for f in files[:2]:
        shutil.copy(f, f"{feed}/{name}.parquet/")
    job(spark, feed, **kwargs).collect()
    for f in files[2:]:
        shutil.copy(f, f"{feed}/{name}.parquet/")
    resumed = job(spark, feed, **kwargs)
    # a third run with nothing new must change nothing
    again = job(spark, feed, **kwargs)
    return base, resumed, again


def test_replayed_batch_is_skipped(spark):
    """A batch id already in the commit log is not applied twice."""
    from orchard.plans.feed_table import review_table_state, upsert_load
    base = f"{data_root()}/sf0.01"
    state = review_table_state(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t")
    feed = spark.read.parquet(f"{base}/review_records.parquet")
    assert upsert_load(state, feed, "batch-0")
    assert not upsert_load(state, feed, "batch-0")
    assert_same(state.table("reviews"), base, reference_sql("review_feed_upsert"))


def test_upsert_loads_in_any_order_and_twice(spark):
    from pyspark.sql import functions as F

    from orchard.plans.feed_table import review_table_state, upsert_load
    base = f"{data_root()}/sf0.01"
    feed = spark.read.parquet(f"{base}/review_records.parquet")
    year = F.year("loaded_at")
    loads = {"a": feed.where(year < 2015), "b": feed.where((year >= 2015) & (year < 2019)),
             "c": feed.where(year >= 2019)}
    results = []
    for order in (["a", "b", "c"], ["c", "a", "b", "a"]):
        state = review_table_state(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t")
        for name in order:
            upsert_load(state, loads[name], f"load-{name}")
        results.append(normalized(state.table("reviews").collect()))
    assert results[0] == results[1]
    assert_same(state.table("reviews"), base, reference_sql("review_feed_upsert"))


def test_kept_state_knows_its_stream(spark):
    """A state keeps its own progress, and refuses a stream that starts anew."""
    feed = f"{data_root()}/sf0.001"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/s"
    first = normalized(J.review_feed_stream_ingest(spark, feed, state_root=root).collect())
    assert normalized(J.review_feed_stream_ingest(spark, feed, state_root=root).collect()) == first
    with pytest.raises(Exception, match="other progress"):
        J.review_feed_stream_ingest(spark, feed, state_root=root, checkpoint=root + "-new")


def test_late_counts_stay_when_nothing_is_new(spark):
    feed, progress = f"{data_root()}/sf0.001", tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/c"
    first = normalized(J.stream_late_review_counts(spark, feed, checkpoint=progress).collect())
    assert first and normalized(J.stream_late_review_counts(spark, feed, checkpoint=progress).collect()) == first


def test_parts_of_a_state_add_up(spark, monkeypatch):
    from pyspark.sql import functions as F

    from orchard.streaming import state as ST
    monkeypatch.setattr(ST, "FAN", 2)
    summed = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    schema = J.T.StructType([J.T.StructField("k", J.T.StringType()), J.T.StructField("n", J.T.LongType())])
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/s"
    state = ST.VersionedState(spark, root, {"sums": schema}, {"sums": summed})
    for i in range(7):
        state.commit(f"b{i}", {"sums": spark.createDataFrame([("all", 1), (f"k{i}", 5)], schema)})
    again = ST.VersionedState(spark, root, {"sums": schema}, {"sums": summed})
    for version in (3, 4, 7):
        want = {"all": version} | {f"k{i}": 5 for i in range(version)}
        assert {r.k: r.n for r in again.table("sums", version).collect()} == want
    one = again.table("sums", among=spark.createDataFrame([("all",)], "k string"))
    assert [tuple(r) for r in one.collect()] == [("all", 7)]


def _feed_of_new_reviews(spark, files=5, rows=20):
    """Files of made-up reviews, no two alike."""
    from orchard.sources.tables import REVIEW_SCHEMA
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(files * rows, numPartitions=files).selectExpr(
        "string(id) review_id", "'u' user_id", "string(id % 3) business_id", "4D stars", "0L useful", "0L funny", "0L cool",
        "'fine' text", "'2020-01-01 10:00:00' date", "timestamp'2020-01-01 12:00:00' loaded_at",
    ).select(*REVIEW_SCHEMA.fieldNames()).write.parquet(f"{feed}/review_records.parquet")
    return feed, files * rows


@pytest.mark.parametrize("job, table", [
    (J.review_feed_stream_ingest, "reviews"),
    (J.stream_daily_business_counts, "first"),
    (J.stream_trending_businesses, "first"),
    (J.stream_review_summary, "reviews"),
    (J.stream_city_ratings, "reviews"),
])
def test_a_batch_writes_only_its_own_reviews(spark, job, table):
    feed, n = _feed_of_new_reviews(spark)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/s"
    kwargs = {"directory_dir": f"{data_root()}/sf0.001"} if "directory_dir" in job.__code__.co_varnames else {}
    job(spark, feed, state_root=root, **kwargs).collect()
    written = glob.glob(f"{root}/v*/{table}*")
    assert len(written) == 5 and sum(spark.read.parquet(p).count() for p in written) == n


def test_late_counts_add_a_row_for_each_batch(spark):
    feed, n = _feed_of_new_reviews(spark)
    progress = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/c"
    assert [tuple(r) for r in J.stream_late_review_counts(spark, feed, checkpoint=progress).collect()] == [(2020, n, 0)]
    assert [spark.read.parquet(p).count() for p in glob.glob(f"{progress}-counts/v*/years-0")] == [1] * 5


def _feed_of_new_lines(spark):
    """Files of made-up grocery lines, each with customers of its own."""
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(60, numPartitions=5).selectExpr(
        "'1/5/2021' transaction_dt", "lpad(id, 8, '0') customer_id", "'30-34' age_group", "'Z110' pin_code", "'100101' product_subclass",
        "'4710000000017' product_id", "'1' amount", "'5' asset", "'6' sales_price").write.parquet(f"{feed}/grocery_lines.parquet")
    return feed


def test_a_batch_writes_only_its_own_baskets(spark):
    feed, root = _feed_of_new_lines(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert J.stream_grocery_baskets(spark, feed, state_root=f"{root}/s").count() == 60
    assert sum(spark.read.parquet(p).count() for p in glob.glob(f"{root}/s/v*/baskets*")) == 60


@pytest.mark.parametrize("job", [
    J.stream_daily_business_counts,
    J.review_feed_stream_ingest,
    J.stream_trending_businesses,
    J.stream_review_summary,
    J.stream_city_ratings,
    J.stream_late_review_counts,
    J.stream_grocery_baskets,
], ids=lambda j: j.__name__)
def test_many_files_take_few_batches(spark, monkeypatch, job):
    """Batches that go through the kept state don't grow in number with the files."""
    monkeypatch.setattr(J, "BACKLOG_BATCHES", 2)
    feed = _feed_of_new_lines(spark) if job is J.stream_grocery_baskets else _feed_of_new_reviews(spark)[0]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/s"
    kwargs = {"directory_dir": f"{data_root()}/sf0.001"} if "directory_dir" in job.__code__.co_varnames else {}
    if job is J.stream_late_review_counts:
        job(spark, feed, checkpoint=root)
        root += "-counts"
    else:
        job(spark, feed, state_root=root, **kwargs)
    assert len(glob.glob(f"{root}/v*")) == 2
