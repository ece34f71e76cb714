"""Jobs that write reports or tables: what they write reads back as the
result they return."""
import glob
import json

from pyspark.sql import functions as F

from orchard.plans import layout, mining, reviews
from tests.compare import normalized
from tests.conftest import data_root


def _base():
    return f"{data_root()}/sf0.01"


def test_city_ratings_csv_and_top_json(spark, tmp_out):
    ranked = reviews.city_ratings(spark, _base(), out_dir=tmp_out)
    rows = ranked.orderBy("rank").collect()
    back = spark.read.option("header", True).schema("city string, stars double")\
        .csv(f"{tmp_out}/city_ratings_csv")
    lines = []
    for path in sorted(glob.glob(f"{tmp_out}/city_ratings_csv/part-*.csv")):
        with open(path) as f:
            lines += f.read().splitlines()[1:]
    assert len(lines) == len(rows)
    assert normalized(back.collect()) == normalized([(r.city, r.stars) for r in rows])
    top = json.loads(open(glob.glob(f"{tmp_out}/city_ratings_top/part-*")[0]).readline())
    assert [c["city"] for c in top["top_cities"]] == [r.city for r in rows[:10]]


def test_summary_json_matches_record(spark, tmp_out):
    rec = reviews.review_summary(spark, _base(), out_dir=tmp_out).collect()[0]
    back = json.loads(open(glob.glob(f"{tmp_out}/review_summary/part-*")[0]).readline())
    assert back["n_review"] == rec.n_review and back["n_user"] == rec.n_user
    assert [(e["id"], e["count"]) for e in back["top_businesses"]] == \
        [(e["id"], e["count"]) for e in rec.top_businesses]


def test_partition_report_json_and_top_lists(spark, tmp_out):
    report = layout.business_partition_report(spark, _base(), n=7, out_dir=tmp_out)
    per_layout = {r.layout: r for r in report.groupBy("layout")
                  .agg(F.sum("n_items").alias("items"), F.max("n_partition").alias("np")).collect()}
    distinct = reviews.reviews_per_business(spark, _base()).count()
    assert per_layout["customized"].items == distinct == per_layout["default"].items
    assert per_layout["customized"].np == 7
    summary = reviews.review_summary(spark, _base()).collect()[0]
    expect = [(e["id"], e["count"]) for e in summary.top_businesses]
    written = [json.loads(line) for path in glob.glob(f"{tmp_out}/business_partition_report/part-*")
               for line in open(path)]
    assert {w["layout"] for w in written} == {"default", "customized"}
    for w in written:
        assert [(e["id"], e["count"]) for e in w["top_businesses"]] == expect
        assert sum(w["n_items"]) == distinct


def test_itemset_report_files(spark, tmp_out):
    freq = mining.frequent_business_sets(spark, _base(), out_dir=tmp_out)
    text = open(glob.glob(f"{tmp_out}/frequent_business_sets/part-*")[0]).read().splitlines()
    assert text[0] == "Candidates:"
    frequent_at = text.index("Frequent Itemsets:")
    k_max = max(r.k for r in freq.collect())
    assert len(text) - frequent_at - 1 == 2 * k_max
    singles = text[frequent_at + 1].split(", ")
    assert singles == sorted(singles)
    assert len(singles) == freq.where("k = 1").count()
    products = mining.frequent_product_sets(spark, _base(), out_dir=tmp_out)
    assert glob.glob(f"{tmp_out}/daily_purchase_pairs/part-*.csv")
    assert products.count() == mining.frequent_product_sets(spark, _base()).count()
