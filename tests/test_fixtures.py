"""Golden tests on small hand-made inputs, one per tricky rule: whitespace
and case in city names, review-weighted means, code-point ordering, header
copies, basket-size thresholds, the two-section itemset report."""
import glob
import json

from pyspark.sql import functions as F

from orchard.operators import baskets as B
from orchard.operators import itemsets as I
from orchard.operators.feed import current_reviews
from orchard.operators.ranking import count_by_key, top_k
from orchard.operators.ratings import cleaned_directory, rating_totals, weighted_group_mean
from orchard.plans.reviews import review_summary_of
from orchard.sources import sinks, tables

# Made-up reviews and businesses for the tests; ids and names are invented.
REVIEWS = [
    ("r1", "u1", "b1", 5.0, "2018-01-01 00:00:00"),
    ("r2", "u1", "b1", 4.0, "2018-12-31 23:59:59"),
    ("r3", "u2", "b1", 3.0, "2017-12-31 23:59:59"),
    ("r4", "u2", "b2", 1.0, "2019-01-01 00:00:00"),
    ("r5", "u10", "b2", None, "2018-06-15 12:00:00"),
    ("r6", "u10", "b3", 4.0, "2016-03-03 20:18:00"),
    ("r7", "u3", "b4", 4.0, "2016-04-04 08:00:00"),
    ("r8", "u4", "b5", 2.0, "2016-05-05 08:00:00"),
    ("r9", "u5", "b6", 2.0, "2016-06-06 08:00:00"),
    ("r10", "u6", "b9", 5.0, "2016-07-07 08:00:00"),
]
BUSINESSES = [
    {"business_id": "b1", "city": "Arden"},
    {"business_id": "b2", "city": " Arden\t"},
    {"business_id": "b3", "city": "Zell, North"},
    {"business_id": "b4", "city": "arden"},
    {"business_id": "b5", "city": "  "},
    {"business_id": "b6"},
    {"business_id": "b7", "city": "Quill"},
]


def _write_json_lines(path, rows):
    with open(path, "w") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")


def _fixture_tables(spark, tmp_out):
    reviews = [dict(review_id=i, user_id=u, business_id=b, stars=s, date=d,
                    loaded_at="2020-01-01T00:00:00Z") for i, u, b, s, d in REVIEWS]
    _write_json_lines(f"{tmp_out}/reviews.json", reviews)
    _write_json_lines(f"{tmp_out}/businesses.json", BUSINESSES)
    return (tables.read_reviews_json(spark, f"{tmp_out}/reviews.json"),
            tables.read_businesses_json(spark, f"{tmp_out}/businesses.json"))


def test_city_means_are_review_weighted_and_case_sensitive(spark, tmp_out):
    reviews, businesses = _fixture_tables(spark, tmp_out)
    cur = current_reviews(reviews, ["business_id", "stars"])
    means = weighted_group_mean(rating_totals(cur), cleaned_directory(businesses), "city")
    ranked = [(r.city, r.stars) for r in top_k(means, "stars", "city", 10).collect()]
    assert ranked == [("Zell, North", 4.0), ("arden", 4.0), ("Arden", 3.25)]


def test_summary_record_and_json_round_trip(spark, tmp_out):
    reviews, _ = _fixture_tables(spark, tmp_out)
    cur = current_reviews(reviews, ["user_id", "business_id", "date"])
    rec = review_summary_of(cur, 2018, 3)
    sinks.write_json_record(rec, f"{tmp_out}/summary")
    back = spark.read.json(f"{tmp_out}/summary").collect()[0]
    assert back.n_review == 10 and back.n_review_year == 3
    assert back.n_user == 7 and back.n_business == 7
    assert [(e["id"], e["count"]) for e in back.top_users] == [("u1", 2), ("u10", 2), ("u2", 2)]
    users = count_by_key(cur, "user_id")
    assert users.count() == 7


def _visits(spark):
    rows = [("a", "9"), ("a", "10"), ("a", "11"), ("b", "9"), ("b", "10"), ("b", "11"),
            ("user_id", "business_id"), ("c", "9"), ("c", "9"), ("c", "10"), ("d", "11"),
            ("d", "12")]
    return spark.createDataFrame(rows, "user_id string, business_id string")


def test_visit_report_with_fixed_chunks(spark):
    edges = B.visit_edges(_visits(spark), 1)
    chunk = F.when(F.col("basket_id").isin("a", "b"), 0).otherwise(1)
    cands = I.son_candidates(edges, 2, chunk)
    frequent = I.apriori(edges, 2)
    lines = [r.text for r in sinks.itemset_report_lines(cands, frequent, quote=True)
             .orderBy("section", "k", "sub").collect()]
    assert lines == [
        "Candidates:",
        "('10'), ('11'), ('12'), ('9')", "",
        "('10', '11'), ('10', '9'), ('11', '12'), ('11', '9')", "",
        "('10', '11', '9')", "",
        "Frequent Itemsets:",
        "('10'), ('11'), ('9')", "",
        "('10', '11'), ('10', '9'), ('11', '9')", "",
        "('10', '11', '9')", "",
    ]


def test_user_sets_supports(spark):
    baskets = B.visit_baskets(_visits(spark), 2)
    got = {tuple(r.itemset): r.support for r in I.fpgrowth(baskets, 2).collect()}
    assert got == {("a",): 3, ("b",): 3, ("c",): 2, ("d",): 2, ("a", "b"): 3, ("a", "c"): 2,
                   ("b", "c"): 2, ("a", "b", "c"): 2}
    edges = B.visit_edges(_visits(spark), 2)
    assert {tuple(r.itemset): r.support for r in I.apriori(edges, 2).collect()} == got


def _grocery(spark):
    products = [("d1", "c1", ["9", "10", "007"]), ("d1", "c2", ["9", "9", "10"]),
                ("d2", "c1", ["9", " 10 ", "7"]), ("d2", "c2", ["9", "10", "x1", "-7"]),
                ("d3", "c1", ["5", "5", "5"])]
    rows = [(d, c, "30-34", "Z1", "1", p, "1", "1", "1") for d, c, ps in products for p in ps]
    header = tuple(n.upper() for n in tables.GROCERY_SCHEMA.fieldNames())
    return spark.createDataFrame(rows + [header], tables.GROCERY_SCHEMA)


def test_product_report_and_basket_threshold(spark):
    baskets = B.kept_set_baskets(_grocery(spark), 2)
    assert sorted(r.basket_id for r in baskets.collect()) == ["d1-c1", "d1-c2", "d2-c1", "d3-c1"]
    frequent = I.apriori(B.kept_edges(_grocery(spark), 2), 2)
    same = {tuple(r.itemset): r.support for r in I.fpgrowth(baskets, 2).collect()}
    assert {tuple(r.itemset): r.support for r in frequent.collect()} == same
    lines = [r.text for r in sinks.itemset_report_lines(None, frequent, quote=False)
             .orderBy("section", "k", "sub").collect()]
    assert lines == ["Frequent Itemsets:", "(10), (7), (9)", "", "(7, 10), (7, 9), (9, 10)", "",
                     "(7, 9, 10)", ""]


def test_pairs_export_round_trip(spark, tmp_out):
    pairs = B.purchase_pairs(_grocery(spark))
    sinks.write_pairs_csv(pairs, f"{tmp_out}/pairs")
    back = sinks.read_pairs_export(spark, f"{tmp_out}/pairs")
    def key(r):
        return (r.basket_id, -1 if r.item is None else r.item)

    assert sorted(back.collect(), key=key) == sorted(pairs.collect(), key=key)
    with open(sorted(glob.glob(f"{tmp_out}/pairs/part-*.csv"))[0]) as f:
        assert f.readline().strip() == "DATE-CUSTOMER_ID,PRODUCT_ID"


def test_son_support_above_basket_count_is_empty(spark):
    baskets = B.visit_baskets(_visits(spark), 1)
    assert I.fpgrowth(baskets, 5).count() == 0
    assert I.apriori(B.visit_edges(_visits(spark), 1), 5).count() == 0


def test_pairs_export_keeps_text_exactly(spark, tmp_out):
    # made-up basket ids with padding, commas and quotes
    rows = [(" 1/2/2021-007 ", 5), ('1/2/2021-"x,y"', None), ("", 7)]
    pairs = spark.createDataFrame(rows, "basket_id string, item bigint")
    sinks.write_pairs_csv(pairs, f"{tmp_out}/p")
    back = sorted((r.basket_id, r.item) for r in sinks.read_pairs_export(spark, f"{tmp_out}/p").collect())
    assert back == sorted(rows)
