"""Monthly trends, text kinds and cross-selling against plain versions. The
reviews are made up for the tests."""
import datetime as dt
import tempfile
import unicodedata
from collections import defaultdict

import pytest

from orchard.operators.baskets import customer_products
from orchard.plans import mining, profiles
from orchard.sources import tables
from tests.conftest import data_root


def _reviews(spark, rows):
    """A folder with reviews of (business_id, stars, date, text)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    full = [(f"r{i}", "u", b, s, 0, 0, 0, text, date, dt.datetime(2022, 1, 1)) for i, (b, s, date, text) in enumerate(rows)]
    spark.createDataFrame(full, tables.REVIEW_SCHEMA).write.parquet(f"{folder}/review_records.parquet")
    return folder


def test_trend_counts_calendar_months(spark):
    day = "-05 10:00:00"
    rows = [("a", 5.0, "2020-01" + day, ""), ("a", 1.0, "2020-12" + day, ""), ("a", 2.0, "2020-12" + day, ""),
            ("a", 4.0, "2021-01" + day, ""), ("a", 3.0, "2023-06" + day, ""), ("b", 3.0, "2020-12" + day, ""),
            ("a", 0.0, "2020-12" + day, ""), ("a", None, "2020-12" + day, ""), (None, 3.0, "2020-12" + day, ""), ("a", 3.0, "2020-12-05", "")]
    found = {(r.business_id, r.month): tuple(r)[2:] for r in profiles.business_rating_trend(spark, _reviews(spark, rows)).collect()}
    assert found == {("a", "2020-01"): (1, 5.0, 1, 5.0), ("a", "2020-12"): (2, 1.5, 3, 8 / 3), ("a", "2021-01"): (1, 4.0, 3, 7 / 3),
                     ("a", "2023-06"): (1, 3.0, 1, 3.0), ("b", "2020-12"): (1, 3.0, 1, 3.0)}


@pytest.mark.parametrize("text, kinds", [
    ("café", "latin"), (unicodedata.normalize("NFC", "café"), "latin"), ("123 ... ー", ""), ("", ""), ("漢字", "cjk"),
    ("ひらカタ한글ㄅ and more", "latin cjk"), ("привет αβγ", "other"), ("ok 👍", "latin emoji"), ("☀", "emoji"), ("́ ʹ", ""), ("שלום 漢 x", "latin cjk other")])
def test_kinds_of_text(spark, text, kinds):
    row = profiles.review_text_language_profile(spark, _reviews(spark, [("a", 1.0, "2020-01-05 10:00:00", text)])).first()
    assert {name for name in ("latin", "cjk", "other", "emoji") if row[f"{name}_share"]} == set(kinds.split())


def test_suggestions_equal_plain_rule_checks(spark):
    base = f"{data_root()}/sf0.01"
    owned = defaultdict(set)
    for r in customer_products(tables.grocery(spark, base)).collect():
        owned[r.customer_id].add(r.item)
    expected = defaultdict(list)
    for rule in mining.association_rules(spark, base).collect():
        for customer, items in owned.items():
            if set(rule.antecedent) <= items and rule.consequent not in items:
                expected[customer, rule.consequent].append(rule.confidence)
    found = {(r.customer_id, r.item): (r.n_rules, r.confidence) for r in mining.cross_sell_suggestions(spark, base).collect()}
    assert found == {k: (len(v), max(v)) for k, v in expected.items()} and found


def _groceries(spark, bought):
    """A folder with grocery lines of (day, customer_id, product_id)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    full = [(day, customer, "A", "1", "1", product, "1", "1", "1") for day, customer, product in bought]
    spark.createDataFrame(full, tables.GROCERY_SCHEMA).write.parquet(f"{folder}/grocery_lines.parquet")
    return folder


def test_suggestions_for_odd_purchases(spark):
    day, later = "1/2/2021", "1/3/2021"
    whole = [(day, c, p) for c in "abc" for p in ("1", "2", "3")]
    rest = [(day, "d", "1"), (day, "d", "1"), (later, "d", " 2 "), (day, "e", "9"), (day, "", "3"), (day, "", None), (day, "", "x"),
            (day, None, "1"), (later, None, "1"), (later, None, "2")]
    found = sorted(((str(r.customer_id), r.item, r.n_rules) for r in mining.cross_sell_suggestions(
        spark, _groceries(spark, whole + rest), threshold=0, support=3).collect()))
    # a customer without an id is also offered what they have
    assert found == [("", 1, 1), ("", 2, 1), ("None", 1, 1), ("None", 2, 1), ("None", 3, 3), ("d", 3, 3)]
    none = mining.cross_sell_suggestions(spark, _groceries(spark, whole), threshold=0, support=4)
    assert none.collect() == [] and none.columns == ["customer_id", "item", "n_rules", "confidence"]
