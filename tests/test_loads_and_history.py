"""Text files loaded into typed tables, and the edit history of reviews.
Texts with odd quoting and broken lines are made up for the tests."""
import csv
import datetime as dt
import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from orchard.operators.history import versions
from orchard.operators.ranking import with_positions
from orchard.plans.feed_table import review_feed_upsert
from orchard.plans.history import add_to_history, history_state, review_version_history
from orchard.plans.loads import load_grocery_csv, load_review_json
from orchard.sources import sinks, tables
from tests.compare import normalized
from tests.conftest import data_root

HEADER = list(tables.GROCERY_HEADER.values())


def _write_csv(path, rows):
    with open(path, "w", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows(rows)


def test_grocery_csv_with_quotes_line_breaks_and_headers(spark, tmp_out):
    odd = 'a "quoted", text\nover lines\r\n and more'
    _write_csv(f"{tmp_out}/one.csv", [
        HEADER, ["1/2/2021", "0001 ", odd, "", "000123", " 0042 ", "1", "-3", "99999999999999999999"],
        HEADER, ["02/30/2021", '"', ",", "\n", '""', "4.0", "", "7", "8"]])
    _write_csv(f"{tmp_out}/two.csv", [HEADER, ["12/31/2020", "x", "y", "z", "w", "5", "6", "7", "8"]] * 2)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = sorted((tuple(r) for r in load_grocery_csv(spark, tmp_out, out).collect()), key=str)
    last = (dt.date(2020, 12, 31), "x", "y", "z", "w", 5, 6, 7, 8)
    assert rows == sorted([(dt.date(2021, 1, 2), "0001 ", odd, None, "000123", 42, 1, None, None),
                           (None, '"', ",", "\n", '""', None, None, 7, 8), last, last], key=str)
    assert spark.read.parquet(f"{out}/grocery_sales").count() == 4


def test_transactions_and_pairs_csv_keep_quoted_values(spark, tmp_out):
    _write_csv(f"{tmp_out}/t.csv", [HEADER, ["1/1/2021", 'say "hi"\nthere', "a", "b", "c", "5", "", "", ""], HEADER])
    assert [tuple(r) for r in tables.read_transactions_csv(spark, f"{tmp_out}/t.csv").collect()] == [("1/1/2021", 'say "hi"\nthere', "5")]
    _write_csv(f"{tmp_out}/p.csv", [["user_id", "business_id"], ['u"1"', "b,\n2"]])
    assert [tuple(r) for r in tables.read_pairs_csv(spark, f"{tmp_out}/p.csv").collect()] == [('u"1"', "b,\n2")]


def test_pairs_export_keeps_odd_ids(spark, tmp_out):
    rows = [("1/1/2021-a\nb", 5), ('1/1/2021-"q", \\ ', None), ("-\r\n", 7), (" x ", 8), ("1/1/2021-\\", 9)]
    sinks.write_pairs_csv(spark.createDataFrame(rows, "basket_id string, item long"), f"{tmp_out}/pairs")
    assert normalized(sinks.read_pairs_export(spark, f"{tmp_out}/pairs").collect()) == normalized(rows)


REVIEW = {"review_id": "r1", "user_id": "", "stars": 4, "useful": 1, "text": 'é "😀"\n  end ', "date": "bad",
          "loaded_at": "2021-01-02T03:04:05.123456Z", "extra": [1]}


def test_review_json_load_and_its_report(spark, tmp_out):
    with open(f"{tmp_out}/one.json", "w") as f:
        f.write(json.dumps(REVIEW) + "\n" + json.dumps(REVIEW | {"stars": 4.0}, ensure_ascii=False) + "\n" + '{"review_id": null}\n')
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = load_review_json(spark, f"{tmp_out}/one.json", out).collect()
    full = [r for r in rows if r.review_id]
    assert len(rows) == 3 and full[0] == full[1]
    assert (full[0].user_id, full[0].business_id, full[0].stars, full[0].text) == ("", None, 4.0, REVIEW["text"])
    assert full[0].loaded_at == dt.datetime(2021, 1, 2, 3, 4, 5, 123456)
    assert json.loads(spark.read.text(f"{out}/review_summary").first()[0])["n_review"] == 2


@pytest.mark.parametrize("line", ['{"review_id": "r2"', "[1]", '[{"review_id": "r2"}]', "42", "", "no json"])
def test_a_malformed_review_line_fails_the_load(spark, tmp_out, line):
    with open(f"{tmp_out}/bad.json", "w") as f:
        f.write(json.dumps(REVIEW) + "\n" + line + "\n" + json.dumps(REVIEW) + "\n")
    with pytest.raises(Exception, match="JSON|MALFORMED"):
        load_review_json(spark, f"{tmp_out}/bad.json")


@pytest.mark.parametrize("parts", ["1", "3", "16"])
def test_positions_have_no_gaps(spark, parts):
    rng = random.Random(1)
    rows = [(len(items), sorted(items)) for items in ({rng.choice("abcdeéz😀") for _ in range(rng.randrange(1, 6))} for _ in range(200))]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        found = with_positions(spark.createDataFrame(rows, "k int, itemset array<string>").distinct(), "k", "itemset").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    distinct = sorted({(k, tuple(items)) for k, items in rows})
    assert [(r.position, r.k, tuple(r.itemset)) for r in sorted(found)] == [(i + 1, *row) for i, row in enumerate(distinct)]


def _plain_versions(rows):
    """From (key, time, value, value) rows, by walking each key's deliveries."""
    out, last = [], {}
    for key, at, *values in sorted(set(rows), key=lambda r: (r[0], r[1])):
        if key not in last or last[key][2:-2] != values:
            if key in last:
                last[key][-1] = at
            last[key] = [key, last[key][1] + 1 if key in last else 1, *values, at, None]
            out.append(last[key])
    return sorted(map(tuple, out), key=str)


@pytest.mark.parametrize("parts", ["2", "9"])
def test_versions_of_keys_with_few_and_many_deliveries(spark, parts):
    rng = random.Random(3)
    rows = list({(key, at): (key, at, rng.choice([None, "a", "b"]), rng.choice([1.0, None]))
                 for key, at in ((rng.choice(["hot"] * 30 + list("abcdefgh")), rng.randrange(3000)) for _ in range(1500))}.values())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        found = versions(spark.createDataFrame(rows, "key string, at long, text string, stars double"), "key", "at").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found), key=str) == _plain_versions(rows)


def _feed(spark, rows):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows.write.parquet(f"{path}/review_records.parquet")
    return path


def test_history_and_upsert_take_only_what_is_new(spark, tmp_out):
    whole = tables.reviews(spark, f"{data_root()}/sf0.01")
    late = F.crc32("review_id") % 3 == 0  # a feed that grows in the middle
    first, full = _feed(spark, whole.where(~late)), _feed(spark, whole)
    for job in (review_version_history, review_feed_upsert):
        root = f"{tmp_out}/{job.__name__}"
        job(spark, first, table_root=root)
        grown = normalized(job(spark, full, table_root=root).collect())
        assert grown == normalized(job(spark, full, n_loads=1).collect())
        assert grown == normalized(job(spark, full, n_loads=2, table_root=root).collect())
    history = spark.createDataFrame(review_version_history(spark, full).collect(), review_version_history(spark, full).schema)
    last = history.where("valid_to is null").select("review_id", "stars", "text", "useful")
    assert normalized(last.collect()) == normalized(review_feed_upsert(spark, full).select("review_id", "stars", "text", "useful").collect())
    assert history.where("version > 1").count() > 0


def test_history_reads_each_load_once(spark, tmp_out, monkeypatch):
    feed = _feed(spark, tables.reviews(spark, f"{data_root()}/sf0.001"))
    state, written = history_state(spark, tmp_out), {}
    monkeypatch.setattr(state, "commit", lambda load_id, new: written.update(new))
    assert add_to_history(state, tables.reviews(spark, feed), "first")
    assert set(written) == {"deliveries", "history"}
    assert not any(feed in path for table in written.values() for path in table.inputFiles())


def test_history_of_odd_deliveries(spark, tmp_out):
    def load(*rows):
        full = [(key, None, "b", stars, 0, 0, 0, None, "", dt.datetime(2022, 1, day)) for key, day, stars in rows]
        return spark.createDataFrame(full, tables.REVIEW_SCHEMA)

    state = history_state(spark, f"{tmp_out}/history")
    loads = [load(("a", 3, 1.0), ("a", 3, 1.0), ("b", 3, None), (None, 3, 1.0)), load(("a", 5, 2.0), ("b", 5, None), ("c", 5, 3.0)),
             load(("a", 1, 1.0), ("a", 4, 2.0), ("c", 5, 3.0), (None, 4, 1.0))]
    assert [add_to_history(state, new, str(i)) for i, new in enumerate(loads)] == [True] * 3
    assert not add_to_history(state, loads[1], "again")
    found = sorted((r.review_id, r.version, r.stars, r.valid_from.day, r.valid_to and r.valid_to.day) for r in state.table("history").collect())
    # reviews without an id have no history
    assert found == [("a", 1, 1.0, 1, 4), ("a", 2, 2.0, 4, None), ("b", 1, None, 3, None), ("c", 1, 3.0, 5, None)]
