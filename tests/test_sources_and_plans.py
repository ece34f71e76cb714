"""Readers of text formats, small column helpers, and plan checks: no
Python UDF in any query plan, and column pruning down to the scan."""
import contextlib
import io

from pyspark.sql import functions as F

from orchard.functions.columns import split_join_fields
from orchard.operators import itemsets as I
from orchard.operators.baskets import visit_edges
from orchard.plans import mining, profiles, reviews
from orchard.sources import tables
from tests.conftest import data_root


def test_transactions_csv_picks_columns_by_position(spark, tmp_out):
    # made-up receipt lines for the test
    with open(f"{tmp_out}/t.csv", "w") as f:
        f.write("TRANSACTION_DT,CUSTOMER_ID,AGE_GROUP,PIN_CODE,PRODUCT_SUBCLASS,PRODUCT_ID,AMOUNT\n")
        f.write('11/1/2020,00000001,30-34,Z1,110411,"4710011401128",1\n')
        f.write("11/2/2020,00000002,<25,Z2,110411,007,2\n")
    rows = tables.read_transactions_csv(spark, f"{tmp_out}/t.csv").collect()
    assert [tuple(r) for r in rows] == [("11/1/2020", "00000001", "4710011401128"),
                                        ("11/2/2020", "00000002", "007")]


def test_pairs_csv_keeps_header_copies_for_the_cleaner(spark, tmp_out):
    with open(f"{tmp_out}/v.csv", "w") as f:
        f.write("user_id,business_id\r\na,1\r\nuser_id,business_id\r\nb,\r\n")
    df = tables.read_pairs_csv(spark, f"{tmp_out}/v.csv")
    assert df.count() == 3
    edges = visit_edges(df, 1).collect()
    assert sorted(tuple(r) for r in edges) == [("a", "1"), ("b", "")]


def test_split_join_fields(spark):
    df = spark.createDataFrame([("d1,c1,x,y,z,p1",), ("a|b",)], "line string")
    got = [r.v for r in df.select(split_join_fields("line", [0, 1], ",", "-").alias("v")).collect()]
    assert got == ["d1-c1", "a|b-"]


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(True)
    return buf.getvalue()


def test_no_python_udf_in_plans(spark):
    base = f"{data_root()}/sf0.001"
    for job in (reviews.review_summary, reviews.city_ratings, profiles.business_profile,
                mining.frequent_product_sets, mining.item_pair_counts):
        plan = _plan(job(spark, base))
        for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
            assert node not in plan, (job.__name__, node)


def test_suggestions_hold_no_pairs_of_customer_and_rule(spark):
    plan = _plan(mining.cross_sell_suggestions(spark, f"{data_root()}/sf0.01"))
    grouped = [line for line in plan.splitlines() if "Aggregate(keys=[customer_id" in line]
    assert grouped and not any("antecedent" in line for line in grouped)


def test_scan_reads_only_needed_columns(spark):
    base = f"{data_root()}/sf0.001"
    plan = _plan(reviews.top_users(spark, base))
    assert "ReadSchema: struct<review_id:string,user_id:string,loaded_at:timestamp>" in plan


def test_mining_ignores_input_layout(spark):
    base = f"{data_root()}/sf0.01"
    edges = visit_edges(tables.visits(spark, base), 1)
    one = {tuple(r.itemset): r.support for r in I.apriori(edges, 8).collect()}
    shuffled = edges.repartition(13).orderBy(F.rand(5))
    two = {tuple(r.itemset): r.support for r in I.apriori(shuffled, 8).collect()}
    assert one == two and one
