"""Approximate queries are checked against exact answers computed with
DuckDB, within each query's stated error bound."""
import math

import pytest

from orchard.plans import approx as A
from tests.compare import duck_rows
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]

CURRENT = """cur AS (SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1)"""


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_keys_within_two_percent(spark, scale):
    base = f"{data_root()}/{scale}"
    got = A.approx_distinct_keys(spark, base).collect()[0]
    _, rows = duck_rows(base, "SELECT count(DISTINCT user_id), count(DISTINCT business_id) FROM review_records")
    users, businesses = rows[0]
    assert abs(got.n_user_est - users) <= 0.02 * users
    assert abs(got.n_business_est - businesses) <= 0.02 * businesses


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_businesses_bounds(spark, scale):
    base = f"{data_root()}/{scale}"
    phi = 0.01
    got = {r.business_id: r.n_review_est for r in A.approx_heavy_businesses(spark, base, phi).collect()}
    _, rows = duck_rows(base, "SELECT business_id, count(*) FROM review_records "
                              "WHERE business_id IS NOT NULL GROUP BY 1")
    true = dict(rows)
    n = sum(true.values())
    for b, c in true.items():
        if c >= 1.2 * phi * n:
            assert b in got
        if c < 0.8 * phi * n:
            assert b not in got
    for b, est in got.items():
        assert abs(est - true[b]) <= 0.002 * n


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v) / n
    at_or_below = sum(1 for x in values if x <= v) / n
    return below <= q + 0.01 and at_or_below >= q - 0.01


@pytest.mark.parametrize("scale", SCALES)
def test_star_quantiles_rank_error(spark, scale):
    base = f"{data_root()}/{scale}"
    ws = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    _, rows = duck_rows(base, f"""WITH {CURRENT},
      d AS (SELECT business_id, nullif(regexp_replace(city, '^{ws}+|{ws}+$', '', 'g'), '') AS city
            FROM business_records)
      SELECT d.city, c.stars FROM cur c JOIN d USING (business_id)
      WHERE c.stars BETWEEN 1 AND 5 AND d.city IS NOT NULL""")
    by_city = {}
    for city, s in rows:
        by_city.setdefault(city, []).append(s)
    got = A.approx_star_quantiles_by_city(spark, base).collect()
    assert len(got) == 3 * len(by_city)
    for r in got:
        assert r.n == len(by_city[r.city])
        assert _rank_ok(by_city[r.city], r.value, r.q)


@pytest.mark.parametrize("scale", SCALES)
def test_text_length_quantiles_rank_error(spark, scale):
    base = f"{data_root()}/{scale}"
    _, rows = duck_rows(base, f"""WITH {CURRENT}
      SELECT CAST(substr(date, 1, 4) AS INTEGER), length(text) FROM cur
      WHERE text IS NOT NULL
        AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL""")
    by_year = {}
    for y, n in rows:
        by_year.setdefault(y, []).append(n)
    got = A.approx_text_length_quantiles(spark, base).collect()
    assert len(got) == 3 * len(by_year)
    for r in got:
        assert r.n == len(by_year[r.year])
        assert _rank_ok(by_year[r.year], r.length, r.q)


@pytest.mark.parametrize("scale", SCALES)
def test_sampled_pairs_bounds(spark, scale):
    base = f"{data_root()}/{scale}"
    f = 0.02
    got = {tuple(r.itemset): r.support_est for r in A.sampled_frequent_pairs(spark, base, fraction=f).collect()}
    ws = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    _, rows = duck_rows(base, f"""WITH lines AS (SELECT * FROM grocery_lines),
      s AS (SELECT *, regexp_replace(product_id, '^{ws}+|{ws}+$', '', 'g') AS t FROM lines
            WHERE NOT coalesce(transaction_dt = 'TRANSACTION_DT' AND customer_id = 'CUSTOMER_ID'
                               AND age_group = 'AGE_GROUP' AND pin_code = 'PIN_CODE'
                               AND product_subclass = 'PRODUCT_SUBCLASS' AND product_id = 'PRODUCT_ID'
                               AND amount = 'AMOUNT' AND asset = 'ASSET' AND sales_price = 'SALES_PRICE', false)),
      p AS (SELECT coalesce(transaction_dt, '') || '-' || coalesce(customer_id, '') AS b,
                   CASE WHEN regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS i
            FROM s),
      k AS (SELECT b, i FROM p WHERE i IS NOT NULL QUALIFY count(*) OVER (PARTITION BY b) > 4),
      d AS (SELECT DISTINCT b, i FROM k)
      SELECT x.i, y.i, count(*), (SELECT count(DISTINCT b) FROM d) FROM d x JOIN d y ON x.b = y.b AND x.i < y.i
      GROUP BY x.i, y.i""")
    n = rows[0][3] if rows else 0
    true = {(a, b): c for a, b, c, _ in rows}
    for pair, c in true.items():
        if c >= 1.1 * f * n:
            assert pair in got, pair
        if c < 0.9 * f * n:
            assert pair not in got, pair
    for pair, est in got.items():
        assert abs(est - true[pair]) <= 0.1 * true[pair]
    assert math.isfinite(n)


def test_sampled_pairs_bounds_when_sampling(spark):
    """With a small expected hit count the job really samples at sf0.1."""
    base = f"{data_root()}/sf0.1"
    f = 0.02
    got = {tuple(r.itemset): r.support_est
           for r in A.sampled_frequent_pairs(spark, base, fraction=f, expected_hits=60).collect()}
    exact = {tuple(r.itemset): r.support_est
             for r in A.sampled_frequent_pairs(spark, base, fraction=f, expected_hits=10**9).collect()}
    missed = [p for p in exact if p not in got]
    assert len(missed) <= max(1, 0.1 * len(exact))
    for pair, est in got.items():
        assert est == exact[pair]
