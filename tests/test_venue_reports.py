"""Tops of key buckets, returning visitors and recommended businesses against
plain versions."""
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from orchard.operators.baskets import visit_edges
from orchard.operators.feed import current_reviews
from orchard.plans import layout, mining, reviews
from orchard.sources import tables
from tests.conftest import data_root


@pytest.mark.parametrize("scale, n, k", [("sf0.001", 3, 4), ("odd", 10, 10)])
def test_tops_of_buckets(spark, scale, n, k):
    base = f"{data_root()}/{scale}"
    counts = Counter(r.business_id for r in current_reviews(tables.reviews(spark, base), ["business_id"]).collect())
    order = sorted(counts, key=lambda b: (-counts[b], b is None, b or ""))
    groups = defaultdict(list)
    for b in order:
        groups[0 if b is None else zlib.crc32(b.encode()) % n].append(b)
    expected = {(part, at + 1, b, counts[b], order.index(b) + 1 if order.index(b) < k else None)
                for part, members in groups.items() for at, b in enumerate(members[:k])}
    rows = [tuple(r) for r in layout.partition_top_businesses(spark, base, n, k).collect()]
    assert set(rows) == expected and len(rows) == len(expected)
    assert {(r[4], r[2], r[3]) for r in rows if r[4]} == {tuple(r) for r in reviews.top_businesses(spark, base, k).collect()}


@pytest.mark.parametrize("scale, support, m, k", [("sf0.001", 2, 3, 1), ("sf0.001", 2, 3, 2), ("odd", 2, 2, 1)])
def test_returning_visitors(spark, scale, support, m, k):
    base = f"{data_root()}/{scale}"
    visited = defaultdict(set)
    for r in visit_edges(tables.visits(spark, base), 1).collect():
        visited[r.basket_id].add(r.item)
    sets = Counter(s for items in visited.values() for s in combinations(sorted(items), m))
    expected = {}
    for venue in set().union(*visited.values()):
        visitors = [items for items in visited.values() if venue in items]
        best = min(((-count, s) for s, count in sets.items() if venue in s and count >= support), default=None)
        if best is None:
            expected[venue] = (len(visitors), None, None, None)
        else:
            again = sum(len(items & (set(best[1]) - {venue})) >= k for items in visitors)
            expected[venue] = (len(visitors), list(best[1]), again, again / len(visitors))
    rows = mining.repeat_visitor_rate(spark, base, support, m, k).collect()
    assert {r.business_id: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)
    assert any(v[1] for v in expected.values())
