"""Frequent sequences, candidate sets of any size and the candidate audit,
against plain versions."""
import itertools
import random
from collections import defaultdict

import pytest

from orchard.operators import itemsets as I
from orchard.operators import sequences
from orchard.operators.sequences import frequent_sequences
from orchard.plans import mining as M
from orchard.session import stored
from tests.conftest import data_root


def _plain_sequences(rows, support):
    days = defaultdict(lambda: defaultdict(set))
    for customer, day, item in rows:
        days[customer][day].add(item)
    followed = defaultdict(set)
    for customer, bought in days.items():
        ordered = [bought[day] for day in sorted(bought)]
        for n in range(1, len(ordered) + 1):
            for chosen in itertools.combinations(ordered, n):
                for sequence in itertools.product(*chosen):
                    followed[sequence].add(customer)
    return {s: len(c) for s, c in followed.items() if len(c) >= support}


@pytest.mark.parametrize("support", [1, 3, 6])
def test_sequences_equal_brute_force(spark, support):
    rng = random.Random(support)
    rows = [(f"c{rng.randrange(12)}", rng.randrange(6), rng.randrange(5)) for _ in range(150)]
    rows += rows[:10]  # repeated lines
    found = frequent_sequences(spark.createDataFrame(rows, "customer string, day int, item long"), support).collect()
    assert {tuple(r.sequence): r.support for r in found} == _plain_sequences(rows, support)
    assert all(r.k == len(r.sequence) for r in found)
    assert any(len(set(r.sequence)) < r.k for r in found)  # a product may recur


def test_no_purchases_no_sequences(spark):
    assert frequent_sequences(spark.createDataFrame([], "customer string, day int, item long"), 2).count() == 0


def test_sequences_with_a_rare_part_are_not_looked_up(spark, monkeypatch):
    looked_up = []

    def noted(frame, name):
        table = stored(frame, name)
        if name == "sequence-days":
            looked_up.extend(tuple(r.sequence) for r in table.collect())
        return table

    monkeypatch.setattr(sequences, "stored", noted)
    # 1, 2 and 2, 3 are frequent, but only one customer bought 3 after 1
    rows = [("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("b", 1, 1), ("b", 2, 2), ("c", 1, 2), ("c", 2, 3)]
    found = frequent_sequences(spark.createDataFrame(rows, "customer string, day int, item long"), 2).collect()
    assert {tuple(r.sequence): r.support for r in found} == {(1,): 2, (2,): 3, (3,): 2, (1, 2): 2, (2, 3): 2}
    assert (1, 3) in looked_up and (1, 2, 3) not in looked_up


def test_sequences_of_odd_purchases(spark):
    rows = [(c, day, 7) for c in ("a", "b", "", None) for day in (1, 2, 3, 3)] + [(None, 1, 8), ("a", 2, 8), ("b", 2, 8), ("b", 2, 8)]
    found = frequent_sequences(spark.createDataFrame(rows, "customer string, day int, item long"), 2).collect()
    # purchases without a customer count for single products only
    assert {tuple(r.sequence): r.support for r in found} == {
        (7,): 4, (8,): 3, (7, 7): 3, (7, 8): 2, (8, 7): 2, (7, 7, 7): 3, (7, 8, 7): 2}


def test_candidates_of_every_size_equal_brute_force(spark):
    rng = random.Random(7)
    items = "abcdefg"
    kept = {(i,) for i in items}
    for k in range(2, 6):  # a family closed under subsets
        kept |= {c for c in itertools.combinations(items, k)
                 if all(s in kept for s in itertools.combinations(c, k - 1)) and rng.random() < 0.9}
    frame = spark.createDataFrame([(list(s), len(s)) for s in kept], "itemset array<string>, k int")
    expected = {c for k in range(2, 7) for c in itertools.combinations(items, k)
                if all(s in kept for s in itertools.combinations(c, k - 1))}
    found = [(tuple(r.itemset), r.k) for r in I.join_candidates(frame).collect()]
    assert sorted(found) == sorted((c, len(c)) for c in expected)
    assert {k for _, k in found} >= {2, 3, 4, 5}


def test_candidate_counts_agree_with_frequent_sets(spark):
    base = f"{data_root()}/sf0.01"
    found = M.frequent_set_candidates(spark, base).collect()
    frequent = {tuple(r.itemset): r.support for r in M.frequent_product_sets(spark, base).collect() if r.k > 1}
    assert {tuple(r.itemset): r.n_baskets for r in found if r.is_frequent} == frequent
    triples = {tuple(r.itemset): r.is_frequent for r in M.candidate_triples(spark, base).collect()}
    assert {tuple(r.itemset): r.is_frequent for r in found if r.k == 3} == triples
    counts = {tuple(r.itemset): r.support for r in M.item_pair_counts(spark, base, M.GROCERY_THRESHOLD)
              .selectExpr("array(item_a, item_b) itemset", "support").collect()}
    assert all(r.n_baskets == counts.get(tuple(r.itemset), 0) for r in found if r.k == 2)


def test_audit_lists_candidates_in_order(spark):
    base = f"{data_root()}/sf0.01"
    rows = sorted(M.son_candidate_audit(spark, base).collect())
    keys = [(r.k, [item.encode() for item in r.itemset]) for r in rows]
    assert [r.position for r in rows] == list(range(1, len(rows) + 1)) and keys == sorted(keys)
    assert {tuple(r.itemset) for r in rows} == {tuple(r.itemset) for r in M.son_candidates(spark, base).collect()}
    frequent = {tuple(r.itemset): r.support for r in M.frequent_business_sets(spark, base).collect()}
    assert {tuple(r.itemset): r.n_baskets for r in rows if r.is_frequent} == frequent
    one = M.son_candidate_audit(spark, base, chunks=1)
    assert one.where("not is_frequent").count() == 0


def test_tiny_age_group_with_a_large_basket_fails_at_once(spark):
    with pytest.raises(ValueError, match="larger fraction"):
        M.frequent_sets_by_age_group(spark, f"{data_root()}/sf0.001")
