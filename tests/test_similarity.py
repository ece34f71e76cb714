"""Similarity joins and graph jobs against brute force."""
from collections import defaultdict, deque

import pytest
from tests.compare import duck_rows

SCALES = ["sf0.01", "odd"]


def _exact_pairs(base, by, other):
    sql = f"""WITH v AS (
      SELECT DISTINCT coalesce(user_id, '') AS user_id, coalesce(business_id, '') AS business_id
      FROM visit_pairs WHERE NOT coalesce(user_id = 'user_id' AND business_id = 'business_id', false)),
    n AS (SELECT {by} AS k, count(*) AS c FROM v GROUP BY 1),
    i AS (SELECT a.{by} AS x, b.{by} AS y, count(*) AS c FROM v a JOIN v b
          ON a.{other} = b.{other} AND a.{by} < b.{by} GROUP BY 1, 2)
    SELECT x, y FROM i JOIN n p ON p.k = i.x JOIN n q ON q.k = i.y
    WHERE i.c / (p.c + q.c - i.c) >= 0.5"""
    return set(duck_rows(base, sql)[1])


def _brandes(adj):
    bc = defaultdict(float)
    for s in adj:
        stack, pred, sigma, dist = [], defaultdict(list), defaultdict(float), {}
        sigma[s], dist[s] = 1.0, 0
        queue = deque([s])
        while queue:
            v = queue.popleft()
            stack.append(v)
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    queue.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
                    pred[w].append(v)
        delta = defaultdict(float)
        while stack:
            w = stack.pop()
            for v in pred[w]:
                c = sigma[v] / sigma[w] * (1 + delta[w])
                bc[(min(v, w), max(v, w))] += c
                delta[v] += c
    return {e: x / 2 for e, x in bc.items()}


def test_components_of_long_paths(spark):
    """A path of 300 nodes, a star and a pair are three components."""
    from orchard.operators.graph import connected_components
    path = [(i, i + 1) for i in range(1, 300)]
    edges = spark.createDataFrame(path + [(1000, 1000 + i) for i in range(1, 50)] + [(2001, 2000)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {n: 1 for n in range(1, 301)} | {n: 1000 for n in range(1000, 1050)} | {2000: 2000, 2001: 2000}


def test_betweenness_of_a_path(spark):
    from orchard.operators.graph import edge_betweenness
    edges = spark.createDataFrame([(i, i + 1) for i in range(12)], "src long, dst long")
    assert {r.src: r.betweenness for r in edge_betweenness(edges).collect()} == {i: (i + 1) * (12 - i) for i in range(12)}
