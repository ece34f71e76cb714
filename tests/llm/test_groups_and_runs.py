"""Similar texts, clusters and periodic runs against plain versions on small
made-up tables."""
import hashlib
import math
import random


import numpy as np
import pytest

from orchard.llm import jaccard, lloyd, periodic, ppm
from orchard.llm.queries import periodic_summary

SCHEMA = "doc_id long, text string, node long, tokens string, n long, size long"


def _table(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, 1, "x", 2, 3) for i, t in enumerate(texts)], schema)


def _shingles(text):
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2)))


def _components(texts, percent):
    sets, root = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10_000)}"
    return " ".join(words)


def test_similar_groups_equal_all_pairs(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three", "One two  three", "a a a a a"]
    passage = [f"p{i}" for i in range(60)]
    for family in range(6):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice((40, 120, 400)))]
        texts += [_edited(rng, words, rng.randrange(7)) for _ in range(25)]
        texts.append(" ".join(passage + words[:20]))
    texts += [_edited(rng, passage * 3, 1 + i % 5) for i in range(40)] + texts[20:24]
    for percent in (90, 80):
        rows = {r.doc_id: r for r in jaccard.similar_groups(_table(spark, texts), percent=percent).collect()}
        assert len(rows) == len(texts)
        assert [rows[i].component_id for i in range(len(texts))] == _components(texts, percent)
        assert [rows[i].n_shingles for i in range(len(texts))] == [len(_shingles(t)) for t in texts]


def test_similar_groups_with_odd_keys(spark):
    rows = [("b", "x y z q"), ("a", "x y z q"), ("b", "other words here"), (None, "other words here")]
    found = jaccard.similar_groups(spark.createDataFrame(rows, "text_id string, body string"), "text_id", "body").collect()
    assert sorted((r.text_id or "", r.component_id) for r in found) == [("", "b"), ("a", "a"), ("b", "a"), ("b", "b")]
    assert jaccard.similar_groups(_table(spark, [])).count() == 0


def _lloyd(rows, k, rounds, scale):
    cells = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    named = sorted(cells, key=lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest())
    centroids = [v for _, v in named[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((apart(v, c), i) for i, c in enumerate(centroids)) for _, v in cells]
    for _ in range(rounds):
        groups = [[v for (_, v), (_, g) in zip(cells, assign()) if g == i] for i in range(k)]
        centroids = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, centroids)]
    return {i: (g, d, hashlib.sha256(",".join(map(str, centroids[g])).encode()).hexdigest())
            for (i, _), (d, g) in zip(cells, assign())}


@pytest.mark.parametrize("width", [2, 4, 5])
def test_clusters_equal_plain_rounds(spark, width):
    rng = random.Random(width)
    rows = [(i, [rng.gauss(i % 3, 0.5) for _ in range(5)]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(20)]  # copies
    odd = [(2000, None), (2001, [1.0] * 4), (2002, [1.0, None, 1.0, 1.0, 1.0]), (2003, [float("nan")] * 5), (2004, [float("inf")] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    found = lloyd.cluster_vectors(table, dims=5, k=4, rounds=3, width=width).collect()
    expected = _lloyd(rows, 4, 3, 1024)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found} == expected
    assert {r.inertia for r in found} == {sum(d for _, d, _ in expected.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for g, d, _ in expected.values() if g == r.cluster)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 1e30])], "vec_id long, embedding array<double>")
    assert sorted((r.vec_id, r.distance) for r in lloyd.cluster_vectors(table, dims=2).collect()) == [(1, 0), (2, 0)]
    assert lloyd.cluster_vectors(table.limit(0), dims=2).count() == 0


def _plain_runs(words, least, times):
    """Every stretch of equal words at distance p, kept if p is its smallest period."""
    found = {}
    for p in range(1, len(words) // times + 1):
        start = None
        for i in range(len(words) - p + 1):
            same = i + p < len(words) and words[i] == words[i + p]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + p - start >= max(least, times * p):
                    found.setdefault((start, i + p), p)
                start = None
    return sorted((start, p, end - start) for (start, end), p in found.items())


@pytest.mark.parametrize("least, times", [(24, 3), (6, 2), (4, 4)])
def test_runs_equal_plain_search(least, times):
    rng = random.Random(least)
    texts = [[], [b"a"], [b"a"] * 30, [b"a", b"b"] * 20 + [b"a"] * 25]
    for i in range(150):
        words = []
        while len(words) < 20 + i:
            unit = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 9))]
            words += unit * rng.choice((1, 2, 4, 9))
        texts.append(words)
    found = periodic.runs_of(texts, least, times)
    assert found == [_plain_runs(words, least, times) for words in texts]
    assert sum(map(len, found)) > 50


def test_long_periodic_text():
    words = [b"%d" % (i % 7001) for i in range(60_000)]
    assert periodic.runs_of([[b"x"] + words + [b"y"]]) == [[(1, 7001, 60_000)]]


def test_periodic_summary(spark):
    again = "go on " * 20
    texts = [None, "", "plain words", f"start {again}end", f"{again} then {'x ' * 40}", "é 漢字 😀 " * 30]
    rows = {r.doc_id: r for r in periodic_summary(_table(spark, texts)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [rows[i].n_runs for i in range(6)] == [0, 0, 0, 1, 2, 1]
    assert (rows[0].start, rows[0].period, rows[0].exponent_milli, rows[0].runs_sha256) == (None, None, None, sha(""))
    assert (rows[3].start, rows[3].length, rows[3].period, rows[3].exponent_milli) == (1, 40, 2, 20_000)
    assert rows[3].collapsed_sha256 == sha("start go on end")
    assert (rows[4].start, rows[4].length, rows[4].period) == (41, 40, 1)
    assert rows[4].runs_sha256 == sha("0,40,2\n41,40,1\n") and rows[4].collapsed_sha256 == sha("go on then x")
    assert periodic_summary(_table(spark, [])).count() == 0


def test_word_codes_are_those_of_a_plain_split():
    rng = np.random.default_rng(5)
    texts = [b"", b" \t", b" a  a ", b"x" * 3_000_000 + b"\x0by x", *[bytes(rng.choice(list(b"ab\n c\xc3\xa9"), 40_000).tolist()) for _ in range(40)]]
    codes, owner = ppm.token_codes(texts)
    plain = [(w, number) for number, t in enumerate(texts) for w in t.split()] + [(None, number) for number in range(len(texts))]
    assert owner.tolist() == [number for _, number in plain]
    assert len(set(zip(codes.tolist(), (w for w, _ in plain)))) == len(set(codes.tolist())) == len({w for w, _ in plain})
