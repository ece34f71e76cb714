"""Small tables with odd rows: nulls, empty and very long texts, ties, repeated
rows and columns named like the operators' own."""
import hashlib
import math
import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from orchard.llm import line_dedup, mixing, nbsvm, nearest, packing, ppm, queries, rules, simhash, toxicity, warc

SCHEMA = "doc_id long, text string, source string, size long, kept boolean, doc long"


def _prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("alpha beta gamma delta ox run sat tree under very wide yes".split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    # texts made up for the test
    long = _prose(1, 30_000)
    texts = [None, "", " \t\n", "one", _prose(2, 60), _prose(2, 60), _prose(3, 200) + "\n" + _prose(4, 30), long, long + " end",
             "a b c d e\n" * 30, "é 漢字 😀 " * 40, "x" * 50_000, _prose(5, 80) + "\n" + _prose(4, 30) + " more"]
    rows = [(i, t, [None, "s1", "s2"][i % 3], 7, True, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[4]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_and_verdict(docs, empty):
    for row in rules.quality_report(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = (row.text or "").encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        found = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert row.word_chars == sum(len(w.decode()) for w in words)
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert rules.quality_report(empty).count() == 0 == rules.keep_good_texts(empty).count()
    assert rules.keep_good_texts(docs).columns == docs.columns


def test_rules_with_most_rejections_per_second_come_first():
    made = tuple(rules.Rule(name, len) for name in "abc")
    costs = [{"rule": "a", "seconds": 1.0, "rejected": 5}, {"rule": "b", "seconds": 0.1, "rejected": 5}, {"rule": "c", "seconds": 0.1, "rejected": 0}]
    assert [r.name for r in rules.ordered_by_yield(made, costs)] == ["b", "a", "c"]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        bad = i % 4 == 0
        # "grumbling" and "!!!" stand for unwanted text
        rows.append((i, _prose(i, rng.randrange(20, 90)) + (" grumbling sod !!! !!!" * 2 if bad else ""), "s"))
        labels.append((i, int(not bad), int(bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, source string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("operator, label", [(nbsvm, "quality"), (toxicity, "toxic")])
def test_classifiers_on_held_out_texts(labelled, docs, operator, label):
    texts, labels = labelled
    model = operator.train(texts, labels, label, F.col("doc_id") % 3 != 0)
    rows = operator.score_texts(texts, model).join(labels, "doc_id").where("doc_id % 3 = 0").collect()
    assert np.mean([(r.score >= 0.5) == r[label] for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in operator.score_texts(docs, model).collect())
    untaught = operator.train(texts, labels.limit(0), label, F.lit(True))
    assert operator.score_texts(docs, untaught).count() == docs.count()


def test_nearest_examples_equal_all_cosines():
    rng = np.random.default_rng(2)
    dense = rng.random((300, 40)) * (rng.random((300, 40)) < 0.1)
    dense = dense[dense.any(1)]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    vectors = [(np.flatnonzero(v), v[v > 0]) for v in dense]
    index = toxicity.ExampleIndex(np.arange(len(dense)), np.zeros(len(dense), int), vectors, 40, block=16)
    for terms, weights in vectors[:50]:
        query = np.zeros(40)
        query[terms] = weights
        best, scores = index.nearest(terms, weights, 5)
        want = np.sort(dense @ query)[::-1][:len(best)]
        assert np.allclose(scores, want)


def test_mix_reaches_targets(docs, empty):
    rows = mixing.mix_sources(docs, weights=(5, 2, 1), shards=4).select("doc.doc_id", "*").collect()
    assert len(rows) == docs.count()
    taken, targets = Counter(), {}
    for r in rows:
        assert r.taken <= 3 * r["size"] and r.taken == sum(c["words"] for c in r.copies)
        taken[r.source_size] += r.taken
        targets[r.source_size] = r.target
    for source, target in targets.items():
        assert target <= 3 * source and abs(taken[source] - target) <= 1
    assert math.isclose(sum(targets.values()), sum(r["size"] for r in rows))
    mixed = mixing.mixed_documents(docs, shards=4)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count("text"))).first()[0] == sum(taken.values())
    assert mixing.mixed_documents(empty).count() == 0


def _plain_ppm(train, text, order):
    counts = [defaultdict(Counter) for _ in range(order + 1)]
    padded = lambda t: [ppm.BEFORE] * order + list(t) + [ppm.END]
    for t in map(padded, train):
        for i in range(order, len(t)):
            for k in range(order + 1):
                counts[k][tuple(t[i - k:i])][t[i]] += 1
    total, t = 0.0, padded(text)
    for i in range(order, len(t)):
        out = set()
        for k in range(order, -1, -1):
            seen = {s: c for s, c in counts[k][tuple(t[i - k:i])].items() if s not in out}
            if not seen:
                continue
            if t[i] in seen:
                total += math.log10((seen[t[i]] - 0.5) / sum(seen.values()))
                break
            total += math.log10(0.5 * len(seen) / sum(seen.values()))
            out |= set(seen)
        else:
            total -= math.log10(256 - len(out))
    return total


@pytest.mark.parametrize("held", [1 << 23, 6, 0])
def test_ppm_equals_a_plain_version(spark, docs, empty, held):
    train = ["the cat sat on the mat", "a dog sat", "", None, "ÉÉ é", "the cat"]
    texts = ["The cat", "zzz", "", None, "é dog sat on", "the mat the mat"]
    table = lambda ts: spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "doc_id long, text string")
    corpus = ppm.count_corpus(table(train), order=3)
    tokens = Counter(w for t in train for w in [*(t or "").encode().lower().split(), None])
    n, v = sum(tokens.values()), len(tokens)
    for row in ppm.score_texts(table(texts), corpus, common=2, held=held).collect():
        text = (texts[row.doc_id] or "").encode().lower()
        own = [*text.split(), None]
        assert row.n_tokens == len(own) and row.n_known == sum(tokens[w] > 0 for w in own)
        assert math.isclose(row.base_score, sum(math.log10((tokens[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own), rel_tol=1e-9)
        assert math.isclose(row.score, _plain_ppm([(t or "").encode().lower() for t in train], text, 3), rel_tol=1e-5)
    assert ppm.score_texts(docs, ppm.count_corpus(empty)).count() == docs.count()


def test_nearest_vectors_equal_all_cosines(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (302, None), (303, [0.0] * 16), (304, [None] * 16), (305, [math.nan] * 16), (306, [1.0])]
    table = spark.createDataFrame(rows, T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType()))]))
    found = defaultdict(list)
    for r in nearest.nearest_vectors(table, F.col("vec_id") % 50 == 0, rows_per_block=64).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    vectors = np.array([r[1] for r in rows[:302]], np.float32).astype(float)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert found[0][:2] == [300, 301] and found[300][:2] == [0, 301]
    hits = 0
    for q in range(0, 301, 50):
        order = np.argsort(-(units @ units[q]), kind="stable")
        hits += len(set(order[order != q][:5]) & set(found[q]))
    assert set(found) == set(range(0, 301, 50)) and hits >= 0.9 * 35


def test_words_within_two_errors_share_a_key():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2 ** 64, 3000, dtype=np.uint64)
    b = a ^ np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64) ^ np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64)
    assert (simhash.fuzzy_keys(a)[:, :, None] == simhash.fuzzy_keys(b)[:, None, :]).any((1, 2)).all()


def test_long_runs_link_like_short_ones(monkeypatch):
    rng = np.random.default_rng(3)
    near = np.uint64(1) << rng.integers(0, 64, (400, 5)).astype(np.uint64)
    prints = np.unique(np.bitwise_xor.reduce(near, axis=1))
    short = simhash.linked_runs(prints)
    monkeypatch.setattr(simhash, "_PAIRWISE", 1)
    assert (simhash.linked_runs(prints) == short).all()


def test_near_duplicate_groups(docs, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in found.items()}
    groups = {i: i for i in found}
    for _ in found:
        for a in found:
            for b in found:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    groups[a] = groups[b] = min(groups[a], groups[b])
    assert {i: r.component_id for i, r in found.items()} == groups
    assert prints[0] == prints[1] == prints[2] == 0 and found[5].component_id == 4
    kept = simhash.keep_first_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(groups.values())
    assert simhash.near_duplicates(empty).count() == 0


def test_archive_round_trip(spark, tmp_out):
    big = "page " * 300
    rows = [(1, "http://a", "é"), (2, None, None), (3, "http://b\r\nWARC-Type: x", big), (4, "u", big), (9, "u", big), (5, "u", "é"), (6, "u", "\r\n\r\n" * 3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archived_pages(pages, f"{tmp_out}/a").collect()}
    assert {i for i, r in found.items() if r.record_type == "revisit"} == {3, 4}
    assert found[3].refers_to == found[4].refers_to == 9 and found[9].refers_to is None
    assert all(found[i].payload_bytes == len((t or "").encode()) for i, _, t in rows)
    back = warc.read_archive(spark, f"{tmp_out}/a").where("record_type = 'response'").collect()
    html = {i: (t or "").encode() for i, _, t in rows}
    assert {int(r.record_id.split(":")[-1]): bytes(r.payload) for r in back} == {i: html[i] for i in (1, 2, 9, 5, 6)}
    assert warc.archived_pages(pages.limit(0), f"{tmp_out}/b").count() == 0


def test_a_second_write_adds_to_an_archive(spark, tmp_out):
    table = lambda ids: spark.createDataFrame([(i, "u", f"page {i}") for i in ids], "page_id long, url string, html string")
    warc.archive_pages(table([1, 2]), f"{tmp_out}/a")
    warc.archive_pages(table([3]), f"{tmp_out}/a")
    found = warc.read_archive(spark, f"{tmp_out}/a").collect()
    assert {bytes(r.payload) for r in found} == {b"page 1", b"page 2", b"page 3"}
    assert {r.payload_digest for r in found} == {hashlib.sha1(bytes(r.payload)).hexdigest() for r in found}


def test_packed_pieces_rebuild_every_text(docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.pack(docs.dropDuplicates(["doc_id"]), folder).collect()
    texts, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4")))
        windows[p.sequence_id].append((p.offset, p.length))
    full = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for r in docs.select("doc_id", "text").distinct().collect():
        ids = np.concatenate([i for _, i in sorted(texts[r.doc_id], key=lambda x: x[0])])
        assert ids.tolist() == full.encode(r.text or "", add_special_tokens=False).ids + [0]
    for own in windows.values():
        ends = [0] + [a + b for a, b in sorted(own)]
        assert [a for a, _ in sorted(own)] == ends[:-1] and ends[-1] <= 1024
    assert packing.pack(empty, folder).count() == 0


def test_names_of_added_tokens_get_their_own_ids():
    folder = os.environ["TOKENIZER_DIR"]
    full = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    names = [token.content for token in full.get_added_tokens_decoder().values()]
    assert names
    for name in names:
        text = f"one {name} two{name}\n{name[:-1]}"
        ids = packing.token_ids(text, folder).tolist()
        assert ids == full.encode(text, add_special_tokens=False).ids and ids.count(full.token_to_id(name)) == 2


def test_best_fit_takes_the_tightest_window():
    placed, opened = packing.best_fit([6, 5, 4, 3, 2], 10)
    assert opened == 2 and placed == [(0, 0), (1, 0), (0, 6), (1, 5), (1, 8)]


def test_later_similar_lines_go(docs, empty):
    lines, removed = line_dedup.repeated_lines(docs.dropDuplicates(["doc_id"]))
    sets = [(r.doc_id, n, frozenset(line.split())) for r in docs.dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
            for n, line in enumerate((r.text or "").encode().lower().split(b"\n")) if line.split()]
    want = {(d, n) for i, (d, n, words) in enumerate(sets)
            if any(Fraction(len(words & other), len(words | other)) >= Fraction(4, 5) for _, _, other in sets[:i])}
    assert {tuple(r) for r in removed.collect()} == want and want
    cut = line_dedup.without_repeated_lines(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_long_runs_of_lines_are_compared_in_blocks(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(line_dedup, "_RUN", 5)
    rows = spark.range(100).selectExpr("7L as word", "id as doc", "0 as line")
    sizes = [r["count"] for r in line_dedup.dealt_runs(rows).groupBy("word").count().collect()]
    assert len(sizes) == 20 * 21 // 2 and max(sizes) < 40
    # templated lines made up for the test
    texts = ["\n".join(f"order {i * k % 37} of the day was sent to shop {k} by road" for k in range(6)) for i in range(20)]
    test_later_similar_lines_go(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                spark.createDataFrame([], "doc_id long, text string"))


def test_documents_come_without_their_repeated_lines(spark, tmp_out):
    texts = ["a b c\nd e f", "g h\nc b a\ni", None, "d e f"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    found = queries.documents_without_repeated_lines(spark, str(tmp_out))
    assert {r.doc_id: r.text for r in found.collect()} == {0: "a b c\nd e f", 1: "g h\ni", 2: None, 3: ""}


def test_different_words_with_equal_codes_stay(spark):
    seen, pair = {}, None
    for i in range(1_000_000):
        word = f"id{i}"
        other = seen.setdefault(xxhash.xxh64_intdigest(word) & 0xFFFFFFFF, word)
        if other != word:
            pair = other, word
            break
    texts = [pair[0], pair[1], " ".join([pair[0]] * 3)]
    cut = line_dedup.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cut.collect()} == {0: pair[0], 1: pair[1], 2: ""}


def test_later_column_of_the_input_stays(spark):
    table = spark.createDataFrame([(1, "a b c d", 5), (2, "a b c d", 6)], "doc_id long, text string, later int")
    assert [tuple(r) for r in simhash.keep_first_of_each(table).collect()] == [(1, "a b c d", 5)]


def test_lines_with_many_candidates_are_compared_with_all(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_AT_ONCE", 1)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(20)]
    texts = ["\n".join(" ".join(rng.sample(base, 17) + [f"n{rng.randrange(9)}"]) for _ in range(8)) for _ in range(12)]
    test_later_similar_lines_go(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                spark.createDataFrame([], "doc_id long, text string"))
