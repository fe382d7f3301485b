"""Searches and spelling variants against plain Python versions, on small rows with odd values.

All texts and vectors are made up for the tests.
"""

import math
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillstar.llm import lexical_search, neighbours, spelling

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def invented(rng, n, letters="abcd", size=3):
    return ["".join(rng.choice(list(letters), size)) for _ in range(n)]


def ranked(docs, items, k):
    """Scores of all documents, one by one."""
    counts = [(i, Counter(TERMS.findall((text or "").translate(LOWER)))) for i, text in docs if i is not None]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, total = sum(n > 0 for n in sizes), max(sum(sizes), 1)
    df = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(TERMS.findall((text or "").translate(LOWER)))
    out = []
    for item, own in asked.items():
        found = []
        for (i, c), n in zip(counts, sizes):
            m = 50 + 50 * n * n_docs // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if c[t])
            if score:
                found.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(invented(rng, int(rng.integers(1, 40))))) for i in range(60)]
    rows += [(100 + i, "AAB, aab; abc\nÉté") for i in range(12)]  # copies: one class
    return rows + [(7, "aab twice"), (7, "aab twice"), (None, "aab"), (200, None), (201, ""), (202, "aab " * 30_000)]


@pytest.mark.parametrize("block_bytes", [4 << 20, 10])
def test_lexical_search_scores_like_a_plain_loop(spark, texts, block_bytes, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "CELLS", 100)
    items = [(1, "aab abc ddd"), (2, "zzz unknown"), (3, None), (None, "ÉTÉ été"), (4, "abc"), (4, "abc"), (4, "bbb")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in texts], "doc_id long, text string, n int, bag string")
    asked = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, rank int")
    found = lexical_search.search(docs, asked, 5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == ranked(texts, items, 5)


def test_lexical_search_without_rows(spark, texts):
    docs, items = "doc_id long, text string", "item_id long, text string"
    some = spark.createDataFrame([(1, "aab")], items)
    assert lexical_search.search(spark.createDataFrame([], docs), some, 5).collect() == []
    assert lexical_search.search(spark.createDataFrame(texts[:3], docs), spark.createDataFrame([], items), 5).collect() == []


def grouped(words):
    """Compares all pairs of words."""

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    out, form = {}, {}
    for a, n in words.items():
        around = [b for b in words if near(a, b)]
        best = min(around, key=lambda b: (-words[b], b), default=None)
        if best and words[best] >= 2 * n:
            form[a] = best
        out[a] = [n, len(around)]
    for a in words:
        root = a
        while root in form:
            root = form[root]
        out[a] = (a, form.get(a), root, *out[a], words.get(form.get(a)))
    return sorted(out.values())


@pytest.mark.parametrize("filter_words", [4_000_000, 60])
def test_spelling_variants_equal_comparing_all_pairs(spark, filter_words, monkeypatch):
    monkeypatch.setattr(spelling, "FILTER_WORDS", filter_words)  # the smaller one takes several filters
    monkeypatch.setattr(spelling, "LOOKUPS", 1000)
    rng = np.random.default_rng(5)
    words = {w: int(rng.integers(3, 200)) for size in (5, 6, 7) for w in invented(rng, 60, "abé", size)}
    words |= {"a" * 3000: 9, "a" * 2999: 3, "lonely": 3, "chain": 3, "chair": 6, "choir": 12, "ÿÿÿÿÿ": 4, "ÿÿÿÿÀ": 8}
    rows = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, edit string")
    assert sorted(map(tuple, spelling.variants(rows).collect())) == grouped(words)


def test_vocabulary_counts_runs_of_letters(spark):
    rows = [(1, "Hello, HELLO hello2 hell"), (2, None), (3, ""), (None, "hello École École2École"), (4, "École"), (4, "École")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n string")
    assert sorted(map(tuple, spelling.vocabulary(docs).collect())) == [("hello", 4), ("École", 5)]
    assert spelling.variants(spelling.vocabulary(docs.limit(0))).collect() == []


def exact(rows, queries, k):
    """The true nearest rows by brute force."""
    usable = [(i, np.array(v, float)) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    return {
        q: [i for _, i in sorted((-float(v @ w), i) for i, w in usable if i != q)[:k]] for q, v in usable if q in queries
    }


@pytest.mark.parametrize("block", [16384, 300])
def test_neighbours_reach_high_recall(spark, block, monkeypatch):
    """Random vectors of very different lengths, a third of them copies of one, and rows that take no part."""
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 20)
    monkeypatch.setattr(neighbours, "DEPTH", 100)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1200, 24)) * rng.lognormal(0, 0.5, (1200, 1))
    vectors[::3] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] + [1.0] * 23, []]
    rows += [(5000 + i, v) for i, v in enumerate(odd)] + [(None, rows[0][1])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, vector array<double>, score int")
    found = defaultdict(list)
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found[r["query_id"]]) + 1
        assert r["score"] == pytest.approx(float(vectors[r["query_id"]] @ vectors[r["vec_id"]]))
        found[r["query_id"]].append(r["vec_id"])
    true = exact(rows, set(range(0, 6000, 20)), 10)
    assert found.keys() == true.keys()
    assert sum(len(set(found[q]) & set(true[q])) for q in true) >= 0.95 * 10 * len(true)
    assert neighbours.nearest(df.limit(0), df.limit(0), 10).collect() == []


def test_few_vectors_are_all_found(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0]), (3, [-1.0, 5.0]), (3, [-1.0, 5.0])], "vec_id long, vector array<float>")
    found = neighbours.nearest(df, df.where("vec_id = 1"), 10).select("rank", "vec_id", "score").orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 2, 1.0), (2, 3, -1.0), (3, 3, -1.0)]
