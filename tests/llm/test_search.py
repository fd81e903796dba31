"""Ranked search against scoring every text for every query."""

import math
import random
import re
from collections import Counter

import pytest

from bazaarlens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_hand(docs, queries, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_all = sum(bool(c) for _, c in counted)
    length = sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = set()
    for q, text in queries:
        scored = []
        for i, c in counted:
            m = 75 + (25 * c.total() * n_all) // length
            parts = [(math.floor(1000 * math.log((2 * n_all + 2) / (2 * held[t] + 1))), c[t]) for t in terms(text) if t in c]
            scored.append((-sum(w * ((1_000_000_000 * n) // (1000 * n + 12 * m)) for w, n in parts), i))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)}
    return out


@pytest.mark.parametrize("chunk_bytes, depth", [(8 << 20, 64), (600, 2)])
def test_best_texts_equal_a_full_scan(spark, monkeypatch, chunk_bytes, depth):
    monkeypatch.setattr(search, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(search, "FIRST_DEPTH", depth)
    monkeypatch.setattr(search, "QUERY_BYTES", 400)
    pick = random.Random(3)
    words = [f"w{int(pick.paretovariate(0.7))}" for _ in range(4000)] + ["Été", "DIES-irae", "x_y", "İ"]
    docs = [(i, " ".join(pick.choices(words, k=pick.randint(1, 60)))) for i in range(400)]
    # Copies tie with each other; odd texts have no terms or very many.
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "..."), (2003, "w1 w2 rare " * 3000)]
    queries = [(i, " ".join(pick.choices(words, k=pick.randint(1, 12)))) for i in range(25)] + [(90, docs[5][1]), (91, None), (92, "nowhere"), (93, "")]
    pick.shuffle(docs)
    df = spark.createDataFrame([(i, t, 1.5) for i, t in docs], "doc_id long, text string, score double").repartition(5)
    asked = spark.createDataFrame(queries + queries[:2], "item_id long, text string")
    found = [tuple(r) for r in search.rank_texts(df, asked, k=7).collect()]
    assert len(found) == len(set(found)) and set(found) == by_hand(docs, queries, 7)


def test_no_texts_and_no_queries(spark):
    df = spark.createDataFrame([(1, "a b"), (None, "a b")], "doc_id long, text string")
    assert search.rank_texts(df.limit(0), df, query_id="doc_id").count() == 0
    assert search.rank_texts(df, df.limit(0), query_id="doc_id").count() == 0
    assert {r["doc_id"] for r in search.rank_texts(df, df.withColumnRenamed("doc_id", "item_id").limit(1)).collect()} <= {1}
