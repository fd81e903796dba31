"""Benchmark passages against comparing every window of every text."""

import random
import re

from bazaarlens.llm.decontamination import mark_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_hand(text, items):
    own, hit, ids = words(text), set(), set()
    for i, item in items:
        w = words(item)
        n = min(len(w), 10)
        windows = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if n else set()
        starts = [k for k in range(len(own) - n + 1) if tuple(own[k : k + n]) in windows]
        hit |= {k + j for k in starts for j in range(n)}
        ids |= {str(i)} if starts and i is not None else set()
    return len(own), len(hit), sorted(ids), bool(hit)


def test_every_shared_window_is_found(spark):
    pick = random.Random(5)
    draw = lambda n: " ".join(pick.choices(["a", "b", "Cé", "d9", "É"], k=n))
    items = [(i, draw(pick.randint(10, 40))) for i in range(12)]
    items += [(20, "one two THREE"), (21, "x"), (22, ""), (23, None), (None, draw(12)), (24, items[0][1]), (25, "q r s t u v w x y")]
    texts = [None, "", "...", "one-two, three", "éx x", "q r s t u v w x y z"] + [draw(pick.randint(1, 80)) for _ in range(150)]
    texts += [f"{draw(30)} {items[3][1].upper()}\n{items[4][1]}"] * 20 + [" ".join([items[5][1], draw(9)] * 400)]
    # Input columns named like results are replaced; ids repeat and may be null.
    rows = [(i % 50 or None, t, "old", i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, items string, span int").repartition(4)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = mark_benchmark_passages(df, benchmark).collect()
    assert len(out) == len(texts)
    for r in out:
        assert (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) == by_hand(texts[r["span"]], items)


def test_no_texts_and_no_items(spark):
    df = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = df.withColumnRenamed("doc_id", "item_id")
    assert mark_benchmark_passages(df.limit(0), items).count() == 0
    assert [r["n_hit"] for r in mark_benchmark_passages(df, items.limit(0)).collect()] == [0]
    assert [r["n_hit"] for r in mark_benchmark_passages(df, items).collect()] == [3]
