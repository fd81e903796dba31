"""The Jaccard join against a comparison of all pairs."""

import random

import pytest

from bazaarlens.llm import shingles
from bazaarlens.llm.groups import components


def all_pairs(texts, ids, words, percent):
    sets = []
    for t in texts:
        own = [w.lower() for w in (t or "").split()]
        sets.append({tuple(own[i : i + words]) for i in range(len(own) - words + 1)} or ({tuple(own)} if own else set()))
    label = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {k: min(i for i, x in zip(ids, label) if x == k) for k in set(label)}
    return [(len(s), least[k]) for s, k in zip(sets, label)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: families of edited copies around the threshold, copies and odd rows."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefgh", k=3))
    out = [None, "", "  ", "a b", "A B", "a b c", "same " * 50]
    for _ in range(12):
        base = [word() for _ in range(pick.choice([5, 12, 60, 150]))]
        for _ in range(pick.randint(1, 14)):
            own = list(base)
            for _ in range(pick.randint(0, max(1, len(own) // 25))):
                own[pick.randrange(len(own))] = word()
            out.append(" ".join(own))
    return out + out[8:12]


@pytest.mark.parametrize("block_rows", [4096, 5])
def test_components(spark, texts, monkeypatch, block_rows):
    monkeypatch.setattr(shingles, "BLOCK_ROWS", block_rows)
    ids = [1000 - 3 * i for i in range(len(texts))]
    df = spark.createDataFrame(list(zip(ids, texts, ["x"] * len(ids))), "doc_id long, text string, row string")
    out = {r["doc_id"]: r for r in shingles.join_near_texts(df, words=4, percent=85).collect()}
    expected = all_pairs(texts, ids, 4, 85)
    assert [(out[i]["n_shingles"], out[i]["component_id"]) for i in ids] == expected
    heads = [r for r in out.values() if r["row_number"] == r["component_row"]]
    assert len(heads) == len({r["component_row"] for r in out.values()})


def test_empty(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert shingles.join_near_texts(df).count() == 0


def test_reachable_nodes(spark):
    pick = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(pick.randint(100, 160), pick.randint(100, 160)) for _ in range(60)] + [(900, x) for x in range(800, 850)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    label = {x: x for e in edges for x in e}
    for _ in range(60):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    assert found == {k: v for k, v in label.items() if any(k in e and e[0] != e[1] for e in edges)}


def test_tables_that_grow_with_the_corpus_are_not_sent_through_the_driver(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = shingles.join_near_texts(docs)
    assert len(found.collect()) == len(texts)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "BroadcastHashJoin" not in plan
