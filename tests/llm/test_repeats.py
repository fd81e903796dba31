"""Repeat removal against a direct search over all windows."""

import hashlib
import random
from collections import Counter

import pytest

from bazaarlens.llm.passages import remove_repeated_passages
from bazaarlens.llm.suffixes import remove_repeated_bytes


def brute(sequences, length):
    """Per sequence, the positions covered by windows that start more than once."""
    seen = Counter(tuple(s[i : i + length]) for s in sequences for i in range(len(s) - length + 1))
    return [
        {j for i in range(len(s) - length + 1) if seen[tuple(s[i : i + length])] > 1 for j in range(i, i + length)}
        for s in sequences
    ]


@pytest.fixture(scope="module")
def texts():
    """Made-up word salad with shared passages, copies, loops and odd rows."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("abcdeé", k=pick.randint(1, 6)))
    passage = [word() for _ in range(90)]
    out = [None, "", " \t\n ", "one", "loop " * 80, "é" * 500, "x" * 700]
    for i in range(60):
        own = [word() for _ in range(pick.randint(0, 200))]
        if i % 3 == 0:
            at, lo = pick.randint(0, len(own)), pick.randint(0, 40)
            own[at:at] = passage[lo : lo + pick.randint(10, 50)]
        out.append(pick.choice([" ", "\n", " \x0b"]).join(own))
    return out + out[10:16] + [" ".join(passage)]


def rows(spark, texts):
    return spark.createDataFrame([(i // 2, t, "kept", i) for i, t in enumerate(texts)], "doc_id long, text string, counts string, n_words long")


def test_passages(spark, texts):
    found = {}
    out = remove_repeated_passages(rows(spark, texts).withColumnRenamed("n_words", "row"), window=35)
    for r in out.collect():
        found[r["row"]] = r
    words = [(t or "").encode().split() for t in texts]
    for i, (own, gone) in enumerate(zip(words, brute(words, 35))):
        kept = b" ".join(w for j, w in enumerate(own) if j not in gone).decode()
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept_text"]) == (len(own), len(gone), kept)
        assert sum(s["end"] - s["start"] for s in found[i]["removed"]) == len(gone)
    assert sum(r["n_removed"] for r in found.values()) > 100


def test_bytes(spark, texts):
    out = {r["row"]: r for r in remove_repeated_bytes(rows(spark, texts).withColumnRenamed("n_words", "row"), length=100).collect()}
    data = [(t or "").encode() for t in texts]
    for i, (own, gone) in enumerate(zip(data, brute(data, 100))):
        kept = bytes(b for j, b in enumerate(own) if j not in gone)
        assert out[i]["n_bytes"] == len(own) and out[i]["n_removed"] == len(gone)
        assert hashlib.sha256(out[i]["kept_bytes"]).digest() == hashlib.sha256(kept).digest()
    assert sum(r["n_removed"] for r in out.values()) > 100


def test_empty_and_clashing_columns(spark, texts):
    for remove in (remove_repeated_passages, remove_repeated_bytes):
        empty = remove(rows(spark, texts).limit(0))
        assert empty.count() == 0 and "n_removed" in empty.columns
        clash = remove(rows(spark, texts).withColumnRenamed("counts", "n_removed"))
        assert clash.columns.count("n_removed") == 1 and clash.count() == len(texts)
