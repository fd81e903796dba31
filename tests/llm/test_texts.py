"""Packing, mixing and the two text classifiers."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bazaarlens.llm.language import fit_languages, identify_languages
from bazaarlens.llm.mixing import mix_sources
from bazaarlens.llm.packing import pack, pack_sequences, word_tokens
from bazaarlens.llm.quality import fit_quality, score_quality
from bazaarlens.llm.samples import labelled_keys, labelled_sample

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SYLLABLES = {"aa": "the ing er on th re", "bb": "der sch ung ein ich", "cc": "eau ou les ment que"}


def prose(pick, lang, n):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(pick.choices(parts, k=pick.randint(1, 3))) for _ in range(n))


def test_differencing_fills_without_overflow():
    pick = random.Random(0)
    sizes = [pick.randint(1, 1500) for _ in range(600)]
    found = pack(sizes, 4096)
    assert sorted(i for own in found for i in own) == list(range(600))
    assert max(sum(sizes[i] for i in own) for own in found) <= 4096
    assert len(found) <= 1.02 * sum(sizes) / 4096 + 1
    assert pack([], 10) == []


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs tokenizer files")
def test_every_token_lies_in_one_piece(spark):
    pick = random.Random(1)
    texts = [None, "", "Ça va? <|endoftext|>x\nİstanbul ΣΑΣ", "a b\x1cc don't ́x ²", "naïve ªº ß­", "日本語\ttext!!", prose(pick, "aa", 6000)]
    texts += [prose(pick, "bb", pick.randint(1, 400)) for _ in range(60)] * 2
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = pack_sequences(df, TOKENIZER, capacity=512).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["token_ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        ids = [x for start, own in sorted(pieces[i]) for x in own]
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
    for own in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(own), sorted(own)[1:] + [(sum(n for _, n in own), 0)]))
        assert sum(n for _, n in own) <= 512
    assert pack_sequences(df.limit(0), TOKENIZER).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs tokenizer files")
def test_known_pieces_are_not_encoded_again():
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    first, _ = word_tokens(definition).encode(["Ça va, naïve 日本語"], 2)
    known = word_tokens(definition)
    known.learn_pieces = None
    again, starts = known.encode(["ça VA, naïve, 日本語", "va"], 2)
    del known.learn_pieces
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert first.tolist() == [*tokenizer.encode("Ça va, naïve 日本語", add_special_tokens=False).ids, 2]
    assert again[: starts[1]].tolist() == [*tokenizer.encode("ça VA, naïve, 日本語", add_special_tokens=False).ids, 2]


def test_mix_meets_the_limit_and_keeps_all(spark):
    rows = [(i, "w " * 20, "big" if i % 10 else ("small" if i % 20 else None)) for i in range(4000)]
    df = spark.createDataFrame([(i, f"{t}{i}", s) for i, t, s in rows] + [(-1, None, "mute")], "id long, text string, source string")
    out = mix_sources(df, max_epochs=2.5).collect()
    count = defaultdict(int)
    for r in out:
        count[r["source"]] += 1
        assert 0 <= r["mix_order"] <= 1
    assert {r["id"] for r in out if r["mix_epoch"] == 0} == {r[0] for r in rows} | {-1}
    assert count["big"] == 3600 and count["mute"] == 1
    assert count["small"] == pytest.approx(500, rel=0.1) and count[None] == pytest.approx(500, rel=0.1)
    even = mix_sources(df, max_epochs=None, target_entropy=0.7).groupBy("source").agg(F.max("mix_weight")).collect()
    weights = [w for _, w in even if w]
    assert -sum(w * np.log(w) for w in weights) == pytest.approx(0.7, abs=1e-6)
    assert mix_sources(df.limit(0)).count() == 0


def test_mix_spreads_equal_texts(spark):
    rows = [(i, "same text", "big" if i < 3000 else "small") for i in range(4000)]
    out = mix_sources(spark.createDataFrame(rows, "id long, text string, source string"), max_epochs=1.5).collect()
    small = [r for r in out if r["source"] == "small"]
    assert len(small) == pytest.approx(1500, rel=0.1) and len(out) == 3000 + len(small)
    assert len({r["mix_order"] for r in small}) > 1400


def test_sample_takes_each_text_once(spark):
    rows = [("aa", f"copied {i % 5}") for i in range(2000)] + [("bb", "same")] * 900 + [("bb", f"text {i}") for i in range(100)]
    df = spark.createDataFrame(rows + [(None, "x"), ("aa", None)], "lang string, text string")
    out = labelled_sample(df, labelled_keys(df, "lang", "text"), "text", 20).collect()
    assert sorted(r["text"] for r in out if r["label"] == "aa") == [f"copied {i}" for i in range(5)]
    assert len({r["text"] for r in out if r["label"] == "bb"}) == 20 and len(out) == 25


def test_sample_has_the_smallest_hashes_of_a_separate_label_table(spark):
    df = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = df.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("quality")).filter("doc_id < 4000")
    out = labelled_sample(df, labelled_keys(df, "quality", "text", labels), "text", 100).collect()
    hashed = df.join(labels, "doc_id").select("quality", F.xxhash64("text")).collect()
    for label in (0, 1):
        assert sorted(r["key"] for r in out if r["label"] == label) == sorted(h for q, h in hashed if q == label)[:100]


def test_quality_learns_from_the_end_of_long_texts(spark):
    """Good and bad texts differ only in their second half, far from the start."""
    pick = random.Random(7)
    rows = []
    for i in range(240):
        end = " ".join(w + pick.choice(["###", "$$$"]) for w in prose(pick, "aa", 4000).split()) if i % 2 else prose(pick, "bb", 4000)
        rows.append((1 - i % 2, prose(pick, "aa", 4000) + " " + end))
    model = fit_quality(spark.createDataFrame(rows[:160], "quality int, text string"))
    out = score_quality(spark.createDataFrame(rows[160:], "quality int, text string"), model).collect()
    assert np.mean([(r["quality_score"] >= 0.5) == (r["quality"] == 1) for r in out]) > 0.95


def test_no_labelled_texts(spark):
    df = spark.createDataFrame([(1, "some text", None), (2, "12", None)], "doc_id long, text string, lang string")
    for rows in (df, df.limit(0)):
        named = identify_languages(df, fit_languages(rows)).collect()
        assert [(r["lang_pred"], r["lang_score"], r["lang_rejected"]) for r in named] == [("und", 0.0, False), ("und", 0.0, True)]
        model = fit_quality(rows, labels=df.select("doc_id", F.lit(None).cast("int").alias("quality")))
        assert {r["quality_score"] for r in score_quality(df, model).collect()} == {0.5}


def test_languages_held_out(spark):
    pick = random.Random(2)
    rows = [(lang, prose(pick, lang, pick.randint(3, 200))) for lang in SYLLABLES for _ in range(80)]
    model = fit_languages(spark.createDataFrame(rows[::2] + [(None, "x"), ("aa", None)], "lang string, text string"))
    tests = rows[1::2] + [("und", t) for t in (None, "", "12 ?! --")]
    out = identify_languages(spark.createDataFrame(tests, "lang string, text string"), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in out]) > 0.97
    assert all(r["lang_pred"] == "und" and r["lang_rejected"] and r["lang_score"] == 0 for r in out[-3:])
    assert not any(r["lang_rejected"] for r in out[:-3])


def test_long_texts_of_other_languages_are_rejected(spark):
    """The made-up language "dd" borrows two words in three from a learned one."""
    pick = random.Random(5)
    rows = [(lang, prose(pick, lang, pick.choice([4, 8, 150, 300]))) for lang in ("aa", "bb") for _ in range(400)]
    model = fit_languages(spark.createDataFrame(rows[::2], "lang string, text string"))
    parts = "ka lo mi nu po ra su ti vo".split()
    other = [("dd", prose(pick, "aa", 200) + " " + " ".join("".join(pick.choices(parts, k=2)) for _ in range(100))) for _ in range(20)]
    out = identify_languages(spark.createDataFrame(rows[1::2] + other, "lang string, text string"), model).collect()
    assert all(r["lang_rejected"] for r in out[-20:])
    assert not any(r["lang_rejected"] for r in out[:-20])


def test_quality_held_out(spark):
    pick = random.Random(3)
    rows = []
    for _ in range(300):
        text = prose(pick, pick.choice(["aa", "bb"]), 150)
        rows += [(1, text), (0, " ".join(w + pick.choice(["###", "$$$"]) for w in text.split()))]
    model = fit_quality(spark.createDataFrame(rows[:400], "quality int, text string"))
    out = score_quality(spark.createDataFrame(rows[400:] + [(None, None), (None, "")], "quality int, text string"), model).collect()
    assert np.mean([(r["quality_score"] >= 0.5) == (r["quality"] == 1) for r in out[:-2]]) > 0.95
    assert all(0 <= r["quality_score"] <= 1 for r in out)
    few = fit_quality(spark.createDataFrame([(1, "a")], "quality int, text string"))
    assert 0 < score_quality(spark.createDataFrame([("b",)], "text string"), few).first()["quality_score"] < 1
