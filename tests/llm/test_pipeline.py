"""The stages from crawled documents to packed sequences, on made-up texts."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .test_texts import SYLLABLES, TOKENIZER, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus():
    """Clean texts, near copies, a passage that many share, and odd rows."""
    pick = random.Random(11)
    rows = [(i, prose(pick, lang := pick.choice(list(SYLLABLES)), pick.randint(20, 200)), lang) for i in range(240)]
    shared = prose(pick, "aa", 70)
    rows += [(300 + i, rows[i][1] + " end", rows[i][2]) for i in range(60)] + [(400 + i, rows[3][1], rows[3][2]) for i in range(40)]
    rows += [(500 + i, f"{prose(pick, 'aa', 60)} {shared} {prose(pick, 'aa', 60)}", "aa") for i in range(20)]
    rows += [(600, None, "aa"), (601, "", None), (602, "12 !", None), (603, rows[0][1], None)]
    return [(i, t, lang, f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t, lang in rows]


def kept(spark, rows, stages):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:stages]:
        docs = spark.createDataFrame(stage(spark, docs, "").toArrow(), SCHEMA)
        sizes.append(docs.count())
    return sizes, sorted((r["doc_id"], r["text"]) for r in docs.collect())


def test_order_of_rows_does_not_change_what_is_kept(spark):
    rows = corpus()
    sizes, first = kept(spark, rows, 3)
    assert sizes[0] == len(rows) - 3 and sizes[1] == 260
    assert {i for i, _ in first} == {*range(240), *range(500, 520)}
    assert kept(spark, rows[::-1], 3) == (sizes, first)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs tokenizer files")
def test_pipeline_packs_what_is_left_and_takes_no_rows(spark, tmp_path):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    docs.write.parquet(str(tmp_path / "some" / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path / "some"))
    assert out.filter(F.col("offset") + F.col("length") > 4096).count() == 0 and out.select("doc_id").distinct().count() == 260
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
