"""Fill-in-the-middle against a second, plain implementation of the same rules."""

import hashlib
import re

from pyspark.sql import functions as F

from bazaarlens.llm.infilling import fill_in_middle, restored_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "one", "a b\tc\n", " wide\u0085 space ", "keeps <S> as it is", "<", "x <P", "日本 語\U0001f600 z"]


def by_hand(i, text):
    digest = hashlib.sha256(f"42:{i}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_as_drawn_and_can_be_restored(spark):
    texts = TEXTS * 12 + ["word  and\n" * 60_000]
    # The input's own fim_form is replaced, its other columns stay.
    df = spark.createDataFrame([(i, t, "old", i % 3) for i, t in enumerate(texts)], "doc_id long, text string, fim_form string, n int")
    out = fill_in_middle(df).withColumn("restored", restored_text()).collect()
    assert len(out) == len(texts) and {r["fim_form"] for r in out} == {"plain", "psm", "spm"}
    for r in out:
        found = r["n_units"], r["fim_form"], r["prefix_chars"], r["middle_chars"], r["fim_text"]
        assert found == by_hand(r["doc_id"], texts[r["doc_id"]])
        assert r["restored"] == (texts[r["doc_id"]] or "") and r["n"] == r["doc_id"] % 3


def test_repeated_rows_null_ids_and_no_rows(spark):
    df = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c")], "doc_id long, text string")
    rows = fill_in_middle(df, plain_percent=0, spm_percent=0).collect()
    assert {r["fim_form"] for r in rows} == {"psm"} and len({r["fim_text"] for r in rows if r["doc_id"] == 7}) == 1
    assert fill_in_middle(df.filter(F.lit(False))).collect() == []
