"""Find benchmark passages in training texts by winnowed fingerprints.

Of every window of ten words the smallest hash among its six five-word grams is
kept. Equal windows keep equal hashes, so two texts that share ten words in a row
share a fingerprint, while each text keeps only a few. Texts and benchmark items
meet on fingerprints; each hit is then extended to the windows around it, which
count only if all their words are equal. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
ADDED = ["n_words", "n_hit", "items", "contaminated"]
KEY = ["__key", "__check"]


def folded(text: str) -> Column:
    """The text with A-Z in lower case; null becomes empty."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.coalesce(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)), F.lit(""))


def with_words(df: DataFrame, text: str) -> DataFrame:
    """Add ``__words``: runs of digits, letters and non-ASCII characters."""
    return df.withColumn("__words", F.regexp_extract_all(folded(text), F.lit(WORD), F.lit(0)))


def with_prints(df: DataFrame, window: int) -> DataFrame:
    """Add ``__prints``: for each window of ``__words``, the smallest hash among its grams of half that length."""
    gram = (window + 1) // 2
    ahead = lambda name, i, n: [F.get(name, i + j) for j in range(n)]
    hashed = df.withColumn("__hashes", F.transform("__words", lambda word: F.xxhash64(word)))
    grams = hashed.withColumn("__grams", F.transform("__hashes", lambda _, i: F.xxhash64(*ahead("__hashes", i, gram))))
    least = F.transform("__grams", lambda first, i: F.least(first, *ahead("__grams", i, window - gram + 1)))
    whole = F.greatest(F.size("__words") - F.lit(window - 1), F.lit(0))
    return grams.withColumn("__prints", F.slice(least, F.lit(1), whole)).drop("__hashes", "__grams")


def item_windows(benchmark: DataFrame, item_id: str, text: str, window: int) -> dict[int, DataFrame]:
    """Distinct windows of the items by their number of words: ``print``, ``passage`` and the ``ids`` that hold it."""
    items = with_words(benchmark.select(F.col(item_id).cast("string").alias("__item"), F.col(text).alias("__text")), "__text")
    items = items.select("__item", "__words", F.least(F.size("__words"), F.lit(window)).alias("__span")).filter("__span > 0")
    found = {}
    for span in sorted(r["__span"] for r in items.select("__span").distinct().collect()):
        rows = with_prints(items.filter(F.col("__span") == span), span).select("*", F.posexplode_outer("__prints").alias("start", "print")).filter("print is not null")
        rows = rows.withColumn("passage", F.array_join(F.slice("__words", F.col("start") + 1, F.lit(span)), " "))
        found[span] = rows.groupBy("print", "passage").agg(F.collect_set("__item").alias("ids"))
    return found


def passages_in(texts: DataFrame, windows: DataFrame, span: int) -> DataFrame:
    """Where windows of ``span`` words occur in texts: first and last word (from 1) and the ``ids`` of the items."""
    prints = with_prints(with_words(texts, "__text"), span).select(*KEY, F.explode_outer(F.array_distinct("__prints")).alias("print"))
    met = prints.join(windows.select("print").distinct(), "print", "left_semi").groupBy(*KEY).agg(F.collect_set("print").alias("__met"))
    near = with_prints(with_words(texts.join(met, KEY), "__text"), span)
    starts = F.filter(F.sequence(F.lit(1), F.size("__prints")), lambda i: F.array_contains("__met", F.get("__prints", i - 1)))
    near = near.select(*KEY, "__words", F.explode_outer(starts).alias("start"))
    near = near.select(*KEY, "start", F.array_join(F.slice("__words", F.col("start"), F.lit(span)), " ").alias("passage"))
    return near.join(windows, "passage").select(*KEY, "start", (F.col("start") + span - 1).alias("end"), "ids")


def mark_benchmark_passages(
    df: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10
) -> DataFrame:
    """Mark texts that contain ``window`` words in a row of a benchmark item.

    Returns the columns of ``df`` and

    * ``n_words``: words of the whole text (A-Z in lower case; other ASCII than letters and digits separates),
    * ``n_hit``: words that lie in such a passage,
    * ``items``: sorted ids (as text) of the items whose passages occur,
    * ``contaminated``: whether there are any hits.

    They replace input columns of the same names. An item of fewer words counts
    as a whole; one without words never occurs. Null and empty texts have no
    words. Items without an id mark words but can't be listed. Texts are matched
    by content, so rows need no key and copies are judged alike.
    """
    kept = [c for c in df.columns if c.lower() not in ADDED]
    n_words = F.regexp_count(folded(text), F.lit(WORD)).cast("long")
    keys = [F.xxhash64(text).alias(KEY[0]), F.xxhash64(F.lit(1), text).alias(KEY[1])]
    texts = df.select(*keys, F.col(text).alias("__text"))
    hits = [passages_in(texts, windows, span) for span, windows in item_windows(benchmark, item_id, item_text, window).items()]
    if not hits:
        none = [F.lit(0).cast("long"), F.array().cast("array<string>"), F.lit(False)]
        return df.select(*kept, n_words.alias("n_words"), *(c.alias(name) for c, name in zip(none, ADDED[1:])))
    covered = F.flatten(F.transform(F.collect_set(F.struct("start", "end")), lambda x: F.sequence(x["start"], x["end"])))
    marked = reduce(DataFrame.union, hits).groupBy(*KEY).agg(
        F.size(F.array_distinct(covered)).cast("long").alias("__hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("__items"),
    )
    joined = df.select(*kept, n_words.alias("n_words"), *keys).join(marked, KEY, "left")
    return joined.select(
        *kept,
        "n_words",
        F.coalesce("__hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("__items", F.array().cast("array<string>")).alias("items"),
        F.col("__hit").isNotNull().alias("contaminated"),
    )
