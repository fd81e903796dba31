"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def labelled_keys(df: DataFrame, label: str, text: str, labels: DataFrame | None = None, row_id: str = "doc_id") -> DataFrame:
    """``label`` and ``key``, the hash of the text, of every row that has both.

    The label is a column of ``df``, or of ``labels``, which is joined on ``row_id``;
    only hashes take part in that join, not the texts.
    """
    rows = df.filter(F.col(text).isNotNull())
    key = F.xxhash64(text).alias("key")
    if labels is None:
        return rows.select(F.col(label).alias("label"), key).dropna()
    own = labels.select(row_id, F.col(label).alias("label")).dropna().distinct()
    return rows.select(row_id, key).join(own, row_id).select("label", "key")


def labelled_sample(df: DataFrame, keys: DataFrame, text: str, per_label: int) -> DataFrame:
    """The ``per_label`` distinct texts of each label (all, if fewer) with the smallest hashes: ``label, key, text``.

    ``keys`` comes from :func:`labelled_keys`. Copies of a text count once. A count
    per leading bits of the hash first finds up to where a label needs its keys,
    so that only about as many as wanted are ranked, however large the table. The
    number of labels must be small: the chosen hashes are broadcast.
    """
    distinct = keys.distinct().withColumn("bucket", F.shiftright("key", 64 - BUCKET_BITS))
    counted = distinct.groupBy("label", "bucket").agg(F.count(F.lit(1)).alias("n"))
    below = F.sum("n").over(Window.partitionBy("label").orderBy("bucket")) - F.col("n")
    cuts = counted.withColumn("below", below).filter(F.col("below") < per_label).groupBy("label").agg(F.max("bucket").alias("cut"))
    near = distinct.join(F.broadcast(cuts), "label").filter("bucket <= cut")
    place = F.row_number().over(Window.partitionBy("label").orderBy("key"))
    chosen = near.withColumn("place", place).filter(F.col("place") <= per_label).select("label", "key")
    texts = df.filter(F.col(text).isNotNull()).select(F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    return texts.join(F.broadcast(chosen), "key").groupBy("label", "key").agg(F.first("text").alias("text"))
