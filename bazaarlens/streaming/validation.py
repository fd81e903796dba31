"""Row-by-row stream checks routed to a clean sink and a quarantine sink.

Both outputs are Structured Streaming Parquet file sinks. The sink's own
commit log makes each micro-batch visible exactly once, and the checkpoint
lets a restarted query continue from the last committed offset without losing
or repeating rows. Each sink is its own query over the same source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning


def _run_to_sink(df: DataFrame, path: str, checkpoint: str, name: str) -> None:
    query = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def route(stream: DataFrame, verdict: Column, is_clean: Column, root: str, prefix: str) -> tuple[str, str]:
    """Send clean rows and flagged rows (with their verdict) to two sinks; run to the end."""
    tagged = stream.withColumn("_verdict", verdict)
    clean = tagged.filter(is_clean).drop("_verdict")
    flagged = tagged.filter(~is_clean).withColumnRenamed("_verdict", "verdict")
    clean_path, quarantine_path = f"{root}/clean", f"{root}/quarantine"
    _run_to_sink(clean, clean_path, f"{root}/_checkpoints/clean", f"{prefix}_clean")
    _run_to_sink(flagged, quarantine_path, f"{root}/_checkpoints/quarantine", f"{prefix}_quarantine")
    return clean_path, quarantine_path


def validate_payment_stream(spark: SparkSession, payments: DataFrame, root: str) -> DataFrame:
    """Valid payment rows to the clean sink, rejected ones with their first broken rule
    to quarantine; returns every row seen so far with ``reject_reason``."""
    reason = cleaning.payment_reject_reason()
    clean_path, quarantine_path = route(payments, reason, reason.isNull(), root, "payments")
    cols = payments.columns
    clean = spark.read.parquet(clean_path).select(*cols, F.lit(None).cast("string").alias("reject_reason"))
    rejected = spark.read.parquet(quarantine_path).select(*cols, F.col("verdict").alias("reject_reason"))
    return clean.unionByName(rejected)


def quarantine_order_stream(spark: SparkSession, orders: DataFrame, root: str) -> DataFrame:
    """Orders without timeline anomalies to the clean sink, flagged ones with the
    names of the broken rules to quarantine; returns every row with ``flags``."""
    names = cleaning.timeline_flag_names()
    clean_path, quarantine_path = route(orders, names, F.size(names) == 0, root, "orders")
    keep = ["order_id", "order_purchase_timestamp"]
    clean = spark.read.parquet(clean_path).select(*keep, F.array().cast("array<string>").alias("flags"))
    flagged = spark.read.parquet(quarantine_path).select(*keep, F.col("verdict").alias("flags"))
    return clean.unionByName(flagged)
