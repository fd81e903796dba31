"""Per-person purchase totals kept up to date month by month.

The state holds one row per person and purchase month. A fingerprint of each
month's orders tells whether the month has changed since it was merged; only
changed months are computed and written. They go to folders of their own, and a
ledger of merged months, appended afterwards, names the folder that counts. So a
merge that was stopped leaves nothing behind that is taken as merged, and an order
that arrives late is counted once its month is merged again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import MONEY

STATE_SCHEMA = (
    "customer_unique_id string, last_purchase_dt timestamp_ntz, frequency bigint, monetary decimal(18,2), purchase_month date, merge string"
)
LEDGER_SCHEMA = "purchase_month date, fingerprint string, merge string, merged_at timestamp"
COUNTED = ["customer_unique_id", "order_id", "purchase_dt", "payment_value"]


def month_rows(abt: DataFrame) -> DataFrame:
    """Per person and purchase month: last purchase, orders and value."""
    per_order = (
        abt.filter(F.col("customer_unique_id").isNotNull() & F.col("purchase_month").isNotNull())
        .groupBy("customer_unique_id", "order_id")
        .agg(
            F.min("purchase_month").alias("purchase_month"),
            F.max("purchase_dt").alias("t"),
            F.sum_distinct(F.round("payment_value", 2).cast(MONEY)).alias("v"),
        )
    )
    return per_order.groupBy("customer_unique_id", "purchase_month").agg(
        F.max("t").alias("last_purchase_dt"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("v"), F.lit(0)).cast(MONEY).alias("monetary"),
    )


def month_fingerprints(abt: DataFrame) -> DataFrame:
    """One row per purchase month: a hash of the rows that its totals are taken from, in any order."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *COUNTED).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    rows = abt.filter("purchase_month is not null").groupBy("purchase_month")
    return rows.agg(F.concat_ws(":", F.count(F.lit(1)).cast("string"), *sums).alias("fingerprint"))


def merge_months(abt: DataFrame, path: str) -> DataFrame:
    """Merge the months of ``abt`` that have changed into the state at ``path``; return the totals per person.

    Months that ``abt`` does not hold stay in the state as they are but do not
    count in the totals returned.
    """
    spark = abt.sparkSession
    months = {r["purchase_month"]: r["fingerprint"] for r in month_fingerprints(abt).collect()}
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{path}/merged")
    except AnalysisException:
        ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    newest = ledger.groupBy("purchase_month").agg(F.max_by(F.struct("fingerprint", "merge"), "merged_at").alias("last"))
    merged = {r["purchase_month"]: r["last"] for r in newest.collect()}
    current = {m: merged[m]["merge"] for m, found in months.items() if m in merged and merged[m]["fingerprint"] == found}
    changed = sorted(set(months) - set(current))
    if changed:
        merge = uuid.uuid4().hex
        rows = month_rows(abt.filter(F.col("purchase_month").isin(changed))).hint("rebalance", "purchase_month")
        rows.withColumn("merge", F.lit(merge)).write.mode("append").partitionBy("purchase_month", "merge").parquet(f"{path}/months")
        noted = spark.createDataFrame([(m, months[m], merge) for m in changed], "purchase_month date, fingerprint string, merge string")
        noted.coalesce(1).withColumn("merged_at", F.current_timestamp()).write.mode("append").parquet(f"{path}/merged")
        current |= dict.fromkeys(changed, merge)
    if not current:
        return person_totals(spark.createDataFrame([], STATE_SCHEMA))
    state = spark.read.schema(STATE_SCHEMA).parquet(f"{path}/months")
    counting = F.broadcast(spark.createDataFrame(sorted(current.items()), "purchase_month date, merge string"))
    return person_totals(state.join(counting, ["purchase_month", "merge"]))


def person_totals(state: DataFrame) -> DataFrame:
    return state.groupBy("customer_unique_id").agg(
        F.min("purchase_month").alias("first_month"),
        F.max("last_purchase_dt").alias("last_purchase_dt"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").cast("double").alias("monetary"),
        F.count(F.lit(1)).alias("n_months"),
    )
