"""Approximate aggregates for dashboards: sketches instead of exact state.

``approx_count_distinct`` keeps a HyperLogLog++ sketch per group and
``percentile_approx`` a bounded quantile summary per group; both merge
partial sketches across tasks, so memory per group stays fixed however many
rows a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import basket

BUYERS_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_monthly_buyers(abt: DataFrame, rsd: float = BUYERS_RSD) -> DataFrame:
    """Estimated distinct persons per purchase month (relative error about ``rsd``)."""
    return (
        abt.filter(F.col("purchase_month").isNotNull())
        .groupBy("purchase_month")
        .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("n_buyers_est"))
    )


def approx_payment_quantiles(valid_payments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate p50/p90/p99 of payment value per type."""
    q = F.percentile_approx("payment_value", [0.5, 0.9, 0.99], accuracy)
    agg = (
        valid_payments.groupBy("payment_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), q.alias("_q"))
    )
    return agg.select(
        "payment_type", "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_top_category_pairs(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k strongest category pairs with their counts as estimates.

    Pair counting is one partially aggregated shuffle over distinct categories
    per order, so the counts are exact at no extra cost; they are reported as
    ``n_est``.
    """
    top = basket.top_pairs(basket.category_pairs(lines), k)
    return top.select("rank", "category_a", "category_b", F.col("n").cast("double").alias("n_est"))
