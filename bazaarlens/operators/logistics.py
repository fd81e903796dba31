"""Delivery logistics: purchase heat map, stage durations, state delivery gaps.

Clean orders are reduced to one row per order_id first. Stage durations are
stacked into long form with ``inline`` (no self-union), and exact medians use
the distributed radix selection on whole microseconds, so the state holding
40% of orders is never collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_DAY, elapsed_days, elapsed_micros, month_start, weekday_monday0
from .ranking import median_of

STAGES = [
    ("approval", "order_purchase_timestamp", "order_approved_at"),
    ("handling", "order_approved_at", "order_delivered_carrier_date"),
    ("line_haul", "order_delivered_carrier_date", "order_delivered_customer_date"),
]


def distinct_orders(clean_orders: DataFrame) -> DataFrame:
    return clean_orders.dropDuplicates(["order_id"])


def heat_7x24(clean_orders: DataFrame) -> DataFrame:
    """Orders per (weekday Mon=0, hour), all 168 cells present."""
    spark = clean_orders.sparkSession
    orders = distinct_orders(clean_orders).filter(F.col("order_purchase_timestamp").isNotNull())
    counts = orders.groupBy(
        weekday_monday0("order_purchase_timestamp").alias("weekday"), F.hour("order_purchase_timestamp").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(7 * 24).select(
        (F.col("id") / 24).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    return grid.join(counts, ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_orders")
    )


def heat_7x24_state(clean_orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Orders per (customer_state, weekday, hour) with at least one order."""
    orders = distinct_orders(clean_orders).filter(F.col("order_purchase_timestamp").isNotNull())
    joined = orders.join(buyers.select("customer_id", "customer_state"), "customer_id", "inner")
    return joined.groupBy(
        "customer_state",
        weekday_monday0("order_purchase_timestamp").alias("weekday"),
        F.hour("order_purchase_timestamp").alias("hour"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n_orders"))


def stage_rows(clean_orders: DataFrame) -> DataFrame:
    """One row per (order, stage) for orders with all four times known."""
    times = [c for _, s, e in STAGES for c in (s, e)]
    orders = distinct_orders(clean_orders)
    for c in set(times):
        orders = orders.filter(F.col(c).isNotNull())
    stacked = F.array(
        *[
            F.struct(F.lit(name).alias("stage"), elapsed_micros(start, end).alias("micros"))
            for name, start, end in STAGES
        ]
    )
    return orders.select("order_id", month_start("order_purchase_timestamp").alias("purchase_month"), F.inline(stacked))


def stage_day_freq(clean_orders: DataFrame) -> DataFrame:
    """Orders per (stage, whole elapsed days, floored)."""
    rows = stage_rows(clean_orders)
    days = F.floor(F.col("micros") / F.lit(MICROS_PER_DAY)).cast("bigint")
    return rows.groupBy("stage", days.alias("days")).agg(F.count(F.lit(1)).cast("bigint").alias("n_orders"))


def _shares(means: DataFrame, keys: list[str]) -> DataFrame:
    totals = means.groupBy(*keys).agg(F.sum("mean_days").alias("_tot")) if keys else None
    if keys:
        joined = means.join(totals, keys)
    else:
        joined = means.withColumn("_tot", means.agg(F.sum("mean_days")).scalar())
    return joined.withColumn(
        "share_pct", F.when(F.col("_tot") != 0, 100.0 * F.col("mean_days") / F.col("_tot"))
    ).drop("_tot")


def stage_durations(clean_orders: DataFrame) -> DataFrame:
    """Mean days per stage and its share of the summed stage means."""
    rows = stage_rows(clean_orders)
    means = rows.groupBy("stage").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"), (F.avg("micros") / F.lit(float(MICROS_PER_DAY))).alias("mean_days")
    )
    return _shares(means, []).select("stage", "n_orders", "mean_days", "share_pct")


def stage_durations_by_month(clean_orders: DataFrame) -> DataFrame:
    """Mean days and share per (purchase month, stage)."""
    rows = stage_rows(clean_orders)
    means = rows.groupBy("purchase_month", "stage").agg(
        F.countDistinct("order_id").cast("bigint").alias("n_orders"),
        (F.avg("micros") / F.lit(float(MICROS_PER_DAY))).alias("mean_days"),
    )
    return _shares(means, ["purchase_month"]).select("purchase_month", "stage", "n_orders", "mean_days", "share_pct")


def delivery_order_grain(abt: DataFrame) -> DataFrame:
    """Distinct (order, state, fulfilment) rows with both known, with exact micros."""
    return (
        abt.filter(F.col("days_total_fulfillment").isNotNull() & F.col("customer_state").isNotNull())
        .select(
            "order_id",
            "customer_state",
            "days_total_fulfillment",
            "purchase_month",
            elapsed_micros("order_purchase_timestamp", "order_delivered_customer_date").alias("micros"),
        )
        .dropDuplicates(["order_id", "customer_state", "days_total_fulfillment"])
    )


def _delivery_means(orders: DataFrame, keys: list[str]) -> DataFrame:
    return orders.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"), F.avg("days_total_fulfillment").alias("mean_days")
    )


def _with_medians(means: DataFrame, orders: DataFrame, keys: list[str]) -> DataFrame:
    med = median_of(orders, keys, "micros", "_med").withColumn("median_days", F.col("_med") / F.lit(float(MICROS_PER_DAY)))
    return means.join(med.drop("_med"), keys, "left")


def _base_state(means: DataFrame, base_state: str | None) -> Column:
    """The given base state, or the one with most orders (ties: smallest name),
    read off the small per-state means table as a scalar subquery."""
    if base_state:
        return F.lit(base_state)
    per_state = means.groupBy("customer_state").agg(F.sum("n_orders").alias("n"))
    return per_state.orderBy(F.col("n").desc(), "customer_state").limit(1).select("customer_state").scalar()


def state_delivery_gap(abt: DataFrame, base_state: str | None = None) -> DataFrame:
    """Per state: orders, mean and median delivery days, gap to the base state.

    The base state and its mean come from the aggregated per-state table (an
    aggregate, not a filter), so no second pass over the orders is planned.
    """
    orders = delivery_order_grain(abt)
    means = _delivery_means(orders, ["customer_state"])
    base = _base_state(means, base_state)
    base_mean = means.agg(F.max(F.when(F.col("customer_state") == base, F.col("mean_days")))).scalar()
    return _with_medians(means, orders, ["customer_state"]).select(
        "customer_state", "n_orders", "mean_days", "median_days", (F.col("mean_days") - base_mean).alias("gap_days")
    )


def state_delivery_gap_by_month(abt: DataFrame, base_state: str | None = None) -> DataFrame:
    """The same per (purchase month, state), against the base state's same-month mean.

    The base state's monthly mean is spread over its month by a window on the
    aggregated (month, state) table.
    """
    orders = delivery_order_grain(abt)
    keys = ["purchase_month", "customer_state"]
    means = _delivery_means(orders, keys)
    base = _base_state(means, base_state)
    month_base = F.max(F.when(F.col("customer_state") == base, F.col("mean_days"))).over(Window.partitionBy("purchase_month"))
    return _with_medians(means, orders, keys).select(
        "purchase_month", "customer_state", "n_orders", "mean_days", "median_days",
        (F.col("mean_days") - month_base).alias("gap_days"),
    )


def delivery_vs_estimate_by_state(clean_orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per state: delivered orders, late ones (after the promised date), mean days early."""
    orders = distinct_orders(clean_orders).filter(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    )
    joined = orders.join(buyers.select("customer_id", "customer_state"), "customer_id", "inner")
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    agg = joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(late).alias("n_late"),
        F.avg(elapsed_days("order_delivered_customer_date", "order_estimated_delivery_date")).alias("mean_days_early"),
    )
    return agg.select(
        "customer_state",
        F.col("n_orders").cast("bigint").alias("n_orders"),
        F.col("n_late").cast("bigint").alias("n_late"),
        (100.0 * F.col("n_late") / F.col("n_orders")).alias("late_pct"),
        "mean_days_early",
    )




def seller_delivery_gap(abt: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller state: delivered shipments, their mean and median delivery
    days, and the mean excess over the buyer state's own mean.

    A shipment is one distinct (order, seller) pair; the order-level columns
    are equal on copies, so a plain distinct over them keeps one row per pair
    with a hash aggregate. Where the buyer lives
    drives most of the delivery time, so each shipment is set against the mean
    of all delivered orders to the same buyer state; the mean excess isolates
    what shipping from the seller's state adds. Sellers meet the shipments
    through a size-checked automatic broadcast (or AQE's skew split of a shuffle
    join), and every aggregate is partial, so a seller holding a large share of
    the rows only enlarges its state's partial sums.
    """
    delivered = abt.filter(
        F.col("days_total_fulfillment").isNotNull() & F.col("customer_state").isNotNull() & F.col("seller_id").isNotNull()
    )
    shipments = (
        delivered.select(
            "order_id",
            "seller_id",
            "customer_state",
            "days_total_fulfillment",
            elapsed_micros("order_purchase_timestamp", "order_delivered_customer_date").alias("micros"),
        )
        .distinct()
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
    )
    buyer_base = (
        delivery_order_grain(abt)
        .groupBy("customer_state")
        .agg(F.avg("days_total_fulfillment").alias("buyer_state_days"))
    )
    measured = shipments.join(buyer_base, "customer_state", "inner")
    stats = measured.groupBy("seller_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_shipments"),
        F.countDistinct("seller_id").cast("bigint").alias("n_sellers"),
        F.avg("days_total_fulfillment").alias("mean_days"),
        F.avg("buyer_state_days").alias("buyer_base_days"),
        F.avg(F.col("days_total_fulfillment") - F.col("buyer_state_days")).alias("excess_days"),
    )
    med = median_of(shipments, ["seller_state"], "micros", "_med").select(
        "seller_state", (F.col("_med") / F.lit(float(MICROS_PER_DAY))).alias("median_days")
    )
    return stats.join(med, "seller_state", "left").select(
        "seller_state", "n_shipments", "n_sellers", "mean_days", "median_days", "buyer_base_days", "excess_days"
    )
