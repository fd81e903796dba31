"""Whether a late first delivery keeps persons from buying again.

Late and punctual deliveries differ in place and season, so persons are compared only
within their state and purchase month (Mantel-Haenszel risk difference and test).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.distributions import chi2_pvalue_udf

RETURN_DAYS = 180


def late_delivery_effect(abt: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """One row: persons with a late and a punctual first delivery, their return rates and the adjusted gap.

    A person returns by another order within ``days`` after the first delivery. First
    deliveries less than ``days`` before the last purchase are left out, as their time to
    return isn't over. Rates and tests without anything to divide by are null.
    """
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    delivered, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    orders = abt.filter(F.col("customer_unique_id").isNotNull() & F.col("purchase_dt").isNotNull())
    first = F.min(
        F.struct("purchase_dt", "order_id", delivered.alias("delivered"), promised.alias("promised"), "customer_state", "purchase_month")
    )
    last_purchase = abt.agg(F.max("purchase_dt")).scalar()
    persons = (
        orders.groupBy("customer_unique_id").agg(first.alias("first"))
        .select("customer_unique_id", "first.*")
        .withColumnsRenamed({"purchase_dt": "first_dt", "order_id": "first_order"})
        .filter(F.col("delivered") + span <= last_purchase)
        .withColumn("late", F.coalesce(F.col("delivered") > F.col("promised"), F.lit(False)))
    )
    # Only later orders of these persons matter; whoever has none keeps a null.
    back = (F.col("order_id") != F.col("first_order")) & (F.col("purchase_dt") > F.col("delivered")) & (F.col("purchase_dt") <= F.col("delivered") + span)
    returned = (
        orders.select("customer_unique_id", "order_id", "purchase_dt")
        .join(persons.select("customer_unique_id", "first_order", "delivered"), "customer_unique_id")
        .filter(back).select("customer_unique_id").distinct().withColumn("returned", F.lit(True))
    )
    came_back = F.col("returned").isNotNull()
    total = lambda condition: F.count_if(condition).cast("double")
    groups = (
        persons.join(returned, "customer_unique_id", "left")
        .groupBy("customer_state", "purchase_month")
        .agg(total(F.lit(True)).alias("n"), total(F.col("late")).alias("l"), total(came_back).alias("r"), total(F.col("late") & came_back).alias("a"))
        .withColumns({"t": F.expr("n - l"), "b": F.expr("r - a")})
    )
    sums = groups.agg(
        F.expr("coalesce(sum(l), 0)").alias("l"), F.expr("coalesce(sum(t), 0)").alias("t"), F.sum("a").alias("a"), F.sum("b").alias("b"),
        F.expr("try_divide(sum((a * t - b * l) / n), sum(l * t / n))").alias("gap"),
        F.expr("try_divide(pow(sum(a - l * r / n), 2), sum(CASE WHEN n > 1 THEN l * t * r * (n - r) / (n * n * (n - 1)) END))").alias("chi2"),
    )
    return sums.select(
        F.col("l").cast("bigint").alias("n_late"),
        F.col("t").cast("bigint").alias("n_on_time"),
        (100 * F.try_divide("a", "l")).alias("late_return_pct"),
        (100 * F.try_divide("b", "t")).alias("on_time_return_pct"),
        (100 * F.col("gap")).alias("adjusted_gap"),
        chi2_pvalue_udf("chi2", F.lit(1.0)).alias("p_value"),
    )
