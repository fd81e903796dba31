"""Revenue views: per category and month, per English category name, per
seller, and the monthly payment mix.

Sellers are the skewed key (one seller holds about a tenth of item rows): the
per-seller aggregates are partially aggregated before the exchange, so the hot
seller arrives as one partial row per task, and distinct-order counts are
taken over (seller, order) pairs that are themselves partially aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY, money_sum
from ..functions.time import month_start


def _item_amount():
    return (money_sum("price") + money_sum("freight_value")).cast(MONEY)


def category_monthly_revenue(abt: DataFrame) -> DataFrame:
    """Item rows, distinct orders and item revenue per (month, category)."""
    return abt.groupBy("purchase_month", "product_category_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_items"),
        F.countDistinct("order_id").cast("bigint").alias("n_orders"),
        _item_amount().cast("double").alias("item_revenue"),
    )


def category_revenue_english(abt: DataFrame, category_names: DataFrame) -> DataFrame:
    """Item revenue per English category name, untranslated names kept as stored."""
    names = category_names.select("product_category_name", "product_category_name_english").dropDuplicates(
        ["product_category_name"]
    )
    per_cat = abt.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("_n"), _item_amount().alias("_rev")
    )
    labelled = per_cat.join(F.broadcast(names), "product_category_name", "left").select(
        F.coalesce("product_category_name_english", "product_category_name").alias("category_label"),
        F.col("product_category_name_english").isNotNull().alias("translated"),
        "_n",
        "_rev",
    )
    # The name list is a fixed lookup (one row per category slug), so it is broadcast.
    return labelled.groupBy("category_label", "translated").agg(
        F.sum("_n").cast("bigint").alias("n_items"), F.sum("_rev").cast(MONEY).cast("double").alias("item_revenue")
    ).select("category_label", "n_items", "item_revenue", "translated")


def seller_performance(items: DataFrame, clean_orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller over clean orders: items, orders, revenue, delivered and late orders."""
    orders = clean_orders.dropDuplicates(["order_id"]).select(
        "order_id",
        F.col("order_delivered_customer_date").isNotNull().alias("_delivered"),
        F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False)).alias("_late"),
    )
    lines = items.filter(F.col("seller_id").isNotNull()).join(orders, "order_id", "inner")
    per_order = lines.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_n"),
        _item_amount().alias("_rev"),
        F.max(F.col("_delivered").cast("int")).alias("_d"),
        F.max((F.col("_delivered") & F.col("_late")).cast("int")).alias("_l"),
    )
    per_seller = per_order.groupBy("seller_id").agg(
        F.sum("_n").cast("bigint").alias("n_items"),
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.sum("_rev").cast(MONEY).cast("double").alias("item_revenue"),
        F.sum("_d").cast("bigint").alias("n_delivered"),
        F.sum("_l").cast("bigint").alias("n_late"),
    )
    states = sellers.select("seller_id", "seller_state").dropDuplicates(["seller_id"])
    return per_seller.join(states, "seller_id", "left").select(
        "seller_id", "seller_state", "n_items", "n_orders", "item_revenue", "n_delivered", "n_late"
    )


def payment_mix_by_month(clean_payments: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Rows, value, value share and mean installments per (month, payment type)."""
    months = clean_orders.dropDuplicates(["order_id"]).select(
        "order_id", month_start("order_purchase_timestamp").alias("purchase_month")
    )
    dated = clean_payments.join(months, "order_id", "inner")
    cells = dated.groupBy("purchase_month", "payment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        money_sum("payment_value").alias("_v"),
        F.avg("payment_installments").alias("mean_installments"),
    )
    totals = cells.groupBy("purchase_month").agg(F.sum("_v").alias("_t"))
    return cells.join(totals, "purchase_month").select(
        "purchase_month",
        "payment_type",
        "n_rows",
        F.col("_v").cast("double").alias("value"),
        F.when(F.col("_t") != 0, 100.0 * F.col("_v").cast("double") / F.col("_t").cast("double")).alias("value_share_pct"),
        "mean_installments",
    )


def category_margin(abt: DataFrame, costs: DataFrame) -> DataFrame:
    """Revenue, cost and margin per category, at the unit cost that held at purchase.

    Each cost holds until the product's next one, so an item matches at most one.
    Items without a known cost or price count in ``n_items`` only.
    """
    in_time = Window.partitionBy("product_id").orderBy("valid_from", "unit_cost")
    held = (
        costs.select("product_id", F.col("valid_from").cast("timestamp_ntz").alias("valid_from"), "unit_cost")
        .filter(F.col("product_id").isNotNull() & F.col("valid_from").isNotNull())
        .distinct()
        .withColumn("valid_until", F.lead("valid_from").over(in_time))
        .withColumnRenamed("product_id", "costed_id")
    )
    holds = (F.col("purchase_dt") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("purchase_dt") < F.col("valid_until")))
    items = abt.select("product_category_name", "product_id", "purchase_dt", "price")
    known = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    costed = known("price") & known("unit_cost")
    totals = (
        items.join(held, (F.col("product_id") == F.col("costed_id")) & holds, "left")
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.count_if(costed).alias("n_costed"),
            money_sum(F.when(costed, F.col("price"))).alias("revenue"),
            money_sum(F.when(costed, F.col("unit_cost"))).alias("cost"),
        )
        .withColumn("margin", (F.col("revenue") - F.col("cost")).cast("double"))
    )
    revenue = F.col("revenue").cast("double")
    return totals.select(
        "product_category_name", "n_items", "n_costed", revenue.alias("revenue"), F.col("cost").cast("double").alias("cost"), "margin",
        F.when(revenue != 0, 100 * F.col("margin") / revenue).alias("margin_pct"),
    )
