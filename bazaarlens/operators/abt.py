"""Stage two: the item-grain analytical base table (ABT).

Payments are summed per order *before* they meet the item rows; joining raw
payment rows to item rows would multiply every amount by the other side's row
count. Buyers are attached at order grain (one exchange on ``customer_id`` over
orders, the smaller side), and everything else meets on ``order_id`` so the
exchanges line up. The hot product that holds a large share of item rows is
handled by AQE's skew-join split of the ``product_id`` exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import money_sum
from ..functions.time import elapsed_days, month_start

ABT_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    "purchase_dt", "purchase_month", "days_total_fulfillment", "customer_unique_id", "customer_state",
    "payment_value", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
    "freight_value", "product_category_name", "product_weight_g",
]


def with_order_features(orders: DataFrame) -> DataFrame:
    """Add purchase_dt, purchase_month and days_total_fulfillment to order rows."""
    return orders.withColumns(
        {
            "purchase_dt": F.col("order_purchase_timestamp"),
            "purchase_month": month_start("order_purchase_timestamp"),
            "days_total_fulfillment": elapsed_days("order_purchase_timestamp", "order_delivered_customer_date"),
        }
    )


def order_features(clean_orders: DataFrame) -> DataFrame:
    """One row per distinct clean order with its time features."""
    return (
        with_order_features(clean_orders)
        .select("order_id", "purchase_dt", "purchase_month", "days_total_fulfillment")
        .dropDuplicates(["order_id"])
    )


def order_payment_value(clean_payments: DataFrame) -> DataFrame:
    """Per order: the sum of its clean payment values, as a double."""
    return (
        clean_payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(money_sum("payment_value").cast("double").alias("payment_value"))
    )


def build_abt(
    clean_orders: DataFrame,
    clean_payments: DataFrame,
    items: DataFrame,
    buyers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Item-grain table: clean order x buyer x order payment total x item x product.

    All joins are inner and repeated rows multiply, as in a plain SQL join.
    """
    orders = with_order_features(clean_orders).join(
        buyers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "inner"
    )
    orders = orders.join(order_payment_value(clean_payments), "order_id", "inner")
    lines = items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"
    ).join(products.select("product_id", "product_category_name", "product_weight_g"), "product_id", "inner")
    return orders.join(lines, "order_id", "inner").select(*ABT_COLUMNS)
