"""Results kept current while orders, payments and items arrive in any order.

Each job aggregates its stream by order or account (see :mod:`.state`), however
late a row comes. Buyers and products are joined when the result is read, so the
result always follows the lookups as they are now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import MONEY, money_sum
from ..functions.time import month_start
from ..operators import abt as abt_ops
from ..operators import basket, cleaning, cohort
from ..sources.schemas import SCHEMAS
from .state import current, run_to_end, stored


def daily_revenue_stream(spark: SparkSession, orders: DataFrame, payments: DataFrame, root: str) -> DataFrame:
    """Daily paid revenue and orders by purchase date, exact however late rows arrive."""
    dates = orders.select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
    rows = dates.unionByName(cleaning.payments_valid(payments).select("order_id", "payment_value"), allowMissingColumns=True)
    states = rows.filter("order_id is not null").groupBy("order_id").agg(
        F.min("purchase_date").alias("purchase_date"), F.count("payment_value").alias("n_payments"), money_sum("payment_value").alias("revenue")
    )
    run_to_end(states, root, "daily_revenue", lambda batch: {"orders": batch})
    per_order = current(stored(spark, root, "orders", f"order_id string, purchase_date date, n_payments bigint, revenue {MONEY}"), "order_id")
    return per_order.filter("purchase_date is not null and n_payments > 0").groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("revenue").cast(MONEY).cast("double").alias("revenue")
    )


def cohort_counts_stream(spark: SparkSession, orders: DataFrame, buyers: DataFrame, root: str) -> DataFrame:
    """Persons per first purchase month and month offset; a late order can move a person's first month."""
    months = orders.select("customer_id", month_start("order_purchase_timestamp").alias("purchase_month"))
    states = months.filter("customer_id is not null").groupBy("customer_id").agg(F.collect_set("purchase_month").alias("months"))
    run_to_end(states, root, "cohort_counts", lambda batch: {"accounts": batch})
    accounts = current(stored(spark, root, "accounts", "customer_id string, months array<date>"), "customer_id")
    people = accounts.join(buyers.select("customer_id", "customer_unique_id"), "customer_id")
    people = people.select("customer_unique_id", F.explode("months").alias("purchase_month"))
    return cohort.cohort_counts(cohort.user_first_month(people)).withColumn("n_users", F.col("n_users").cast("bigint"))


def category_pairs_stream(spark: SparkSession, items: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """Orders per ordered pair of categories, updated as late item lines join their orders."""
    states = items.filter("order_id is not null").groupBy("order_id").agg(F.collect_set("product_id").alias("product_ids"))
    run_to_end(states, root, "category_pairs", lambda batch: {"orders": batch})
    orders = current(stored(spark, root, "orders", "order_id string, product_ids array<string>"), "order_id")
    lines = orders.select("order_id", F.explode("product_ids").alias("product_id"))
    return basket.category_pairs(lines.join(products.select("product_id", "product_category_name"), "product_id"))


def _order_lines(batch: DataFrame) -> DataFrame:
    """Item rows of the clean orders of a batch, with the order's times and payment total."""
    orders, payments, items = (batch.select(F.inline(name)) for name in ("orders", "payments", "items"))
    kept = cleaning.clean(orders, payments, items)
    heads = abt_ops.with_order_features(kept.orders).join(abt_ops.order_payment_value(kept.payments), "order_id")
    return heads.join(items, "order_id")


def abt_refresh_stream(
    spark: SparkSession, orders: DataFrame, payments: DataFrame, items: DataFrame, buyers: DataFrame, products: DataFrame, root: str
) -> DataFrame:
    """The item-grain base table; an order's rows are replaced whenever a row of it arrives.

    The state of an order is all of its rows, because one more payment or item can
    bring it into balance or out of it.
    """
    arriving = {"orders": orders, "payments": payments, "items": items}
    rows = None
    for name, df in arriving.items():
        part = df.filter("order_id is not null").select("order_id", F.struct(*df.columns).alias(name))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    states = rows.groupBy("order_id").agg(*(F.collect_list(name).alias(name) for name in arriving))
    run_to_end(states, root, "abt_refresh", lambda batch: {"lines": _order_lines(batch), "touched": batch.select("order_id")})

    lookups = {"customer_unique_id", "customer_state", "product_category_name", "product_weight_g"}
    types = {f.name: f.dataType.simpleString() for table in ("shop_orders", "order_items") for f in SCHEMAS[table]}
    types |= {"purchase_dt": "timestamp_ntz", "purchase_month": "date", "days_total_fulfillment": "double", "payment_value": "double"}
    schema = ", ".join(f"{name} {types[name]}" for name in abt_ops.ABT_COLUMNS if name not in lookups)
    newest = stored(spark, root, "touched", "order_id string").groupBy("order_id").agg(F.max("batch_id").alias("batch_id"))
    lines = stored(spark, root, "lines", schema).join(newest, ["order_id", "batch_id"])
    lines = lines.join(buyers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    lines = lines.join(products.select("product_id", "product_category_name", "product_weight_g"), "product_id")
    return lines.select(*abt_ops.ABT_COLUMNS)
