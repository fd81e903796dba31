"""Raw-table profiles: repeated rows and keys, broken references.

Each report is one aggregate per table (or per check) over the raw rows; the
reference checks are semi/anti joins on the id columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import NATURAL_KEYS


def repeat_profile(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """n_rows, distinct rows (null = null, NaN = NaN), null keys, key groups, key repeats.

    The table is read once: equal rows are counted first, then the distinct rows
    of each key, then the keys.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = rows.groupBy(*keys).agg(F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__distinct"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    return per_key.agg(
        F.lit(table).alias("table_name"),
        total(F.col("__n")).alias("n_rows"),
        total(F.col("__distinct")).alias("n_distinct_rows"),
        total(F.when(any_null, F.col("__n"))).alias("n_null_key"),
        F.count_if(~any_null).alias("n_key_groups"),
        total(F.when(~any_null, F.col("__n") - 1)).alias("n_key_repeats"),
    )


def raw_repeat_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [repeat_profile(df, name, NATURAL_KEYS[name]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def referential_orphans(
    orders: DataFrame, payments: DataFrame, items: DataFrame, buyers: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Rows pointing at missing orders, buyers, products or sellers, and orders lacking items or payments."""
    order_ids = orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    distinct_orders = orders.filter(F.col("order_id").isNotNull()).select("order_id", "customer_id").dropDuplicates(["order_id"])

    def n(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    checks = {
        "items_no_order": n(items.join(order_ids, "order_id", "left_anti")),
        "payments_no_order": n(payments.join(order_ids, "order_id", "left_anti")),
        "orders_no_buyer": n(distinct_orders.join(buyers.select("customer_id"), "customer_id", "left_anti")),
        "items_no_product": n(
            items.filter(F.col("product_id").isNotNull()).join(products.select("product_id"), "product_id", "left_anti")
        ),
        "items_null_product": items.agg(F.count_if(F.col("product_id").isNull())).scalar(),
        "items_no_seller": n(items.join(sellers.select("seller_id"), "seller_id", "left_anti")),
        "orders_no_items": n(distinct_orders.join(items.select("order_id"), "order_id", "left_anti")),
        "orders_no_payment": n(distinct_orders.join(payments.select("order_id"), "order_id", "left_anti")),
    }
    spark = orders.sparkSession
    return spark.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("check"), value.cast("bigint").alias("n_rows")) for name, value in checks.items()]))
    )
