"""Cross-category baskets.

Each order contributes its *distinct* categories once: ``collect_set`` is
partially aggregated before the ``order_id`` exchange, so a heavy order costs
no more than its distinct categories. Only unordered pairs (a < b) are emitted
and counted; the mirror (b, a) is added after counting, halving the pair
shuffle. Pair fan-out per order is bounded by the category vocabulary, not by
the order's line count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_categories(lines: DataFrame) -> DataFrame:
    """Per order, the sorted array of its distinct non-null categories."""
    return (
        lines.filter(F.col("order_id").isNotNull() & F.col("product_category_name").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_category_name")).alias("cats"))
        .filter(F.size("cats") >= 2)
    )


def unordered_pairs(cats: DataFrame) -> DataFrame:
    """One row per order and unordered category pair (a < b by byte order)."""
    idx = F.sequence(F.lit(0), F.size("cats") - 1)
    pairs = F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.slice("cats", i + 2, F.size("cats")),
                lambda b: F.struct(F.element_at("cats", i + 1).alias("a"), b.alias("b")),
            ),
        )
    )
    return cats.select("order_id", F.inline(pairs))


def category_pairs(lines: DataFrame) -> DataFrame:
    """Ordered pairs of different categories with the number of orders holding both."""
    counted = (
        unordered_pairs(order_categories(lines))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    forward = counted.select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), "n")
    mirror = counted.select(F.col("b").alias("category_a"), F.col("a").alias("category_b"), "n")
    return forward.unionByName(mirror)


def top_pairs(pairs: DataFrame, k: int = 10, count_col: str = "n") -> DataFrame:
    """The k most frequent pairs; ties by category_a then category_b (byte order).

    ``orderBy().limit()`` plans as a distributed take-ordered: each partition
    keeps its own k rows, so only k x partitions rows reach the final merge.
    """
    top = pairs.orderBy(F.col(count_col).desc(), "category_a", "category_b").limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col(count_col).desc(), "category_a", "category_b")).cast("int"),
    )
    return ranked.select("rank", "category_a", "category_b", count_col)


def pair_lift(lines: DataFrame) -> DataFrame:
    """Support, confidence and lift of every ordered category pair.

    support = orders with both / orders with any category; confidence(a -> b)
    = orders with both / orders with a; lift = confidence / share of orders
    with b. Per-category order counts are one partially aggregated pass over
    distinct (order, category) rows.
    """
    present = (
        lines.filter(F.col("order_id").isNotNull() & F.col("product_category_name").isNotNull())
        .select("order_id", "product_category_name")
        .dropDuplicates()
    )
    n_orders = present.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    per_cat = present.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("n_cat"))
    a = per_cat.select(F.col("product_category_name").alias("category_a"), F.col("n_cat").alias("n_a"))
    b = per_cat.select(F.col("product_category_name").alias("category_b"), F.col("n_cat").alias("n_b"))
    pairs = category_pairs(lines).join(a, "category_a").join(b, "category_b")
    return pairs.select(
        "category_a",
        "category_b",
        "n",
        F.col("n_a").cast("bigint").alias("n_a"),
        F.col("n_b").cast("bigint").alias("n_b"),
        (F.col("n") / n_orders).alias("support"),
        (F.col("n") / F.col("n_a")).alias("confidence"),
        (F.col("n").cast("double") * n_orders / F.col("n_a") / F.col("n_b")).alias("lift"),
    )


def product_pairs(lines: DataFrame) -> DataFrame:
    """``product_id, partner_id, n_orders``: products of different categories in one order, both ways round.

    Pairs are made inside an order, once per order and unordered pair, and mirrored
    after counting.
    """
    item = F.struct("product_id", F.col("product_category_name").alias("category"))
    orders = (
        lines.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull() & F.col("product_category_name").isNotNull())
        .groupBy("order_id")
        .agg(F.collect_set(item).alias("items"))
        .filter(F.size("items") >= 2)
    )

    def partners(x):
        others = F.filter("items", lambda y: (y["product_id"] > x["product_id"]) & (y["category"] != x["category"]))
        return F.transform(others, lambda y: F.struct(x["product_id"].alias("a"), y["product_id"].alias("b")))

    pairs = orders.select(F.inline(F.array_distinct(F.flatten(F.transform("items", partners)))))
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_orders"))
    side = lambda one, other: F.struct(F.col(one).alias("product_id"), F.col(other).alias("partner_id"))
    return counted.select(F.inline(F.array(side("a", "b"), side("b", "a"))), "n_orders")


def cross_sell(lines: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` products of other categories most often in the same order.

    The rank filter keeps ``k`` rows per product and task before the exchange, so a
    product with very many partners doesn't fill one task.
    """
    best = Window.partitionBy("product_id").orderBy(F.col("n_orders").desc(), "partner_id")
    ranked = product_pairs(lines).withColumn("partner_rank", F.row_number().over(best)).filter(F.col("partner_rank") <= k)
    return ranked.select("product_id", "partner_rank", "partner_id", "n_orders")
