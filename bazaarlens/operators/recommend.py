"""Products to recommend to each person, from what is bought together.

A product scores for a person the number of orders it shares with each product the
person has. Two things keep the work far below persons times products:

* Persons who bought the same products get the same list, so lists are made per set of
  products. A best-seller that many people bought alone is one set.
* A best-seller also has the longest list of partners. Of the longest list in a set only
  the first ``k`` + set size places are read: a product found there alone is beaten by
  those before it, of which the person can have bought no more than the set holds. A
  product that gains from other lists too is found through those, and its share from the
  longest list is then looked up. No product that belongs in the list is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .basket import product_pairs
from .ranking import global_positions


def _placed_pairs(abt: DataFrame) -> DataFrame:
    """Pairs with the partner's number of orders and its place in the product's list."""
    popular = abt.groupBy(F.col("product_id").alias("partner_id")).agg(F.count_distinct("order_id").alias("partner_orders"))
    pairs = product_pairs(abt).join(popular, "partner_id")
    order = [F.col("product_id"), F.col("n_orders").desc(), F.col("partner_orders").desc(), F.col("partner_id")]
    placed = global_positions(pairs, order)
    lists = placed.groupBy("product_id").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("n_partners"))
    place = (F.col("position") - F.col("start") + 1).alias("place")
    return placed.join(lists, "product_id").select("product_id", "partner_id", "n_orders", "partner_orders", "n_partners", place).checkpoint()


def _product_sets(abt: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``customer_unique_id, set_id`` and ``set_id, product_id``.

    A set is named by its size and two sums of 64-bit hashes, so that no person's
    products are gathered in one row. The name goes through every later shuffle, so it
    is kept as a digest of 16 bytes.
    """
    bought = (
        abt.filter(F.col("customer_unique_id").isNotNull() & F.col("product_category_name").isNotNull())
        .select("customer_unique_id", "product_id")
        .distinct()
    )
    sums = [F.sum(F.xxhash64("product_id", F.lit(seed)).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    name = F.concat_ws(":", F.count(F.lit(1)).cast("string"), *sums)
    persons = bought.groupBy("customer_unique_id").agg(F.unhex(F.md5(name)).alias("set_id"))
    return persons, bought.join(persons, "customer_unique_id").select("set_id", "product_id").distinct()


def recommend(abt: DataFrame, k: int = 10) -> DataFrame:
    """Per person up to ``k`` products not bought yet: ``customer_unique_id, rec_rank, product_id, score``.

    Ties go to the product with more orders, then to the smaller id. Products without a
    category count for nothing; persons for whom no product scores have no row.
    """
    pairs = _placed_pairs(abt)
    persons, items = _product_sets(abt)
    lengths = pairs.filter("place = 1").select("product_id", "n_partners")
    known = items.join(lengths, "product_id")
    longest = known.groupBy("set_id").agg(
        F.max(F.struct("n_partners", "product_id"))["product_id"].alias("longest"), F.count(F.lit(1)).alias("n_products")
    )
    partner = ["partner_id", "partner_orders"]
    others = known.join(longest, "set_id").filter(F.col("product_id") != F.col("longest"))
    from_others = others.join(pairs.select("product_id", "n_orders", *partner), "product_id").select("set_id", "longest", *partner, "n_orders")
    places = longest.select("set_id", "longest", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n_products") + k)).alias("place"))
    heads = pairs.select(F.col("product_id").alias("longest"), "place", *partner)
    from_longest = places.join(heads, ["longest", "place"]).select("set_id", "longest", *partner, F.lit(0).cast("bigint").alias("n_orders"))
    found = (
        from_others.union(from_longest)
        .groupBy("set_id", "longest", *partner)
        .agg(F.sum("n_orders").alias("others"))
        .join(items.withColumnRenamed("product_id", "partner_id"), ["set_id", "partner_id"], "left_anti")
    )
    shared = pairs.select(F.col("product_id").alias("longest"), "partner_id", "n_orders")
    score = F.col("others") + F.coalesce("n_orders", F.lit(0))
    scored = found.join(shared, ["longest", "partner_id"], "left").withColumn("score", score)
    best = Window.partitionBy("set_id").orderBy(F.col("score").desc(), F.col("partner_orders").desc(), "partner_id")
    lists = scored.withColumn("rec_rank", F.row_number().over(best)).filter(F.col("rec_rank") <= k)
    return persons.join(lists, "set_id").select("customer_unique_id", "rec_rank", F.col("partner_id").alias("product_id"), "score")
