"""Monthly cohorts of persons: who bought again, and how much, in later months.

A person's months are gathered with one ``collect_set`` per person (at most one
entry per calendar month, partially aggregated), so the first month needs no
window and no second exchange. Cohort tables are small (months x offsets); only
their presentation pivots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import money_sum
from ..functions.time import month_offset

SHOWN_OFFSETS = 12


def user_first_month(abt: DataFrame) -> DataFrame:
    """Distinct (person, month) pairs with the person's first month and the offset."""
    months = (
        abt.filter(F.col("customer_unique_id").isNotNull() & F.col("purchase_month").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.collect_set("purchase_month").alias("months"))
    )
    return months.select(
        "customer_unique_id",
        F.explode("months").alias("purchase_month"),
        F.array_min("months").alias("first_month"),
    ).withColumn("cohort_index", month_offset("purchase_month", "first_month"))


def cohort_counts(pairs: DataFrame) -> DataFrame:
    """Persons per (first_month, cohort_index) cell; pairs are already distinct."""
    return pairs.groupBy("first_month", "cohort_index").agg(F.count(F.lit(1)).alias("n_users"))


def with_cohort_size(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_n0``, the offset-0 cell size of each cohort, to its cells.

    A window over the aggregated cells (a handful of rows per cohort) instead
    of a self-join, so the person-level aggregation runs once.
    """
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("n_users"))).over(Window.partitionBy(*keys))
    return counts.withColumn("_n0", size).filter(F.col("_n0").isNotNull())


def cohort_retention(abt: DataFrame) -> DataFrame:
    """Long retention table: cell size over the cohort size, 4 decimals half-even, x 100."""
    counts = cohort_counts(user_first_month(abt))
    return with_cohort_size(counts, ["first_month"]).select(
        "first_month",
        "cohort_index",
        F.col("n_users").cast("bigint").alias("n_users"),
        (F.bround(F.col("n_users") / F.col("_n0"), 4) * 100).alias("retention_pct"),
    )


def cohort_matrix_wide(retention: DataFrame, width: int = SHOWN_OFFSETS) -> DataFrame:
    """One row per cohort, columns m00.. for offsets 0..width-1, missing cells 0."""
    offsets = list(range(width))
    wide = (
        retention.filter(F.col("cohort_index") < width)
        .groupBy("first_month")
        .pivot("cohort_index", offsets)
        .agg(F.first("retention_pct"))
    )
    return wide.select(
        "first_month", *[F.coalesce(F.col(str(i)), F.lit(0.0)).cast("double").alias(f"m{i:02d}") for i in offsets]
    )


def month1_retention(retention: DataFrame) -> DataFrame:
    """Share of all cohort persons buying again in the month after their first."""
    sums = retention.agg(
        F.coalesce(F.sum(F.when(F.col("cohort_index") == 0, F.col("n_users"))), F.lit(0)).alias("n_first"),
        F.coalesce(F.sum(F.when(F.col("cohort_index") == 1, F.col("n_users"))), F.lit(0)).alias("n_month1"),
    )
    return sums.select(
        F.col("n_first").cast("bigint").alias("n_first"),
        F.col("n_month1").cast("bigint").alias("n_month1"),
        F.when(F.col("n_first") > 0, 100.0 * F.col("n_month1") / F.col("n_first")).otherwise(F.lit(0.0)).alias("month1_pct"),
    )


def cohort_heatmap(retention: DataFrame, shown: int = SHOWN_OFFSETS) -> DataFrame:
    """Every cohort x the ``shown`` smallest offsets present, 0 for missing cells.

    The shown offsets are at most ``shown`` numbers; they are fetched to fix the
    pivot's columns, then the pivot is unpivoted back to long form.
    """
    offsets = [
        r["cohort_index"]
        for r in retention.select("cohort_index").distinct().orderBy("cohort_index").limit(shown).collect()
    ]
    if not offsets:
        return retention.select(
            F.date_format("first_month", "yyyy-MM").alias("cohort"), "cohort_index", "retention_pct"
        ).limit(0)
    wide = (
        retention.filter(F.col("cohort_index").isin(offsets))
        .groupBy("first_month")
        .pivot("cohort_index", offsets)
        .agg(F.first("retention_pct"))
    )
    long = wide.select(
        "first_month",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(o).cast("bigint").alias("cohort_index"),
                        F.coalesce(F.col(str(o)), F.lit(0.0)).cast("double").alias("retention_pct"),
                    )
                    for o in offsets
                ]
            )
        ),
    )
    return long.select(F.date_format("first_month", "yyyy-MM").alias("cohort"), "cohort_index", "retention_pct")


def cohort_revenue(abt: DataFrame) -> DataFrame:
    """Orders and revenue per cohort cell; each order counted once."""
    orders = (
        abt.filter(F.col("customer_unique_id").isNotNull() & F.col("purchase_month").isNotNull())
        .select("customer_unique_id", "order_id", "purchase_month", "payment_value")
        .dropDuplicates()
    )
    firsts = (
        orders.groupBy("customer_unique_id").agg(F.min("purchase_month").alias("first_month"))
    )
    cells = (
        orders.join(firsts, "customer_unique_id")
        .withColumn("cohort_index", month_offset("purchase_month", "first_month"))
        .groupBy("first_month", "cohort_index")
        .agg(F.countDistinct("order_id").alias("n_orders"), money_sum("payment_value").alias("_rev"))
    )
    sizes = firsts.groupBy("first_month").agg(F.count(F.lit(1)).alias("_n0"))
    return cells.join(sizes, "first_month", "left").select(
        "first_month",
        "cohort_index",
        F.col("n_orders").cast("bigint").alias("n_orders"),
        F.col("_rev").cast("double").alias("revenue"),
        (F.col("_rev").cast("double") / F.col("_n0")).alias("revenue_per_user"),
    )


def repeat_purchase_rate(rfm: DataFrame, pairs: DataFrame) -> DataFrame:
    """Share of persons with two or more orders, per first month and overall."""
    firsts = pairs.select("customer_unique_id", "first_month").dropDuplicates(["customer_unique_id"])
    persons = rfm.select("customer_unique_id", "frequency").join(firsts, "customer_unique_id", "left")
    rolled = persons.rollup("first_month").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("frequency") >= 2).alias("n_repeat"),
        F.grouping("first_month").alias("_total"),
    )
    rolled = rolled.filter((F.col("_total") == 1) | F.col("first_month").isNotNull())
    return rolled.select(
        "first_month",
        F.col("n_users").cast("bigint").alias("n_users"),
        F.col("n_repeat").cast("bigint").alias("n_repeat"),
        (100.0 * F.col("n_repeat") / F.col("n_users")).alias("repeat_pct"),
    )



def cohort_retention_by_state(abt: DataFrame) -> DataFrame:
    """Long retention table per (buyer state, first month, month offset).

    A person can buy under several addresses; their state is the buyer state of
    their earliest purchase (ties: the smallest state name). Months and that
    first (time, state) pair are both gathered by partial aggregation per
    person, so one pass and one exchange serve both.
    """
    persons = (
        abt.filter(F.col("customer_unique_id").isNotNull() & F.col("purchase_month").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.collect_set("purchase_month").alias("months"),
            F.min(F.struct("order_purchase_timestamp", "customer_state")).alias("_first"),
        )
    )
    pairs = persons.select(
        F.col("_first.customer_state").alias("customer_state"),
        F.explode("months").alias("purchase_month"),
        F.array_min("months").alias("first_month"),
    ).withColumn("cohort_index", month_offset("purchase_month", "first_month"))
    keys = ["customer_state", "first_month"]
    counts = pairs.groupBy(*keys, "cohort_index").agg(F.count(F.lit(1)).alias("n_users"))
    return with_cohort_size(counts, keys).select(
        *keys,
        "cohort_index",
        F.col("n_users").cast("bigint").alias("n_users"),
        (F.bround(F.col("n_users") / F.col("_n0"), 4) * 100).alias("retention_pct"),
    )
