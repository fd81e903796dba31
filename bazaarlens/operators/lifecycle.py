"""How persons move over time: churned and back by month, and the wait for a second order.

Both analyses first reduce the base table to few rows per person, then to one row
per month or day of the history; only that last, bounded table is put in one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import day_floor, month_start
from .rfm import CHURN_DAYS


def churn_flow(abt: DataFrame) -> DataFrame:
    """Per calendar month: known and churned persons at its end, newcomers, lapses and returns.

    A person is churned at a month's end after more than 180 whole days without a
    purchase. Between two purchase months a person lapses at most once, in a month
    that follows from the earlier purchase alone, so each person only yields events
    to count, not a row per month.
    """
    active = (
        abt.filter(F.col("customer_unique_id").isNotNull() & F.col("purchase_dt").isNotNull())
        .groupBy("customer_unique_id", F.col("purchase_month").alias("month"))
        .agg(F.max("purchase_dt").alias("latest"))
    )
    person = Window.partitionBy("customer_unique_id").orderBy("month")
    # The first month whose end is that far from the purchase; an end is the next month's first instant.
    limit = F.col("latest") + F.expr(f"INTERVAL {CHURN_DAYS + 1} DAY")
    lapse = month_start(limit - F.expr("INTERVAL 1 MICROSECOND"))
    steps = active.select(
        "month", F.lag("month").over(person).isNull().alias("first"), F.lead("month").over(person).alias("next"), lapse.alias("lapse")
    )
    lapsed = F.col("next").isNull() | (F.col("lapse") < F.col("next"))
    event = lambda month, kind, happens: F.struct(F.when(happens, month).alias("month"), F.lit(kind).alias("kind"))
    events = steps.select(
        F.inline(
            F.array(
                event(F.col("month"), "new", F.col("first")),
                event(F.col("lapse"), "lapsed", lapsed),
                event(F.col("next"), "returned", lapsed),
            )
        )
    )
    count = lambda kind: F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
    by_month = events.filter("month is not null").groupBy("month").agg(count("new"), count("lapsed"), count("returned"))
    span = abt.agg(F.min("purchase_month").alias("lo"), F.max("purchase_month").alias("hi"))
    months = span.select(F.explode(F.expr("sequence(lo, hi, INTERVAL 1 MONTH)")).alias("month"))
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flow = months.join(by_month, "month", "left").fillna(0)
    flow = flow.withColumn("n_known", F.sum("n_new").over(upto)).withColumn("n_churned", F.sum(F.col("n_lapsed") - F.col("n_returned")).over(upto))
    share = F.when(F.col("n_known") > 0, 100.0 * F.col("n_churned") / F.col("n_known"))
    return flow.select("month", "n_known", "n_new", "n_churned", "n_lapsed", "n_returned", share.alias("churn_pct"))


def repurchase_curve(abt: DataFrame) -> DataFrame:
    """Share of persons still without a second order, by days since their first.

    Persons with a single order count as long as they were watched, until the day
    after the table's last purchase (a product-limit estimate). Only each person's
    first two orders are shuffled, however many there are.
    """
    snapshot = abt.agg(F.max("purchase_dt") + F.expr("INTERVAL 1 DAY")).scalar()
    orders = (
        abt.filter(F.col("customer_unique_id").isNotNull() & F.col("purchase_dt").isNotNull())
        .groupBy("customer_unique_id", "order_id")
        .agg(F.max("purchase_dt").alias("at"))
    )
    in_time = Window.partitionBy("customer_unique_id").orderBy("at", "order_id")
    first_two = orders.withColumn("place", F.row_number().over(in_time)).filter("place <= 2")
    persons = first_two.groupBy("customer_unique_id").agg(F.min("at").alias("first"), F.max("at").alias("last"), (F.count("at") == 2).alias("again"))
    waits = persons.select("again", day_floor("first", F.when(F.col("again"), F.col("last")).otherwise(snapshot)).alias("days"))
    by_day = waits.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.count_if("again").alias("n_second"))
    onward = Window.orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    upto = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = by_day.withColumn("n_at_risk", F.sum("n").over(onward))
    waiting = 100 * F.product(1 - F.col("n_second") / F.col("n_at_risk")).over(upto)
    return at_risk.withColumn("waiting_pct", waiting).filter("n_second > 0").select("days", "n_at_risk", "n_second", "waiting_pct")
