"""Stage one: payment contract, order timeline scan, money reconciliation, lineage.

All checks are column expressions evaluated where the rows are; the only
shuffles are the per-order totals (partially aggregated before the exchange)
and the anti join that removes unbalanced orders, all keyed on ``order_id`` so
the exchanges line up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import MONEY, money_sum
from ..functions.time import day_floor
from ..sources.schemas import PAYMENT_TYPES

MAX_DELIVERY_DAYS = 180
RECONCILE_TOLERANCE = "0.05"


def _true(c: Column) -> Column:
    """A predicate where null counts as false."""
    return F.coalesce(c, F.lit(False))


# ---------------------------------------------------------------- payments

def installments_ok() -> Column:
    return _true(F.col("payment_installments") >= 1)


def value_ok() -> Column:
    v = F.col("payment_value")
    return _true((v > 0) & ~F.isnan(v))


def type_ok() -> Column:
    return _true(F.col("payment_type").isin(PAYMENT_TYPES))


def payment_is_valid() -> Column:
    return installments_ok() & value_ok() & type_ok()


def payments_valid(payments: DataFrame) -> DataFrame:
    """Payment rows satisfying the payment contract, repeats kept.

    A filter drops nulls by itself; plain comparisons reach the Parquet scan.
    """
    value = F.col("payment_value")
    known = F.col("payment_type").isin(PAYMENT_TYPES)
    return payments.filter((F.col("payment_installments") >= 1) & known & (value > 0) & ~F.isnan(value))


def payment_reject_reason() -> Column:
    """First broken payment rule, or null for a valid row."""
    return (
        F.when(~installments_ok(), F.lit("installments_min_1"))
        .when(~value_ok(), F.lit("value_positive"))
        .when(~type_ok(), F.lit("type_known"))
    )


# ---------------------------------------------------------------- timeline

def timeline_flag_columns() -> dict[str, Column]:
    """The five timeline anomalies as non-null booleans."""
    status = F.col("order_status")
    delivered = F.col("order_delivered_customer_date")
    carrier = F.col("order_delivered_carrier_date")
    approved = F.col("order_approved_at")
    purchase = F.col("order_purchase_timestamp")
    is_delivered = status.eqNullSafe(F.lit("delivered"))
    return {
        "c1": is_delivered & delivered.isNull(),
        "c2": ~is_delivered & delivered.isNotNull(),
        "c3": _true(delivered < carrier),
        "c4": _true(carrier < approved),
        "c5": _true(day_floor(purchase, delivered) > MAX_DELIVERY_DAYS),
    }


def timeline_anomaly() -> Column:
    flags = timeline_flag_columns()
    return flags["c1"] | flags["c2"] | flags["c3"] | flags["c4"] | flags["c5"]


def with_timeline_flags(orders: DataFrame) -> DataFrame:
    flags = timeline_flag_columns()
    return orders.withColumns(flags).withColumn(
        "any_flag", F.col("c1") | F.col("c2") | F.col("c3") | F.col("c4") | F.col("c5")
    )


def order_timeline_flags(orders: DataFrame) -> DataFrame:
    """One row per distinct order_id with its five flags (copies are identical)."""
    return (
        with_timeline_flags(orders)
        .select("order_id", "c1", "c2", "c3", "c4", "c5", "any_flag")
        .dropDuplicates(["order_id"])
    )


def timeline_flag_names() -> Column:
    """The names of the flags that hold for a row, in rule order."""
    flags = timeline_flag_columns()
    return F.filter(
        F.array(*[F.when(c, F.lit(name)) for name, c in flags.items()]),
        lambda x: x.isNotNull(),
    )


def orders_timeline_clean(orders: DataFrame) -> DataFrame:
    """Order rows without any timeline anomaly, repeats kept."""
    return orders.filter(~timeline_anomaly())


# ---------------------------------------------------------------- money

def order_item_total(items: DataFrame) -> DataFrame:
    """Per order: prices plus freight over all item rows, exact cents."""
    return (
        items.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            (money_sum("price") + money_sum("freight_value")).cast(MONEY).alias("item_amount"),
            F.count(F.lit(1)).alias("n_item_rows"),
        )
    )


def order_payment_total(valid_payments: DataFrame) -> DataFrame:
    """Per order: the sum of its valid payment values, exact cents."""
    return (
        valid_payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            money_sum("payment_value").alias("pay_amount"),
            F.count(F.lit(1)).alias("n_payment_rows"),
        )
    )


def financial_mismatch(item_total: DataFrame, pay_total: DataFrame) -> DataFrame:
    """Orders whose item charges and valid payments differ by more than five cents."""
    joined = item_total.select("order_id", "item_amount").join(
        pay_total.select("order_id", "pay_amount"), "order_id", "inner"
    )
    diff = (F.col("item_amount") - F.col("pay_amount")).cast(MONEY)
    return (
        joined.withColumn("diff", diff)
        .filter(F.abs(F.col("diff")) > F.lit(RECONCILE_TOLERANCE).cast(MONEY))
        .select("order_id", "item_amount", "pay_amount", "diff")
    )


@dataclass
class CleanResult:
    """The frames of stage one, all lazy."""

    orders: DataFrame
    payments: DataFrame
    items: DataFrame
    valid_payments: DataFrame
    timeline_clean: DataFrame
    mismatch: DataFrame


def clean(orders: DataFrame, payments: DataFrame, items: DataFrame) -> CleanResult:
    """Run the three cleaning steps in order.

    Reconciliation compares item totals with payments after the payment filter,
    so an order whose payment row was rejected can become unbalanced.
    """
    valid = payments_valid(payments)
    timeline_ok = orders_timeline_clean(orders)
    mismatch = financial_mismatch(order_item_total(items), order_payment_total(valid))
    bad_ids = mismatch.select("order_id")
    clean_orders = timeline_ok.join(bad_ids, "order_id", "left_anti").select(*orders.columns)
    clean_payments = valid.join(
        clean_orders.select("order_id"), "order_id", "left_semi"
    )
    return CleanResult(clean_orders, clean_payments, items, valid, timeline_ok, mismatch)


def quality_lineage(orders: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """Rows in, dropped, drop rate and rows out of the three cleaning steps.

    Counts come from one aggregate per source over flag columns, not from one
    ``count()`` job per step.
    """
    pay_counts = payments.agg(
        F.count(F.lit(1)).alias("n_in"),
        F.count_if(payment_is_valid()).alias("n_out"),
    ).select(F.lit("schema").alias("step"), "n_in", "n_out")

    valid = payments_valid(payments)
    bad_ids = financial_mismatch(order_item_total(items), order_payment_total(valid)).select(
        "order_id", F.lit(True).alias("unbalanced")
    )
    flagged = orders.withColumn("timeline_bad", timeline_anomaly()).join(
        bad_ids, "order_id", "left"
    )
    order_counts = flagged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.col("timeline_bad")).alias("n_timeline_ok"),
        F.count_if(~F.col("timeline_bad") & F.col("unbalanced").isNull()).alias("n_clean"),
    )
    order_steps = order_counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("timeline").alias("step"), F.col("n_rows").alias("n_in"), F.col("n_timeline_ok").alias("n_out")),
                F.struct(F.lit("reconciliation").alias("step"), F.col("n_timeline_ok").alias("n_in"), F.col("n_clean").alias("n_out")),
            )
        )
    )
    steps = pay_counts.unionByName(order_steps)
    n_dropped = F.col("n_in") - F.col("n_out")
    return steps.select(
        "step",
        F.col("n_in").cast("bigint").alias("n_in"),
        n_dropped.cast("bigint").alias("n_dropped"),
        F.when(F.col("n_in") > 0, 100.0 * n_dropped / F.col("n_in")).otherwise(F.lit(0.0)).alias("drop_rate"),
        F.col("n_out").cast("bigint").alias("n_out"),
    )


def lineage_from_counts(n_payments, n_valid, n_orders, n_timeline_ok, n_clean, spark) -> DataFrame:
    """Lineage rows from counts already known, e.g. the row count of a stored
    clean-orders output, so the reconciliation need not run a second time."""
    rows = [("schema", n_payments, n_valid), ("timeline", n_orders, n_timeline_ok), ("reconciliation", n_timeline_ok, n_clean)]
    df = spark.createDataFrame(rows, "step string, n_in bigint, n_out bigint")
    n_dropped = F.col("n_in") - F.col("n_out")
    return df.select(
        "step", "n_in", n_dropped.alias("n_dropped"),
        F.when(F.col("n_in") > 0, 100.0 * n_dropped / F.col("n_in")).otherwise(F.lit(0.0)).alias("drop_rate"),
        "n_out",
    )


# ---------------------------------------------------------------- contract audit

def payment_contract_audit(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per declared rule, rows checked and rows breaking it (all eight rules)."""
    pay_rules = {
        "payment_order_id_present": F.col("order_id").isNotNull(),
        "payment_sequential_min_1": _true(F.col("payment_sequential") >= 1),
        "payment_installments_min_1": installments_ok(),
        "payment_value_positive": value_ok(),
        "payment_type_known": type_ok(),
    }
    order_rules = {
        "order_id_present": F.col("order_id").isNotNull(),
        "order_customer_present": F.col("customer_id").isNotNull(),
        "order_status_present": F.col("order_status").isNotNull(),
    }

    def audit(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
        counts = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count_if(~ok).alias(name) for name, ok in rules.items()],
        )
        return counts.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(name).alias("rule"),
                            F.lit(table).alias("table_name"),
                            F.col("n_rows").cast("bigint").alias("n_rows"),
                            F.col(name).cast("bigint").alias("n_broken"),
                        )
                        for name in rules
                    ]
                )
            )
        )

    return audit(payments, "order_payments", pay_rules).unionByName(
        audit(orders, "shop_orders", order_rules)
    )
