"""Monthly drift of the raw exports: missing values and shifted distributions.

Rows are first counted per column, month and value, partially aggregated, so each later
step sees one row per distinct value (an amount in cents, an export's code), however many
rows hold it. Each count then serves twice: in its own month, and as the month before in
the next one that has values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import month_start

GROUP = ["column_name", "month"]


def _watched(df: DataFrame, numbers: list[str] = (), texts: list[str] = ()) -> DataFrame:
    """One row per watched value: ``month, column_name, number, text``; NaN becomes null."""
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    cells = [F.struct(F.lit(c).alias("column_name"), F.nanvl(F.col(c).cast("double"), no_number).alias("number"), no_text.alias("text")) for c in numbers]
    cells += [F.struct(F.lit(c).alias("column_name"), no_number.alias("number"), F.col(c).alias("text")) for c in texts]
    return df.select("month", F.inline(F.array(*cells)))


def monthly_drift(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per watched column and purchase month: ``n_rows, missing_pct, shift``.

    ``shift`` compares a month's values with those of the latest earlier month that has
    any: the largest gap between the two cumulative shares for numbers, half the summed
    gaps between the shares for text. It is null without values to compare.
    """
    dated = orders.withColumn("month", month_start("order_purchase_timestamp")).filter(F.col("month").isNotNull())
    months = dated.groupBy("order_id").agg(F.min("month").alias("month"))
    values = [
        _watched(dated, texts=["order_status"]),
        _watched(items.join(months, "order_id"), numbers=["price", "freight_value"]),
        _watched(payments.join(months, "order_id"), numbers=["payment_installments", "payment_value"], texts=["payment_type"]),
    ]
    counts = reduce(DataFrame.union, values).groupBy(*GROUP, "number", "text").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    has_value = F.col("number").isNotNull() | F.col("text").isNotNull()
    sizes = counts.groupBy(*GROUP).agg(F.sum("n").alias("n_rows"), F.sum(F.when(has_value, F.col("n")).otherwise(0)).alias("n_values"))

    in_time = Window.partitionBy("column_name").orderBy("month")
    links = sizes.filter("n_values > 0").select(
        *GROUP, "n_values", F.lag("n_values").over(in_time).alias("n_before"), F.lead("month").over(in_time).alias("next_month")
    )
    none = F.lit(0).cast("bigint")
    uses = F.array(
        F.struct("month", F.col("n").alias("now"), none.alias("before")),
        F.struct(F.col("next_month").alias("month"), none.alias("now"), F.col("n").alias("before")),
    )
    compared = (
        counts.filter(has_value)
        .join(links.select(*GROUP, "next_month"), GROUP)
        .select("column_name", "number", "text", F.inline(uses))
        .groupBy(*GROUP, "number", "text")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .join(links.filter("n_before IS NOT NULL").select(*GROUP, "n_values", "n_before"), GROUP)
    )
    up_to = Window.partitionBy(*GROUP).orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = lambda now, before: F.abs(now / F.col("n_values") - before / F.col("n_before"))
    of_numbers = (
        compared.filter(F.col("number").isNotNull())
        .withColumn("gap", gap(F.sum("now").over(up_to), F.sum("before").over(up_to)))
        .groupBy(*GROUP).agg(F.max("gap").alias("shift"))
    )
    of_texts = compared.filter(F.col("text").isNotNull()).groupBy(*GROUP).agg((F.sum(gap(F.col("now"), F.col("before"))) / 2).alias("shift"))
    missing = 100.0 * (F.col("n_rows") - F.col("n_values")) / F.col("n_rows")
    return sizes.join(of_numbers.union(of_texts), GROUP, "left").select(*GROUP, "n_rows", missing.alias("missing_pct"), "shift")
