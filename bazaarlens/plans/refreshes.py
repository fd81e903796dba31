"""Refreshes into a folder that the caller names.

Outputs there are read with ``StageStore.in_folder(spark, out_dir, data_dir)``. An
output that was built from files as they are now is kept; any other is built anew
and replaces the one before.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import to_money
from ..sources.store import StageStore
from ..sources.tables import conform, read_csv_table, table_path
from .stages import Pipeline

EXPORTED = ["shop_orders", "order_payments", "order_items", "buyers", "products"]


def refresh_from_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Run the first two stages from CSV exports (``<table>.csv``) into ``out_dir``.

    An export has a header line and lines that end in a line feed; text with commas, quotes or line breaks is quoted,
    null is an empty field and empty text a quoted one. Stored are the typed
    tables, clean orders, payments and items, the lineage and the base table.
    Returns the base table's rows with the buyer's city.
    """
    store = StageStore.in_folder(spark, out_dir, csv_dir, suffix="csv")

    def typed(name: str) -> DataFrame:
        return conform(store.get_or_build(name, lambda: read_csv_table(spark, table_path(csv_dir, name, "csv"), name, na_tokens=[])), name)

    raw = SimpleNamespace(**{name: typed(name) for name in EXPORTED})
    rows = Pipeline(spark, csv_dir, store, raw).abt().join(raw.buyers.select("customer_id", "customer_city"), "customer_id")
    return rows.select(
        "order_id", "order_item_id", "product_id", "customer_unique_id", "customer_city", "customer_state",
        "purchase_dt", "payment_value", "price", "freight_value", "product_category_name",
    )


def refresh_person_values(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Refresh the values per person in ``out_dir`` and report what changed since the exports before.

    Per person: orders and money now and before (0 for a person not seen before),
    and ``change``: new, changed (in orders or by a cent at least) or same. After a
    first refresh all persons are new. While the files stay unchanged, nothing is
    written and the report stays the same.
    """
    store = StageStore.in_folder(spark, out_dir, data_dir)
    now = Pipeline(spark, data_dir, store).rfm_base().select("customer_unique_id", "frequency", "monetary")
    before = store.read("rfm_base", before=True)
    before = now.limit(0) if before is None else before
    before = before.select("customer_unique_id", F.col("frequency").alias("frequency_before"), F.col("monetary").alias("monetary_before"))
    differs = (F.col("frequency") != F.col("frequency_before")) | (to_money("monetary") != to_money("monetary_before"))
    change = F.when(F.col("frequency_before").isNull(), "new").when(differs, "changed").otherwise("same")
    return now.join(before, "customer_unique_id", "left").select(
        "customer_unique_id",
        F.coalesce("frequency_before", F.lit(0)).cast("bigint").alias("frequency_before"),
        "frequency",
        F.coalesce("monetary_before", F.lit(0.0)).alias("monetary_before"),
        "monetary",
        change.alias("change"),
    )
