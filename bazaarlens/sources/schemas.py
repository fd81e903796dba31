"""Declared schemas of the seven raw marketplace tables and their natural keys."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_TIME_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _struct(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        *[(c, TS) for c in ORDER_TIME_COLUMNS],
    ),
    "order_payments": _struct(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", D),
    ),
    "order_items": _struct(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", TS),
        ("price", D),
        ("freight_value", D),
    ),
    "buyers": _struct(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", I),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "products": _struct(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_length", I),
        ("product_description_length", I),
        ("product_photos_qty", I),
        ("product_weight_g", D),
        ("product_length_cm", D),
        ("product_height_cm", D),
        ("product_width_cm", D),
    ),
    "sellers": _struct(
        ("seller_id", S),
        ("seller_zip_code_prefix", I),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "category_names": _struct(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
}

# Natural key of each table: the columns that identify one business row.
NATURAL_KEYS: dict[str, list[str]] = {
    "shop_orders": ["order_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_items": ["order_id", "order_item_id"],
    "buyers": ["customer_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "category_names": ["product_category_name"],
}

TABLES = list(SCHEMAS)

# Payment types the payment contract accepts, compared exactly as stored.
PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card"]
