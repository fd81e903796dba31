"""Forecasts that learn only from what was known at a cutoff.

* :func:`repurchase_forecast`: who buys again within the next 180 days;
* :func:`delivery_forecast`: how long the deliveries of the latest month will take.

Both average the trees of a random forest. Trees of one level are grown together, so a
fit takes a dozen passes over the training rows, whatever their number. For the
repurchase forecast the forest averages a 0/1 outcome, which is a probability, also when
only one of the outcomes was seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import churn, rfm
from ..functions.time import elapsed_days, weekday_monday0

HORIZON = dt.timedelta(days=180)
FOREST = dict(numTrees=40, maxDepth=8, minInstancesPerNode=5, seed=42)
# Stands for a missing feature; no real one is negative by so much.
MISSING = -1e9
ROWS_PER_TASK = 200_000
PERSON_FEATURES = ["recency", "frequency", "monetary", "mean_fulfillment_days", "mean_freight", "mean_weight_g"]
ORDER_FEATURES = [
    "promised_days", "weekday", "hour", "month", "n_lines", "price", "freight", "weight", "payment_value",
    "seller_days", "route_days", "state_days",
]
# Orders by which a seller's or route's own mean outweighs the general one.
PRIOR_ORDERS = 10


def _at(moment: dt.datetime) -> Column:
    """A time without zone; passing it as text keeps time zones out."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _inputs(rows: DataFrame, features: list[str]) -> DataFrame:
    """Features as numbers without gaps, named ``_<feature>``."""
    number = lambda c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(MISSING))
    return rows.withColumns({f"_{c}": number(c) for c in features})


def fit_forest(rows: DataFrame, key: str, features: list[str], label: str) -> PipelineModel:
    """Fit the forest. Rows are dealt and ordered by their key, so equal rows give an equal model."""
    tasks = max(1, -(-rows.count() // ROWS_PER_TASK))
    train = _inputs(rows, features).select(key, F.col(label).cast("double").alias("_label"), *[f"_{c}" for c in features])
    train = train.repartition(tasks, key).sortWithinPartitions(key).persist(StorageLevel.MEMORY_AND_DISK)
    assemble = VectorAssembler(inputCols=[f"_{c}" for c in features], outputCol="_features")
    model = MLPipeline(stages=[assemble, RandomForestRegressor(featuresCol="_features", labelCol="_label", predictionCol="_forecast", **FOREST)]).fit(train)
    train.unpersist()
    return model


def apply_forest(model: PipelineModel | None, rows: DataFrame, features: list[str], name: str) -> DataFrame:
    """Add the forecast as column ``name``; null without a model."""
    if model is None:
        return rows.withColumn(name, F.lit(None).cast("double"))
    return model.transform(_inputs(rows, features)).select(*rows.columns, F.col("_forecast").alias(name))


# ------------------------------------------------------------ persons who buy again
def persons_at(abt: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Each person's values as known at ``cutoff``, and whether they buy within the horizon after it."""
    bought = F.col("purchase_dt")
    arrived = F.col("order_delivered_customer_date") < _at(cutoff)
    known = abt.filter(bought < _at(cutoff)).withColumn("days_total_fulfillment", F.when(arrived, F.col("days_total_fulfillment")))
    later = abt.filter((bought >= _at(cutoff)) & (bought < _at(cutoff + HORIZON))).select("customer_unique_id").distinct()
    return (
        rfm.rfm_base(known, _at(cutoff))
        .join(churn.user_experience(known), "customer_unique_id")
        .join(later.withColumn("_again", F.lit(1)), "customer_unique_id", "left")
        .select("customer_unique_id", *PERSON_FEATURES, F.coalesce("_again", F.lit(0)).alias("buys_again"))
    )


def repurchase_forecast(abt: DataFrame) -> DataFrame:
    """Persons known 180 days before the table's end, with the forecast chance that they buy again.

    The model learns from the state 180 days earlier, whose outcome was known by then.
    ``probability`` is null if nobody had bought before that; without any purchases there
    are no rows.
    """
    last = abt.agg(F.max("purchase_dt").alias("last")).first()["last"]
    if last is None:
        return apply_forest(None, persons_at(abt, dt.datetime(1970, 1, 1)), PERSON_FEATURES, "probability")
    test_cutoff = last + dt.timedelta(days=1) - HORIZON
    past = persons_at(abt, test_cutoff - HORIZON)
    model = None if past.isEmpty() else fit_forest(past, "customer_unique_id", PERSON_FEATURES, "buys_again")
    return apply_forest(model, persons_at(abt, test_cutoff), PERSON_FEATURES, "probability")


# ------------------------------------------------------------ delivery times
def _with_pace(lines: DataFrame, arrived: Column, keys: list[str], name: str, general: float) -> DataFrame:
    """Add the mean delivery days of the other orders with the same ``keys``, as column ``name``.

    The mean is drawn towards the general one where orders are few. An order that has itself
    ``arrived`` is left out of its own mean, as its outcome isn't known when it is bought.
    Days are summed as decimals, so that the mean doesn't depend on the order of rows.
    """
    days = F.col("days_total_fulfillment").cast("decimal(18,6)")
    per_order = lines.filter(arrived).groupBy("order_id", *keys).agg(F.min(days).alias("days"))
    sums = per_order.groupBy(*keys).agg(F.sum("days").alias("_days"), F.count(F.lit(1)).alias("_orders"))
    own = lambda value: F.when(arrived, value).otherwise(F.lit(0))
    others_days = F.coalesce(F.col("_days") - own(days), F.lit(0)).cast("double")
    others = F.coalesce(F.col("_orders") - own(F.lit(1)), F.lit(0))
    mean = (others_days + PRIOR_ORDERS * general) / (others + PRIOR_ORDERS)
    return lines.join(sums, keys, "left").withColumn(name, mean).drop("_days", "_orders")


def delivery_forecast(abt: DataFrame, sellers: DataFrame) -> DataFrame:
    """Orders of the latest purchase month with actual, promised and forecast delivery days.

    The model learns from orders bought and delivered before that month. Features are known
    at purchase and the same for repeated rows: an order counts by its largest line, its
    slowest seller and its longest route. ``predicted_days`` is null if nothing had been
    delivered before.
    """
    month = abt.agg(F.max("purchase_month").alias("month")).first()["month"]
    cutoff = dt.datetime.combine(month, dt.time()) if month else dt.datetime(1970, 1, 1)
    lines = abt.filter(F.col("order_id").isNotNull()).join(
        sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state")), "seller_id", "left"
    )
    early = F.col("purchase_dt") < _at(cutoff)
    arrived = F.coalesce(early & (F.col("order_delivered_customer_date") < _at(cutoff)), F.lit(False))
    general = lines.filter(arrived).agg(F.avg(F.col("days_total_fulfillment").cast("decimal(18,6)")).cast("double").alias("days")).first()["days"]
    keys = {"seller_days": ["seller_id"], "route_days": ["seller_state", "customer_state"], "state_days": ["customer_state"]}
    paced = lines
    for name, on in keys.items():
        paced = _with_pace(paced, arrived, on, name, general or 0.0)
    bought = F.col("purchase_dt")
    orders = (
        paced.groupBy("order_id")
        .agg(
            F.min("purchase_dt").alias("purchase_dt"),
            F.min("days_total_fulfillment").alias("actual_days"),
            F.min("order_delivered_customer_date").alias("delivered"),
            F.min(elapsed_days("purchase_dt", "order_estimated_delivery_date")).alias("promised_days"),
            F.max("order_item_id").alias("n_lines"),
            F.max("price").alias("price"),
            F.max("freight_value").alias("freight"),
            F.max("product_weight_g").alias("weight"),
            F.max("payment_value").alias("payment_value"),
            *[F.max(name).alias(name) for name in keys],
        )
        .withColumns({"weekday": weekday_monday0(bought), "hour": F.hour(bought), "month": F.month(bought)})
    )
    past = orders.filter(early & (F.col("delivered") < _at(cutoff)))
    model = None if general is None else fit_forest(past, "order_id", ORDER_FEATURES, "actual_days")
    latest = apply_forest(model, orders.filter(~early), ORDER_FEATURES, "predicted_days")
    return latest.select("order_id", "purchase_dt", "actual_days", "promised_days", "predicted_days")


def delivery_errors(forecast: DataFrame) -> DataFrame:
    """One row: delivered orders, and the mean absolute error of forecast and promise in days."""
    off = lambda c: F.avg(F.abs(F.col(c) - F.col("actual_days")))
    return forecast.filter(F.col("actual_days").isNotNull()).agg(
        F.count(F.lit(1)).alias("n_orders"), off("predicted_days").alias("predicted_error_days"), off("promised_days").alias("promised_error_days")
    )
