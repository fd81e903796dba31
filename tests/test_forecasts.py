"""Forecasts use only what was known at their cutoff; their inputs equal a pandas version."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarlens.operators import forecasts
from bazaarlens.plans.stages import ABT_SCHEMA, Pipeline

from .conftest import sample_dir


@pytest.fixture(scope="module")
def pipe(spark):
    return Pipeline(spark, sample_dir("sf0.01"))


def by_key(df, key, value):
    return {r[key]: r[value] for r in df.select(key, value).collect()}


def test_repurchase_values_equal_a_pandas_version(pipe):
    table = pipe.abt().toPandas()
    got = forecasts.repurchase_forecast(pipe.abt()).toPandas().set_index("customer_unique_id").sort_index()
    cutoff = table.purchase_dt.max() + dt.timedelta(days=1 - 180)
    known = table[table.purchase_dt < cutoff].copy()
    known.loc[~(known.order_delivered_customer_date < cutoff), "days_total_fulfillment"] = np.nan
    persons = known.groupby("customer_unique_id")
    orders = known.drop_duplicates(["customer_unique_id", "order_id"]).groupby("customer_unique_id")
    assert list(got.index) == sorted(persons.groups)
    assert (got.recency == (cutoff - persons.purchase_dt.max()).dt.days).all()
    assert (got.frequency == orders.size()).all()
    np.testing.assert_allclose(got.mean_freight, persons.freight_value.mean())
    np.testing.assert_allclose(got.mean_fulfillment_days, persons.days_total_fulfillment.mean())
    again = set(table[table.purchase_dt >= cutoff].customer_unique_id)
    assert (got.buys_again == got.index.isin(again)).all()
    assert got.probability.between(0, 1).all()


def test_later_purchases_change_no_repurchase_chance(pipe):
    table = pipe.abt()
    last = table.agg(F.max("purchase_dt")).first()[0]
    cutoff = last + dt.timedelta(days=1 - 180)
    fewer = table.filter((F.col("purchase_dt") < F.lit(cutoff)) | (F.col("purchase_dt") == F.lit(last)))
    before, after = (by_key(forecasts.repurchase_forecast(t), "customer_unique_id", "probability") for t in (table, fewer))
    assert before.keys() == after.keys()
    assert all(abs(before[p] - after[p]) < 1e-9 for p in before)


def test_outcomes_of_the_latest_orders_change_no_delivery_forecast(pipe):
    table, sellers = pipe.abt(), pipe.raw.sellers
    latest = F.col("purchase_month") == F.lit(table.agg(F.max("purchase_month")).first()[0])
    hidden = table.withColumns({
        "order_status": F.when(latest, F.lit("created")).otherwise(F.col("order_status")),
        "order_delivered_customer_date": F.when(~latest, F.col("order_delivered_customer_date")),
        "days_total_fulfillment": F.when(~latest, F.col("days_total_fulfillment")),
    })
    seen = forecasts.delivery_forecast(table, sellers)
    before, after = (by_key(f, "order_id", "predicted_days") for f in (seen, forecasts.delivery_forecast(hidden.union(hidden.filter(latest)), sellers)))
    assert before.keys() == after.keys() == {r[0] for r in table.filter(latest).select("order_id").distinct().collect()}
    assert all(abs(before[o] - after[o]) < 1e-9 for o in before)
    errors = forecasts.delivery_errors(seen).first()
    assert errors["predicted_error_days"] < errors["promised_error_days"]


def test_new_sellers_and_missing_values_get_a_delivery_forecast(pipe):
    table = pipe.abt()
    latest = F.col("purchase_month") == F.lit(table.agg(F.max("purchase_month")).first()[0])
    blank = {c: F.when(~latest, F.col(c)) for c in ("price", "freight_value", "product_weight_g")}
    odd = table.withColumns(blank | {c: F.when(latest, F.lit("new")).otherwise(F.col(c)) for c in ("seller_id", "customer_state")})
    predicted = by_key(forecasts.delivery_forecast(odd, pipe.raw.sellers), "order_id", "predicted_days")
    assert predicted and all(np.isfinite(v) for v in predicted.values())


def test_without_history_there_is_no_forecast(spark, pipe):
    empty = spark.createDataFrame([], ABT_SCHEMA)
    assert forecasts.repurchase_forecast(empty).count() == 0
    assert forecasts.delivery_forecast(empty, pipe.raw.sellers).count() == 0
    month = pipe.abt().filter("purchase_month = date'2023-05-01'")
    assert {r[0] for r in forecasts.delivery_forecast(month, pipe.raw.sellers).select("predicted_days").collect()} == {None}
    two_ends = pipe.abt().filter("purchase_month IN (date'2023-05-01', date'2023-12-01')")
    assert {r[0] for r in forecasts.repurchase_forecast(two_ends).select("probability").collect()} == {None}
