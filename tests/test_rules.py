"""Rules where a naive Spark expression gives a different answer, on tiny frames."""

import datetime as dt


from bazaarlens.functions.money import money_sum
from bazaarlens.functions.time import day_floor
from bazaarlens.operators import basket, cleaning, cohort, rfm
from bazaarlens.sources.schemas import SCHEMAS
from bazaarlens.sources.tables import conform

T0 = dt.datetime(2022, 3, 1, 12, 0, 0)


def orders(spark, rows):
    full = [r + (None,) * (8 - len(r)) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["shop_orders"])


def test_null_status_counts_as_not_delivered(spark):
    df = orders(spark, [("a", "c", None, T0, T0, T0, T0 + dt.timedelta(days=2), T0)])
    row = cleaning.order_timeline_flags(df).collect()[0]
    assert row["c2"] and row["any_flag"]


def test_padded_or_cased_status_is_not_delivered(spark):
    df = orders(spark, [("a", "c", "Delivered", T0), ("b", "c", "delivered ", T0)])
    flags = {r["order_id"]: (r["c1"], r["c2"]) for r in cleaning.order_timeline_flags(df).collect()}
    assert flags == {"a": (False, False), "b": (False, False)}


def test_comparisons_with_missing_times_are_false(spark):
    df = orders(spark, [("a", "c", "canceled", T0, None, None, None, T0)])
    row = cleaning.order_timeline_flags(df).collect()[0]
    assert row.asDict() == {"order_id": "a", "c1": False, "c2": False, "c3": False, "c4": False, "c5": False, "any_flag": False}


def test_day_floor_is_elapsed_days_floored(spark):
    df = spark.createDataFrame(
        [(T0, T0 - dt.timedelta(hours=1)), (T0, T0 + dt.timedelta(days=180, hours=23)), (T0, T0 + dt.timedelta(days=181))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(day_floor("a", "b")).collect()] == [-1, 180, 181]


def test_181_days_fails_the_timeline_but_180_days_23_hours_passes(spark):
    ok = ("ok", "c", "delivered", T0, T0, T0, T0 + dt.timedelta(days=180, hours=23), T0)
    late = ("late", "c", "delivered", T0, T0, T0, T0 + dt.timedelta(days=181), T0)
    kept = [r["order_id"] for r in cleaning.orders_timeline_clean(orders(spark, [ok, late])).collect()]
    assert kept == ["ok"]


def test_nan_payment_value_is_invalid(spark):
    raw = spark.createDataFrame(
        [("a", 1, "credit_card", 1, float("nan")), ("b", 1, "credit_card", 1, 10.0), ("c", 0, "boleto", 1, 5.0)],
        SCHEMAS["order_payments"],
    )
    valid = cleaning.payments_valid(conform(raw, "order_payments"))
    assert sorted(r["order_id"] for r in valid.collect()) == ["b", "c"]


def test_unknown_or_oddly_written_types_fail(spark):
    raw = spark.createDataFrame(
        [("a", 1, "Credit_Card", 1, 1.0), ("b", 1, "credit_card ", 1, 1.0), ("c", 1, None, 1, 1.0), ("d", 1, "not_defined", 1, 1.0)],
        SCHEMAS["order_payments"],
    )
    assert cleaning.payments_valid(raw).count() == 0


def test_all_null_amounts_sum_to_zero(spark):
    df = spark.createDataFrame([("o", None), ("o", None)], "order_id string, price double")
    assert float(df.agg(money_sum("price")).collect()[0][0]) == 0.0


def test_reconciliation_keeps_a_five_cent_gap_and_drops_six(spark):
    items = spark.createDataFrame(
        [("a", 1, "p", "s", T0, 10.00, 0.05), ("b", 1, "p", "s", T0, 10.00, 0.06)], SCHEMAS["order_items"]
    )
    pays = spark.createDataFrame([("a", 1, "boleto", 1, 10.00), ("b", 1, "boleto", 1, 10.00)], SCHEMAS["order_payments"])
    bad = cleaning.financial_mismatch(cleaning.order_item_total(items), cleaning.order_payment_total(pays))
    assert [r["order_id"] for r in bad.collect()] == ["b"]


def test_orders_missing_a_side_are_not_mismatches(spark):
    items = spark.createDataFrame([("a", 1, "p", "s", T0, 10.0, 1.0)], SCHEMAS["order_items"])
    pays = spark.createDataFrame([("b", 1, "boleto", 1, 99.0)], SCHEMAS["order_payments"])
    assert cleaning.financial_mismatch(cleaning.order_item_total(items), cleaning.order_payment_total(pays)).count() == 0


def test_retention_rounds_half_to_even(spark):
    # One person of 32 comes back: 1/32 = 0.03125 -> 0.0312 -> 3.12.
    rows = [(f"u{i}", dt.date(2022, 1, 1)) for i in range(32)] + [("u0", dt.date(2022, 2, 1))]
    abt = spark.createDataFrame(rows, "customer_unique_id string, purchase_month date")
    got = {r["cohort_index"]: r["retention_pct"] for r in cohort.cohort_retention(abt).collect()}
    assert got[0] == 100.0 and abs(got[1] - 3.12) < 1e-9


def test_scaling_uses_population_deviation(spark):
    base = spark.createDataFrame(
        [("a", 0, 0, 0.0, 0), ("b", 2, 0, 0.0, 0)], "customer_unique_id string, recency bigint, frequency bigint, monetary double, is_churn int"
    )
    z = {r["customer_unique_id"]: (r["r_z"], r["f_z"]) for r in rfm.rfm_scaled(base).collect()}
    assert abs(z["a"][0] + 1.0) < 1e-12 and abs(z["b"][0] - 1.0) < 1e-12
    assert z["a"][1] == 0.0 and z["b"][1] == 0.0


def test_monetary_counts_each_order_once(spark):
    rows = [
        ("u", "o1", T0, 100.0), ("u", "o1", T0, 100.0), ("u", "o1", T0, 100.0),
        ("u", "o2", T0 + dt.timedelta(days=3), 50.0),
    ]
    abt = spark.createDataFrame(rows, "customer_unique_id string, order_id string, purchase_dt timestamp_ntz, payment_value double")
    r = rfm.rfm_base(abt).collect()[0]
    assert (r["frequency"], r["monetary"], r["recency"]) == (2, 150.0, 1)


def test_label_rules_take_the_first_matching_rule(spark):
    means = spark.createDataFrame(
        [(0, 1, 10.0, 3.0, 900.0), (1, 1, 400.0, 1.0, 800.0), (2, 1, 5.0, 1.0, 10.0), (3, 1, 500.0, 1.0, 5.0)],
        "cluster int, n_users bigint, mean_recency double, mean_frequency double, mean_monetary double",
    )
    got = {r["cluster"]: r["segment"] for r in rfm.label_rules(means).collect()}
    assert got == {0: "VIP Loyalists", 1: "Sleeping Big-Spenders", 2: "Promising New", 3: "Low-Value Churned"}


def test_lineage_of_empty_inputs_is_three_rows_of_zeros(spark):
    o = spark.createDataFrame([], SCHEMAS["shop_orders"])
    p = spark.createDataFrame([], SCHEMAS["order_payments"])
    i = spark.createDataFrame([], SCHEMAS["order_items"])
    rows = {r["step"]: (r["n_in"], r["n_dropped"], r["drop_rate"], r["n_out"]) for r in cleaning.quality_lineage(o, p, i).collect()}
    assert rows == {"schema": (0, 0, 0.0, 0), "timeline": (0, 0, 0.0, 0), "reconciliation": (0, 0, 0.0, 0)}


def test_basket_pairs_are_symmetric_and_ignore_repeats(spark):
    rows = [("o1", "x"), ("o1", "x"), ("o1", "y"), ("o2", "x"), ("o2", "y"), ("o2", "z"), ("o3", "y"), ("o4", None)]
    lines = spark.createDataFrame(rows, "order_id string, product_category_name string")
    got = {(r["category_a"], r["category_b"]): r["n"] for r in basket.category_pairs(lines).collect()}
    assert got == {("x", "y"): 2, ("y", "x"): 2, ("x", "z"): 1, ("z", "x"): 1, ("y", "z"): 1, ("z", "y"): 1}
