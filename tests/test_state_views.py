"""Seller-state delivery gaps and per-state cohorts on tiny base tables,
checked against plain-Python answers."""

import datetime as dt
import statistics

from bazaarlens.operators import cohort, logistics

T0 = dt.datetime(2022, 1, 10, 8, 0, 0)
ABT_SCHEMA = (
    "order_id string, customer_unique_id string, customer_state string, seller_id string, "
    "order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
    "purchase_month date, days_total_fulfillment double"
)


def abt_rows(spark, rows):
    """rows: (order, person, buyer state, seller, purchase time, days to delivery or None)."""
    full = []
    for order, person, state, seller, bought, days in rows:
        delivered = None if days is None else bought + dt.timedelta(days=days)
        full.append((order, person, state, seller, bought, delivered, bought.date().replace(day=1), days))
    return spark.createDataFrame(full, ABT_SCHEMA)


def test_seller_gap_counts_each_shipment_once_and_uses_the_buyer_state_mean(spark):
    rows = [
        # a hot seller (s1) with repeated item rows in one order
        ("o1", "p1", "AA", "s1", T0, 10.0),
        ("o1", "p1", "AA", "s1", T0, 10.0),
        ("o2", "p2", "AA", "s1", T0, 20.0),
        ("o3", "p3", "BB", "s1", T0, 5.0),
        # one order shipped by two sellers in different states
        ("o4", "p4", "BB", "s1", T0, 7.0),
        ("o4", "p4", "BB", "s2", T0, 7.0),
        ("o5", "p5", "AA", "s3", T0, 12.0),
        # not delivered, and a seller unknown to the seller table
        ("o6", "p6", "AA", "s1", T0, None),
        ("o7", "p7", "AA", "s9", T0, 30.0),
    ]
    sellers = spark.createDataFrame([("s1", "XX"), ("s2", "YY"), ("s3", "YY")], "seller_id string, seller_state string")
    got = {r["seller_state"]: r.asDict() for r in logistics.seller_delivery_gap(abt_rows(spark, rows), sellers).collect()}

    orders = {}
    for order, _, state, _, _, days in rows:
        if days is not None:
            orders[order] = (state, days)
    base = {s: statistics.mean(d for st, d in orders.values() if st == s) for s in {st for st, _ in orders.values()}}
    seller_state = {"s1": "XX", "s2": "YY", "s3": "YY"}
    shipments = {(o, s): (st, d) for o, _, st, s, _, d in rows if d is not None and s in seller_state}
    assert set(got) == {"XX", "YY"}
    for state in got:
        mine = [(s, st, d) for (o, s), (st, d) in shipments.items() if seller_state[s] == state]
        g = got[state]
        assert g["n_shipments"] == len(mine)
        assert g["n_sellers"] == len({s for s, _, _ in mine})
        assert abs(g["mean_days"] - statistics.mean(d for _, _, d in mine)) < 1e-9
        assert abs(g["median_days"] - statistics.median(d for _, _, d in mine)) < 1e-9
        assert abs(g["excess_days"] - statistics.mean(d - base[st] for _, st, d in mine)) < 1e-9


def test_person_cohort_state_is_the_state_of_the_first_purchase(spark):
    feb = dt.datetime(2022, 2, 3, 9, 0, 0)
    rows = [
        # p1 starts in AA and later buys from an address in BB
        ("o1", "p1", "AA", "s1", T0, 3.0),
        ("o2", "p1", "BB", "s1", feb, 3.0),
        # p2 places two orders at the same moment from two states: the smaller name wins
        ("o3", "p2", "CC", "s1", T0, 3.0),
        ("o4", "p2", "BB", "s1", T0, 3.0),
        ("o5", "p3", "BB", "s1", feb, None),
    ]
    got = {
        (r["customer_state"], str(r["first_month"]), r["cohort_index"]): (r["n_users"], r["retention_pct"])
        for r in cohort.cohort_retention_by_state(abt_rows(spark, rows)).collect()
    }
    assert got == {
        ("AA", "2022-01-01", 0): (1, 100.0),
        ("AA", "2022-01-01", 1): (1, 100.0),
        ("BB", "2022-01-01", 0): (1, 100.0),
        ("BB", "2022-02-01", 0): (1, 100.0),
    }
